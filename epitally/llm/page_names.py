"""Classify HTML elements by their class and id names."""

from __future__ import annotations

import re
from enum import IntEnum

from epitally.llm.html_tree import Element

# Keywords that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disqus footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)

# Keywords that mark an article, like the ``article`` and ``main`` tags.
ARTICLE_WORDS = frozenset("article entry post story".split())

# Keywords that only describe an element's position or shape.
LAYOUT_WORDS = ARTICLE_WORDS | frozenset(
    """area articles bar block body bottom box button buttons container content form global icons
    inline inner item items left links list main outer page panel posts primary reader right
    secondary section site slot stories text thread title top unit user wrap wrapper""".split()
)

# A header inside an article contains its title, so it is not boilerplate.
_IN_ARTICLE_BOILERPLATE_WORDS = BOILERPLATE_WORDS - {"header"}

# Modifier names such as "has-sidebar" describe context or state rather than the element itself.
_QUALIFIER = re.compile(
    r"(has|with|no|tag|category)-.*|.*-(open|closed|enabled|disabled|free)"
)


class BoilerplateLikelihood(IntEnum):
    """How strongly an element's class and id names indicate boilerplate."""

    NONE = 0
    PHRASE = 1
    """A keyword appears only within an unrelated phrase, such as ``market-share``."""
    ONE_NAME = 2
    """One name is clearly boilerplate, such as ``ad-slot``, but others are not."""
    ALL_NAMES = 3


def tokenize_name(text: str) -> list[str]:
    """Split a name or heading into lowercase tokens, including at camelCase boundaries."""
    tokens = re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", text)
    return [token.lower() for token in tokens if not token.isdecimal()]


def tokenize_element_names(element: Element) -> list[set[str]]:
    """Return a token set for each of the element's classes and its id, skipping modifiers."""
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    return [
        set(tokenize_name(name)) for name in names if not _QUALIFIER.fullmatch(name)
    ]


def is_named_article(element: Element) -> bool:
    """Return whether any class or id has an article keyword and no boilerplate keyword."""
    names = tokenize_element_names(element)
    return any(
        name & ARTICLE_WORDS and not name & _IN_ARTICLE_BOILERPLATE_WORDS
        for name in names
    )


def get_boilerplate_likelihood(
    element: Element, in_article: bool
) -> BoilerplateLikelihood:
    """Rate how likely the element is to be boilerplate based on its class and id names."""
    names = tokenize_element_names(element)
    keywords = _IN_ARTICLE_BOILERPLATE_WORDS if in_article else BOILERPLATE_WORDS
    matched_names = [name for name in names if name & keywords]
    if not any(name - BOILERPLATE_WORDS <= LAYOUT_WORDS for name in matched_names):
        return (
            BoilerplateLikelihood.PHRASE
            if matched_names
            else BoilerplateLikelihood.NONE
        )
    if len(matched_names) == len(names):
        return BoilerplateLikelihood.ALL_NAMES
    return (
        BoilerplateLikelihood.PHRASE
        if is_named_article(element)
        else BoilerplateLikelihood.ONE_NAME
    )
