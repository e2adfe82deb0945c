"""Extract the main text of web pages by scoring each page's DOM tree.

Each paragraph is scored by its length and comma count. The score propagates to its ancestor
containers, halving at each level, and is then discounted by the container's link density. The
highest-scoring container is selected, along with any siblings that continue its content.

A boilerplate keyword in a class or id lowers an element's score. The element is removed only if
its text also looks like boilerplate or the name is unambiguous. If no paragraphs remain, the page
is scored again with more lenient name filtering.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from epitally.llm.batches import map_values, sanitize_text
from epitally.llm.html_tree import CONTAINERS, Block, Element, Page
from epitally.llm.page_names import (
    BoilerplateLikelihood,
    get_boilerplate_likelihood,
    is_named_article,
    tokenize_element_names,
    tokenize_name,
)

# HTML tags and ARIA roles that explicitly mark boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)

PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
HEADLINE_POINTS = 5
SCORED_LEVELS = 5

# Score multiplier for containers within an element marked as an article.
ARTICLE_WEIGHT = 3

# A sibling container needs SIBLING_SCORE_RATIO of the best score, and at least SIBLING_POINTS unless
# it is close to the best. A bare paragraph at page layout level needs SIBLING_CHARS characters.
SIBLING_SCORE_RATIO = 0.2
SIBLING_POINTS = 10
CLOSE_SCORE_RATIO = 0.7
SIBLING_CHARS = 80

# Siblings, and lists within the article, are excluded above this link density.
MAX_LINK_DENSITY = 0.5

# Score multiplier and maximum link density for elements whose class or id suggests boilerplate.
SUSPECT_WEIGHT = 0.1
SUSPECT_LINK_DENSITY = 0.25

# Minimum fraction of link-free cells for a table to count as a data table.
DATA_CELL_FRACTION = 0.2

# Minimum paragraphs in a standalone story, and minimum similar siblings after it to classify them
# as reader comments even without bylines.
MIN_STORY_PARAGRAPHS = 2
MIN_COMMENTS = 3

_ARTICLES = ("article", "main")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_COMMENT_TAGS = ("article", "blockquote", "div", "li")
_COMMENT_WORDS = frozenset(("comment", "comments", "replies", "reply"))
_FULL_STOPS = (".", "。")
_LISTS = CONTAINERS - {"td"} | {"ul", "ol", "dl", "table"}


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns and the main ``text`` extracted from each row's ``html``.

    Blocks appear in document order, one per line, with character references decoded and whitespace
    collapsed. Null, empty and boilerplate-only pages produce an empty string. Score ties go to the
    first container. Pages are never truncated. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input produces no rows.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[main_text(html) for html in batch.to_pylist()]]

    return map_values(pages, keep, sanitize_text("html"), extract_batch, "text string")


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    blocks = _select_main_blocks(page, BoilerplateLikelihood.ONE_NAME)
    if not _count_paragraphs(blocks):
        lenient_blocks = _select_main_blocks(page, BoilerplateLikelihood.ALL_NAMES)
        in_article = _find_article_elements(page)
        article_blocks = {block for block in blocks if block.element in in_article}
        if _count_paragraphs(
            lenient_blocks
        ) >= MIN_STORY_PARAGRAPHS and article_blocks.issubset(lenient_blocks):
            blocks = lenient_blocks
    return "\n".join(block.text for block in blocks)


def _select_main_blocks(
    page: Page, drop_threshold: BoilerplateLikelihood
) -> list[Block]:
    """Select the main text blocks, treating names that reach ``drop_threshold`` as boilerplate."""
    in_article = _find_article_elements(page)
    boilerplate, suspects = _find_boilerplate(page, in_article, drop_threshold)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    comments = _find_reader_comments(page, blocks)
    blocks = [block for block in blocks if block.element not in comments]
    chars, link_chars = _text_sizes(page, blocks)
    link_density = {
        element: link_chars[element] / size for element, size in chars.items() if size
    }
    raw_scores = _score_elements(blocks, suspects)
    scores = {
        element: raw_scores[element] * (1 - link_density.get(element, 0))
        for element in page.elements
    }
    weights = dict.fromkeys(in_article, ARTICLE_WEIGHT)
    best = max(scores, key=lambda element: scores[element] * weights.get(element, 1))
    if not scores[best]:
        return []

    container = _expand_container(best, chars)
    selected = _with_siblings(container, page, scores, chars, link_density)
    selected = {
        element
        for element in selected
        if element not in suspects or element.tag == container.tag
    }
    link_lists = _find_link_lists(page, blocks, link_density)
    for element in page.elements:
        if element.parent in selected and element not in link_lists:
            selected.add(element)
    return [block for block in blocks if block.element in selected]


def _score_elements(blocks: list[Block], suspects: set[Element]) -> Counter[Element]:
    scores = Counter()
    for block in blocks:
        size = len(block.text)
        score = (
            min(size / PARAGRAPH_CHARS, 1)
            + block.text.count(",")
            + size // CHARS_PER_POINT
        )
        score += HEADLINE_POINTS * (block.element.tag == "h1")
        score *= SUSPECT_WEIGHT if block.element in suspects else 1
        containers = (
            node
            for node in _self_and_ancestors(block.element)
            if node.tag in CONTAINERS or not node.parent
        )
        for level, container in zip(range(SCORED_LEVELS), containers):
            scores[container] += score / 2**level
    return scores


def _find_link_lists(
    page: Page, blocks: list[Block], link_density: dict[Element, float]
) -> set[Element]:
    """Find lists with high link density, excluding data tables with enough link-free cells."""
    link_heavy = {
        node for node, density in link_density.items() if density > MAX_LINK_DENSITY
    }
    lists = {node for node in link_heavy if node.tag in _LISTS}
    if tables := [node for node in lists if node.tag == "table"]:
        cells = _sum_by_subtree(page, blocks, lambda block: 1)
        unlinked_cells = _sum_by_subtree(
            page, blocks, lambda block: not block.linked_chars
        )
        lists -= {
            table
            for table in tables
            if unlinked_cells[table] >= DATA_CELL_FRACTION * cells[table]
        }
    return lists


def _find_reader_comments(page: Page, blocks: list[Block]) -> set[Element]:
    """Find elements in unlabeled reader comments: similar siblings following a complete story.

    Later story sections are not comments: they are inside the same article, have headings, or
    share the first section's structure.
    """
    headings = [block.element for block in blocks if block.element.tag in _HEADINGS]
    paragraph_counts = _sum_by_subtree(page, blocks, _is_paragraph)
    headline_path = _self_and_ancestors(
        min(headings, key=lambda heading: heading.tag, default=None)
    )
    story = next(
        (element for element in headline_path if paragraph_counts[element]), None
    )
    if story is None or paragraph_counts[story] == paragraph_counts[page.elements[0]]:
        return set()
    story_path = list(_self_and_ancestors(story))
    articles = [node for node in story_path if node.tag == "article"] or list(
        filter(is_named_article, story_path)
    )
    story_elements = _with_descendants(page, [story, *articles])
    sibling_groups = defaultdict(list)
    for element in page.elements[page.elements.index(story) :]:
        if (
            element.tag in _COMMENT_TAGS
            and paragraph_counts[element]
            and element not in story_elements
        ):
            sibling_groups[_structure_signature(element)].append(element)
    byline_counts = _sum_by_subtree(page, blocks, _is_byline)
    heading_counts = _sum_by_subtree(
        page, blocks, lambda block: block.element.tag in _HEADINGS[:3]
    )
    is_complete = paragraph_counts[story] >= MIN_STORY_PARAGRAPHS
    comments = []
    for signature, group in sibling_groups.items():
        if all(byline_counts[member] for member in group):
            are_comments = len(group) > 1 and (is_complete or articles)
        else:
            are_comments = (
                len(group) >= MIN_COMMENTS
                and is_complete
                and signature not in map(_structure_signature, story_path)
            )
        if are_comments and not any(heading_counts[member] for member in group):
            comments += group
    return _with_descendants(page, comments)


def _structure_signature(element: Element) -> tuple:
    """Return the key used to group structurally similar siblings."""
    return element.parent, element.tag, element.attributes.get("class")


def _expand_container(best: Element, chars: Counter[Element]) -> Element:
    """Return the best container's enclosing article, falling back to its outermost wrapper."""
    for element in _self_and_ancestors(best):
        if element.tag == "article":
            return element
    while best.parent and best.tag != "main" and chars[best.parent] == chars[best]:
        best = best.parent
    return best


def _with_siblings(
    container: Element,
    page: Page,
    scores: dict[Element, float],
    chars: Counter[Element],
    link_density: dict[Element, float],
) -> set[Element]:
    """Return the container and any siblings that continue its text or contain its headline."""
    siblings = [
        node
        for node in page.elements
        if node.parent is container.parent and chars[node]
    ]
    prose = [node for node in siblings if link_density[node] <= MAX_LINK_DENSITY]
    headline = next(
        (node for node in page.elements if node.tag == "h1" and chars[node]), None
    )
    headline_path = set(_self_and_ancestors(headline))
    # Siblings next to menus, directly in the body or next to a complete article are usually layout.
    is_complete = container in headline_path and container.tag != "section"
    in_layout = (
        len(prose) < len(siblings)
        or container.parent is page.elements[0]
        or is_complete
    )
    selected = {
        node
        for node in prose
        if _is_continuation(container, node, scores, chars, in_layout)
    }
    selected |= {
        node
        for node in headline_path.intersection(prose)
        if chars[node] == chars[headline]
    }
    return selected | {container}


def _is_continuation(
    container: Element,
    sibling: Element,
    scores: dict[Element, float],
    chars: Counter[Element],
    in_layout: bool,
) -> bool:
    """Return whether a sibling continues the text of the best container."""
    min_score = min(SIBLING_POINTS, CLOSE_SCORE_RATIO * scores[container])
    meets_threshold = scores[sibling] >= max(
        SIBLING_SCORE_RATIO * scores[container], min_score
    )
    if container.tag in _ARTICLES:
        return sibling.tag == container.tag and meets_threshold
    if sibling.tag not in CONTAINERS:
        return chars[sibling] >= SIBLING_CHARS or not in_layout
    if class_name := container.attributes.get("class"):
        return meets_threshold or sibling.attributes.get("class") == class_name
    is_similar = sibling.tag == container.tag and (
        container.tag == "section" or not sibling.attributes
    )
    return meets_threshold or is_similar and not in_layout


def _find_article_elements(page: Page) -> set[Element]:
    """Find elements marked as an article, including their descendants."""
    article_elements = set()
    for element in page.elements:
        is_article = element.tag in _ARTICLES or is_named_article(element)
        if is_article or element.parent in article_elements:
            article_elements.add(element)
    return article_elements


def _find_boilerplate(
    page: Page, in_article: set[Element], drop_threshold: BoilerplateLikelihood
) -> tuple[set[Element], set[Element]]:
    """Return boilerplate elements, and suspects that are named like boilerplate but hold prose."""
    wrappers = _find_article_wrappers(page)
    boilerplate = []
    likelihoods = {}
    for element in page.elements:
        markers = BOILERPLATE_TAGS & {element.tag} | BOILERPLATE_ROLES & {
            element.attributes.get("role")
        }
        if element in in_article:
            # Keep headers inside an article because they contain its title.
            markers -= {"header"}
        if markers or element.tag == "form" and element not in wrappers:
            boilerplate.append(element)
        elif element not in wrappers and (
            likelihood := get_boilerplate_likelihood(element, element in in_article)
        ):
            likelihoods[element] = likelihood
    anchored = _find_anchored_sections(page) if likelihoods else set()
    ambiguous = {
        node
        for node, likelihood in likelihoods.items()
        if likelihood < drop_threshold or node in anchored
    }
    suspects = ambiguous and ambiguous & _find_prose_elements(page)
    boilerplate += likelihoods.keys() - suspects
    return _with_descendants(page, boilerplate), _with_descendants(page, suspects)


def _find_anchored_sections(page: Page) -> set[Element]:
    """Find headings and sections whose id is just the slug of a heading above a paragraph."""
    anchored = set()
    for heading, next_block in pairwise(page.blocks):
        section = heading.element.parent
        if heading.element.tag in _HEADINGS and next_block.element.parent is section:
            heading_tokens = tokenize_name(heading.text)
            for element in (heading.element, section):
                is_anchor = (
                    tokenize_name(element.attributes.get("id", "")) == heading_tokens
                )
                if (
                    is_anchor
                    and heading_tokens
                    and not _COMMENT_WORDS.intersection(heading_tokens)
                ):
                    anchored.add(element)
    return anchored


def _find_prose_elements(page: Page) -> set[Element]:
    """Find elements with low link density that are headings or contain a sentence."""
    chars, link_chars = _text_sizes(page, page.blocks)
    sentence_counts = _sum_by_subtree(page, page.blocks, _is_sentence)
    return {
        element
        for element in page.elements
        if sentence_counts[element] or element.tag in _HEADINGS
        if link_chars[element] <= SUSPECT_LINK_DENSITY * chars[element]
    }


def _find_article_wrappers(page: Page) -> set[Element]:
    """Find elements that wrap the article, which are exempt from name-based filtering."""
    chars, link_chars = _text_sizes(page, page.blocks)
    chars.subtract(link_chars)
    total_chars = chars[page.elements[0]]
    wrappers = set()
    headline_ancestors, sidebar_parents = set(), set()
    for element in reversed(page.elements):
        if element.tag == "h1" or element in headline_ancestors:
            headline_ancestors.add(element.parent)
        if element.tag == "aside" or any(
            "sidebar" in name for name in tokenize_element_names(element)
        ):
            sidebar_parents.add(element.parent)
        has_most_text = 2 * chars[element] > total_chars
        if (
            element in wrappers
            or element.tag == "main"
            or (
                element in headline_ancestors
                and (has_most_text or element.tag == "article")
            )
            or (element in sidebar_parents and has_most_text)
            or (element.tag == "form" and 10 * chars[element] > 9 * total_chars)
        ):
            wrappers |= {element, element.parent}
    return wrappers


def _is_sentence(block: Block) -> bool:
    is_short_sentence = len(block.text) >= PARAGRAPH_CHARS and block.text.endswith(
        _FULL_STOPS
    )
    return is_short_sentence or len(block.text) >= SIBLING_CHARS


def _is_paragraph(block: Block) -> bool:
    return block.element.tag not in _HEADINGS and _is_sentence(block)


def _is_byline(block: Block) -> bool:
    is_short = len(block.text) < 2 * PARAGRAPH_CHARS and not block.text.endswith(
        _FULL_STOPS
    )
    return is_short and block.element.tag not in _HEADINGS


def _count_paragraphs(blocks: list[Block]) -> int:
    return sum(map(_is_paragraph, blocks))


def _text_sizes(
    page: Page, blocks: list[Block]
) -> tuple[Counter[Element], Counter[Element]]:
    """Count the total and link characters of ``blocks`` in each element's subtree."""
    chars = _sum_by_subtree(page, blocks, lambda block: len(block.text))
    return chars, _sum_by_subtree(page, blocks, lambda block: block.linked_chars)


def _sum_by_subtree(
    page: Page, blocks: list[Block], metric: Callable[[Block], int]
) -> Counter[Element]:
    """Sum ``metric`` over the given blocks in each element's subtree."""
    totals = dict.fromkeys(page.elements, 0)
    for block in blocks:
        totals[block.element] += metric(block)
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return Counter(totals)


def _with_descendants(page: Page, roots: Iterable[Element]) -> set[Element]:
    elements = set(roots)
    for element in page.elements if elements else ():
        if element.parent in elements:
            elements.add(element)
    return elements


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
