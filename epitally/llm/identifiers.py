"""Detect identifiers in a text: four pattern-based PII kinds, plus unclassified candidates.

All searches run in linear time, even on very long runs of digits or letters.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Minimum length of a candidate with no letters. Shorter ones are treated as ordinary numbers.
MIN_NUMBER_CHARS = 5

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# A candidate contains a digit, "@" or "_". This matches from the first such character onward,
# allowing spaces or parentheses between groups of digits.
_CANDIDATE_TAIL = re.compile(
    r"[0-9@_](?:[\w@.%+/-]|(?<=[0-9])[\x20()]{1,2}(?=[0-9]))*+"
)


class Span(NamedTuple):
    """An end-exclusive span in code points. ``kind`` is None for an unclassified candidate."""

    kind: str | None
    start: int
    end: int


def find_spans(text: str) -> list[Span]:
    """Return valid matches in ``PII_KINDS`` order, then the candidates that overlap no match."""
    candidates = list(_find_candidates(text))
    if not candidates:
        return []
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        matches = pattern.finditer(text, candidates[0].start)
        spans += [Span(kind, *match.span()) for match in matches if is_valid(match[0])]
    matched_ranges = sorted((span.start, span.end) for span in spans)
    running_max_end = [0, *accumulate((end for _, end in matched_ranges), max)]
    return spans + [
        span
        for span in candidates
        if _is_possible_identifier(text[span.start : span.end])
        and running_max_end[bisect_left(matched_ranges, (span.end,))] <= span.start
    ]


def _is_possible_identifier(candidate: str) -> bool:
    return len(candidate) >= MIN_NUMBER_CHARS or any(map(str.isalpha, candidate))


def _find_emails(text: str) -> Iterator[Span]:
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = _extend_left(text, domain.start(), end, _EMAIL_LOCAL_CHARS.__contains__)
        if start < domain.start():
            end = domain.end()
            yield Span("email", start, end)


def _find_candidates(text: str) -> Iterator[Span]:
    end = 0
    for tail in _CANDIDATE_TAIL.finditer(text):
        start = _extend_left(
            text, tail.start(), end, lambda c: c.isalnum() or c in ".%+-"
        )
        end = tail.start() + len(tail[0].rstrip(".%+/-"))
        yield Span(None, start, end)


def _extend_left(
    text: str, start: int, min_start: int, predicate: Callable[[str], bool]
) -> int:
    while start > min_start and predicate(text[start - 1]):
        start -= 1
    return start


def _is_ip_address(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
