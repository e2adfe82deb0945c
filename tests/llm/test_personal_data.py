"""Tests for PII detection. All addresses, numbers and handles are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from epitally.llm.identifiers import find_spans
from epitally.llm.personal_data import find_personal_data
from tests.llm.texts import make_documents

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

TEXTS = [
    *[f"Please reach me at user{n}@example.org" for n in range(20)],
    *[f"Do reach me at @handle_{n}" for n in range(8)],
    *[f"My nickname: @handle_{n}" for n in range(8)],
    "My nickname: 🏥 @never_seen",
    *[f"Ask the host{n}@example.org about the roof of the shed" for n in range(9)],
    "Ask about the ISO9001 form, the 999.1.1.1 typo and the 1234 5678 9012 3456 order",
    *["Invoice code copy@example.org"] * 9,
    "Invoice code INV-00017",
]


def reference_matches(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, match.split("."))) <= 255,
            "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def discover_identifier_texts(spark, **options) -> set[str]:
    rows = find_personal_data(make_documents(spark, TEXTS), **options).collect()
    for doc_id, spans in rows:
        assert [
            span[:3] for span in spans if span.kind in PII_PATTERNS
        ] == reference_matches(TEXTS[doc_id])
    spans = (
        (doc_id, span)
        for doc_id, spans in rows
        for span in spans
        if span.kind not in PII_PATTERNS
    )
    return {TEXTS[doc_id][span.start : span.end] for doc_id, span in spans}


def test_builtin_pii_types_match_reference_regexes():
    rng = Random(3)
    fragments = [
        *"@@...--+ ()_%aé٣🏥019",
        "25",
        "256",
        "4111 1111",
        "11111111",
        "b.c",
        "1.2",
        "+1 (5",
    ]
    kinds = set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert [span for span in find_spans(text) if span.kind] == reference_matches(
            text
        ), text
        kinds.update(span.kind for span in find_spans(text))
    assert kinds == {None, *PII_PATTERNS}


def test_bootstrapping_learns_new_patterns_from_discovered_handles(spark):
    handles = {f"@handle_{n}" for n in range(8)}
    assert discover_identifier_texts(spark) == handles | {"@never_seen"}
    seeds = spark.sql("VALUES ('INV-00017'), (NULL)")
    assert discover_identifier_texts(spark, steps=1, seeds=seeds) == handles | {
        "INV-00017"
    }


def test_bootstrapping_follows_chained_patterns_until_convergence(spark):
    context_words = "alpha bravo charlie delta echo foxtrot golf hotel".split()
    known = [f"user{n}@example.org" for n in range(40)]
    texts = []
    for step, context_word in enumerate(context_words):
        texts += [
            f"{context_word} {identifier}" for identifier in (*known[-40:], f"@a{step}")
        ]
        known.append(f"@a{step}")
    result_df = find_personal_data(make_documents(spark, texts), min_support=40)
    assert result_df.filter("size(spans) = 1").count() == len(texts)


def reference_bootstrap_confidences(
    lines: list[tuple], seeds: list[str]
) -> dict[str, float]:
    """Compute identifier confidences from (words before, identifier or "", words after) tuples."""
    occurrences = Counter()
    identifiers_by_context = defaultdict(list)
    for before, identifier, after in lines:
        occurrences.update([*zip(before + after), *pairwise(before + after)])
        for length in (1, 2) if identifier else ():
            for side, phrase in (
                ("before", before[-length:]),
                ("after", after[:length]),
            ):
                if len(phrase) == length:
                    identifiers_by_context[side, tuple(phrase)].append(identifier)
    previous, confidences = {}, dict.fromkeys(seeds, 1.0)
    while len(confidences) > len(previous):
        previous = dict(confidences)
        for (_, phrase), identifiers in identifiers_by_context.items():
            support = [
                previous[identifier]
                for identifier in set(identifiers)
                if identifier in previous
            ]
            confidence = (
                sum(support)
                / (len(set(identifiers)) + 1)
                * len(identifiers)
                / occurrences[phrase]
            )
            if len(support) >= 3 and round(confidence, 9) >= 0.5:
                confidences |= {
                    identifier: max(confidence, confidences.get(identifier, 0))
                    for identifier in identifiers
                }
    return confidences


def test_confidences_match_reference_implementation(spark):
    def make_filler(length: int) -> list[str]:
        return rng.choices(["the", "roof", "of", "shed"], k=length)

    rng = Random(4)
    seeds = [f"10.0.0.{n}" for n in range(30)]
    identifiers, lines = list(seeds), [(make_filler(30), "", []) for _ in range(10)]
    for step, context_word in enumerate("alpha bravo charlie delta echo".split()):
        new_identifiers = [f"9{step}00{n}" for n in range(4)]
        for identifier in rng.sample(identifiers, 16) + new_identifiers:
            before, after = make_filler(rng.randrange(3)), make_filler(rng.randrange(3))
            context = (
                ([*before, context_word], after)
                if step % 2
                else (before, [context_word, *after])
            )
            lines.append((context[0], identifier, context[1]))
        lines += [
            ([*make_filler(1), context_word, *make_filler(1)], "", [])
            for _ in range(step**2)
        ]
        identifiers += new_identifiers
    expected = reference_bootstrap_confidences(lines, seeds)
    assert len(seeds) < len(expected) < len(identifiers)

    texts = [
        " ".join([*before, identifier, *after]) for before, identifier, after in lines
    ]
    actual = sorted(find_personal_data(make_documents(spark, texts)).collect())
    assert [[span.confidence for span in spans] for _, spans in actual] == [
        [pytest.approx(expected[identifier])] if identifier in expected else []
        for _, identifier, _ in lines
    ]


def test_explicit_seeds_match_regardless_of_format(spark):
    text = "@bob met Ada Quill, not Ada Quillmere or @bobby, in room 7."
    seeds = spark.sql("VALUES ('@bob'), ('Ada Quill'), ('7'), ('')")
    passthrough_cols = ["mentions", "_row", "spans"]
    (row,) = find_personal_data(
        make_documents(spark, [text]), seeds, passthrough_cols
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "@bob",
        "Ada Quill",
        "7",
    ]
    assert row[:2] == ("x", "x")


def test_handles_edge_case_rows(spark):
    long_text = "7" * 300_000 + " " + "a" * 300_000 + " 0001.2.3.4"
    docs = make_documents(
        spark, [None, "", "a@b.c", "a@b.c", long_text], [1, 2, None, None, 3]
    )
    actual = find_personal_data(docs).collect()
    actual = [(doc_id or 0, [span[:3] for span in spans]) for doc_id, spans in actual]
    email_span = ("email", 0, 5)
    ip_span = ("ip", 600_002, 600_012)
    assert sorted(actual) == [
        (0, [email_span]),
        (0, [email_span]),
        (1, []),
        (2, []),
        (3, [ip_span]),
    ]
    assert find_personal_data(make_documents(spark, [])).isEmpty()
