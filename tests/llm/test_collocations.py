"""Tests for phrase mining, checked against naive n-gram counts on synthetic texts."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from epitally.llm import pair_tiles, phrase_counts
from epitally.llm.collocations import MIN_SCORE_SPLIT, score_phrases, top_phrases
from epitally.llm.pair_tiles import GAP, compact_stream, count_pairs, replace_pairs
from epitally.llm.varints import pack, unpack
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_documents


def count_bigrams(stream) -> Counter:
    return Counter(
        pair for pair in pairwise(np.asarray(stream).tolist()) if GAP not in pair
    )


def compute_reference_ranking(texts, langs, min_count: int, limit: int) -> list[tuple]:
    ranking = []
    for lang in sorted({lang or "und" for lang in langs}):
        counts = Counter()
        for text in (
            text
            for text, text_lang in zip(texts, langs)
            if (text_lang or "und") == lang
        ):
            for segment in re.split(
                r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
            ):
                words = re.findall(r"[^ \t]+", segment)
                for size in range(1, 5):
                    counts.update(zip(*(words[start:] for start in range(size))))
        total_words = sum(count for ngram, count in counts.items() if len(ngram) == 1)
        frequent = {
            ngram: freq
            for ngram, freq in counts.items()
            if len(ngram) > 1 and freq >= min_count
        }
        subsumed = {
            ngram[start : start + size]
            for ngram, freq in frequent.items()
            for size in range(2, len(ngram))
            for start in range(len(ngram) - size + 1)
            if 100 * freq >= 80 * counts[ngram[start : start + size]]
        }
        scored = []
        for ngram in frequent.keys() - subsumed:
            freq, splits = counts[ngram], [
                (counts[ngram[:k]], counts[ngram[k:]]) for k in range(1, len(ngram))
            ]
            min_split = min(splits, key=lambda split: 2_000_000 * freq // sum(split))
            scored.append(
                (
                    " ".join(ngram),
                    freq,
                    *min_split,
                    total_words,
                    2_000_000 * freq // sum(min_split),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranking += [
            (lang, rank, *row) for rank, row in enumerate(scored[:limit], start=1)
        ]
    return ranking


@pytest.fixture(scope="module")
def stream():
    rng = np.random.default_rng(1)
    ranks = np.minimum(rng.zipf(1.1, 600_000), 90_000) - 2
    return np.where(ranks > 1000, ranks << 36, ranks)


def test_dense_and_sparse_tiles_count_every_pair(stream, monkeypatch):
    tile_counts = []
    original_dense_tiles = pair_tiles.dense_tiles

    def spy_dense_tiles(tiles):
        tile_counts.append((len(original_dense_tiles(tiles)), len(set(tiles.tolist()))))
        return original_dense_tiles(tiles)

    monkeypatch.setattr(pair_tiles, "dense_tiles", spy_dense_tiles)
    left, right, counts = (array.tolist() for array in count_pairs(stream))
    assert list(zip(zip(left, right), counts)) == sorted(count_bigrams(stream).items())
    ((n_dense, n_used),) = tile_counts
    assert 1 < n_dense < n_used


def test_varint_packing_round_trips(stream):
    boundaries = np.array(
        [0, *(2**bits + delta for bits in range(63) for delta in (-1, 0)), 2**63 - 1]
    )
    for values in (boundaries, stream - GAP, boundaries[:0]):
        offsets = np.array([0, 0, len(values) // 3, len(values)])
        unpacked = unpack(pack(values, offsets))
        assert (unpacked[0].tolist(), unpacked[1].tolist()) == (
            values.tolist(),
            offsets.tolist(),
        )


def test_compact_stream_preserves_bigrams(stream):
    for tokens in (stream, stream[:0], stream[:1]):
        assert count_bigrams(compact_stream(tokens)) == count_bigrams(tokens)
    assert compact_stream(np.array([GAP, 1, GAP, 2, 3, GAP, GAP, 4, 4])).tolist() == [
        2,
        3,
        GAP,
        4,
        4,
    ]


def test_replace_pairs_maps_bigrams_to_ids():
    stream = np.array([5, 7, 5, 7, 9, GAP, 7, 5, 7])
    left, right, ids = np.array([[7, 5], [5, 7], [1, 0]])
    assert replace_pairs(stream, left, right, ids).tolist() == [0, 1, 0, GAP, 1, 0]


def test_ranking_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "ENTRIES_PER_SHARD", 20_000)
    rng = Random(3)
    terms = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "\U0001d538",
        "￮",
        "x\x00",
        "n\xa0b",
        "new york city",
    ]
    terms += ["as well as we", "ad hoc", "zu hause", *(f"w{i}" for i in range(40))]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!?",
        "\n",
        "\v",
        "\f",
        "\r\n",
    ]
    texts = [
        "".join(
            rng.choice(terms) + rng.choice(separators)
            for _ in range(rng.randint(0, 90))
        )
        for _ in range(500)
    ]
    texts += [None, "", " . ", "la " * 200_000, *["ends here"] * 6, *["￮ ￮￮"] * 6]
    langs = [rng.choice(["en", "de", "und", None]) for _ in texts[:-12]] + ["fr"] * 12
    docs = make_documents(
        spark, texts, [None] * len(texts), lang=langs, phrase=langs, block=langs
    )
    scored = score_phrases(docs, min_count=5, block_bytes=9000)
    for limit in (3, 10_000):
        assert collect_sorted_rows(
            top_phrases(scored, limit)
        ) == compute_reference_ranking(texts, langs, 5, limit)


def test_scores_are_exact_beyond_64_bits(spark):
    freq, part_freq = 4 * 10**18 + 1, 9 * 10**18
    counts_sql = f"{freq} AS a, array({part_freq}, {part_freq}, {freq}) AS heads, array({freq}, {part_freq}, {part_freq + 1}) tails"
    min_split = spark.sql(
        f"SELECT {MIN_SCORE_SPLIT} FROM (SELECT {counts_sql})"
    ).first()[0]
    assert tuple(min_split) == (
        2_000_000 * freq // (2 * part_freq),
        1,
        part_freq,
        part_freq,
    )


@pytest.mark.parametrize("texts", [[], [None, "", "each word once"]])
def test_returns_no_rows_without_frequent_phrases(spark, texts):
    docs = make_documents(spark, texts, lang=["en"] * len(texts))
    assert top_phrases(score_phrases(docs, max_words=3)).isEmpty()
