"""Tests for BPE and cached token counts, checked against the reference tokenizer libraries."""

from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from epitally.llm import bpe, token_counts
from epitally.llm.token_counts import count_tokens
from epitally.llm.words import Strings
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    make_large_documents,
    make_documents,
    random_words,
    get_tokenizer_path,
)
from tests.measure import measured

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "Hello,  World! It's 2021's 'best' day\r\n",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> x</w>",
    "ΟΔΟΣ İstanbul ǅ é ́ ﬁ 病院🏥 \x00\x1c\x85\xa0 　x",
    "a" * 5001 + " " + "ab" * 2000,
    " ".join(random_words(Random(1), 20_000, "bb")),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return get_tokenizer_path(request.param)


def test_encode_and_decode_match_reference_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 50_000)
    rng = Random(2)
    fragments = [*"aaeethn' \n\t.,1é\xa0́Σ", "ing", "'ll", "  ", "<|endoftext|>"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts += ["".join(map(chr, rng.choices(code_points, k=20))) for _ in range(500)]
    texts += [
        " ".join(
            f"a{chr(code_point)}. {chr(code_point)}" for code_point in range(0x1000)
        )
    ]
    tokenizer = Tokenizer.from_file(vocabulary)
    codec = bpe.BpeCodec(vocabulary)
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        ids = codec.encode(pa.array(batch))
        assert ids.to_pylist() == expected
        assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)
    assert codec.encode(pa.array([""])).to_pylist() == [[]]


def test_word_splits_exactly_at_unmergeable_byte_pairs(vocabulary):
    tokens = [
        token.removesuffix("</w>")
        for token in Tokenizer.from_file(vocabulary).get_vocab()
    ]
    word = "thingqzqjxkthing"
    split_offsets = [
        i
        for i in range(1, len(word))
        if not any(word[i - 1 : i + 1] in t for t in tokens)
    ]
    actual = bpe.BpeCodec(vocabulary).merges.fragment_offsets(Strings.of([word]))
    assert split_offsets and actual.tolist() == [0, *split_offsets, len(word)]


def test_byte_level_bpe_round_trip_is_lossless(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    ids = [None, 1, 1, *range(2, 7)]
    decoded = bpe.decode(
        bpe.encode(make_documents(spark, EDGE_CASE_TEXTS, ids), path), path
    )
    assert collect_sorted_rows(decoded) == list(
        zip(ids, [text or "" for text in EDGE_CASE_TEXTS])
    )
    invalid_ids = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL, -1, 999999, 65)) AS t(doc_id, ids)"
    )
    assert collect_sorted_rows(bpe.decode(invalid_ids, path)) == [(1, ""), (2, "ab")]
    assert bpe.round_trip(make_documents(spark, []), path).isEmpty()


@pytest.mark.parametrize("listed_misses", [0, 100])
def test_only_distinct_cache_misses_are_appended(
    spark, tmp_path, monkeypatch, listed_misses
):
    monkeypatch.setattr(token_counts, "MAX_LISTED_MISSES", listed_misses)
    path = get_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    base_texts = ["one two", " one\n two ", "one two", None]
    for texts, cache_size in (
        (base_texts, 2),
        (base_texts + EDGE_CASE_TEXTS, 7),
        (base_texts, 7),
    ):
        actual = collect_sorted_rows(
            count_tokens(make_documents(spark, texts), path, tmp_path)
        )
        assert actual == [
            (
                doc_id,
                len(text.encode()),
                len(tokenizer.encode(text, add_special_tokens=False)),
            )
            for doc_id, text in enumerate(text or "" for text in texts)
        ]
        assert spark.read.parquet(str(tmp_path)).count() == cache_size


def test_cache_misses_are_encoded_without_shuffling_text(spark):
    docs, total_bytes = make_large_documents(spark)
    with measured(spark) as metrics:
        counts = collect_sorted_rows(
            count_tokens(docs, get_tokenizer_path("word_bpe_49k.json")), "n_tokens"
        )
    assert counts == [(5000,)] * 200
    assert metrics["shuffleWriteBytes"] < total_bytes / 10


def test_cache_entries_are_keyed_by_tokenizer(spark, tmp_path):
    texts = ["one two", "one   two", "one   two"]
    ids = [None, 1, 1]
    model_path = get_tokenizer_path("piece_bpe_32k.model")
    vocab_path = get_tokenizer_path("byte_bpe_50k.json")
    tokenizers = {
        model_path: SentencePieceProcessor(model_path),
        vocab_path: Tokenizer.from_file(vocab_path),
    }
    for path, tokenizer in tokenizers.items():
        counts = count_tokens(make_documents(spark, texts, ids), path, tmp_path)
        actual = collect_sorted_rows(counts, "doc_id", "n_tokens")
        assert actual == [
            (doc_id, len(tokenizer.encode(text))) for doc_id, text in zip(ids, texts)
        ]
    assert spark.read.parquet(str(tmp_path)).count() == 4
    assert count_tokens(make_documents(spark, []), model_path).isEmpty()
