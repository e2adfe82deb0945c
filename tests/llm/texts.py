"""Synthetic documents for tests."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "_value _row _salt row key digest score spans ids term position n_tokens group hub rank "
    "keep_id mentions winner docs dropped"
).split()

SYLLABLES = {
    "aa": "ka lo mi nu ta he wa pi".split(),
    "bb": "sch ber ung ein tz ach öl keit".split(),
    "cc": "ра но ви ск ло те жи да".split(),
}


def random_words(rng: Random, num_words: int, language: str = "aa") -> list[str]:
    """Generate random words from the syllables of a synthetic language."""
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    **columns: Iterable[str | None],
) -> DataFrame:
    """Build a documents DataFrame with ``CLASHING_COLUMNS`` added. ``ids`` defaults to 0, 1, ..."""
    texts = list(texts)
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    df = spark.createDataFrame(pa.table(arrays)).coalesce(2)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("x")))


def make_large_documents(spark: SparkSession) -> tuple[DataFrame, int]:
    """Return 200 long, poorly compressible documents and their total text size in bytes.

    The last ten texts are duplicates of the first ten.
    """
    rng = Random(0)
    texts = [" ".join(rng.choices(string.ascii_letters, k=5000)) for _ in range(190)]
    return make_documents(spark, texts + texts[:10]), 200 * len(texts[0])


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
