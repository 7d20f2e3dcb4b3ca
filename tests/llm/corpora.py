"""Small synthetic corpora and assertion helpers."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Added to every corpus to catch name collisions with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row_key",
    "digest",
    "node",
    "block",
    "kept",
    "score",
    "ids",
    "spans",
    "matches",
    "start",
    "count",
    "a.b",
)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    documents = spark.createDataFrame(
        list(rows), "doc_id long, text string"
    ).repartition(partitions)
    return documents.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def bag(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_rows_preserved(filtered_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected IDs and texts, with the extra columns unchanged."""
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def edge_case_texts() -> list[str | None]:
    """Return tokenizer edge cases: assorted whitespace, contractions, special tokens and very long words."""
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0'.,!<|é€日😀́ a7",
        "'s",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)
    ]
    return [
        None,
        "",
        " ",
        "a" * 30_001,
        "\n" * 999,
        "".join(random_words(1, 5000)),
        random_text(2, 30_000),
        *fuzzed_texts,
    ]
