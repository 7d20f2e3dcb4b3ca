"""Predefined corpus reports. Each takes a SparkSession and a directory of Parquet tables, which it never modifies.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and ``benchmark`` (item_id, text). Long
outputs are reported as digests so that results from different runs or tools can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from sunledger.llm import bpe_automaton
from sunledger.llm.decontamination import find_contamination
from sunledger.llm.exact_dedup import find_exact_duplicates
from sunledger.llm.near_dedup import find_near_duplicates
from sunledger.llm.personal_data import find_personal_data
from sunledger.llm.quality import (
    DEFAULT_THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from sunledger.llm.substring_dedup import remove_repeated_passages
from sunledger.llm.tiles import SimilarityConfig
from sunledger.llm.token_stripes import build_token_manifest, write_token_stripes
from sunledger.llm.tokenizer import resolve_tokenizer_path
from sunledger.scratch import create_run_folder
from sunledger.sources.location import Location

TOKENIZER_FILENAME = "byte_bpe_50k.json"
BASE_PII_KINDS = ("email", "ip", "card", "phone")

# DuckDB SQL equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id,
        sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, text_sha256
FROM texts WINDOW equal AS (PARTITION BY text_sha256)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest for the four base PII kinds, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_stripes(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus to a temporary directory as ORC token stripes, then read it back and return the manifest."""
    temp_dir = Location(spark, create_run_folder(spark, "token-stripes"))
    output_dir = (temp_dir / "tokens").path
    tokenizer_file = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    try:
        write_token_stripes(
            read_table(spark, data_dir, "documents"), output_dir, tokenizer_file, end_id
        )
        return build_token_manifest(spark, output_dir)
    finally:
        temp_dir.remove()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip_col = bpe_automaton.encode_and_decode(
        spark, resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    ).alias("both")
    encoded_df = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip_col)
        .select("doc_id", "both.*")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The largest id in each group is kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest", fold_case=True
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents sharing at least 80% of their 4-word shingles, keeping the smallest id."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.8),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte windows and return per-document removal counts and a digest of the remaining text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the count, ids and positions of the benchmark items it contains."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        "matches",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model with documents labelled 1 as positives, excluding the texts and labels of the 25% holdout set."""
    trusted_df = read_table(spark, data_dir, "labels").where(
        (col("quality") == 1) & ~_is_held_out()
    )
    return fit_quality_model(
        read_table(spark, data_dir, "documents").where(~_is_held_out()), trusted_df
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
