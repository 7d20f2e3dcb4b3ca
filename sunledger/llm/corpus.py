"""Row key helpers, so that filters computed on compact keys can be joined back to the full corpus rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64

ROW_KEY_TYPE = "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a composite key that sorts by ``doc_id``, nulls last, and distinguishes texts that share an id."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``row_key`` and ``text``, replacing null text with an empty string."""
    return documents_df.select(
        row_key().alias("row_key"), text_or_empty().alias("text")
    )


def deduplicate_by_key(
    df: DataFrame, key: str, first_by: str | None = None
) -> DataFrame:
    """Return one row per ``key``. Duplicates are dropped within each partition before the shuffle."""
    row_number_col = _temp_column_name()
    ranked_df = df.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key).orderBy(first_by or key)),
    )
    return ranked_df.where(col(row_number_col) == 1).drop(row_number_col)


def keep_rows_by_key(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys_df``, deduplicated by that key, with all columns."""
    join_key = _temp_column_name()
    deduplicated_df = deduplicate_by_key(
        documents_df.withColumn(join_key, row_key()), join_key
    )
    return deduplicated_df.join(
        keys_df.select(col("row_key").alias(join_key)), join_key, "left_semi"
    ).drop(join_key)


def drop_rows_by_key(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys_df``, with all columns."""
    join_key = _temp_column_name()
    excluded_keys_df = keys_df.select(col("row_key").alias(join_key))
    return (
        documents_df.withColumn(join_key, row_key())
        .join(excluded_keys_df, join_key, "left_anti")
        .drop(join_key)
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
