"""Store token ids as ORC for parallel reads during training and for point lookups by document.

Token ids are run-length encoded in stripes, which Spark reads in parallel. Each file, stripe and row group covers
one ``doc_id`` range, and every row group has a Bloom filter on that column, so a lookup reads mostly metadata.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    col,
    length,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    xxhash64,
)

from sunledger.llm.arrays import flatten_lists
from sunledger.llm.batches import make_arrow_udf
from sunledger.llm.tokenizer import token_ids
from sunledger.llm.workspace import Workspace
from sunledger.operators.numbering import with_running_totals

TOKEN_STRIPE_SCHEMA = "doc_id bigint, ids array<int>"


def write_token_stripes(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 32 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new directory in ascending ``doc_id`` order.

    Null or empty text yields only ``end_id``, and long text is never truncated. Null ``doc_id`` values sort last.
    Duplicates are kept, and rows with the same ``doc_id`` are ordered by text hash. Other columns are dropped. An
    empty corpus produces a readable, empty dataset. Sorting precedes tokenization because text is smaller than its ids.
    """
    # The last key acts as a salt that spreads duplicate rows across range partitions.
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash", "read_by"]
    texts = documents.select(
        col("doc_id").cast("long"),
        "text",
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("read_by"),
    )
    ids = array_append(token_ids(documents.sparkSession, tokenizer_file), end_id)
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",  # enables RLE v2: repeat, delta and bit-packed integer runs
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": row_index_stride,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.select("doc_id", ids.alias("ids")).write.options(**options).orc(
        output_dir
    )


def read_token_stripes(
    spark: SparkSession, input_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id`` and ``ids`` for all documents, or only for ``doc_ids`` if given."""
    tokens_df = spark.read.schema(TOKEN_STRIPE_SCHEMA).orc(input_dir)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.where(col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's offset in the concatenated token stream, in file order.

    Columns: ``doc_id``, ``start``, ``n_tokens`` (including the end id) and ``ids_crc32`` over little-endian 32-bit ids.
    """
    position_cols = {
        "file": col("_metadata.file_name"),
        "split": col("_metadata.file_block_start"),
        "row": monotonically_increasing_id(),
    }
    # Spark zero-pads part numbers to only five digits, so sort by file name length first.
    sort_keys = [length("file"), *position_cols]
    checksum_udf = make_arrow_udf(spark, _compute_checksums, "bigint")
    tokens_df = read_token_stripes(spark, input_dir).withColumns(position_cols)
    doc_stats = tokens_df.select(
        "doc_id",
        *position_cols,
        size("ids").cast("long").alias("n_tokens"),
        checksum_udf("ids").alias("crc"),
    )
    with Workspace(spark, "token-manifest") as workspace:
        running_totals = with_running_totals(
            workspace.store(doc_stats), sort_keys, end=col("n_tokens")
        )
    start = col("end") - col("n_tokens")
    return running_totals.select(
        "doc_id", start.alias("start"), "n_tokens", col("crc").alias("ids_crc32")
    )


def _compute_checksums(id_lists: pa.ListArray) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    ids_uint32 = ids.to_numpy().astype("<u4")
    return pa.array(
        [zlib.crc32(ids_uint32[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
