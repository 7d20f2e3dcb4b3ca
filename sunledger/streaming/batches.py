"""Helpers for streaming files from an inbox directory and writing micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sunledger.operators.lookup import broadcast_if_small
from sunledger.scratch import cached, written
from sunledger.sources.location import Location
from sunledger.sources.stored_table import StoredTable

BatchWriter = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox``, with at most ``max_files`` per micro-batch."""
    # By default, the file source skips new files whose modification time is over a week older than the latest file's.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(Location(spark, inbox).require("inbox").path)


def checkpoint_location(table: StoredTable) -> Location:
    """Return the checkpoint directory (offsets and state) of the query that writes ``table``."""
    return Location(table.spark, f"{table.path}.progress")


def get_batch_key(table: StoredTable, batch_id: int) -> str:
    """Return an idempotency key for a batch of the query that writes ``table``. A new checkpoint yields new keys."""
    return f"{(checkpoint_location(table) / 'metadata').read_text().strip()} {batch_id}"


def start(
    stream: DataFrame,
    table: StoredTable,
    write_batch: BatchWriter,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` on each micro-batch.

    ``trigger_interval`` is a processing-time interval such as ``"5 minutes"``. If it is None, the query
    processes all available data and then stops.
    """
    # Create the directory so that readers see an empty table instead of a missing one before the first batch.
    Location(table.spark, table.path).make_folder()
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location(table).path)
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


def with_cached_batch(write_batch: BatchWriter) -> BatchWriter:
    """Wrap ``write_batch`` to cache each micro-batch, so that repeated reads do not recompute it."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        # Spark 4.1 cannot write a plan that reads a cached, sorted batch twice. Wrapping each row in a struct and
        # inlining it needs no shuffle, but clears any output ordering left by an upstream join or aggregation.
        with cached(batch_df.select(inline(array(struct("*"))))) as cached_df:
            write_batch(cached_df, batch_id)

    return write_cached


def start_upsert_stream(
    updates: DataFrame,
    table: StoredTable,
    key: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the rows updated in each micro-batch."""
    return start(
        updates,
        table,
        with_cached_batch(lambda batch_df, _: table.upsert(batch_df, key)),
        trigger_interval,
        "update",
    )


def increment_counts(
    table: StoredTable,
    deltas: DataFrame,
    key: Sequence[str],
    batch_id: int,
    finalize: Callable[[DataFrame], DataFrame],
) -> None:
    """Add a batch's ``deltas`` (key columns followed by integer counts) to the matching count columns in ``table``.

    ``finalize`` derives the table's remaining columns from the counts. Rows whose first count drops to 0 are deleted.
    Each row records the ``batch_id`` that last updated it, so a replayed batch is not double-counted. ``deltas`` is
    evaluated more than once.
    """
    count_cols = [name for name in deltas.columns if name not in key]
    existing = table.folder_mates(deltas).join(
        broadcast_if_small(deltas.select(*key)), list(key), "semi"
    )
    sums = (
        existing.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            F.max("batch_id").alias("batch_id"),
        )
    )
    with written(
        sums.where(~col("batch_id").eqNullSafe(batch_id)).withColumn(
            "batch_id", lit(batch_id)
        )
    ) as totals:
        has_positive_count = col(count_cols[0]) > 0
        table.upsert(
            finalize(totals.where(has_positive_count)),
            key,
            removed=totals.where(~has_positive_count),
        )
