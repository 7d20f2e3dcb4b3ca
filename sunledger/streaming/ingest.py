"""Streaming ingestion of readings into the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import date_of
from sunledger.operators.lookup import filter_by_keys
from sunledger.operators.sequences import aggregate_range_partitioned
from sunledger.schemas import (
    LONG,
    MEASUREMENTS,
    READING_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from sunledger.scratch import written
from sunledger.sources import logger_files
from sunledger.sources.file_tree import FileSet
from sunledger.sources.location import Location
from sunledger.sources.stored_table import StoredTable, as_they_lie
from sunledger.sources.warehouse import Warehouse, partition_by_month
from sunledger.streaming.batches import (
    get_batch_key,
    checkpoint_location,
    read_parquet_stream,
    start,
    with_cached_batch,
)

_MANIFEST_SCHEMA = build_schema(
    file_path=STRING, size_bytes=LONG, delivered_at=TIMESTAMP
)


def distinct_readings_table(store: Warehouse) -> StoredTable:
    return store.table(
        "distinct_readings",
        MEASUREMENTS,
        READING_KEY,
        partition_by_month("measured_on"),
    )


def start_file_ingest(
    raw_folder: str, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest each new logger file under ``raw_folder`` exactly once, quarantining invalid lines.

    File discovery, parsing, cleaning and target tables are the same as in batch ingestion. The executors list the
    directory tree and append new paths to a manifest, which is the streaming source. Files must appear atomically,
    e.g. by a rename from ``.tmp``. A running stream refreshes the manifest after each micro-batch.
    """
    root = Location(store.spark, raw_folder).require("raw folder")
    table = store.telemetry_as_stored
    manifest = checkpoint_location(table) / "manifest"
    _append_new_files_to_manifest(root, manifest)

    @with_cached_batch
    def write_batch(files: DataFrame, batch_id: int) -> None:
        batch_key = get_batch_key(table, batch_id)
        if not files.isEmpty():
            with logger_files.stage_parsed_lines(FileSet(root, files)) as lines:
                store.rejected_lines.append(
                    logger_files.rejected_lines(lines), batch_key
                )
                table.append(
                    logger_files.filter_accepted_readings(lines), batch_key, as_they_lie
                )
        if every:
            _append_new_files_to_manifest(root, manifest)

    return start(
        read_parquet_stream(store.spark, manifest.path, _MANIFEST_SCHEMA),
        table,
        write_batch,
        every,
    )


def _append_new_files_to_manifest(root: Location, manifest: Location) -> None:
    """Append a manifest segment with the files not yet listed. Even an empty segment triggers a micro-batch."""
    manifest.make_folder()
    known_files = (
        root.spark.read.schema(_MANIFEST_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(manifest.path)
    )
    new_files = logger_files.find_logger_files(root.spark, root.path).files.join(
        known_files, "file_path", "anti"
    )
    segment_id = uuid.uuid4().hex
    new_files.write.parquet((manifest / f"_{segment_id}").path)
    (manifest / f"_{segment_id}").move_to(manifest / segment_id)


def start_distinct_readings(
    readings: DataFrame, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated readings, however late a duplicate arrives. A changed value counts as a new reading.

    ``dropDuplicates`` would keep every reading ever seen in the state store. The target table already has them,
    so each batch is deduplicated against the stored rows for its systems and days. This also makes retries idempotent.
    """
    table = distinct_readings_table(store)
    partition_cols = list(table.split_by)

    def deduplicate_new_readings(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*partition_cols, *MEASUREMENTS.names).agg(
            count("is_stored").alias("stored_copies")
        )
        return grouped.where(col("stored_copies") == 0)

    def write_batch(batch: DataFrame, _: int) -> None:
        day_start = date_of("measured_on").cast("timestamp_ntz").alias("measured_on")
        with written(batch.select("system_id", day_start).distinct()) as days:
            same_day_rows = filter_by_keys(
                table.folder_mates(days),
                days,
                "system_id",
                unix_date(date_of("measured_on")),
            )
            with written(same_day_rows.withColumn("is_stored", lit(True))) as existing:
                combined = batch.unionByName(
                    existing, allowMissingColumns=True
                ).withColumns(table.split_by)
                table.append(
                    aggregate_range_partitioned(
                        combined, *READING_KEY, deduplicate_new_readings, partition_cols
                    ),
                    arrange=as_they_lie,
                )

    return start(readings.select(*MEASUREMENTS.names), table, write_batch, every)
