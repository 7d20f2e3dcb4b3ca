"""Telemetry ingestion jobs: full loads per system and incremental upserts of newly delivered files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_distinct, xxhash64

from sunledger.errors import RejectedLinesError
from sunledger.functions.clock import date_of
from sunledger.operators.lookup import skew_safe_join
from sunledger.operators.sequences import aggregate_range_partitioned
from sunledger.plans.changes import (
    count_new_and_existing_keys,
    deduplicate_by_latest_delivery,
    with_known_flag,
)
from sunledger.plans.quality import deduplicate_readings
from sunledger.schemas import LONG, READING_KEY, READINGS, build_schema
from sunledger.scratch import checkpoint, written
from sunledger.sources import logger_files
from sunledger.sources.file_tree import FileSet
from sunledger.sources.stored_table import as_they_lie
from sunledger.sources.warehouse import Warehouse, partition_by_system, with_status


def ingest_telemetry(
    spark: SparkSession, raw_folder: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Clean the logger files under ``raw_folder`` and load them into the telemetry table in ``output_folder``.

    Each system with at least one valid line has its partition overwritten, so the folder must contain all of
    that system's files. Other systems are unaffected. Lines missing a timestamp or id are quarantined in the
    ``rejected_lines`` table or, if ``strict`` is set, fail the job before anything is written.

    Returns the file and row counts loaded per system.
    """
    with _ingest_files(
        require_logger_files(spark, raw_folder), Warehouse(spark, output_folder), strict
    ) as readings:
        count_exprs = count_distinct("file_path").alias("file_count"), count("*").alias(
            "row_count"
        )
        return checkpoint(readings.groupBy("system_id").agg(*count_exprs))


def require_logger_files(spark: SparkSession, raw_folder: str) -> FileSet:
    return logger_files.find_logger_files(spark, raw_folder).require(
        f"file matching {logger_files.LAYOUT_GLOB}"
    )


def ingest_files(files: FileSet, store: Warehouse) -> None:
    """Like ``ingest_telemetry``, but takes an existing file listing and does not compute counts."""
    with _ingest_files(files, store, strict=False):
        pass


@contextmanager
def _ingest_files(
    files: FileSet, store: Warehouse, strict: bool
) -> Iterator[DataFrame]:
    """Write and yield the readings. Tasks read files in path order, and thus by system, so no shuffle is needed."""
    with cleaned_readings(files, store, strict) as readings:
        store.telemetry_by_system.replace_folders(readings, as_they_lie)
        yield readings


@contextmanager
def cleaned_readings(
    files: FileSet, store: Warehouse, strict: bool = False
) -> Iterator[DataFrame]:
    """Quarantine rejected lines and yield the valid readings, reading and parsing each file only once.

    If a file has been fixed since an earlier run, its stale quarantine entries are removed.
    """
    with logger_files.stage_parsed_lines(files) as lines:
        rejected_df = logger_files.rejected_lines(lines)
        if strict and (bad_row := rejected_df.orderBy("file_path", "line_no").first()):
            raise RejectedLinesError(
                f"{bad_row.file_path}, line {bad_row.line_no}: {bad_row.reason}: {bad_row.line_text!r}"
            )
        if store.rejected_lines.recover().exists():
            store.rejected_lines.upsert(
                rejected_df, ["file_path"], removed=files.files.select("file_path")
            )
        else:
            store.rejected_lines.append(rejected_df)
        yield logger_files.filter_accepted_readings(lines)


def copy_telemetry(
    spark: SparkSession, input_folder: str, output_folder: str, split_by: str
) -> None:
    """Initialize a warehouse with another warehouse's readings, partitioned by ``system`` or ``month``."""
    source = Warehouse(spark, input_folder)
    target = Warehouse(spark, output_folder).apart_from(source)
    table = {"system": target.telemetry_by_system, "month": target.telemetry_by_month}[
        split_by
    ]
    table.replace(
        with_status(source.telemetry_by_system.read()), table.in_counted_ranges
    )


def merge_deliveries(
    spark: SparkSession,
    raw_folder: str,
    store_folder: str,
    delivery_log: DataFrame | None = None,
) -> DataFrame:
    """Upsert logger files into the telemetry table. Previously ingested files are not required.

    An incoming reading replaces all stored rows with the same system and timestamp. Incoming duplicates resolve
    to the latest delivery, using ``delivery_log`` (``file_path``, ``delivered_at``) or else file modification times.

    New readings are appended as new files. Only partitions containing an updated reading are rewritten. A
    partition is one month of one system bucket or, if the table is partitioned by system, one system.

    Returns the inserted and updated key counts per system and month.
    """
    return merge_files(
        require_logger_files(spark, raw_folder),
        Warehouse(spark, store_folder),
        delivery_log,
    )


def merge_files(
    files: FileSet, store: Warehouse, delivery_log: DataFrame | None = None
) -> DataFrame:
    """Like ``merge_deliveries``, but takes an existing file listing, which may be empty."""
    if delivery_log is not None:
        files = files.with_delivery_times(delivery_log)
    table = store.telemetry_as_stored
    with cleaned_readings(files, store) as readings:
        flagged_df = with_known_flag(
            deduplicate_by_latest_delivery(readings), table.folder_mates(readings)
        )
        with written(
            flagged_df.withColumn("folder", table.folder_name())
        ) as incoming_df:
            partition_flags_df = incoming_df.groupBy("folder").agg(
                bool_or("known").alias("corrects")
            )
            routed_df = skew_safe_join(
                incoming_df, checkpoint(partition_flags_df), "folder"
            )
            table.upsert(
                routed_df.where("corrects"),
                READING_KEY,
                group=xxhash64("system_id", date_of("measured_on")),
            )
            table.append(routed_df.where(~col("corrects")))
            return checkpoint(count_new_and_existing_keys(incoming_df))


def compact_readings(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Keep the last received row per system and timestamp, write it partitioned by system, and return the table."""
    source = Warehouse(spark, input_folder)
    target = Warehouse(spark, output_folder).apart_from(source)
    table = target.table(
        "telemetry",
        build_schema(READINGS, copies=LONG),
        ["measured_on"],
        partition_by_system(),
    )
    deduplicated_df = aggregate_range_partitioned(
        source.telemetry_by_system.read().drop("status"),
        *READING_KEY,
        deduplicate_readings,
    )
    table.replace(with_status(deduplicated_df), as_they_lie)
    return table.read()
