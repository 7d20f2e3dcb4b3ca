"""Maintenance jobs for stored readings: small-file compaction and building a curated copy."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from sunledger.functions.clock import month_start
from sunledger.operators.lookup import skew_safe_join
from sunledger.operators.sequences import aggregate_range_partitioned
from sunledger.plans.curation import (
    extract_invalid_values,
    with_quality_flags,
    nullify_invalid_values,
)
from sunledger.plans.quality import deduplicate_readings, stuck_irradiance_runs
from sunledger.schemas import READING_KEY
from sunledger.scratch import checkpoint, written
from sunledger.settings import estimate_task_count
from sunledger.sources.stored_table import as_they_lie
from sunledger.sources.warehouse import Warehouse, require_unique_systems, with_status

# Small enough for a task to sort all the staged files it reads in memory.
_STAGED_ROWS_PER_FILE = 125_000


def compact_small_files(
    spark: SparkSession, warehouse_folder: str, rows_per_file: int = 1_000_000
) -> None:
    """Compact, in place, telemetry partitions that have more files than their row count needs. Data is unchanged.

    Each system-month is written to one file unless it exceeds ``rows_per_file`` rows. The partition layout is
    preserved, so streams and upserts keep working. If interrupted, the next job to write the table completes the change.
    """
    table = Warehouse(spark, warehouse_folder).telemetry_as_stored.recover()
    group_cols = {
        "folder": table.folder_name(),
        "system_month": concat_ws(" ", "system_id", month_start("measured_on")),
    }
    readings = table.read_with_files().withColumns(group_cols)
    file_stats = checkpoint(
        readings.groupBy(*group_cols, "data_file").agg(count("*").alias("rows"))
    )
    month_stats = file_stats.groupBy(*group_cols).agg(
        count("*").alias("files"), F.sum("rows").alias("rows")
    )
    partition_stats = file_stats.groupBy("folder").agg(
        count_distinct("data_file").alias("files"), F.sum("rows").alias("rows")
    )
    target_file_count = ceil(col("rows") / rows_per_file)
    fragmented = (
        month_stats.drop("system_month")
        .unionByName(partition_stats)
        .where(col("files") > target_file_count)
    )
    fragmented = checkpoint(fragmented.select("folder").distinct())
    if fragmented.isEmpty():
        return
    large_months = checkpoint(
        month_stats.select("system_month", target_file_count.alias("pieces")).where(
            col("pieces") > 1
        )
    )

    def repartition_by_system_month(df: DataFrame) -> DataFrame:
        joined = skew_safe_join(
            df.withColumn("system_month", group_cols["system_month"]),
            large_months,
            "system_month",
            "left",
        )
        salt = pmod(
            xxhash64("measured_on", spark_partition_id()), coalesce("pieces", lit(1))
        )
        range_cols = [*table.split_by, "system_month", "piece"]
        return (
            joined.withColumn("piece", salt)
            .repartitionByRange(estimate_task_count(df), *range_cols)
            .select(*df.columns)
        )

    table.rewrite_folders(
        skew_safe_join(readings, fragmented, "folder").select(*table.schema.names),
        repartition_by_system_month,
    )


def curate_readings(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Deduplicate readings by system and timestamp, nullify invalid values and write those to ``quarantined_values``.

    The output ``telemetry`` table is a drop-in replacement for the input table in any job. The input is not modified.
    """
    source = Warehouse(spark, input_folder)
    target = Warehouse(spark, output_folder).apart_from(source)
    readings = source.telemetry_by_system.read().drop("status")
    systems = source.systems.read()
    require_unique_systems(systems=systems)
    table = target.telemetry_by_month
    partition_cols = list(table.split_by)
    # Quality flags depend on each row's own values, so compute them map-side, before the single shuffle.
    flagged = with_quality_flags(
        readings, systems, checkpoint(stuck_irradiance_runs(readings))
    ).withColumns(table.split_by)
    deduplicated = aggregate_range_partitioned(
        flagged,
        *READING_KEY,
        partial(deduplicate_readings, within=partition_cols),
        partition_cols,
    )
    with written(
        deduplicated.drop(*partition_cols, "copies"), _STAGED_ROWS_PER_FILE
    ) as staged:
        target.quarantined_values.replace(extract_invalid_values(staged))
        table.replace(with_status(nullify_invalid_values(staged)), as_they_lie)
