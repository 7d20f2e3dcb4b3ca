"""Outage episodes, reliability metrics and error code rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from sunledger.functions.clock import interval_to_hours
from sunledger.functions.numeric import coalesce_zero
from sunledger.functions.readings import is_offline
from sunledger.operators.numbering import with_running_totals
from sunledger.operators.sequences import (
    BLOCK_COLUMN,
    aggregate_points_by_block,
    find_runs,
)
from sunledger.schemas import READING_KEY
from sunledger.settings import estimate_task_count


def outage_episodes(readings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive offline timestamps for a system.

    Only an online timestamp ends a run; nights and data gaps do not.
    """
    return _find_status_runs(readings, keep=col("offline")).select(
        "system_id",
        "started_at",
        col("ended_at").alias("last_offline_at"),
        col("next_at").alias("recovered_at"),
        col("time_count").alias("offline_times"),
        interval_to_hours(_run_duration()).alias("duration_hrs"),
        "first_code",
    )


def system_reliability(readings: DataFrame) -> DataFrame:
    """Compute each system's time-based availability, mean time between failures and mean time to recovery."""
    observed = col("observed_hrs")
    downtime = col("downtime_hrs")
    return (
        _find_status_runs(readings)
        .groupBy("system_id")
        .agg(
            interval_to_hours(F.max("ended_at") - F.min("started_at")).alias(
                "observed_hrs"
            ),
            count_if("offline").alias("outage_count"),
            coalesce_zero(
                interval_to_hours(F.sum(when(col("offline"), _run_duration())))
            ).alias("downtime_hrs"),
        )
        .withColumns(
            {
                "mttr_hrs": try_divide(downtime, "outage_count"),
                "mtbf_hrs": try_divide(observed - downtime, "outage_count"),
                "availability": try_divide(observed - downtime, observed),
            }
        )
    )


def error_code_ranking(readings: DataFrame) -> DataFrame:
    """Rank error codes by share of offline readings, with the cumulative share. Null codes form their own group."""
    code_counts = (
        readings.where(is_offline())
        .groupBy("inverter_error_code")
        .agg(
            count("*").alias("offline_readings"),
            count_distinct("system_id").alias("system_count"),
        )
    )
    sort_order = [desc("offline_readings"), asc_nulls_last("inverter_error_code")]
    ranked = with_running_totals(
        code_counts, sort_order, row_no=lit(1), readings_so_far=col("offline_readings")
    )
    total_offline = ranked.agg(F.sum("offline_readings")).scalar()
    return ranked.select(
        col("row_no").cast("int"),
        *code_counts.columns,
        (col("offline_readings") / total_offline).alias("share"),
        (col("readings_so_far") / total_offline).alias("cumulative_share"),
    )


def _find_status_runs(readings: DataFrame, keep: Column | None = None) -> DataFrame:
    """Find runs of consecutive online or offline timestamps. A timestamp is offline if any of its rows is offline."""
    first_code = F.max(when(is_offline(), col("inverter_error_code")))
    num_tasks = estimate_task_count(readings)
    points = aggregate_points_by_block(
        readings,
        *READING_KEY,
        num_tasks,
        offline=bool_or(is_offline()),
        first_code=first_code,
    )
    return find_runs(
        points,
        *READING_KEY,
        col(BLOCK_COLUMN),
        "offline",
        opening=["first_code"],
        keep=keep,
        tasks=num_tasks,
    )


def _run_duration() -> Column:
    """Return the interval from a run's start to the next run's start, or to its last reading if it is ongoing."""
    return coalesce("next_at", "ended_at") - col("started_at")
