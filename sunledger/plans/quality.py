"""Data quality checks for readings: duplicates, suspect values, cadence, gaps and stuck sensors."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    lead,
    map_entries,
    map_from_entries,
    min_by,
    struct,
    try_divide,
)

from sunledger.functions.clock import (
    day_of_month_bitmask,
    hours_between,
    interval_to_seconds,
    month_start,
    time_bucket_index,
    time_of_day,
    year_and_month,
)
from sunledger.operators.lookup import skew_safe_join
from sunledger.operators.sequences import (
    BLOCK_COLUMN,
    aggregate_points_by_block,
    find_runs,
    infer_time_blocks,
    with_lead_values,
)
from sunledger.policy import DEFAULT_POLICY, MAX_PLAUSIBLE_IRRADIANCE, CompliancePolicy
from sunledger.schemas import MEASUREMENTS, READING_KEY
from sunledger.settings import estimate_task_count


def deduplicate_readings(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the most recently received row per system and timestamp, with the group's row count in ``copies``.

    Ties on ``received_at`` are broken by column values, nulls lowest, so the result never depends on row order.
    The retained row keeps all its columns, including extra sensors. ``within`` lists columns that are functionally
    dependent on the system and timestamp; input already partitioned by them is not shuffled again.
    """
    rank_cols = [
        "received_at",
        *(name for name in MEASUREMENTS.names if name not in READING_KEY),
    ]
    extra_cols = [
        name
        for name in readings.columns
        if name not in (*within, *READING_KEY, *rank_cols)
    ]
    # Maps are not orderable, so convert them to arrays of entries for the comparison.
    map_cols = [name for name, dtype in readings.dtypes if dtype.startswith("map")]
    return (
        readings.withColumns({name: map_entries(name) for name in map_cols})
        .groupBy(*within, *READING_KEY)
        .agg(
            F.max(struct(*rank_cols, *extra_cols)).alias("winner"),
            count("*").alias("copies"),
        )
        .select("*", "winner.*")
        .withColumns({name: map_from_entries(name) for name in map_cols})
        .select(*readings.columns, "copies")
    )


def telemetry_quality(
    readings: DataFrame,
    systems: DataFrame,
    late_threshold: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Count the suspect readings that the report uses without validation, per system and month."""
    power = col("ac_power")
    has_code = col("has_error_code")
    quality_checks = {
        "null_power": power.isNull(),
        "negative_power": power < 0,
        "over_capacity": power > col("dc_capacity_kw"),
        "bad_irradiance": ~col("poa_irradiance").between(0, MAX_PLAUSIBLE_IRRADIANCE),
        "blank_codes": has_code & col("inverter_error_code").isNull(),
        "assumed_online": ~has_code,
        "late_rows": col("received_at") > col("measured_on") + late_threshold,
    }
    # Loggers report at the same times each day, so distinct timestamps are shuffled as one day bitmask per time of day.
    totals = [F.sum(name).alias(name) for name in quality_checks]
    duplicate_count = F.sum("readings") - F.sum(bit_count("day_bits"))
    return (
        skew_safe_join(
            readings, systems.select("system_id", "dc_capacity_kw"), how="left"
        )
        .groupBy(
            "system_id",
            month_start("measured_on").alias("period"),
            time_of_day("measured_on"),
        )
        .agg(
            count("*").alias("readings"),
            bit_or(day_of_month_bitmask("measured_on")).alias("day_bits"),
            *[
                count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ],
        )
        .groupBy("system_id", *year_and_month("period"))
        .agg(
            F.sum("readings").alias("reading_count"),
            duplicate_count.alias("repeated_rows"),
            *totals,
        )
    )


def reporting_cadence(
    readings: DataFrame, policy: CompliancePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find each system's most common reading interval and the factor by which the assumed cadence misstates energy."""
    blocks = infer_time_blocks(readings, ["system_id"], "measured_on")
    timestamps = with_lead_values(
        readings.select(*READING_KEY).distinct(), "system_id", "measured_on", blocks
    )
    interval_counts = timestamps.groupBy(
        "system_id", (col("next_measured_on") - col("measured_on")).alias("step")
    ).agg(count("next_measured_on").alias("occurrences"))
    modal_interval_seconds = interval_to_seconds(
        min_by("step", struct(-col("occurrences"), "step"))
    )
    return interval_counts.groupBy("system_id").agg(
        F.sum("occurrences").alias("step_count"),
        modal_interval_seconds.alias("usual_step_seconds"),
        try_divide(F.max("occurrences"), F.sum("occurrences")).alias("usual_share"),
        (3600 / policy.readings_per_hour / modal_interval_seconds).alias(
            "energy_factor"
        ),
    )


def telemetry_gaps(
    readings: DataFrame, gap_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a system's consecutive readings.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last timestamps are sorted.
    """
    buckets = readings.groupBy(
        "system_id", time_bucket_index("measured_on", gap_threshold)
    ).agg(
        F.min("measured_on").alias("first_seen_at"),
        F.max("measured_on").alias("last_seen_at"),
    )
    next_seen_at = lead("first_seen_at").over(
        Window.partitionBy("system_id").orderBy("last_seen_at")
    )
    return (
        buckets.select("system_id", "last_seen_at", next_seen_at.alias("next_seen_at"))
        .where(col("next_seen_at") - col("last_seen_at") > gap_threshold)
        .withColumn("gap_hrs", hours_between("last_seen_at", "next_seen_at"))
    )


def stuck_irradiance_runs(
    readings: DataFrame,
    min_timestamps: int = 4,
    min_duration: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find runs of a constant positive irradiance value. Only a different value ends a run; data gaps do not."""
    irradiance_readings = readings.where(col("poa_irradiance").isNotNull())
    num_tasks = estimate_task_count(irradiance_readings)
    points = aggregate_points_by_block(
        irradiance_readings,
        *READING_KEY,
        num_tasks,
        stuck_value=F.max("poa_irradiance"),
    )
    is_stuck = (
        (col("stuck_value") > 0)
        & (col("time_count") >= min_timestamps)
        & (col("ended_at") - col("started_at") >= min_duration)
    )
    return find_runs(
        points,
        *READING_KEY,
        col(BLOCK_COLUMN),
        "stuck_value",
        keep=is_stuck,
        tasks=num_tasks,
    ).select("system_id", "started_at", "ended_at", "stuck_value", "time_count")


def sensor_value_counts(readings: DataFrame) -> DataFrame:
    """Compute per-system row counts, non-null sensor counts and the maximum error code to verify a store migration."""
    sensor_by_alias = {
        "power_values": "ac_power",
        "irradiance_values": "poa_irradiance",
        "code_values": "inverter_error_code",
        "module_temp_values": "module_temp",
        "ambient_temp_values": "ambient_temp",
    }
    return readings.groupBy("system_id").agg(
        count("*").alias("row_count"),
        *[count(sensor).alias(name) for name, sensor in sensor_by_alias.items()],
        F.max("inverter_error_code").alias("max_code"),
    )
