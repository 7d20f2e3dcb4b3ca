"""Daily and resampled energy metrics, and time-weighted energy that does not assume a fixed cadence."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lead,
    least,
    sequence,
    struct,
    when,
)

from sunledger.functions.clock import (
    interval_to_hours,
    time_bucket_index,
    time_bucket_start,
    year_and_month,
)
from sunledger.functions.numeric import coalesce_zero, fraction_where
from sunledger.functions.readings import is_online, nominal_kwh, reading_date
from sunledger.operators.sequences import infer_time_blocks, with_lead_values
from sunledger.policy import DEFAULT_POLICY, CompliancePolicy
from sunledger.schemas import READING_KEY


def daily_performance(
    readings: DataFrame, policy: CompliancePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute uptime, energy and peak power per system and date. The results roll up to the monthly metrics."""
    power = col("ac_power")
    peak_sort_key = when(power.isNotNull(), struct(-power, "measured_on"))
    return readings.groupBy("system_id", reading_date()).agg(
        count("*").alias("reading_count"),
        fraction_where(is_online()).alias("uptime_pct"),
        F.sum(nominal_kwh(power, policy)).alias("energy_kwh"),
        F.max(power).alias("peak_kw"),
        F.min(peak_sort_key)["measured_on"].alias("peak_at"),
    )


def resample(
    readings: DataFrame, step: timedelta = timedelta(minutes=15), fill_limit: int = 3
) -> DataFrame:
    """Average readings into fixed time buckets and forward-fill up to ``fill_limit`` consecutive empty buckets.

    Readings are aggregated first, so each system's window partition is bounded by the number of time buckets.
    """
    buckets = readings.groupBy(
        "system_id", time_bucket_index("measured_on", step).alias("slot")
    ).agg(
        count("*").alias("reading_count"),
        avg("ac_power").alias("ac_power"),
        avg("poa_irradiance").alias("poa_irradiance"),
        fraction_where(is_online()).alias("online_share"),
    )
    next_nonempty_bucket = lead("slot").over(
        Window.partitionBy("system_id").orderBy("slot")
    )
    return (
        buckets.withColumn(
            "reaches", least(next_nonempty_bucket - 1, col("slot") + fill_limit)
        )
        .withColumn("grid_slot", explode(sequence("slot", "reaches")))
        .select(
            "system_id",
            time_bucket_start("grid_slot", step).alias("slot_start"),
            coalesce_zero(
                when(col("grid_slot") == col("slot"), col("reading_count"))
            ).alias("reading_count"),
            "ac_power",
            "poa_irradiance",
            "online_share",
        )
    )


def time_weighted_energy(
    readings: DataFrame,
    max_interval: timedelta = timedelta(hours=1),
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute monthly energy by trapezoidal integration over timestamps, alongside the report's nominal energy.

    Intervals longer than ``max_interval`` are excluded. Each interval is assigned to the month in which it starts.
    """
    points = (
        readings.where(col("ac_power").isNotNull())
        .groupBy(*READING_KEY)
        .agg(F.sum("ac_power").alias("power_sum"), count("*").alias("copies"))
        .withColumn("power", col("power_sum") / col("copies"))
    )
    blocks = infer_time_blocks(readings, ["system_id"], "measured_on")
    interval = col("next_measured_on") - col("measured_on")
    mean_power = (col("power") + col("next_power")) / 2
    return (
        with_lead_values(points, "system_id", "measured_on", blocks, ["power"])
        .withColumn("bridged", when(interval <= max_interval, interval))
        .groupBy("system_id", *year_and_month("measured_on"))
        .agg(
            coalesce_zero(F.sum(mean_power * interval_to_hours(col("bridged")))).alias(
                "integrated_kwh"
            ),
            coalesce_zero(interval_to_hours(F.sum("bridged"))).alias("covered_hrs"),
            F.sum(nominal_kwh("power_sum", policy)).alias("nominal_kwh"),
        )
    )
