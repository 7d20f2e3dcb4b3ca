"""Conversion efficiency metrics and losses from outages, degradation and shading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    median,
    try_divide,
    unix_date,
    when,
)

from sunledger.functions.clock import year_and_month
from sunledger.functions.readings import (
    is_offline,
    is_online,
    has_usable_irradiance,
    nominal_kwh,
    expected_power_kw,
    reading_date,
)
from sunledger.operators.lookup import skew_safe_join
from sunledger.operators.quantiles import exact_quantiles
from sunledger.policy import DEFAULT_POLICY, CompliancePolicy
from sunledger.scratch import checkpoint

DAYS_PER_YEAR = 365

# Inclusive range of hours that count as midday.
MIDDAY_HOURS = (10, 13)


def filter_within_capacity(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Keep readings with power between 0 and the system's known capacity, adding ``dc_capacity_kw``."""
    capacities = systems.where(col("dc_capacity_kw") > 0).select(
        "system_id", "dc_capacity_kw"
    )
    power = col("ac_power")
    return skew_safe_join(readings.where(power >= 0), capacities).where(
        power <= col("dc_capacity_kw")
    )


def usable_readings(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Keep readings usable for efficiency metrics: power within capacity and plausible daylight irradiance."""
    return filter_within_capacity(readings.where(has_usable_irradiance()), systems)


def conversion_ratio(condition: Column | None = None) -> Column:
    """Return an aggregate of actual over expected nameplate power, optionally for rows matching ``condition``."""
    condition = lit(True) if condition is None else condition
    return F.sum(when(condition, col("ac_power"))) / F.sum(
        when(condition, expected_power_kw())
    )


def performance_ratio(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Compute the ratio of actual to expected output per system and month, including outages."""
    return (
        usable_readings(readings, systems)
        .groupBy("system_id", *year_and_month("measured_on"))
        .agg(
            count("*").alias("usable_readings"),
            conversion_ratio().alias("performance_ratio"),
        )
    )


def outage_energy_loss(
    readings: DataFrame, systems: DataFrame, policy: CompliancePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate monthly energy lost to outages as offline irradiance times the month's online conversion rate."""
    power = col("ac_power")
    irradiance = col("poa_irradiance")
    online_rate = F.sum(when(is_online(), power)) / F.sum(when(is_online(), irradiance))
    return (
        usable_readings(readings, systems)
        .groupBy("system_id", *year_and_month("measured_on"))
        .agg(
            count_if(is_offline()).alias("offline_readings"),
            online_rate.alias("kw_per_irradiance"),
            nominal_kwh(
                online_rate * F.sum(when(is_offline(), irradiance)), policy
            ).alias("lost_kwh"),
        )
        .where(col("offline_readings") > 0)
    )


def daily_conversion(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Compute the conversion ``ratio`` per system and date from usable online readings."""
    return (
        usable_readings(readings.where(is_online()), systems)
        .groupBy("system_id", reading_date())
        .agg(count("*").alias("reading_count"), conversion_ratio().alias("ratio"))
    )


def yearly_degradation(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Compute each system's median year-over-year change in daily conversion, which removes seasonality.

    A ratio below 1 indicates degradation. Each system has at most one pair per calendar date.
    """
    date_window = Window.partitionBy("system_id").orderBy(unix_date("reading_date"))
    prior_year_ratio = F.max("ratio").over(
        date_window.rangeBetween(-DAYS_PER_YEAR, -DAYS_PER_YEAR)
    )
    return (
        daily_conversion(readings, systems)
        .where(col("ratio") > 0)
        .withColumn("change", col("ratio") / prior_year_ratio)
        .where(col("change").isNotNull())
        .groupBy("system_id")
        .agg(count("*").alias("pair_count"), median("change").alias("yearly_ratio"))
    )


def peer_yield_comparison(
    readings: DataFrame, systems: DataFrame, min_peers: int = 3
) -> DataFrame:
    """Compare each system's midday output per kW of capacity with the median for the same site and date."""
    systems_with_site = systems.where(col("site_location").isNotNull())
    yields = checkpoint(
        filter_within_capacity(
            readings.where(hour("measured_on").between(*MIDDAY_HOURS)),
            systems_with_site,
        )
        .groupBy("system_id", reading_date())
        .agg((avg("ac_power") / F.max("dc_capacity_kw")).alias("midday_yield"))
        .join(systems_with_site.select("system_id", "site_location"), "system_id")
    )
    site_day_key = ["reading_date", "site_location"]
    peer_medians = exact_quantiles(
        yields, site_day_key, "midday_yield", {"peer_median": 0.5}
    )
    return yields.join(
        peer_medians.where(col("value_count") >= min_peers), site_day_key
    ).select(
        "system_id",
        *site_day_key,
        "midday_yield",
        col("value_count").alias("peer_count"),
        "peer_median",
        try_divide("midday_yield", "peer_median").alias("relative_yield"),
    )


def hourly_shading_profile(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Compute conversion by hour of day relative to the system's overall ratio. A dip indicates shading."""
    hourly_totals = (
        usable_readings(readings.where(is_online()), systems)
        .groupBy("system_id", hour("measured_on").alias("hour_of_day"))
        .agg(
            count("*").alias("reading_count"),
            F.sum("ac_power").alias("actual"),
            F.sum(expected_power_kw()).alias("rated"),
        )
    )
    system_window = Window.partitionBy("system_id")
    hour_ratio = col("actual") / col("rated")
    overall_ratio = F.sum("actual").over(system_window) / F.sum("rated").over(
        system_window
    )
    return hourly_totals.select(
        "system_id",
        "hour_of_day",
        "reading_count",
        hour_ratio.alias("hour_ratio"),
        try_divide(hour_ratio, overall_ratio).alias("relative_ratio"),
    )
