"""Attribute each month's shortfall against contracted energy to its causes.

Sentinel values and other invalid negative power readings reduce the monthly total without any real energy loss. That
amount is known exactly and is attributed to bad_readings first. Every other cause is estimated independently,
relative to the system's baseline efficiency and typical sunlight:

- season: sunlight below the annual average, based on the fleet's seasonal factor for that calendar month;
- weather: daily sunlight below the system's seasonal expectation, plus temperature derating;
- degradation: efficiency in the month's best hours is lower than in the system's best months;
- shading: efficiency in some hours of the day is well below that of the month's best hours;
- equipment: sunlight received while the inverter was offline;
- missing_data: days without a usable reading, which the report counts as zero energy.

The remaining shortfall is allocated in proportion to these estimates; anything beyond their sum is unexplained.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    hour,
    last_day,
    least,
    lit,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from sunledger.functions.clock import day_of_month_bitmask, period, year_and_month
from sunledger.functions.numeric import coalesce_zero
from sunledger.functions.readings import (
    degrees_above_rated_temp,
    is_offline,
    is_online,
    nominal_kwh,
    invalid_power_reason,
    expected_power_kw,
)
from sunledger.operators.lookup import skew_safe_join
from sunledger.plans.compliance import compliance_summary, monthly_performance
from sunledger.plans.efficiency import usable_readings
from sunledger.schemas import MONTH_KEY
from sunledger.scratch import checkpoint

ESTIMATED_CAUSES = (
    "season",
    "weather",
    "degradation",
    "shading",
    "equipment",
    "missing_data",
)
CAUSES = ("bad_readings", *ESTIMATED_CAUSES)

# Ticket categories that corroborate an equipment failure.
EQUIPMENT_CATEGORIES = ("inverter_fault", "grid_fault")

# Crystalline silicon loses about 0.4% of its power per degree.
TEMPERATURE_COEFFICIENT = -0.004

# An hour of the day counts as shaded if its efficiency is below this fraction of that in the month's best hours.
SHADING_THRESHOLD = 0.9

# Minimum months of readings a system needs to contribute to the seasonal factors.
MIN_SEASONALITY_MONTHS = 9


def production_loss_causes(
    readings: DataFrame, systems: DataFrame, contracts: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return the shortfall, a ``<cause>_kwh`` per cause and the main cause for each month below contracted energy.

    The attributed losses sum to ``shortfall_kwh``. ``equipment_tickets`` counts the month's inverter and grid tickets.
    """
    shortfall = col("energy_expected_kwh") - col("energy_actual_kwh")
    shortfall_months = compliance_summary(
        monthly_performance(readings), contracts
    ).where(shortfall > 0)
    ticket_counts = (
        incidents.where(col("category").isin(*EQUIPMENT_CATEGORIES))
        .groupBy("system_id", *year_and_month("created_at"))
        .agg(count("*").alias("equipment_tickets"))
    )
    bad_reading_losses = (
        skew_safe_join(
            readings.where(col("ac_power") < 0),
            systems.select("system_id", "dc_capacity_kw"),
            how="left",
        )
        .where(invalid_power_reason().isNotNull())
        .groupBy("system_id", *year_and_month("measured_on"))
        .agg(F.sum(-nominal_kwh()).alias("bad_readings"))
    )
    bad_readings_kwh = least("bad_readings", shortfall)
    estimated_kwh = sum(col(cause) for cause in ESTIMATED_CAUSES)
    remaining_kwh = shortfall - bad_readings_kwh
    scale = coalesce_zero(
        try_divide(remaining_kwh, greatest(remaining_kwh, estimated_kwh))
    )
    kwh_by_cause = {"bad_readings": bad_readings_kwh} | {
        cause: col(cause) * scale for cause in ESTIMATED_CAUSES
    }
    kwh_by_cause["unexplained"] = _clip_at_zero(remaining_kwh - estimated_kwh)
    largest_loss = greatest(
        *[
            struct(kwh.alias("kwh"), lit(cause).alias("cause"))
            for cause, kwh in kwh_by_cause.items()
        ]
    )
    return (
        shortfall_months.join(monthly_losses(readings, systems), MONTH_KEY, "left")
        .join(bad_reading_losses, MONTH_KEY, "left")
        .join(ticket_counts, MONTH_KEY, "left")
        .fillna(0, [*CAUSES, "equipment_tickets"])
        .select(
            *MONTH_KEY,
            "energy_expected_kwh",
            "energy_actual_kwh",
            shortfall.alias("shortfall_kwh"),
            *[kwh.alias(f"{cause}_kwh") for cause, kwh in kwh_by_cause.items()],
            largest_loss["cause"].alias("main_cause"),
            "equipment_tickets",
        )
    )


def monthly_losses(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Estimate the kWh lost to each cause for every system and month with usable readings."""
    hourly_efficiency = try_divide("online_kwh", "online_sun")
    unshaded_efficiency = col("clear_efficiency")
    shading_loss = when(
        hourly_efficiency < SHADING_THRESHOLD * unshaded_efficiency,
        (unshaded_efficiency - hourly_efficiency) * col("online_sun"),
    )
    monthly_df = checkpoint(
        _aggregate_by_hour_of_day(readings, systems)
        .repartition("system_id")
        .withColumn(
            "clear_efficiency",
            percentile(hourly_efficiency, 0.75).over(Window.partitionBy(*MONTH_KEY)),
        )
        .groupBy(*MONTH_KEY, "clear_efficiency")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("sun", "online_sun", "offline_sun", "offline_kwh")
            ],
            F.sum(shading_loss).alias("shading"),
            bit_count(bit_or("day_bits")).alias("days"),
        )
    )

    system_window = Window.partitionBy("system_id")
    baseline_efficiency = percentile(unshaded_efficiency, 0.75).over(system_window)
    season_factor = coalesce("season_factor", lit(1.0))
    baseline_sun = (
        col("days")
        * F.sum("sun").over(system_window)
        / F.sum(col("days") * season_factor).over(system_window)
    )
    effective_sun = col("online_sun") + col("offline_sun")
    missing_days = dayofmonth(last_day(period())) - col("days")
    losses = {
        "season": baseline_efficiency * baseline_sun * (1 - season_factor),
        "weather": baseline_efficiency * (baseline_sun * season_factor - effective_sun),
        "degradation": (baseline_efficiency - unshaded_efficiency) * col("online_sun"),
        "shading": col("shading"),
        "equipment": baseline_efficiency * col("offline_sun") - col("offline_kwh"),
        "missing_data": baseline_efficiency
        * effective_sun
        / col("days")
        * missing_days,
    }
    with_season_factors = monthly_df.join(
        broadcast(_compute_seasonal_factors(monthly_df)), "month", "left"
    )
    return with_season_factors.select(
        *MONTH_KEY, *[_clip_at_zero(kwh).alias(cause) for cause, kwh in losses.items()]
    )


def _compute_seasonal_factors(monthly_df: DataFrame) -> DataFrame:
    """Return the median ratio of daily sunlight to the system's mean for each calendar month (at most 12 rows)."""
    system_window = Window.partitionBy("system_id")
    relative_sun = (
        col("sun")
        / col("days")
        * F.sum("days").over(system_window)
        / F.sum("sun").over(system_window)
    )
    with_relative_sun = monthly_df.withColumn(
        "seen",
        when(count("*").over(system_window) >= MIN_SEASONALITY_MONTHS, relative_sun),
    )
    return with_relative_sun.groupBy("month").agg(
        percentile_approx("seen", 0.5).alias("season_factor")
    )


def _aggregate_by_hour_of_day(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Sum by system, month and hour. ``sun`` is rated energy; its online and offline parts are temperature-adjusted."""
    rated_kwh = nominal_kwh(expected_power_kw())
    derated_kwh = rated_kwh * (1 + TEMPERATURE_COEFFICIENT * degrees_above_rated_temp())
    states = {"online": is_online(), "offline": is_offline()}
    return (
        usable_readings(readings, systems)
        .groupBy("system_id", *year_and_month("measured_on"), hour("measured_on"))
        .agg(
            F.sum(rated_kwh).alias("sun"),
            *[
                coalesce_zero(F.sum(when(state, derated_kwh))).alias(f"{name}_sun")
                for name, state in states.items()
            ],
            *[
                coalesce_zero(F.sum(when(state, nominal_kwh()))).alias(f"{name}_kwh")
                for name, state in states.items()
            ],
            bit_or(day_of_month_bitmask("measured_on")).alias("day_bits"),
        )
    )


def _clip_at_zero(value: Column) -> Column:
    return greatest(value, lit(0.0))
