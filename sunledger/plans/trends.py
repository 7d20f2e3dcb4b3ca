"""Compliance trends over time at fleet, site and system level.

Windows over the report are partitioned by system, so partition size is bounded by the number of months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    grouping_id,
    row_number,
    struct,
    try_divide,
    when,
)

from sunledger.functions.clock import month_index, period
from sunledger.functions.numeric import fraction_where
from sunledger.functions.verdicts import risk_penalties
from sunledger.plans.overview import with_period
from sunledger.policy import BREACH, COMPLIANT, DEFAULT_POLICY, CompliancePolicy
from sunledger.scratch import checkpoint

# Each metric has a <metric>_status column in the report.
METRICS = ("overall", "uptime", "energy")


def period_bounds(df: DataFrame) -> DataFrame:
    """Return a single row with the minimum and maximum ``period``."""
    return df.agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )


def filter_period(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter to months whose first day is in the inclusive range; a mid-month ``start`` excludes that month."""
    return df.where(col("period").between(start or col("period"), end or col("period")))


def compliance_rates(report: DataFrame) -> DataFrame:
    """Compute the monthly fraction of reporting systems that are compliant overall, on uptime and on energy."""
    return report.groupBy(period().alias("period")).agg(
        count("*").alias("reporting_systems"),
        *[
            fraction_where(col(f"{metric}_status") == COMPLIANT).alias(
                f"{metric}_compliant"
            )
            for metric in METRICS
        ],
    )


def compliance_rates_in_range(
    report: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return monthly compliance rates in an optional date range, with the report's first and last period."""
    rates = checkpoint(compliance_rates(report))
    bounds = period_bounds(rates).select(struct("*")).scalar()
    return (
        filter_period(rates, start, end)
        .withColumn("bounds", bounds)
        .select(*rates.columns, "bounds.*")
    )


def compliance_trend(
    report: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return monthly compliance rates as percentages, unpivoted to one row per month and metric for plotting."""
    percentages = [
        (col(f"{metric}_compliant") * 100).alias(metric.title()) for metric in METRICS
    ]
    rates = filter_period(compliance_rates(report), start, end)
    return rates.unpivot("period", percentages, "metric", "compliance_rate")


def breach_streaks(report: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive calendar months in breach. A missing month ends a streak."""
    system_window = Window.partitionBy("system_id")
    return (
        with_period(report)
        .withColumn(
            "is_last_month", col("period") == F.max("period").over(system_window)
        )
        .where(col("overall_status") == BREACH)
        .withColumn(
            "streak", month_index() - row_number().over(system_window.orderBy("period"))
        )
        .groupBy("system_id", "streak")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").cast("int").alias("month_count"),
            count_if(col("uptime_status") == BREACH)
            .cast("int")
            .alias("uptime_breach_months"),
            count_if(col("energy_status") == BREACH)
            .cast("int")
            .alias("energy_breach_months"),
            bool_or("is_last_month").alias("is_ongoing"),
        )
        .drop("streak")
    )


def status_transitions(report: DataFrame) -> DataFrame:
    """Count month-to-month transitions in overall status, to show whether ``AT_RISK`` predicts a breach."""
    system_window = Window.partitionBy("system_id").orderBy(month_index())
    transitions = (
        report.withColumn(
            "next_status",
            F.max("overall_status").over(system_window.rangeBetween(1, 1)),
        )
        .where(col("next_status").isNotNull())
        .groupBy("overall_status", "next_status")
        .agg(count("*").alias("month_count"))
    )
    status_total = F.sum("month_count").over(Window.partitionBy("overall_status"))
    return transitions.withColumn("share", col("month_count") / status_total)


def score_breakdown(
    report: DataFrame, policy: CompliancePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each system's mean score, mean penalty per cause and score slope per month."""
    penalties = risk_penalties(policy)
    x = month_index()
    y = col("fleet_risk_score")
    n = count("*")
    # Least squares with integer sums, so that a constant score has a slope of exactly 0.
    slope = try_divide(
        n * F.sum(x * y) - F.sum(x) * F.sum(y), n * F.sum(x * x) - F.sum(x) * F.sum(x)
    )
    max_penalty = greatest(*[F.sum(points) for points in penalties.values()])
    main_cause = coalesce(
        *[
            when(F.sum(points) == max_penalty, cause)
            for cause, points in penalties.items()
        ]
    )
    return report.groupBy("system_id").agg(
        n.cast("int").alias("month_count"),
        avg(y).alias("mean_score"),
        *[avg(points).alias(f"{cause}_points") for cause, points in penalties.items()],
        when(max_penalty > 0, main_cause).alias("main_cause"),
        slope.alias("score_slope"),
    )


def fleet_rollup(report: DataFrame) -> DataFrame:
    """Roll up the report by site and year, by site, and fleet-wide. A null location is treated as its own site."""
    level = (
        when(grouping_id() == 0, "site_year")
        .when(grouping("site_location") == 0, "site")
        .otherwise("fleet")
    )
    totals = report.rollup("site_location", "year").agg(
        count_distinct("system_id").alias("system_count"),
        count("*").alias("system_months"),
        count_if(col("overall_status") == BREACH).alias("breach_months"),
        *[
            F.sum(name).alias(name)
            for name in ("energy_actual_kwh", "energy_expected_kwh", "total_incidents")
        ],
        avg("fleet_risk_score").alias("mean_score"),
        level.alias("rollup_level"),
    )
    return totals.select("rollup_level", *totals.columns[:-1])
