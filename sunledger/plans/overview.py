"""Fleet-level summaries of the latest month and the full report history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from sunledger.functions.clock import period
from sunledger.functions.numeric import (
    coalesce_zero,
    fraction_where,
    round_to_one_decimal,
)
from sunledger.operators.numbering import with_row_number
from sunledger.policy import BREACH, COMPLIANT, VERDICTS


def with_period(report: DataFrame) -> DataFrame:
    """Add ``period``, the first day of each row's month."""
    return report.withColumn("period", period())


def latest_snapshot(report: DataFrame) -> DataFrame:
    """Return each system's latest month, regardless of age, filling nulls with the most recent non-null value."""
    latest_non_null_cols = [
        max_by(name, when(col(name).isNotNull(), col("period"))).alias(name)
        for name in report.columns
        if name != "system_id"
    ]
    return (
        with_period(report)
        .groupBy("system_id")
        .agg(*latest_non_null_cols, F.max("period").alias("period"))
    )


def fleet_kpis(report: DataFrame) -> DataFrame:
    """Aggregate the latest snapshot to one row: system count, percent compliant, active breaches and mean score."""
    status = col("overall_status")
    return latest_snapshot(report).agg(
        count("*").alias("total_systems"),
        (fraction_where(status == COMPLIANT) * 100).alias("pct_compliant"),
        count_if(status == BREACH).alias("active_breaches"),
        avg("fleet_risk_score").alias("avg_risk_score"),
    )


def fleet_status_counts(report: DataFrame) -> DataFrame:
    """Count systems by their latest status. Always returns three rows."""
    return _count_verdicts(latest_snapshot(report), "system_count").drop("all_rows")


def status_share(report: DataFrame) -> DataFrame:
    """Compute the count and percentage of report rows in each status. Always returns three rows."""
    percent = coalesce_zero(try_divide(col("report_rows") * 100, col("all_rows")))
    return (
        _count_verdicts(report, "report_rows")
        .withColumn("pct", round_to_one_decimal(percent))
        .drop("all_rows")
    )


def system_status_table(report: DataFrame) -> DataFrame:
    """Return each system's latest status, numbered by ascending score."""
    latest = latest_snapshot(report).select(
        "system_id",
        "system_name",
        "site_location",
        "overall_status",
        "fleet_risk_score",
    )
    return with_row_number(latest, ["fleet_risk_score", "system_id"])


def system_mean_scores(report: DataFrame) -> DataFrame:
    """Compute the unweighted mean score of each system with a non-null name."""
    return (
        report.where(col("system_name").isNotNull())
        .groupBy("system_id", "system_name")
        .agg(avg("fleet_risk_score").alias("mean_score"))
    )


def worst_systems(report: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` named systems with the lowest mean score, breaking ties by lowest ID."""
    worst = system_mean_scores(report).orderBy("mean_score", "system_id").limit(limit)
    ranking = sort_array(collect_list(struct("mean_score", "system_id", "system_name")))
    return worst.select(posexplode(ranking).alias("place", "system")).select(
        (col("place") + 1).alias("row_no"),
        "system.system_id",
        "system.system_name",
        "system.mean_score",
    )


def _count_verdicts(df: DataFrame, count_col: str) -> DataFrame:
    """Count rows per status by unpivoting one global aggregate, so statuses with no rows still appear."""
    count_structs = [
        struct(
            lit(status).alias("overall_status"),
            lit(row_no).alias("row_no"),
            count_if(col("overall_status") == status).alias(count_col),
            count("*").alias("all_rows"),
        )
        for row_no, status in enumerate(VERDICTS, start=1)
    ]
    return df.agg(array(*count_structs).alias("tallies")).select(inline("tallies"))
