"""Risk heatmap of mean scores by system name and month. Systems with the same name are aggregated together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, format_string, substring_index, when

from sunledger.operators.numbering import with_row_number


def risk_heatmap(report: DataFrame) -> DataFrame:
    """Return one row per non-empty heatmap cell, excluding systems with a null name."""
    return (
        report.where(col("system_name").isNotNull())
        .groupBy(
            "system_name",
            format_string("%04d-%02d", "year", "month").alias("period_label"),
        )
        .agg(
            avg("fleet_risk_score").alias("mean_score"),
            count("*").alias("system_count"),
        )
    )


def yearly_matrix(cells: DataFrame) -> DataFrame:
    """Pivot to one numbered row per system name and year, with columns ``m01`` to ``m12``; empty cells are null."""
    label = col("period_label")
    month_cols = [
        _max_score_where(label.endswith(f"-{month:02d}")).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    year = substring_index(label, "-", 1).cast("int").alias("year")
    return with_row_number(
        cells.groupBy("system_name", year).agg(*month_cols), ["system_name", "year"]
    )


def full_matrix(
    cells: DataFrame, period_labels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per system name, sorted by name, with one column per ``yyyy-MM`` month.

    ``period_labels`` defaults to all months present, in chronological order, which reads ``cells`` twice.
    """
    if period_labels is None:
        period_labels = sorted(
            row.period_label
            for row in cells.select("period_label").distinct().collect()
        )
    score_cols = [
        _max_score_where(col("period_label") == label).alias(label)
        for label in period_labels
    ]
    matrix = (
        cells.groupBy("system_name").agg(*score_cols)
        if score_cols
        else cells.select("system_name").distinct()
    )
    return matrix.orderBy("system_name")


def _max_score_where(condition: Column) -> Column:
    return F.max(when(condition, col("mean_score")))
