"""Detect change points where a system's conversion ratio drops or recovers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    percentile,
    row_number,
    signum,
    struct,
    try_divide,
    when,
)

from sunledger.plans.efficiency import daily_conversion


def performance_change_points(
    readings: DataFrame,
    systems: DataFrame,
    window_days: int = 5,
    min_change: float = 0.15,
    iqr_multiplier: float = 2.0,
) -> DataFrame:
    """Return each change point's first date at the new level, ``drop`` or ``recovery``, and ratios before and after.

    Each date is tested by comparing the ``window_days`` reporting days before it with those starting on it.
    It is a candidate if the two median ratios differ by more than both ``min_change`` times the higher median
    and ``iqr_multiplier`` times the smaller interquartile range. Medians are robust to single-day outliers but
    flag several dates around a change, so only the one with the largest mean shift is reported. Outages are
    excluded and do not produce change points.
    """
    date_window = Window.partitionBy("system_id").orderBy("reading_date")
    frames = {
        "before": date_window.rowsBetween(-window_days, -1),
        "after": date_window.rowsBetween(0, window_days - 1),
    }
    rolling_stats = daily_conversion(readings, systems).withColumns(
        {
            **{
                name: percentile("ratio", [0.25, 0.5, 0.75]).over(frame)
                for name, frame in frames.items()
            },
            "days_compared": sum(count("*").over(frame) for frame in frames.values()),
            "mean_step": avg("ratio").over(frames["after"])
            - avg("ratio").over(frames["before"]),
        }
    )

    median_before = col("before")[1]
    median_after = col("after")[1]
    min_iqr = least(*[col(name)[2] - col(name)[0] for name in frames])
    threshold = greatest(
        min_change * greatest(median_before, median_after), iqr_multiplier * min_iqr
    )
    is_candidate = (col("days_compared") == 2 * window_days) & (
        F.abs(median_after - median_before) > threshold
    )
    rank_key = struct(
        -col("mean_step") * signum(median_after - median_before), "reading_date"
    )
    direction_window = Window.partitionBy("system_id", "direction").orderBy("day_no")
    neighbor_window = direction_window.rangeBetween(1 - window_days, window_days - 1)
    return (
        rolling_stats.withColumn("day_no", row_number().over(date_window))
        .where(is_candidate)
        .withColumn(
            "direction",
            when(median_after < median_before, "drop").otherwise("recovery"),
        )
        .withColumn(
            "change_date", F.min(rank_key).over(neighbor_window)["reading_date"]
        )
        .where(col("change_date") == col("reading_date"))
        .select(
            "system_id",
            "change_date",
            "direction",
            median_before.alias("ratio_before"),
            median_after.alias("ratio_after"),
            (try_divide(median_after, median_before) - 1).alias("relative_change"),
        )
    )
