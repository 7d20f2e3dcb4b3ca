"""Exact quantiles of groups too large for ``percentile``, which holds a whole group in one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, log1p, struct, when

# Log-scale bins with a relative width of about 0.1%, so the bin count depends on the range of
# the values rather than on the row count.
_BINS_PER_LOG_UNIT = 1000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the keys, ``value_count`` and one column per named quantile for each group with non-null values.

    Quantile q of n values is at position q * (n - 1), with linear interpolation. Null values are
    ignored and null keys form their own groups. A histogram identifies the bins that contain the
    target positions, and only the distinct values in those bins are sorted.
    """
    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
        .select(
            struct(*keys).alias("_group"),
            value_col,
            "_copies",
            _log_bin_index(col(value_col)).alias("_bin"),
        )
    )
    positions = {
        name: (col("value_count") - 1) * probability
        for name, probability in quantiles.items()
    }

    # Each bin or value occupies the half-open position range [_end - _copies, _end).
    def contains_position(position: Column) -> Column:
        return (position >= col("_end") - col("_copies")) & (position < col("_end"))

    bin_window = Window.partitionBy("_group").orderBy("_bin")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_target_bin = greatest(
        *[
            contains_position(round_func(position))
            for position in positions.values()
            for round_func in (floor, ceil)
        ]
    )
    target_bins = (
        value_counts.groupBy("_group", "_bin")
        .agg(F.sum("_copies").alias("_copies"))
        .withColumns(
            {
                "_end": F.sum("_copies").over(bin_window),
                "value_count": F.sum("_copies").over(group_window),
            }
        )
        .where(is_target_bin)
        .select(
            "_group",
            "_bin",
            "value_count",
            (col("_end") - col("_copies")).alias("_before"),
        )
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(contains_position(round_func(position)), col(value_col)))
            for round_func in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    value_window = Window.partitionBy("_group", "_bin").orderBy(value_col)
    return (
        value_counts.join(target_bins, ["_group", "_bin"])
        .withColumn("_end", col("_before") + F.sum("_copies").over(value_window))
        .groupBy("_group", "value_count")
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
        .select("_group.*", "value_count", *quantiles)
    )


def _log_bin_index(value: Column) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing across negative and positive values."""
    magnitude = floor(log1p(F.abs(value) * _BINS_PER_LOG_UNIT) * _BINS_PER_LOG_UNIT)
    return when(value < 0, -magnitude).otherwise(magnitude)
