"""Estimate each system's conversion efficiency with a non-iterative, two-pass Huber regression.

With x as normalized irradiance and y as normalized power, the optimal slope b is the root of the score function
sum(x * clip(y - b * x, -delta, delta)). Each reading's term is piecewise linear: constant up to
b = (y - delta) / x, decreasing until b = (y + delta) / x, then constant again. Aggregating these two knots per
grid cell gives the exact score at every cell boundary, which identifies the cell containing the root. A coarse
grid brackets the root and a fine grid refines it, so only a few hundred cells per system are shuffled,
regardless of the number of readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lag,
    lit,
    min_by,
    try_divide,
    when,
)

from sunledger.functions.numeric import clamp
from sunledger.operators.lookup import skew_safe_join
from sunledger.plans.efficiency import usable_readings
from sunledger.policy import RATED_IRRADIANCE
from sunledger.scratch import checkpoint

_COARSE_STEP = 0.005


def robust_efficiency_fit(
    readings: DataFrame,
    systems: DataFrame,
    delta: float = 0.02,
    tolerance: float = 0.00005,
) -> DataFrame:
    """Return each system's least-squares ``plain_slope`` and Huber ``robust_slope``, the latter within ``tolerance``.

    The loss is linear beyond ``delta`` of capacity, so outages, shading and stuck sensors have little influence.
    """
    x, y, side = col("x"), col("y"), col("side")
    points = usable_readings(readings, systems).select(
        "system_id",
        (col("poa_irradiance") / RATED_IRRADIANCE).alias("x"),
        (col("ac_power") / col("dc_capacity_kw")).alias("y"),
    )
    knot = (y + side * delta) / x
    coarse_fit = _fit_on_grid(points, knot, knot, _COARSE_STEP)
    coarse_slopes = checkpoint(
        coarse_fit.select("system_id", col("robust_slope").alias("rough"))
    )

    # Knots far from the coarse slope matter only in aggregate, so clamp them into one cell on each side.
    search_radius = _COARSE_STEP + 2 * tolerance
    grid_position = clamp(
        knot, col("rough") - search_radius, col("rough") + search_radius
    )
    return _fit_on_grid(
        skew_safe_join(points, coarse_slopes), knot, grid_position, tolerance
    )


def _fit_on_grid(
    points: DataFrame, knot: Column, grid_position: Column, step: float
) -> DataFrame:
    """Fit the least-squares slope and, to within ``step``, the Huber slope, bucketing knots by ``grid_position``."""
    x, y, side = col("x"), col("y"), col("side")
    cells = (
        points.withColumn("side", explode(lit([-1, 1])))
        .groupBy("system_id", ceil(grid_position / step).alias("cell"))
        .agg(
            F.sum(side * x * x).alias("bend"),
            F.sum(side * x * x * knot).alias("moment"),
            count_if(side == 1).alias("readings"),
            F.sum(x * y).alias("xy"),
            F.sum(x * x).alias("xx"),
        )
    )

    running_window = Window.partitionBy("system_id").orderBy("cell")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_edge = (col("cell") - 1) * step
    right_edge = col("cell") * step
    intercept = F.sum("moment").over(full_window) / 2 - F.sum("moment").over(
        running_window
    )
    gradient = F.sum("bend").over(running_window)
    edge_scores = cells.withColumns(
        {
            "pull_left": intercept
            + col("moment")
            + (gradient - col("bend")) * left_edge,
            "pull_right": intercept + gradient * right_edge,
        }
    )

    # The root lies in the first cell whose right-edge score is <= 0, or on the linear segment before it.
    root_in_cell = _interpolate_zero_crossing(
        left_edge, col("pull_left"), right_edge, col("pull_right")
    )
    root_before_cell = _interpolate_zero_crossing(
        lag(right_edge).over(running_window),
        lag("pull_right").over(running_window),
        left_edge,
        col("pull_left"),
    )
    return (
        edge_scores.withColumn(
            "zero", when(col("pull_left") > 0, root_in_cell).otherwise(root_before_cell)
        )
        .groupBy("system_id")
        .agg(
            F.sum("readings").alias("reading_count"),
            (F.sum("xy") / F.sum("xx")).alias("plain_slope"),
            min_by("zero", when(col("pull_right") <= 0, col("cell"))).alias(
                "robust_slope"
            ),
        )
    )


def _interpolate_zero_crossing(
    start: Column, start_value: Column, end: Column, end_value: Column
) -> Column:
    return start + (end - start) * try_divide(start_value, start_value - end_value)
