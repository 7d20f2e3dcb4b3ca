"""Order-dependent time series operations that avoid sorting a whole series in one task.

Each series is split into time blocks and sorted only within a block. Block boundaries are resolved
using one or two rows per block, so the only step that sees a whole series is bounded by its time
span, regardless of how dense the readings are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    unix_date,
    when,
    xxhash64,
)

from sunledger.functions.clock import date_of, time_bucket_index
from sunledger.settings import DENSE_DAY_ROWS, estimate_task_count

BLOCK_COLUMN = "_block"

Transform = Callable[[DataFrame], DataFrame]

# A series outside the top 1000 by density has less than 0.1% of all rows in any single day.
_MAX_DENSE_SERIES = 1000


def infer_time_blocks(df: DataFrame, keys: Sequence[str], time_col: str) -> Column:
    """Return a block index that increases with ``time_col``: per day, or per minute for series dense in ``df``.

    Daily blocks minimize boundary handling for typical series, while minute blocks stay small for
    a logger that reports many times a second. The granularity never affects results.
    """
    return time_block_expr(
        find_dense_series(count_daily_rows(df, keys, time_col), keys), keys, time_col
    )


def count_daily_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, *agg_exprs: Column
) -> DataFrame:
    """Compute the row count ``_rows`` and any ``agg_exprs`` per series and day, using the day as the block index."""
    return df.groupBy(
        *keys, time_block_expr([], keys, time_col).alias(BLOCK_COLUMN)
    ).agg(count("*").alias("_rows"), *agg_exprs)


def find_dense_series(block_counts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the key hashes of series with a block above ``DENSE_DAY_ROWS``, given counts as from ``count_daily_rows``."""
    dense_blocks = block_counts.where(
        col("_rows") > DENSE_DAY_ROWS.of(block_counts.sparkSession)
    )
    peak_counts = (
        dense_blocks.groupBy(xxhash64(*keys))
        .agg(F.max("_rows").alias("peak"))
        .orderBy(desc("peak"))
    )
    return [key_hash for key_hash, _ in peak_counts.take(_MAX_DENSE_SERIES)]


def time_block_expr(
    dense_hashes: list[int], keys: Sequence[str], time_col: str
) -> Column:
    day = unix_date(date_of(time_col)).cast("long")
    minute = time_bucket_index(time_col, timedelta(minutes=1))
    return (
        when(xxhash64(*keys).isin(dense_hashes), minute).otherwise(day)
        if dense_hashes
        else day
    )


def aggregate_points_by_block(
    df: DataFrame,
    key: str,
    time_col: str,
    tasks: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key and timestamp with the named ``aggregates`` and its block index in ``BLOCK_COLUMN``.

    Rows are shuffled once, by block, into ``tasks`` partitions (by default estimated from the row count).
    Operations within a block need no further shuffle or sort. One task resolves all block boundaries of a series,
    so dense series use hourly blocks, falling back to minute blocks only if an hour is still too large.
    """
    dense_hashes, tasks = find_dense_series(
        count_daily_rows(df, [key], time_col), [key]
    ), tasks or estimate_task_count(df)
    hour = time_bucket_index(time_col, timedelta(hours=1))
    minute_series = _find_skewed_series(df, key, hour, dense_hashes)
    block_expr = time_block_expr(minute_series, [key], time_col)
    if hourly_series := [
        key_hash for key_hash in dense_hashes if key_hash not in minute_series
    ]:
        block_expr = when(xxhash64(key).isin(hourly_series), hour).otherwise(block_expr)
    return _repartition_and_aggregate(
        df.withColumn(BLOCK_COLUMN, block_expr),
        _build_skew_condition(df, key, time_col, minute_series),
        lambda subset: subset.repartition(tasks, key, BLOCK_COLUMN),
        lambda subset: _aggregate_sorted_rows(subset, key, time_col, aggregates),
        lambda subset: subset.groupBy(key, BLOCK_COLUMN, time_col).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        ),
    )


def _aggregate_sorted_rows(
    df: DataFrame, key: str, time_col: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate per timestamp over a sorted window. Few timestamps repeat, so groupBy would buffer nearly every row again."""
    block_window = Window.partitionBy(key, BLOCK_COLUMN).orderBy(time_col)
    timestamp_window = block_window.rangeBetween(Window.currentRow, Window.currentRow)
    agg_exprs = [
        expr.over(timestamp_window).alias(name) for name, expr in aggregates.items()
    ]
    is_first_at_timestamp = (
        row_number().over(block_window) == rank().over(block_window)
    ).alias("_opens_time")
    return (
        df.select(key, BLOCK_COLUMN, time_col, *agg_exprs, is_first_at_timestamp)
        .where("_opens_time")
        .drop("_opens_time")
    )


def aggregate_range_partitioned(
    df: DataFrame,
    key: str,
    time_col: str,
    aggregate: Transform,
    leading_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``aggregate`` to ``df``, range-partitioned evenly by ``leading_cols``, ``key`` and ``time_col``.

    ``aggregate`` must group by at least those columns, so one shuffle serves both the aggregation and a sorted write.
    ``df`` is evaluated more than once.
    """
    dense_hashes = find_dense_series(count_daily_rows(df, [key], time_col), [key])
    tasks = estimate_task_count(df)
    return _repartition_and_aggregate(
        df,
        _build_skew_condition(df, key, time_col, dense_hashes),
        lambda subset: subset.repartitionByRange(tasks, *leading_cols, key, time_col),
        aggregate,
    )


def _build_skew_condition(
    df: DataFrame, key: str, time_col: str, dense_hashes: list[int]
) -> Column | None:
    """Return a predicate for series that are dense even per minute (e.g. duplicate timestamps), or None if there are none."""
    skewed_hashes = _find_skewed_series(
        df, key, time_block_expr(dense_hashes, [key], time_col), dense_hashes
    )
    return xxhash64(key).isin(skewed_hashes) if skewed_hashes else None


def _find_skewed_series(
    df: DataFrame, key: str, block_expr: Column, dense_hashes: list[int]
) -> list[int]:
    """Return the ``dense_hashes`` whose series still exceed the row threshold at the finer ``block_expr`` granularity."""
    if not dense_hashes:
        return []
    grouped = df.where(xxhash64(key).isin(dense_hashes)).groupBy(
        key, block_expr.alias(BLOCK_COLUMN)
    )
    return find_dense_series(grouped.agg(count("*").alias("_rows")), [key])


def _repartition_and_aggregate(
    df: DataFrame,
    is_skewed: Column | None,
    repartition: Transform,
    aggregate: Transform,
    aggregate_skewed: Transform | None = None,
) -> DataFrame:
    """Apply ``repartition``, then ``aggregate``. Skewed rows would overload a task, so they are aggregated first."""
    if is_skewed is None:
        return aggregate(repartition(df))
    skewed_aggs = (aggregate_skewed or aggregate)(df.where(is_skewed))
    return repartition(
        aggregate(repartition(df.where(~is_skewed))).unionByName(skewed_aggs)
    )


def with_lead_values(
    points: DataFrame,
    key: str,
    time_col: str,
    block_expr: Column,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a ``next_<name>`` column for ``time_col`` and each of ``value_cols``, null on a series' last point.

    ``points`` must have one row per key and timestamp, and ``block_expr`` comes from ``infer_time_blocks``. Each
    block gets a copy of the first point of the series' next non-empty block, so ``lead`` works across boundaries.
    """
    block_points = points.withColumn(BLOCK_COLUMN, block_expr)
    lookahead_points = (
        block_points.groupBy(key, BLOCK_COLUMN)
        .agg(
            F.min(time_col).alias(time_col),
            *[min_by(name, time_col).alias(name) for name in value_cols],
        )
        .withColumn(
            BLOCK_COLUMN,
            lag(BLOCK_COLUMN).over(Window.partitionBy(key).orderBy(BLOCK_COLUMN)),
        )
        .where(col(BLOCK_COLUMN).isNotNull())
        .withColumn("_borrowed", lit(True))
    )
    block_window = Window.partitionBy(key, BLOCK_COLUMN).orderBy(time_col)
    return (
        block_points.unionByName(lookahead_points, allowMissingColumns=True)
        .withColumns(
            {
                f"next_{name}": lead(name).over(block_window)
                for name in (time_col, *value_cols)
            }
        )
        .where(col("_borrowed").isNull())
        .drop(BLOCK_COLUMN, "_borrowed")
    )


def find_runs(
    points: DataFrame,
    key: str,
    time_col: str,
    block_expr: Column,
    value_col: str,
    opening: Sequence[str] = (),
    keep: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive points with the same ``value_col`` (gaps and islands).

    ``points`` must have one row per key and timestamp. Each run has ``started_at``, ``ended_at``, ``time_count``,
    ``next_at`` (the timestamp of the first point after the run, if any) and the ``opening`` columns of its
    first point. ``keep`` is a filter on those columns; runs that fail it and lie inside one block
    are dropped before the next shuffle. The remaining partial runs are merged in ``tasks`` partitions.
    Every point could be its own run, so by default that number is estimated from the point count.
    """
    keep = lit(True) if keep is None else keep
    is_at_boundary = col("_opens_block") | col("next_at").isNull()
    block_points = points.withColumn(BLOCK_COLUMN, block_expr)
    partial_runs = _find_runs_within_blocks(
        block_points, key, time_col, value_col, opening
    ).where(is_at_boundary | keep)

    # Runs at block boundaries share one window partition per series (null _lane); complete runs stay partitioned by block.
    merge_window = Window.partitionBy(key, "_lane").orderBy("started_at")
    is_continuation = col("_opens_block") & lag(value_col).over(
        merge_window
    ).eqNullSafe(col(value_col))
    return (
        partial_runs.withColumn("_lane", when(~is_at_boundary, col(BLOCK_COLUMN)))
        .repartition(tasks or estimate_task_count(points), key, "_lane")
        .withColumns(
            {
                "_starts": ~is_continuation,
                "next_at": coalesce("next_at", lead("started_at").over(merge_window)),
            }
        )
        .withColumn("_run", count_if("_starts").over(merge_window))
        .groupBy(key, "_lane", "_run", value_col)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            max_by("next_at", "started_at").alias("next_at"),
            F.sum("time_count").alias("time_count"),
            *[min_by(name, "started_at").alias(name) for name in opening],
        )
        .where(keep)
        .drop("_lane", "_run")
    )


def _find_runs_within_blocks(
    points: DataFrame, key: str, time_col: str, value_col: str, opening: Sequence[str]
) -> DataFrame:
    """Find the change points in each block and measure each run up to the next change point or the block's end."""
    block_window = Window.partitionBy(key, BLOCK_COLUMN).orderBy(time_col)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change_points = points.withColumns(
        {
            "_position": row_number().over(block_window),
            "_changed": ~lag(value_col).over(block_window).eqNullSafe(col(value_col)),
            "_previous_at": lag(time_col).over(block_window),
            "_block_size": count("*").over(full_block_window),
            "_block_end": F.max(time_col).over(full_block_window),
        }
    ).where(col("_changed") | (col("_position") == 1))
    next_run_position = coalesce(
        lead("_position").over(block_window), col("_block_size") + 1
    )
    return change_points.select(
        key,
        BLOCK_COLUMN,
        value_col,
        *opening,
        (col("_position") == 1).alias("_opens_block"),
        col(time_col).alias("started_at"),
        coalesce(lead("_previous_at").over(block_window), "_block_end").alias(
            "ended_at"
        ),
        lead(time_col).over(block_window).alias("next_at"),
        (next_run_position - col("_position")).alias("time_count"),
    )
