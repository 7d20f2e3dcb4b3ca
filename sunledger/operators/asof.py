"""As-of and range joins that aggregate their matches instead of returning each one.

Joining each ticket to every reading in its window is quadratic for a high-volume system. Instead,
both sides are unioned into one timeline per key, and a running aggregate resolves all probes in one
pass. Rows are sorted only within time blocks; earlier blocks are carried in as one pre-aggregated row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    col,
    desc,
    desc_nulls_first,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from sunledger.functions.clock import ONE_MICROSECOND
from sunledger.functions.numeric import coalesce_zero
from sunledger.operators.sequences import (
    BLOCK_COLUMN,
    time_block_expr,
    count_daily_rows,
    find_dense_series,
)
from sunledger.scratch import checkpoint

# Fact column name -> an aggregate that can be reapplied to its partial results: F.sum, F.min or F.max.
Aggregates = Mapping[str, Callable[[str], Column]]


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    aggregates: Aggregates,
    forward: bool = False,
) -> DataFrame:
    """Add to each probe row the aggregates of the facts with the same key at or before its ``time``.

    Both sides must have the ``keys`` and ``time`` columns. With ``forward``, facts at or after the
    probe are aggregated instead. Probes with no matching facts or a null time get null aggregates.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    sort_order = desc if forward else asc

    def with_running_aggregates(
        probe_df: DataFrame,
        fact_df: DataFrame,
        partition_cols: list[str],
        order_by: Column,
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by, asc_nulls_first("_asks"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            fact_df.unionByName(
                probe_df.withColumn("_asks", lit(True)), allowMissingColumns=True
            )
            .withColumns(
                {
                    name: agg_func(name).over(running_window)
                    for name, agg_func in aggregates.items()
                }
            )
            .where("_asks")
            .drop("_asks")
        )

    # One pass computes the daily aggregates and detects dense series. Only those need per-minute aggregates.
    facts = facts.where(col(time).isNotNull())
    probe_times = probes.select(*keys, time).dropna().distinct()
    block_aggs = checkpoint(count_daily_rows(facts, keys, time, *agg_exprs))
    dense_hashes = find_dense_series(
        block_aggs.unionByName(
            count_daily_rows(probes, keys, time), allowMissingColumns=True
        ),
        keys,
    )
    block_expr = time_block_expr(dense_hashes, keys, time)
    facts = facts.withColumn(BLOCK_COLUMN, block_expr)
    probe_times = probe_times.withColumn(BLOCK_COLUMN, block_expr)
    if dense_hashes:
        block_aggs = facts.groupBy(*keys, BLOCK_COLUMN).agg(*agg_exprs)

    # Shift by one block, since a block's aggregates only apply from the adjacent block onwards.
    effective_block = col(BLOCK_COLUMN) + (-1 if forward else 1)
    shifted_aggs = block_aggs.select(
        *keys, effective_block.alias(BLOCK_COLUMN), *aggregates
    )
    probed_blocks = probe_times.select(*keys, BLOCK_COLUMN).distinct()
    carry_in_aggs = with_running_aggregates(
        probed_blocks, shifted_aggs, list(keys), sort_order(BLOCK_COLUMN)
    )

    # Only blocks containing a probe need per-timestamp detail. Carry-in rows have a null time and sort first.
    timestamp_aggs = (
        facts.join(probed_blocks, [*keys, BLOCK_COLUMN], "semi")
        .groupBy(*keys, time)
        .agg(*agg_exprs)
    )
    partial_aggs = timestamp_aggs.withColumn(BLOCK_COLUMN, block_expr).unionByName(
        carry_in_aggs, allowMissingColumns=True
    )
    time_order = desc_nulls_first(time) if forward else asc_nulls_first(time)
    probe_aggs = with_running_aggregates(
        probe_times, partial_aggs, [*keys, BLOCK_COLUMN], time_order
    )
    return probes.join(probe_aggs.drop(BLOCK_COLUMN), [*keys, time], "left")


def aggregate_between(
    intervals: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    start: Column,
    end: Column,
    sums: Sequence[str] = (),
    first: Sequence[str] = (),
) -> DataFrame:
    """Add to each interval the aggregates of its key's facts with ``time`` from ``start`` to ``end``, inclusive.

    ``intervals`` must have no duplicate rows, and a null ``end`` means open-ended. The result has
    ``match_count``, the sum of each column in ``sums`` (0 without matches) and, as ``first_<name>``, each
    column in ``first`` from the earliest match. Ties are broken by the lowest values of those columns.
    """
    sums = ["match_count", *sums]
    aggregates = dict.fromkeys(sums, F.sum) | {"_first": F.min}
    first_struct = struct(col(time).alias("_at"), *first)
    facts = facts.withColumns({"match_count": lit(1), "_first": first_struct})

    # An interval's sum is the suffix sum at its start minus the suffix sum just after its end.
    exclusive_end = when(end.isNotNull(), greatest(end + ONE_MICROSECOND, start))
    endpoints = array(
        struct(start.alias(time), lit(1).alias("_sign")),
        struct(exclusive_end.alias(time), lit(-1).alias("_sign")),
    )
    suffix_aggs = aggregate_as_of(
        intervals.select("*", inline(endpoints)),
        facts,
        keys,
        time,
        aggregates,
        forward=True,
    )
    interval_aggs = suffix_aggs.groupBy(*intervals.columns).agg(
        *[coalesce_zero(F.sum(col(name) * col("_sign"))).alias(name) for name in sums],
        F.min("_first").alias("_first"),
    )
    has_match = col("match_count") > 0
    first_exprs = {
        f"first_{name}": when(has_match, col("_first")[name]) for name in first
    }
    return interval_aggs.withColumns(first_exprs).drop("_first")
