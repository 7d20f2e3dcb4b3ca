"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned, sorted and numbered in parallel; each partition is then offset by the
total of the preceding partitions. The partitioned data is checkpointed because Spark samples the
range boundaries, and the counting and numbering passes must see the same partitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from sunledger.functions.clock import ColumnOrName
from sunledger.scratch import checkpoint
from sunledger.settings import get_default_task_count

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based ``row_no`` column, ordered by ``order_by`` and restarting for each ``within`` group.

    ``order_by`` should have no ties. A large group can span several partitions, so it does not cause skew.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned_df = checkpoint(
        _range_partition_and_sort(df, [*within, *order_by]).withColumn(
            "_position", position
        )
    )
    if not within:
        row_no = _partition_weight_offset(partitioned_df, lit(1)) + col("_position") + 1
        return partitioned_df.select(row_no.alias("row_no"), *df.columns)

    # Only the first group in a partition can have rows in earlier partitions.
    offsets = _collect_partition_row_offsets(partitioned_df, within)
    local_row_no = row_number().over(
        Window.partitionBy("_range", *within).orderBy("_position")
    )
    row_no = local_row_no + when(
        local_row_no == col("_position") + 1, _value_for_partition(offsets)
    ).otherwise(0)
    num_partitions = max(len(offsets), get_default_task_count(df.sparkSession))
    return partitioned_df.repartitionById(num_partitions, "_range").select(
        row_no.alias("row_no"), *df.columns
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], **weights: Column
) -> DataFrame:
    """Add the cumulative sum of each named integer weight, ordered by ``order_by`` and including the current row."""
    partitioned_df = checkpoint(_range_partition_and_sort(df, order_by))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: _partition_weight_offset(partitioned_df, weight)
        + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    return partitioned_df.withColumns(totals).drop("_range")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
    )


def _partition_weight_offset(partitioned_df: DataFrame, weight: Column) -> Column:
    """Return the total weight of all preceding partitions. Collects only one value per partition to the driver."""
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )
    return _value_for_partition(offsets)


def _collect_partition_row_offsets(
    partitioned_df: DataFrame, within: Sequence[str]
) -> list[int]:
    """For each partition, count its first group's rows in earlier partitions. Collects one row per partition."""
    group_stats = partitioned_df.groupBy("_range", struct(*within).alias("group")).agg(
        F.min("_position").alias("start"), count("*").alias("rows")
    )
    boundary_groups = group_stats.groupBy("_range").agg(
        min_by("group", "start"), max_by("group", "start"), max_by("rows", "start")
    )
    offsets, prev_group, prev_count = {}, None, 0
    for partition_id, first_group, last_group, last_count in sorted(
        boundary_groups.collect()
    ):
        offsets[partition_id] = prev_count if first_group == prev_group else 0
        prev_group = last_group
        prev_count = last_count + (
            offsets[partition_id] if first_group == last_group else 0
        )
    return [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]


def _value_for_partition(values: list[int]) -> Column:
    return get(from_json(lit(json.dumps(values)), "array<bigint>"), col("_range"))
