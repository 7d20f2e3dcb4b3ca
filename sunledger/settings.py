"""Tuning settings read from the Spark session config. They affect how work is partitioned, never the results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class IntSetting(NamedTuple):
    """An integer session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which a per-system table is broadcast.
BROADCAST_LIMIT_BYTES = IntSetting("spark.sunledger.broadcastLimitBytes", 64 << 20)

# A time series with more rows than this on any day is sorted in hour or minute partitions instead of daily ones.
DENSE_DAY_ROWS = IntSetting("spark.sunledger.denseDayRows", 100_000)

# Target number of readings per sort or aggregation task. Larger inputs increase the task count, not the task size.
ROWS_PER_TASK = IntSetting("spark.sunledger.rowsPerTask", 1_000_000)

# Raw files larger than this are divided into splits and read by multiple tasks.
FILE_SPLIT_BYTES = IntSetting("spark.sunledger.filePieceBytes", 1 << 20)

# Number of system or ticket buckets in a new table, so that an update rewrites only the affected buckets.
# Existing tables keep their original bucket count. Choose it so that each bucket holds a few files per month.
NUM_BUCKETS = IntSetting("spark.sunledger.buckets", 8)

# Number of systems from one site that are compared pairwise in a single in-memory tile.
OVERLAP_TILE_SIZE = IntSetting("spark.sunledger.overlapTileSize", 1024)


def get_default_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose size in bytes is a poor predictor of its cost."""
    return max(spark.sparkContext.defaultParallelism, 2)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count at which each partition of ``df`` fits in memory, ignoring the shuffle partition setting."""
    spark = df.sparkSession
    return max(
        get_default_task_count(spark), math.ceil(df.count() / ROWS_PER_TASK.of(spark))
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing parallelism to a few tasks per core within the block, unless it is already configured.

    By default Spark launches one task per path, and the task's overhead in time and result size exceeds the listing's.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, 4 * get_default_task_count(spark))
    try:
        yield
    finally:
        spark.conf.unset(key)
