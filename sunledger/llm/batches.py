"""Helpers for running Python functions over Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")

MAX_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as an Arrow UDF."""
    _limit_batch_size(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    # Marking the UDF nondeterministic stops the optimizer from inlining it into every expression that uses its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with any callable. The caller is responsible for bounding the group size."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(key).applyInArrow(apply, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory(*args)`` once per Python worker.

    ``args`` must be plain data and are broadcast. Workers reuse broadcast values across tasks, so the result is
    cached inside the broadcast value.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it. Spark's default suits narrow rows, not documents."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(MAX_BATCH_BYTES))
