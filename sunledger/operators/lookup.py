"""Skew-safe joins between unaggregated facts and a dimension table with one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from sunledger.functions.numeric import coalesce_zero
from sunledger.settings import BROADCAST_LIMIT_BYTES, get_default_task_count

# A key with at least this share of the fact rows is a hot key, too large to shuffle to a single task.
HOT_KEY_SHARE = 0.001
_SALTS_PER_TASK = 16


def skew_safe_join(
    facts: DataFrame, dimension: DataFrame, key: str = "system_id", how: str = "inner"
) -> DataFrame:
    """Inner or left join facts to a dimension without sending all rows of a hot key to one task.

    The dimension grows with the fleet, so its size is estimated first. Within the broadcast limit it is
    broadcast and no facts are shuffled. Otherwise only its hot-key rows are broadcast (at most
    1 / HOT_KEY_SHARE of them), and the remaining keys go through an evenly balanced shuffle join.
    """
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), key, how)

    hot_keys = facts.select(key).dropna().freqItems([key], HOT_KEY_SHARE).first()[0]
    is_hot_key = col(key).isNotNull() & col(key).isin(hot_keys)
    hot_joined = facts.where(is_hot_key).join(
        broadcast(dimension.where(is_hot_key)), key, how
    )
    return hot_joined.unionByName(facts.where(~is_hot_key).join(dimension, key, how))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is within the broadcast limit."""
    return broadcast(df) if is_broadcastable(df) else df


def is_broadcastable(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES.of(df.sparkSession)


def filter_by_keys(
    facts: DataFrame, keys_df: DataFrame, *key_cols: Column | str
) -> DataFrame:
    """Return the facts that match a row of ``keys_df`` on ``key_cols``, which hold numbers, dates or folder names.

    Uses ``skew_safe_join``, so no facts are shuffled while the key set is small enough to broadcast.
    """
    composite_key = concat_ws("|", *key_cols)
    distinct_keys = keys_df.select(composite_key.alias("_key")).distinct()
    return skew_safe_join(
        facts.withColumn("_key", composite_key), distinct_keys, "_key"
    ).drop("_key")


def salted_join(
    df: DataFrame, dimension: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join, salting the key with a hash of ``spread_by`` to spread its rows across tasks.

    Needs no broadcast, and suits joining an aggregate back to its source, which Spark's skew join handling skips.
    Each ``dimension`` row is replicated only for the salts that occur with its key. ``df`` is evaluated twice.
    """
    num_salts = _SALTS_PER_TASK * get_default_task_count(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_dimension = salted_df.select(key, "_salt").distinct().join(dimension, key)
    return salted_df.join(salted_dimension, [key, "_salt"], how).drop("_salt")


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size: 8 bytes per field, 16 per row, plus string bytes. Arrays are measured as strings."""
    string_bytes = [
        coalesce_zero(octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    string_bytes += [
        coalesce_zero(octet_length(col(name).cast("string"))) for name in array_cols
    ]
    row_bytes = sum(string_bytes, lit(8 * (len(df.columns) + 2)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
