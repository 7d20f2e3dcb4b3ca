"""Sessionize offline readings into outage alerts, one per burst.

Spark's session windows require either a watermark, which would drop late readings, or rewriting
every session on each trigger. Instead, each micro-batch is aggregated into short bursts, which are
merged with overlapping or nearby stored alerts. A late burst can extend an alert or merge two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import month_start, time_bucket_index
from sunledger.functions.readings import is_offline
from sunledger.schemas import LONG, READING_KEY, TIMESTAMP, build_schema
from sunledger.scratch import written
from sunledger.sources.stored_table import StoredTable
from sunledger.sources.warehouse import (
    MONTH_PARTITION_COLUMN,
    Warehouse,
    partition_by_month,
)
from sunledger.streaming.batches import start, with_cached_batch

ALERTS = build_schema(
    system_id=LONG,
    first_offline_at=TIMESTAMP,
    last_offline_at=TIMESTAMP,
    offline_readings=LONG,
)
_ALERT_KEY = ["system_id", "first_offline_at"]


def alerts_table(store: Warehouse) -> StoredTable:
    """Return the outage alerts table. Each row records the ``batch_id`` that last updated it."""
    return store.table(
        "outage_alerts",
        build_schema(ALERTS, batch_id=LONG),
        _ALERT_KEY,
        partition_by_month("last_offline_at"),
    )


def start_outage_alerts(
    readings: DataFrame,
    store: Warehouse,
    every: str | None = None,
    max_gap: timedelta = timedelta(minutes=90),
) -> StreamingQuery:
    """Start the outage alerts query. Consecutive offline readings at most ``max_gap`` apart share an alert."""
    table = alerts_table(store)

    @with_cached_batch
    def write_batch(offline_readings: DataFrame, batch_id: int) -> None:
        first_month = offline_readings.agg(
            month_start(F.min("measured_on") - max_gap)
        ).first()[0]
        existing = table.read_for_update(
            col(MONTH_PARTITION_COLUMN) >= lit(first_month)
        )
        # Upserts are atomic, so any row with this batch id means the whole batch has already been applied.
        if not existing.where(col("batch_id") == batch_id).isEmpty():
            return
        bursts = _aggregate_offline_bursts(offline_readings, max_gap).withColumn(
            "batch_id", lit(batch_id)
        )
        sessionized = _with_alert_id(
            existing.join(bursts, "system_id", "semi").unionByName(bursts), max_gap
        )
        latest_batch_id = F.max("batch_id").over(
            Window.partitionBy("system_id", "alert")
        )
        with written(
            sessionized.withColumn("changed", latest_batch_id == batch_id).where(
                "changed"
            )
        ) as intervals:
            merged = intervals.groupBy("system_id", "alert").agg(
                F.min("first_offline_at").alias("first_offline_at"),
                F.max("last_offline_at").alias("last_offline_at"),
                F.sum("offline_readings").alias("offline_readings"),
                F.max("batch_id").alias("batch_id"),
            )
            table.upsert(
                merged, _ALERT_KEY, removed=intervals.where(col("batch_id") < batch_id)
            )

    return start(
        readings.where(is_offline()).select(*READING_KEY), table, write_batch, every
    )


def _aggregate_offline_bursts(
    offline_readings: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Aggregate offline readings into one burst per system and ``max_gap`` time bucket.

    Readings in one bucket always share an alert, so even a high-frequency logger needs only one row per bucket.
    """
    return (
        offline_readings.groupBy("system_id", time_bucket_index("measured_on", max_gap))
        .agg(
            F.min("measured_on").alias("first_offline_at"),
            F.max("measured_on").alias("last_offline_at"),
            count("*").alias("offline_readings"),
        )
        .select(*ALERTS.names)
    )


def _with_alert_id(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Assign the same ``alert`` id to a system's intervals that overlap or are at most ``max_gap`` apart."""
    system_window = Window.partitionBy("system_id").orderBy("first_offline_at")
    max_previous_end = F.max("last_offline_at").over(
        system_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn(
        "opens_alert", col("first_offline_at") - max_previous_end > max_gap
    ).withColumn("alert", count_if("opens_alert").over(system_window))
