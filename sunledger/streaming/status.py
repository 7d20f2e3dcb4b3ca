"""Streaming fleet status: monthly compliance, sliding-window uptime and the latest reading per system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import hours_between, period
from sunledger.functions.readings import is_offline, is_online, status_label
from sunledger.operators.lookup import skew_safe_join
from sunledger.plans.compliance import compliance_summary, monthly_performance
from sunledger.policy import DEFAULT_POLICY, CompliancePolicy
from sunledger.schemas import (
    BOOLEAN,
    COMPLIANCE_SUMMARY,
    DOUBLE,
    LONG,
    MONTH_KEY,
    TIMESTAMP,
    build_schema,
)
from sunledger.scratch import written
from sunledger.sources.stored_table import StoredTable
from sunledger.sources.warehouse import Warehouse, partition_by_month, with_hash_buckets
from sunledger.streaming.batches import increment_counts, start, start_upsert_stream

UPTIME_WINDOWS_SCHEMA = build_schema(
    system_id=LONG,
    window_start=TIMESTAMP,
    reading_count=LONG,
    uptime_pct=DOUBLE,
    below_sla=BOOLEAN,
)
_WINDOW_KEY = ["system_id", "window_start"]


def compliance_summary_table(store: Warehouse) -> StoredTable:
    return store.table(
        "compliance_summary",
        COMPLIANCE_SUMMARY,
        ["system_id"],
        partition_by_month(period()),
    )


def uptime_windows_table(store: Warehouse) -> StoredTable:
    schema = build_schema(UPTIME_WINDOWS_SCHEMA, online_count=LONG, batch_id=LONG)
    return with_hash_buckets(
        store.table(
            "uptime_windows", schema, _WINDOW_KEY, partition_by_month("window_start")
        ),
        "system_id",
    )


def last_readings_table(store: Warehouse) -> StoredTable:
    return store.table(
        "last_readings",
        build_schema(system_id=LONG, last_measured_on=TIMESTAMP, offline=BOOLEAN),
    )


def start_compliance_summary(
    readings: DataFrame,
    contracts: DataFrame,
    store: Warehouse,
    every: str | None = None,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Upsert the monthly compliance summary using the batch plan. A late reading updates its month."""
    summary = compliance_summary(
        monthly_performance(readings, policy), contracts, policy
    )
    return start_upsert_stream(
        summary, compliance_summary_table(store), MONTH_KEY, every
    )


def start_uptime_windows(
    readings: DataFrame,
    contracts: DataFrame,
    store: Warehouse,
    every: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain uptime per sliding window and flag windows below the contract's SLA.

    Any window can receive late data, so the counts are kept in the target table instead of Spark's state store.
    """
    table = uptime_windows_table(store)
    sla_targets = contracts.select("system_id", "uptime_sla_pct")

    def with_sla_status(counts: DataFrame) -> DataFrame:
        uptime = col("online_count") / col("reading_count")
        below_sla = uptime < col("uptime_sla_pct")
        return skew_safe_join(counts, sla_targets).withColumns(
            {"uptime_pct": uptime, "below_sla": below_sla}
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        windows = batch.groupBy(
            "system_id",
            window("measured_on", length, slide)["start"].alias("window_start"),
        )
        counts = windows.agg(
            count("*").alias("reading_count"),
            count_if(is_online()).alias("online_count"),
        )
        with written(counts) as deltas:
            increment_counts(table, deltas, _WINDOW_KEY, batch_id, with_sla_status)

    return start(readings, table, write_batch, every)


def start_last_readings(
    readings: DataFrame, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each system's latest reading timestamp and whether any reading at that timestamp was offline."""
    latest = F.max("measured_on")
    latest_offline = F.max(when(is_offline(), col("measured_on")))
    last_readings = readings.groupBy("system_id").agg(
        latest.alias("last_measured_on"),
        latest.eqNullSafe(latest_offline).alias("offline"),
    )
    return start_upsert_stream(
        last_readings, last_readings_table(store), ["system_id"], every
    )


def classify_system_states(
    last_readings: DataFrame, silent_after_hrs: float = 24
) -> DataFrame:
    """Classify each system as ``online``, ``offline`` or ``silent``, as of the fleet's latest reading.

    ``silent_hrs`` increases even when a system sends no rows, so it is computed at read time.
    """
    fleet_latest = last_readings.agg(F.max("last_measured_on")).scalar()
    state = when(col("silent_hrs") > silent_after_hrs, "silent").otherwise(
        status_label(col("offline"))
    )
    return last_readings.withColumn(
        "silent_hrs", hours_between("last_measured_on", fleet_latest)
    ).select("system_id", "last_measured_on", "silent_hrs", state.alias("system_state"))
