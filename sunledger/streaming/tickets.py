"""Streaming ticket jobs: monthly metrics and matching of tickets to preceding faults."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    explode,
    lit,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import period, time_bucket_index, year_and_month
from sunledger.functions.readings import is_offline
from sunledger.functions.tickets import SLA_OBLIGATIONS, is_open
from sunledger.operators.lookup import skew_safe_join
from sunledger.plans.changes import compute_ticket_changes
from sunledger.plans.compliance import with_time_limits
from sunledger.plans.ticket_evidence import FAULT_LOOKBACK, ticket_fault_match
from sunledger.schemas import (
    LONG,
    MONTH_KEY,
    STRING,
    TICKET_METRICS,
    TIMESTAMP,
    build_schema,
)
from sunledger.scratch import written
from sunledger.sources.stored_table import StoredTable
from sunledger.sources.warehouse import Warehouse, partition_by_month, with_hash_buckets
from sunledger.streaming.batches import (
    increment_counts,
    get_batch_key,
    checkpoint_location,
    start,
    with_cached_batch,
)


def ticket_metrics_table(store: Warehouse) -> StoredTable:
    schema = build_schema(
        TICKET_METRICS, response_breaches=LONG, resolution_breaches=LONG, batch_id=LONG
    )
    return store.table(
        "ticket_metrics", schema, ["system_id"], partition_by_month(period())
    )


def ticket_fault_matches_table(store: Warehouse) -> StoredTable:
    schema = build_schema(
        ticket_id=STRING,
        system_id=LONG,
        created_at=TIMESTAMP,
        offline_readings=LONG,
        first_offline_at=TIMESTAMP,
    )
    return with_hash_buckets(
        store.table(
            "ticket_fault_matches", schema, split_by=partition_by_month("created_at")
        ),
        "system_id",
    )


def start_ticket_metrics(
    updates: DataFrame, contracts: DataFrame, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply a change feed to the tickets table and incrementally update the monthly metrics.

    The tickets table is seeded by ``copy_tickets``. The first run initializes the metrics from it; after that,
    this job must be the table's only writer.
    """
    tickets = store.versioned_incidents.recover().require()
    metrics = ticket_metrics_table(store)
    if not checkpoint_location(metrics).exists():
        metrics.replace(
            _with_breach_rates(
                _compute_count_deltas(
                    tickets.read().withColumn("sign", lit(1)), contracts
                )
            )
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with written(
            compute_ticket_changes(tickets.folder_mates(batch), batch)
        ) as changes:
            preimages = changes.where(col("before").isNotNull()).select(
                "before.*", lit(-1).alias("sign")
            )
            postimages = changes.select("after.*", lit(1).alias("sign"))
            # Write the metrics first: once the tickets are upserted, a retried batch finds no changes.
            with written(
                _compute_count_deltas(preimages.unionByName(postimages), contracts)
            ) as deltas:
                increment_counts(
                    metrics, deltas, MONTH_KEY, batch_id, _with_breach_rates
                )
            tickets.upsert(postimages, ["ticket_id"])

    return start(updates, metrics, write_batch, every)


def _compute_count_deltas(tickets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return count deltas per system and month. A ``sign`` of 1 adds a ticket and -1 retracts it."""
    conditions = {"total_incidents": lit(True), "open_incidents": is_open()}
    conditions |= {f"{sla.name}_breaches": sla.breached() for sla in SLA_OBLIGATIONS}
    sums = [
        F.sum(when(condition, col("sign")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        with_time_limits(tickets, contracts)
        .groupBy("system_id", *year_and_month("created_at"))
        .agg(*sums)
    )


def _with_breach_rates(counts: DataFrame) -> DataFrame:
    total = col("total_incidents")
    return counts.withColumns(
        {
            f"{sla.name}_breach_rate": col(f"{sla.name}_breaches") / total
            for sla in SLA_OBLIGATIONS
        }
    )


def start_fault_matches(
    tickets: DataFrame,
    readings: DataFrame,
    store: Warehouse,
    every: str | None = None,
    lookback: timedelta = FAULT_LOOKBACK,
) -> StreamingQuery:
    """Join new tickets to offline readings in the preceding ``lookback`` window, regardless of arrival order.

    A stream-stream join would emit every pair and, without a watermark, keep both streams in state indefinitely.
    Instead, both are appended to one event log, and each batch recomputes only the tickets near its events.
    """
    schema = build_schema(system_id=LONG, at=TIMESTAMP, ticket_id=STRING)
    event_log = store.table(
        "ticket_fault_log", schema, ["system_id", "at"], partition_by_month("at")
    )
    matches = ticket_fault_matches_table(store)
    events = tickets.select(
        "system_id", col("created_at").alias("at"), "ticket_id"
    ).unionByName(
        readings.where(is_offline()).select(
            "system_id", col("measured_on").alias("at")
        ),
        allowMissingColumns=True,
    )

    @with_cached_batch
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        event_log.append(batch, get_batch_key(matches, batch_id))
        event_time = col("at")
        bucket = time_bucket_index("at", lookback)
        is_ticket = col("ticket_id").isNotNull()

        # An event affects tickets in its own time bucket and the next, and those tickets look back one bucket.
        join_key = concat_ws("|", "system_id", "slot").alias("place")
        buckets = batch.select(
            "system_id",
            posexplode(sequence(bucket - 1, bucket + 1)).alias("step", "slot"),
        )
        bucket_keys = buckets.groupBy(join_key).agg(
            bool_or(col("step") > 0).alias("is_concerned")
        )
        date_range = sequence(
            (event_time - 2 * lookback).cast("date"),
            (event_time + 2 * lookback).cast("date"),
        )
        pruned_log = event_log.folder_mates(
            batch.select(explode(date_range).alias("at"))
        ).withColumn("slot", bucket)
        with written(
            skew_safe_join(
                pruned_log.select(*schema.names, join_key), bucket_keys, "place"
            ).drop("place")
        ) as nearby_events:
            affected_tickets = nearby_events.where(
                is_ticket & col("is_concerned")
            ).withColumnRenamed("at", "created_at")
            faults = nearby_events.where(~is_ticket).select(
                "system_id", event_time.alias("measured_on")
            )
            with written(
                ticket_fault_match(affected_tickets, faults, lookback)
            ) as updated_matches:
                matches.upsert(updated_matches, ["ticket_id"])

    return start(events, matches, write_batch, every)
