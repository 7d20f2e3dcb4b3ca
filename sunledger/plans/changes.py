"""Deduplication and change detection for upserting incoming data into stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_add,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from sunledger.functions.clock import date_of, month_start, year_and_month
from sunledger.operators.lookup import filter_by_keys, broadcast_if_small
from sunledger.schemas import INCIDENT_UPDATES, READING_KEY, READINGS, SYSTEMS
from sunledger.sources.logger_files import LINE_ORDER

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
CONFLICT = "conflict"

# A monthly report is first generated this many days after the month ends.
REPORT_DELAY_DAYS = 2


def get_latest_per_key(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the last row by ``order_by`` for each key. Partial aggregation drops older rows before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*df.columns)


def deduplicate_by_latest_delivery(readings: DataFrame) -> DataFrame:
    """Keep one reading per system and timestamp, preferring the latest delivery, then greatest path, then last line."""
    return get_latest_per_key(
        readings, READING_KEY, ["received_at", *LINE_ORDER]
    ).select(*READINGS.names)


def with_known_flag(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a ``known`` flag for keys that are already stored. Only stored rows for the incoming days are shuffled."""
    candidate_keys = filter_by_keys(
        stored.select(*READING_KEY),
        incoming,
        "system_id",
        unix_date(date_of("measured_on")),
    )
    existing_keys = candidate_keys.distinct().withColumn("known", lit(True))
    return incoming.join(existing_keys, READING_KEY, "left").fillna(False, ["known"])


def count_new_and_existing_keys(incoming: DataFrame) -> DataFrame:
    """Count inserted and updated keys per system and month, given the output of ``with_known_flag``."""
    return incoming.groupBy("system_id", *year_and_month("measured_on")).agg(
        count_if(~col("known")).alias("inserted_keys"),
        count_if("known").alias("updated_keys"),
    )


def is_late_arrival() -> Column:
    """Return whether a reading arrived after the first report for its month was generated."""
    first_report_date = date_add(
        add_months(month_start("measured_on"), 1), REPORT_DELAY_DAYS
    )
    return col("received_at") >= first_report_date.cast("timestamp_ntz")


def compute_ticket_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the tickets changed by a feed as ``before`` and ``after`` structs; ``before`` is null for new tickets.

    The latest update per ticket is used, with ties broken by the later position in the feed. It must be
    newer than the stored ticket's version, so duplicate and stale updates are ignored.
    """
    version_cols = ["updated_at", "update_id"]

    def to_versioned_struct(tickets: DataFrame, name: str) -> DataFrame:
        ticket_struct = struct(*INCIDENT_UPDATES.names)
        return tickets.select(
            "ticket_id",
            ticket_struct.alias(name),
            struct(*version_cols).alias(f"{name}_version"),
        )

    affected_tickets = stored.join(
        broadcast_if_small(updates.select("ticket_id").distinct()), "ticket_id", "semi"
    )
    return (
        to_versioned_struct(
            get_latest_per_key(updates, ["ticket_id"], version_cols), "after"
        )
        .join(to_versioned_struct(affected_tickets, "before"), "ticket_id", "left")
        .where(
            col("before.update_id").isNull()
            | (col("after_version") > col("before_version"))
        )
        .select("before", "after")
    )


def compute_catalog_changes(systems: DataFrame, export: DataFrame) -> DataFrame:
    """Return the merged record and merge ``action`` for every system in either table.

    An id with differing records in the export is a ``conflict``, and one absent from the export is ``missing``.
    Both keep the stored record, so systems are never deleted.
    """
    attributes = struct(*SYSTEMS.names[1:])
    stored = systems.select("system_id", attributes.alias("old"))
    incoming = export.groupBy("system_id").agg(
        F.min(attributes).alias("new"), F.max(attributes).alias("rival")
    )
    old, new = col("old"), col("new")
    action = (
        when(new != col("rival"), CONFLICT)
        .when(new.isNull(), "missing")
        .when(old.isNull(), INSERTED)
        .when(new != old, UPDATED)
        .otherwise("unchanged")
    )
    return (
        stored.join(incoming, "system_id", "full")
        .withColumn("action", action)
        .withColumn(
            "result", when(col("action").isin(INSERTED, UPDATED), new).otherwise(old)
        )
        .select("system_id", "result.*", "action")
    )
