"""As-of and range joins that match tickets to readings and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide

from sunledger.functions.clock import ONE_MICROSECOND, hours_between
from sunledger.functions.readings import is_offline, status_label
from sunledger.operators.asof import aggregate_as_of, aggregate_between
from sunledger.scratch import checkpoint

# Offline readings within this window before a ticket's creation are treated as its cause.
FAULT_LOOKBACK = timedelta(hours=2)


def ticket_last_reading(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each ticket to its system's latest reading at or before its creation, with no age limit.

    If several readings share that timestamp, the maximum power is used and the status is offline if any is offline.
    """
    tickets = incidents.select("ticket_id", "system_id", "created_at")
    states = readings.select(
        "system_id",
        col("measured_on").alias("created_at"),
        struct("measured_on", "ac_power").alias("output"),
        struct("measured_on", is_offline().alias("offline")).alias("state"),
    )
    return aggregate_as_of(
        tickets, states, ["system_id"], "created_at", {"output": F.max, "state": F.max}
    ).select(
        "ticket_id",
        "system_id",
        col("state.measured_on").alias("last_measured_on"),
        hours_between("state.measured_on", "created_at").alias("age_hrs"),
        "output.ac_power",
        status_label(col("state.offline")).alias("reading_status"),
    )


def ticket_downtime(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Count total and offline readings from each ticket's creation up to, but excluding, its resolution (if any)."""
    ticket_counts = aggregate_between(
        incidents.select("ticket_id", "system_id", "created_at", "resolved_at"),
        readings.select(
            "system_id",
            "measured_on",
            is_offline().cast("int").alias("offline_readings"),
        ),
        keys=["system_id"],
        time="measured_on",
        start=col("created_at"),
        end=col("resolved_at") - ONE_MICROSECOND,
        sums=["offline_readings"],
    )
    return ticket_counts.select(
        "ticket_id",
        "system_id",
        col("match_count").alias("reading_count"),
        "offline_readings",
        try_divide("offline_readings", "match_count").alias("offline_share"),
    )


def ticket_fault_match(
    incidents: DataFrame,
    offline_readings: DataFrame,
    lookback: timedelta = FAULT_LOOKBACK,
) -> DataFrame:
    """Return tickets created at most ``lookback`` after an offline reading of their system.

    Each row includes the number of matching readings and the earliest one's timestamp.
    """
    ticket_counts = aggregate_between(
        incidents.select("ticket_id", "system_id", "created_at"),
        offline_readings.select("system_id", col("measured_on").alias("offline_at")),
        keys=["system_id"],
        time="offline_at",
        start=col("created_at") - lookback,
        end=col("created_at"),
        first=["offline_at"],
    )
    return ticket_counts.where(col("match_count") > 0).withColumnRenamed(
        "match_count", "offline_readings"
    )


def outage_ticket_match(
    outages: DataFrame, incidents: DataFrame, grace: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Match each outage to the tickets created from its start until ``grace`` after its last offline reading."""
    outage_counts = aggregate_between(
        checkpoint(outages.select("system_id", "started_at", "last_offline_at")),
        incidents.select("system_id", "created_at", "ticket_id"),
        keys=["system_id"],
        time="created_at",
        start=col("started_at"),
        end=col("last_offline_at") + grace,
        first=["created_at", "ticket_id"],
    )
    return outage_counts.select(
        "system_id",
        "started_at",
        "last_offline_at",
        col("match_count").alias("ticket_count"),
        "first_ticket_id",
        hours_between("started_at", "first_created_at").alias("detection_hrs"),
    )
