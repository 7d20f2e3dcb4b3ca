"""Service desk metrics: ticket validation, backlog, overdue tickets, service levels and repeat faults."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from sunledger.functions.clock import (
    ONE_MICROSECOND,
    date_of,
    hours_between,
    timestamp_ntz_literal,
)
from sunledger.functions.numeric import fraction_where
from sunledger.functions.tickets import SLA_OBLIGATIONS, RESOLUTION_SLA, is_open
from sunledger.operators.asof import aggregate_as_of
from sunledger.operators.quantiles import exact_quantiles
from sunledger.plans.compliance import with_time_limits
from sunledger.policy import CATEGORIES, OPEN, RESOLVED, SEVERITIES

OTHER_SEVERITY = "other"

# Maps each breakdown in the service level table to its grouping columns.
GROUPING_SETS = {
    "both": ("severity", "category"),
    "severity": ("severity",),
    "category": ("category",),
    "all": (),
}


def ticket_validation(incidents: DataFrame) -> DataFrame:
    """Return one row per ticket and failed check: unknown values, out-of-order timestamps or inconsistent status."""

    def is_unknown(col_name: str, allowed_values: tuple[str, ...]) -> Column:
        return col(col_name).isNull() | ~col(col_name).isin(*allowed_values)

    created = col("created_at")
    responded = col("responded_at")
    resolved = col("resolved_at")
    checks = {
        "unknown_severity": is_unknown("severity", SEVERITIES),
        "unknown_category": is_unknown("category", CATEGORIES),
        "unknown_status": is_unknown("status", (OPEN, RESOLVED)),
        "response_before_creation": responded < created,
        "resolution_before_creation": resolved < created,
        "resolution_before_response": resolved < responded,
        "resolved_without_time": (col("status") == RESOLVED) & resolved.isNull(),
        "open_with_resolution": is_open() & resolved.isNotNull(),
    }
    problems = array_compact(
        array(*[when(failed, problem) for problem, failed in checks.items()])
    )
    return incidents.select(
        "ticket_id", "system_id", explode(problems).alias("problem")
    )


def ticket_backlog(incidents: DataFrame) -> DataFrame:
    """Count opened, closed and outstanding tickets per severity for every date from the first ticket to the last.

    The close date is clamped to be no earlier than the open date, so the backlog is never negative.
    """
    severity = when(col("severity").isin(*SEVERITIES), col("severity")).otherwise(
        OTHER_SEVERITY
    )
    opened_on = date_of("created_at")
    closed_on = when(
        col("resolved_at").isNotNull(), greatest(opened_on, date_of("resolved_at"))
    )
    events = incidents.select(
        severity.alias("severity"),
        posexplode(array(opened_on, closed_on)).alias("move", "backlog_date"),
    )
    date_spine = (
        incidents.select(
            explode(sequence(F.min(opened_on), F.max(opened_on))).alias("backlog_date")
        )
        .withColumn("severity", explode(lit([*SEVERITIES, OTHER_SEVERITY])))
        .withColumn("is_listed", lit(True))
    )
    cumulative_window = Window.partitionBy("severity").orderBy("backlog_date")
    return (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("backlog_date", "severity")
        .agg(
            count_if(col("move") == 0).alias("opened"),
            count_if(col("move") == 1).alias("closed"),
            bool_or("is_listed").alias("is_listed"),
        )
        .where("is_listed")
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
        .drop("is_listed")
    )


def overdue_tickets(
    incidents: DataFrame, contracts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return one row per open ticket and SLA obligation that is still pending after its deadline.

    The report does not count these as breaches. ``as_of`` defaults to the creation time of the newest ticket.
    """
    as_of_ts = (
        incidents.agg(F.max("created_at")).scalar()
        if as_of is None
        else timestamp_ntz_literal(as_of)
    )
    sla_structs = [
        struct(
            lit(sla.name).alias("duty"),
            sla.due_at().alias("due_at"),
            col(sla.done_at).alias("done_at"),
        )
        for sla in SLA_OBLIGATIONS
    ]
    return (
        with_time_limits(incidents.where(is_open()), contracts)
        .select("ticket_id", "system_id", inline(array(*sla_structs)))
        .withColumn("overdue_hrs", hours_between("due_at", as_of_ts))
        .where(col("done_at").isNull() & (col("overdue_hrs") > 0))
        .drop("done_at")
    )


def ticket_service_levels(incidents: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute breach rates and exact median and p90 resolution hours by severity and category, with subtotals."""
    group_keys = [
        struct(
            lit(breakdown).alias("breakdown"),
            *[
                when(lit(col_name in group_cols), col(col_name)).alias(col_name)
                for col_name in GROUPING_SETS["both"]
            ],
        )
        for breakdown, group_cols in GROUPING_SETS.items()
    ]
    tickets = (
        with_time_limits(incidents, contracts)
        .withColumns(
            {
                "hours": RESOLUTION_SLA.hours_taken(),
                **{sla.name: sla.breached() for sla in SLA_OBLIGATIONS},
            }
        )
        .withColumn("group", explode(array(*group_keys)))
    )
    breach_rates = tickets.groupBy("group").agg(
        count("*").alias("ticket_count"),
        *[
            fraction_where(col(sla.name)).alias(f"{sla.name}_breach_rate")
            for sla in SLA_OBLIGATIONS
        ],
    )
    quantiles = exact_quantiles(
        tickets,
        ["group"],
        "hours",
        {"median_resolution_hrs": 0.5, "p90_resolution_hrs": 0.9},
    )
    return (
        breach_rates.join(quantiles, "group", "left")
        .select("group.*", "*")
        .drop("group", "value_count")
    )


def repeat_faults(
    incidents: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find tickets created at most ``within`` after an earlier ticket of the same system and category was resolved.

    Each is matched to the latest such resolution, breaking ties by lowest ticket ID.
    """
    join_keys = ["system_id", "category"]
    tickets = incidents.where(col("category").isNotNull())
    resolutions = tickets.where(col("resolved_at").isNotNull()).select(
        *join_keys,
        # A resolved ticket matches from its resolution time onward, and only tickets created strictly after it.
        greatest("resolved_at", col("created_at") + ONE_MICROSECOND).alias(
            "created_at"
        ),
        # The minimum of this struct is the latest resolution, with ties broken by lowest ticket ID.
        struct(
            timestamp_ntz_literal(datetime.max) - col("resolved_at"),
            "ticket_id",
            "resolved_at",
        ).alias("fix"),
    )
    candidates = tickets.select("ticket_id", *join_keys, "created_at")
    return (
        aggregate_as_of(
            candidates, resolutions, join_keys, "created_at", {"fix": F.min}
        )
        .where(col("created_at") - col("fix.resolved_at") <= within)
        .select(
            "ticket_id",
            *join_keys,
            col("fix.ticket_id").alias("previous_ticket_id"),
            hours_between("fix.resolved_at", "created_at").alias("hours_since_fix"),
        )
    )
