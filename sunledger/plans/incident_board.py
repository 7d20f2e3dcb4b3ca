"""Incident ticket listings and KPIs, including systems that have no contract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from sunledger.functions.clock import year_and_month
from sunledger.functions.numeric import round_to_one_decimal
from sunledger.functions.tickets import SLA_OBLIGATIONS, is_open
from sunledger.operators.numbering import with_row_number
from sunledger.policy import SEVERITIES

_LISTED_COLUMNS = (
    "created_at",
    "severity",
    "category",
    "status",
    "response_hrs",
    "resolution_hrs",
)


@dataclass(frozen=True)
class IncidentFilter:
    """Ticket filter on exact severity and system ID. An empty sequence disables filtering on that field."""

    severities: Sequence[str] = SEVERITIES
    system_ids: Sequence[int] = ()

    def condition(self) -> Column:
        predicate = lit(True)
        for name, values in (
            ("severity", self.severities),
            ("system_id", self.system_ids),
        ):
            if values:
                predicate &= col(name).isin(*values)
        return predicate


DEFAULT_INCIDENT_FILTER = IncidentFilter()


def with_durations(incidents: DataFrame) -> DataFrame:
    """Add ``response_hrs`` and ``resolution_hrs`` (null while pending), and the creation year and month."""
    duration_cols = [
        sla.hours_taken().alias(f"{sla.name}_hrs") for sla in SLA_OBLIGATIONS
    ]
    return incidents.select("*", *duration_cols, *year_and_month("created_at"))


def incident_board(
    incidents: DataFrame, incident_filter: IncidentFilter = DEFAULT_INCIDENT_FILTER
) -> DataFrame:
    """Return the matching tickets, numbered newest first, with durations rounded to one decimal."""
    duration_cols = {
        f"{sla.name}_hrs": round_to_one_decimal(sla.hours_taken())
        for sla in SLA_OBLIGATIONS
    }
    board = (
        incidents.where(incident_filter.condition())
        .withColumns(duration_cols)
        .select("ticket_id", "system_id", *_LISTED_COLUMNS)
    )
    return with_row_number(board, _newest_first())


def site_incident_history(
    incidents: DataFrame, system_id: int | None = None
) -> DataFrame:
    """Return tickets numbered newest first within each system, optionally filtered to one ``system_id``."""
    if system_id is not None:
        incidents = incidents.where(col("system_id") == system_id)
    tickets = with_durations(incidents).select(
        "system_id", "ticket_id", *_LISTED_COLUMNS
    )
    numbered = with_row_number(tickets, _newest_first(), within=["system_id"])
    return numbered.select("system_id", "row_no", "ticket_id", *_LISTED_COLUMNS)


def incident_kpis(
    incidents: DataFrame, filters: Mapping[str, IncidentFilter]
) -> DataFrame:
    """Compute ticket counts and mean durations in a single pass, with one row per named filter."""
    kpi_structs = [
        struct(lit(name).alias("selection"), *_kpi_aggregates(incident_filter))
        for name, incident_filter in filters.items()
    ]
    return (
        with_durations(incidents)
        .agg(array(*kpi_structs).alias("rows"))
        .select(inline("rows"))
    )


def incident_kpis_by_system(
    incidents: DataFrame, severities: Sequence[str] = SEVERITIES
) -> DataFrame:
    """Compute KPIs over the given severities for every system that has any tickets, numbered by system ID."""
    kpis = (
        with_durations(incidents)
        .groupBy("system_id")
        .agg(*_kpi_aggregates(IncidentFilter(severities)))
    )
    return with_row_number(kpis, ["system_id"])


def get_top_systems_by_tickets(incidents: DataFrame, limit: int = 1) -> list[int]:
    """Return the IDs of the ``limit`` systems with the most tickets, breaking ties by lowest ID."""
    ranked = incidents.groupBy("system_id").count().orderBy(desc("count"), "system_id")
    return [row.system_id for row in ranked.take(limit)]


def _newest_first() -> list[Column]:
    return [desc("created_at"), asc("ticket_id")]


def _kpi_aggregates(incident_filter: IncidentFilter) -> list[Column]:
    predicate = incident_filter.condition()
    return [
        count_if(predicate).alias("total_incidents"),
        count_if(predicate & is_open()).alias("open_incidents"),
        *[
            avg(when(predicate, col(f"{sla.name}_hrs"))).alias(f"avg_{sla.name}_hrs")
            for sla in SLA_OBLIGATIONS
        ],
    ]
