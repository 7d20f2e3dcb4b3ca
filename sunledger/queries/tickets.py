"""Queries for service desk metrics and for correlating tickets with telemetry."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans import service_desk, ticket_evidence
from sunledger.plans.outages import outage_episodes
from sunledger.sources.warehouse import Warehouse


def ticket_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets with invalid labels or timestamps that would distort the service metrics."""
    return service_desk.ticket_validation(Warehouse(spark, data_dir).incidents.read())


def ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ticket backlog by severity."""
    return service_desk.ticket_backlog(Warehouse(spark, data_dir).incidents.read())


def overdue_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open tickets that are past an SLA deadline as of the latest ticket."""
    warehouse = Warehouse(spark, data_dir)
    return service_desk.overdue_tickets(
        warehouse.incidents.read(), warehouse.contracts.read()
    )


def ticket_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate breach rates and resolution times by severity and category, with all subtotals."""
    warehouse = Warehouse(spark, data_dir)
    return service_desk.ticket_service_levels(
        warehouse.incidents.read(), warehouse.contracts.read()
    )


def repeat_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets created within a week after the same fault was resolved on the same system."""
    return service_desk.repeat_faults(Warehouse(spark, data_dir).incidents.read())


def ticket_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to its system's latest reading as of the ticket's creation time."""
    warehouse = Warehouse(spark, data_dir)
    return ticket_evidence.ticket_last_reading(
        warehouse.incidents.read(), warehouse.telemetry.read()
    )


def ticket_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a system's downtime while each of its tickets was open."""
    warehouse = Warehouse(spark, data_dir)
    return ticket_evidence.ticket_downtime(
        warehouse.incidents.read(), warehouse.telemetry.read()
    )


def outage_ticket_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a ticket was created for each outage, and with what delay."""
    warehouse = Warehouse(spark, data_dir)
    return ticket_evidence.outage_ticket_match(
        outage_episodes(warehouse.telemetry.read()), warehouse.incidents.read()
    )
