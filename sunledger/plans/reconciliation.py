"""Identify the systems and tickets that the report's joins silently drop, and the reason for each."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from sunledger.functions.clock import year_and_month
from sunledger.schemas import MONTH_KEY


def report_exclusions(
    readings: DataFrame, systems: DataFrame, contracts: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return system IDs from any input that the report excludes for lacking a registration, contract or readings."""
    tables = {
        "registrations": systems,
        "contracts": contracts,
        "reading_count": readings,
        "ticket_count": incidents,
    }
    counts = [
        df.groupBy("system_id").agg(count("*").alias(name))
        for name, df in tables.items()
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
        .fillna(0)
        .groupBy("system_id")
        .agg(
            (F.sum("registrations") > 0).alias("is_registered"),
            (F.sum("contracts") > 0).alias("has_contract"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("ticket_count").alias("ticket_count"),
        )
        .where(
            ~col("is_registered") | ~col("has_contract") | (col("reading_count") == 0)
        )
    )


def unreported_tickets(
    readings: DataFrame, systems: DataFrame, contracts: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return the tickets excluded from the report, each with the first applicable reason."""
    lookups_by_reason = {
        "no_contract": contracts.select("system_id"),
        "not_registered": systems.select("system_id"),
        "no_readings": readings.select(
            "system_id", *year_and_month("measured_on")
        ).distinct(),
    }
    tickets = incidents.select("ticket_id", "system_id", *year_and_month("created_at"))

    # Determine the reason once per system and month, then join only the excluded months back to their tickets.
    months = tickets.select(*MONTH_KEY).distinct()
    for reason, lookup in lookups_by_reason.items():
        months = months.join(
            lookup.withColumn(reason, lit(False)), lookup.columns, "left"
        )
    first_reason = coalesce(
        *[when(col(reason).isNull(), reason) for reason in lookups_by_reason]
    )
    excluded_months = months.select(*MONTH_KEY, first_reason.alias("reason")).where(
        col("reason").isNotNull()
    )
    return tickets.join(excluded_months, MONTH_KEY).select(*tickets.columns, "reason")
