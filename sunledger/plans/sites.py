"""Site drill-down: name lookup, contract terms and monthly performance against those terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, row_number, struct

from sunledger.operators.lookup import salted_join
from sunledger.operators.numbering import with_row_number
from sunledger.plans.overview import with_period

PROFILE_COLUMNS = (
    "system_name",
    "site_location",
    "dc_capacity_kw",
    "uptime_sla_pct",
    "response_time_hrs",
    "resolution_time_hrs",
)


def system_directory(report: DataFrame) -> DataFrame:
    """Return the report's systems numbered in name order, each with the system id that its name resolves to."""
    numbered = with_row_number(
        report.select("system_id", "system_name").distinct(),
        [asc_nulls_last("system_name"), "system_id"],
    )
    id_by_name = numbered.groupBy("system_name").agg(
        F.max("system_id").alias("resolved_system_id")
    )
    resolved = salted_join(
        numbered, id_by_name, "system_name", spread_by="system_id", how="left"
    )
    return resolved.select(*numbered.columns, "resolved_system_id")


def resolve_system_name(report: DataFrame, name: str | None = None) -> int | None:
    """Return the highest system id with exactly this name, or None. Defaults to the first name in sort order."""
    predicate = (
        col("system_name").isNotNull() if name is None else col("system_name") == name
    )
    row = (
        report.where(predicate)
        .select("system_name", "system_id")
        .orderBy("system_name", desc("system_id"))
        .first()
    )
    return row.system_id if row else None


def resolve_system_name_from_records(
    readings: DataFrame,
    systems: DataFrame,
    contracts: DataFrame,
    name: str | None = None,
) -> int | None:
    """Resolve a name like ``resolve_system_name``, without a report, among systems with a contract and readings.

    The top candidate almost always has readings, so it is checked first with a scan filtered on its id.
    All system ids are scanned only if that check fails.
    """
    candidates = systems.join(contracts, "system_id", "semi").withColumnRenamed(
        "system_public_name", "system_name"
    )
    candidate_id = resolve_system_name(candidates, name)
    if (
        candidate_id is None
        or not readings.where(col("system_id") == candidate_id).isEmpty()
    ):
        return candidate_id
    return resolve_system_name(
        candidates.join(readings.select("system_id").distinct(), "system_id"), name
    )


def site_profiles(report: DataFrame, system_id: int | None = None) -> DataFrame:
    """Return location, capacity and SLA terms from each system's first report month, optionally for one system."""
    if system_id is not None:
        report = report.where(col("system_id") == system_id)
    first_month = F.min(struct(col("period").alias("first_period"), *PROFILE_COLUMNS))
    return (
        with_period(report)
        .groupBy("system_id")
        .agg(first_month.alias("first"))
        .select("system_id", "first.*")
    )


def site_series(report: DataFrame, system_id: int | None) -> DataFrame:
    """Return one system's monthly time series: uptime vs. SLA in percent, and actual vs. expected energy."""
    return with_period(report.where(col("system_id") == lit(system_id))).select(
        row_number()
        .over(Window.partitionBy("system_id").orderBy("period"))
        .alias("row_no"),
        "system_id",
        "system_name",
        "period",
        (col("uptime_pct") * 100).alias("uptime_percent"),
        (col("uptime_sla_pct") * 100).alias("sla_percent"),
        "energy_actual_kwh",
        "energy_expected_kwh",
    )


def site_drilldown(report: DataFrame, name: str | None = None) -> DataFrame:
    """Return ``site_series`` for a display name. The id is resolved first to enable predicate pushdown."""
    return site_series(report, resolve_system_name(report, name))
