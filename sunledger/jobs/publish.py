"""Publish the fleet tables and monthly views so they can be queried by name in SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from sunledger.plans.compliance import compliance_summary, monthly_performance
from sunledger.policy import DEFAULT_POLICY, CompliancePolicy
from sunledger.sources.warehouse import Warehouse, with_status

VIEWS = ("monthly_performance", "compliance_summary")

# The catalog stores views as SQL text, so these queries mirror the DataFrame plans of the same names.
MONTHLY_PERFORMANCE_VIEW = """
SELECT *, online_intervals / total_intervals AS uptime_pct
FROM (
    SELECT system_id, year(measured_on) AS year, month(measured_on) AS month,
        sum(ac_power / {policy.readings_per_hour}D) AS total_ac_energy_kwh, avg(poa_irradiance) AS avg_irradiance,
        count(*) AS total_intervals, count_if(status = 'online') AS online_intervals
    FROM {home}.performance
    GROUP BY system_id, year(measured_on), month(measured_on)
)
"""
COMPLIANCE_SUMMARY_VIEW = """
SELECT *,
    CASE WHEN 'BREACH' IN (uptime_status, energy_status) THEN 'BREACH'
        WHEN 'AT_RISK' IN (uptime_status, energy_status) THEN 'AT_RISK'
        ELSE 'COMPLIANT' END AS overall_status
FROM (
    SELECT system_id, year, month, uptime_pct,
        CASE WHEN uptime_pct < uptime_sla_pct THEN 'BREACH'
            WHEN uptime_pct < uptime_sla_pct + {policy.uptime_margin}D THEN 'AT_RISK'
            ELSE 'COMPLIANT' END AS uptime_status,
        total_ac_energy_kwh AS energy_actual_kwh, min_monthly_kwh AS energy_expected_kwh,
        CASE WHEN total_ac_energy_kwh < min_monthly_kwh THEN 'BREACH'
            WHEN total_ac_energy_kwh < min_monthly_kwh * {policy.energy_headroom}D THEN 'AT_RISK'
            ELSE 'COMPLIANT' END AS energy_status
    FROM {home}.monthly_performance JOIN {home}.contracts USING (system_id)
)
"""


def publish_warehouse(
    spark: SparkSession,
    telemetry_folder: str,
    records_folder: str,
    database: str | None = None,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Create or replace temp views for the four tables and both ``VIEWS``, and return the DataFrames by name.

    The temp views read the stored files directly, so no data is copied. If ``database`` is set, the tables
    and view definitions are also persisted to the catalog, making them available to other sessions that share it.
    """
    performance = with_status(
        Warehouse(spark, telemetry_folder).telemetry_by_system.read()
    )
    systems, contracts, incidents = Warehouse(spark, records_folder).records()
    monthly = monthly_performance(performance, policy)
    published = {
        "systems": systems,
        "contracts": contracts,
        "incidents": incidents,
        "performance": performance,
        "monthly_performance": monthly,
        "compliance_summary": compliance_summary(monthly, contracts, policy),
    }
    for name, df in published.items():
        df.createOrReplaceTempView(name)
    if database:
        publish_to_database(
            database, performance, systems, contracts, incidents, policy
        )
    return published


def publish_to_database(
    database: str,
    performance: DataFrame,
    systems: DataFrame,
    contracts: DataFrame,
    incidents: DataFrame,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> None:
    """Overwrite the four tables and create or replace both ``VIEWS``, which reflect later changes to the tables."""
    spark = performance.sparkSession
    quoted_db = "`{}`".format(database.replace("`", "``"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_db}")
    tables = {
        "performance": performance,
        "systems": systems,
        "contracts": contracts,
        "incidents": incidents,
    }
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"{quoted_db}.{name}", "parquet")
    for name, query in zip(VIEWS, (MONTHLY_PERFORMANCE_VIEW, COMPLIANCE_SUMMARY_VIEW)):
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_db}.{name} AS {query.format(home=quoted_db, policy=policy)}"
        )


def audit_published(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return the kind (table or view) and row count of each published object, queried by name."""
    object_kind = when(col("object_name").isin(*VIEWS), "view").otherwise("table")
    counts = count_table_rows(
        {name: spark.table(name) for name in names}, "object_name"
    )
    return counts.select("object_name", object_kind.alias("object_kind"), "row_count")


def count_table_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, with its name in ``name_col`` and its ``row_count``."""
    counts = [
        df.agg(lit(name).alias(name_col), count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
