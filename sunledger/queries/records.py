"""Queries that maintain the system catalog, contracts and tickets, and publish them as named SQL tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from sunledger.jobs import records
from sunledger.jobs.publish import (
    audit_published,
    publish_warehouse,
    publish_to_database,
)
from sunledger.plans.changes import INSERTED, KEPT, UPDATED, is_late_arrival
from sunledger.policy import DEFAULT_TERMS, StandardTerms
from sunledger.schemas import INCIDENTS, MONTH_KEY
from sunledger.scratch import checkpoint, create_run_folder
from sunledger.sources.file_tree import unpack_archive
from sunledger.sources.warehouse import Warehouse, with_status


def load_system_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived catalog export into a new systems table, and return it."""
    return records.load_catalog(
        spark, unpack_export(spark, data_dir), create_run_folder(spark, "catalog")
    )


def refresh_system_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into a copy of the systems table, and report new, changed, missing and conflicting records."""
    target = Warehouse(spark, create_run_folder(spark, "catalog"))
    target.systems.replace(Warehouse(spark, data_dir).systems.read())
    return records.refresh_catalog(spark, unpack_export(spark, data_dir), target.folder)


def issue_contracts(
    spark: SparkSession, data_dir: str, terms: StandardTerms = DEFAULT_TERMS
) -> DataFrame:
    """Write a standard contract for each registered system, and return the contracts."""
    return records.issue_contracts(
        spark, data_dir, create_run_folder(spark, "contracts"), terms
    )


def merge_ticket_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into a copy of the tickets, and return each with its last update ID and merge action."""
    target = Warehouse(spark, create_run_folder(spark, "tickets"))
    records.copy_tickets(spark, data_dir, target.folder)
    records.merge_ticket_updates(spark, data_dir, target.folder)
    existing_ids = (
        Warehouse(spark, data_dir)
        .incidents.read()
        .select("ticket_id", lit(True).alias("was_known"))
    )
    action = (
        when(col("update_id").isNull(), KEPT)
        .when(col("was_known"), UPDATED)
        .otherwise(INSERTED)
    )
    return (
        target.versioned_incidents.read()
        .join(existing_ids, "ticket_id", "left")
        .select(
            *INCIDENTS.names,
            col("update_id").alias("last_update_id"),
            action.alias("action"),
        )
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four tables and two monthly views to SQL, and return their row counts."""
    return audit_published(spark, publish_warehouse(spark, data_dir, data_dir))


def reopen_warehouse(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the warehouse without late-arriving readings, then insert them by table name from a new session.

    Returns the view results as seen by that session. If ``database`` is omitted, a temporary one is created
    for the run and dropped afterwards.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, create_run_folder(spark, "reopen"))
    if database:
        return _update_from_new_session(source, target, database)
    temp_database = f"sunledger_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {temp_database} LOCATION {{folder}}",
        folder=f"{target.folder}/database",
    )
    try:
        return _update_from_new_session(source, target, temp_database)
    finally:
        spark.sql(f"DROP DATABASE {temp_database} CASCADE")


def _update_from_new_session(
    source: Warehouse, target: Warehouse, database: str
) -> DataFrame:
    on_time_readings = with_status(source.telemetry_by_system.read()).where(
        ~is_late_arrival()
    )
    publish_to_database(database, on_time_readings, *source.records())

    new_session = source.spark.newSession()
    new_session.catalog.setCurrentDatabase(database)
    interval_counts = new_session.table("monthly_performance").select(
        *MONTH_KEY, col("total_intervals").alias("intervals_before")
    )
    before_df = checkpoint(interval_counts)
    readings = with_status(
        Warehouse(new_session, source.folder).telemetry_by_system.read()
    )
    readings.where(is_late_arrival()).write.insertInto("performance")
    after_df = (
        new_session.table("monthly_performance")
        .join(
            new_session.table("compliance_summary").select(
                *MONTH_KEY, "overall_status"
            ),
            MONTH_KEY,
            "left",
        )
        .join(before_df, MONTH_KEY, "left")
        .fillna(0, ["intervals_before"])
        .select(
            *before_df.columns,
            "total_intervals",
            "total_ac_energy_kwh",
            "uptime_pct",
            "overall_status",
        )
    )
    result_table = target.table("shown", after_df.schema)
    result_table.replace(after_df)
    return result_table.read()


def unpack_export(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived catalog export to a folder, and return its path."""
    return unpack_archive(
        Warehouse(spark, data_dir).catalog_files.read(),
        create_run_folder(spark, "export"),
    )
