"""Nightly job that incrementally updates a warehouse from the telemetry, ticket and catalog feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.jobs.ingest import merge_files
from sunledger.jobs.records import merge_ticket_updates, refresh_catalog
from sunledger.jobs.report import recompute_monthly_performance
from sunledger.operators.lookup import skew_safe_join
from sunledger.plans.compliance import monthly_performance, score_months
from sunledger.policy import DEFAULT_POLICY, CompliancePolicy
from sunledger.schemas import MONTH_KEY
from sunledger.scratch import checkpoint, written
from sunledger.sources.location import Location
from sunledger.sources.logger_files import find_logger_files
from sunledger.sources.warehouse import Warehouse


def run_nightly_update(
    spark: SparkSession,
    store_folder: str,
    raw_folder: str,
    feed_folder: str,
    export_path: str,
    delivery_log: DataFrame | None = None,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert new logger files, ticket updates and a catalog export, then restate and return the stored report.

    The warehouse must contain a report built with the same ``policy``. All inputs are validated before any data
    changes, and feeds may be empty. Every step is idempotent, so an interrupted run can be retried with the same call.
    """
    store = Warehouse(spark, store_folder)
    for table in (
        store.telemetry_as_stored,
        store.versioned_incidents,
        store.systems,
        store.report,
    ):
        table.recover().require()
    store.checked_records()
    Warehouse(spark, feed_folder).incident_updates.require()
    Location(spark, export_path).require("catalog export")

    affected_months = merge_files(
        find_logger_files(spark, raw_folder), store, delivery_log
    )
    merge_ticket_updates(spark, feed_folder, store_folder)
    refresh_catalog(spark, export_path, store_folder)

    scored_df = score_months(
        _refresh_monthly_performance(store, affected_months, policy),
        *store.records(),
        policy,
    )
    with written(scored_df.subtract(store.report.read())) as changed_df:
        if not changed_df.isEmpty():
            store.report.upsert(changed_df, MONTH_KEY)
    return store.report.read()


def _refresh_monthly_performance(
    store: Warehouse, affected_months: DataFrame, policy: CompliancePolicy
) -> DataFrame:
    """Return uptime and energy for all months, recomputing only affected months and newly reportable systems.

    All other metrics are reused from the stored report. The logic does not depend on which rows a feed actually
    changed, because a retry could no longer determine that.
    """
    columns = [*MONTH_KEY, "uptime_pct", "total_ac_energy_kwh"]
    report_df = store.report.read().withColumnRenamed(
        "energy_actual_kwh", "total_ac_energy_kwh"
    )
    unaffected_df = report_df.join(affected_months, MONTH_KEY, "anti").select(*columns)
    monthly_df = unaffected_df.unionByName(
        recompute_monthly_performance(store, affected_months, policy).select(*columns)
    )

    contracted_systems = (
        store.systems.read()
        .select("system_id")
        .join(store.contracts.read(), "system_id", "semi")
    )
    new_systems = checkpoint(contracted_systems.join(report_df, "system_id", "anti"))
    if new_systems.isEmpty():
        return monthly_df
    backfill_df = monthly_performance(
        skew_safe_join(store.telemetry.read(), new_systems), policy
    )
    return monthly_df.join(new_systems, "system_id", "anti").unionByName(
        backfill_df.select(*columns)
    )
