"""Queries for the compliance report, its input metrics and its exclusions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from sunledger.functions.clock import year_and_month
from sunledger.functions.numeric import coalesce_zero
from sunledger.jobs.ingest import copy_telemetry
from sunledger.jobs.nightly import run_nightly_update
from sunledger.jobs.records import copy_tickets
from sunledger.jobs.report import build_report, restate_report, run_from_raw_files
from sunledger.jobs.upkeep import curate_readings
from sunledger.plans import compliance, contracts, reconciliation
from sunledger.plans.changes import INSERTED, KEPT, is_late_arrival
from sunledger.plans.energy import time_weighted_energy
from sunledger.queries.ingest import unpack_deliveries
from sunledger.queries.records import unpack_export
from sunledger.schemas import MONTH_KEY
from sunledger.scratch import checkpoint, create_run_folder
from sunledger.sources.warehouse import Warehouse


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy, irradiance and uptime for each system and month."""
    return compliance.monthly_performance(Warehouse(spark, data_dir).telemetry.read())


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's monthly uptime and energy SLA status: compliant, at risk or in breach."""
    return compliance.compliance_summary(
        monthly_performance(spark, data_dir),
        Warehouse(spark, data_dir).contracts.read(),
    )


def ticket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts and response and resolution breach rates for each system and month."""
    warehouse = Warehouse(spark, data_dir)
    return compliance.ticket_metrics(
        warehouse.incidents.read(), warehouse.contracts.read()
    )


def ticket_breach_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's SLA deadlines and breach flags."""
    warehouse = Warehouse(spark, data_dir)
    return compliance.ticket_breach_flags(
        warehouse.incidents.read(), warehouse.contracts.read()
    )


def compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the scored report, and return the stored table."""
    return build_report(
        spark, data_dir, data_dir, create_run_folder(spark, "report")
    ).report


def raw_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on only the delivered logger files, and return the stored report."""
    raw_folder = unpack_deliveries(spark, data_dir)
    return run_from_raw_files(
        spark, raw_folder, data_dir, create_run_folder(spark, "report")
    ).report


def refresh_report_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report without late-arriving readings, restate it with them, and compare the two versions."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, create_run_folder(spark, "report"))
    readings = source.telemetry.read()
    initial_report = checkpoint(
        compliance.compliance_report(
            readings.where(~is_late_arrival()), *source.records()
        )
    )
    target.report.replace(initial_report)
    late_counts = restate_report(
        readings.where(is_late_arrival()), data_dir, data_dir, target.folder
    )

    initial_results = initial_report.select(
        *MONTH_KEY,
        col("overall_status").alias("first_status"),
        col("fleet_risk_score").alias("first_score"),
    )
    is_new = col("first_score").isNull()
    has_late_readings = col("late_readings") > 0
    action = when(is_new, INSERTED).when(has_late_readings, "restated").otherwise(KEPT)
    return (
        target.report.read()
        .join(late_counts, MONTH_KEY, "left")
        .join(initial_results, MONTH_KEY, "left")
        .select(
            *MONTH_KEY,
            "uptime_pct",
            "energy_actual_kwh",
            "overall_status",
            "fleet_risk_score",
            coalesce_zero("late_readings").alias("late_readings"),
            "first_status",
            "first_score",
            action.alias("action"),
        )
    )


def nightly_fleet_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three feeds to a copy of the warehouse, and return its report with previous statuses and scores."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, create_run_folder(spark, "nightly"))
    copy_telemetry(spark, data_dir, target.folder, split_by="month")
    copy_tickets(spark, data_dir, target.folder)
    target.systems.replace(source.systems.read())
    target.contracts.replace(source.contracts.read())
    prev_cols = col("overall_status").alias("previous_status"), col(
        "fleet_risk_score"
    ).alias("previous_score")
    previous = checkpoint(
        build_report(spark, data_dir, data_dir, target.folder).report.select(
            *MONTH_KEY, *prev_cols
        )
    )

    raw_folder = unpack_deliveries(spark, data_dir)
    export = unpack_export(spark, data_dir)
    report = run_nightly_update(
        spark,
        target.folder,
        raw_folder,
        data_dir,
        export,
        source.telemetry_files.read(),
    )
    return report.join(previous, MONTH_KEY, "left")


def curate_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings without invalid values, and compare curated monthly results with the raw ones."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, create_run_folder(spark, "curated"))
    curate_readings(spark, data_dir, target.folder)

    def summarize_months(
        readings: DataFrame, prefix: str, *metric_cols: str
    ) -> DataFrame:
        monthly = checkpoint(compliance.monthly_performance(readings))
        summary = compliance.compliance_summary(monthly, source.contracts.read())
        status = summary.select(
            *MONTH_KEY, col("overall_status").alias(f"{prefix}_status")
        )
        metrics = monthly.select(
            *MONTH_KEY, col("total_intervals").alias(f"{prefix}_rows"), *metric_cols
        )
        return metrics.join(status, MONTH_KEY, "left")

    metric_cols = "total_ac_energy_kwh", "avg_irradiance", "uptime_pct"
    bad_count_cols = {"bad_power": "ac_power", "bad_irradiance": "poa_irradiance"}
    quarantined = target.quarantined_values.read().groupBy(
        "system_id", *year_and_month("measured_on")
    )
    bad_counts = quarantined.agg(
        *[
            count_if(col("sensor") == sensor).alias(name)
            for name, sensor in bad_count_cols.items()
        ]
    )
    return (
        summarize_months(source.telemetry.read(), "raw")
        .join(
            summarize_months(target.telemetry.read(), "curated", *metric_cols),
            MONTH_KEY,
        )
        .join(bad_counts, MONTH_KEY, "left")
        .fillna(0, list(bad_count_cols))
        .select(
            *MONTH_KEY,
            "raw_rows",
            "curated_rows",
            *bad_count_cols,
            *metric_cols,
            "raw_status",
            "curated_status",
        )
    )


def report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the systems excluded from the report and the data each is missing."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.report_exclusions(
        warehouse.telemetry.read(), *warehouse.records()
    )


def unreported_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets not counted in any report row, with the reason."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.unreported_tickets(
        warehouse.telemetry.read(), *warehouse.records()
    )


def contract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with readings in each month under contract."""
    warehouse = Warehouse(spark, data_dir)
    return contracts.contract_coverage(
        warehouse.telemetry.read(), warehouse.contracts.read()
    )


def rolling_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day uptime against the SLA for each system and day."""
    warehouse = Warehouse(spark, data_dir)
    return contracts.rolling_uptime(
        warehouse.telemetry.read(), warehouse.contracts.read()
    )


def sla_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each system's monthly compliance under each candidate uptime SLA."""
    return contracts.sla_what_if(monthly_performance(spark, data_dir))


def month_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily projections of month-end energy, and of month-end uptime assuming no further faults."""
    warehouse = Warehouse(spark, data_dir)
    return contracts.month_outlook(
        warehouse.telemetry.read(), warehouse.contracts.read()
    )


def energy_verdict_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose energy status depends on the assumed 15-minute sampling interval."""
    warehouse = Warehouse(spark, data_dir)
    return contracts.energy_verdict_recheck(
        time_weighted_energy(warehouse.telemetry.read()), warehouse.contracts.read()
    )
