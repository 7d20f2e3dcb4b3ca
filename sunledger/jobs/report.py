"""Build the compliance report: as a full refresh, end to end from raw files, or incrementally for late data."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, unix_date

from sunledger.functions.clock import (
    month_start,
    period,
    timestamp_ntz_literal,
    year_and_month,
)
from sunledger.jobs.ingest import ingest_files, require_logger_files
from sunledger.jobs.publish import publish_warehouse
from sunledger.operators.lookup import filter_by_keys
from sunledger.plans.compliance import (
    compliance_report,
    monthly_performance,
    score_months,
)
from sunledger.plans.overview import status_share, worst_systems
from sunledger.policy import DEFAULT_POLICY, CompliancePolicy
from sunledger.schemas import MONTH_KEY
from sunledger.scratch import checkpoint, written
from sunledger.sources.location import Location
from sunledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportResult:
    """The stored report and the summary metrics an operator checks after a run."""

    report: DataFrame
    status_shares: list[Row]
    worst_systems: list[Row]

    @property
    def total_rows(self) -> int:
        return sum(share.report_rows for share in self.status_shares)

    def __str__(self) -> str:
        shares = ", ".join(
            f"{share.pct}% {share.overall_status}" for share in self.status_shares
        )
        worst = [
            f"  {s.row_no}. {s.system_name} (id {s.system_id}): {s.mean_score:.1f}"
            for s in self.worst_systems
        ]
        return "\n".join(
            [
                f"{self.total_rows:,} system months: {shares}",
                "Lowest mean scores:",
                *worst,
            ]
        )


def build_report(
    spark: SparkSession,
    telemetry_folder: str,
    records_folder: str,
    output_folder: str,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> ReportResult:
    """Rebuild and overwrite the stored report, sorted by system, year and month.

    ``records_folder`` contains the systems, contracts and incidents tables. The three folders may be the same.
    """
    readings = Warehouse(spark, telemetry_folder).telemetry.read()
    report = compliance_report(
        readings, *Warehouse(spark, records_folder).checked_records(), policy
    )
    return _write_report(report, Warehouse(spark, output_folder))


def run_from_raw_files(
    spark: SparkSession,
    raw_folder: str,
    records_folder: str,
    output_folder: str,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> ReportResult:
    """Run the ingest, publish and report stages end to end.

    All inputs are validated up front. A successful ingest writes a marker file with a fingerprint of
    the raw files, so a restarted run skips that expensive stage unless the files have changed.
    """
    warehouse = Warehouse(spark, output_folder)
    records = Warehouse(spark, records_folder).checked_records()
    files = require_logger_files(spark, raw_folder)

    marker = Location(spark, output_folder) / "_ingested"
    if (
        warehouse.telemetry.exists()
        and marker.exists()
        and marker.read_text() == files.fingerprint()
    ):
        log.info("the raw files are unchanged since the last finished ingest")
    else:
        marker.write_text("")
        ingest_files(files, warehouse)
        marker.write_text(files.fingerprint())

    published = publish_warehouse(spark, output_folder, records_folder, policy=policy)
    return _write_report(
        score_months(published["monthly_performance"], *records, policy), warehouse
    )


def received_since(readings: DataFrame, cutoff: date) -> DataFrame:
    """Return readings received at or after ``cutoff``, which a report built at that time would have missed."""
    return readings.where(col("received_at") >= timestamp_ntz_literal(cutoff))


def restate_report(
    late_readings: DataFrame,
    telemetry_folder: str,
    records_folder: str,
    report_folder: str,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Recompute and upsert the report rows for the months affected by ``late_readings``.

    The late readings must already be in the telemetry table. Affected months are fully recomputed rather than
    adjusted by a delta, so the job is idempotent. Returns the count of late readings per system and month.
    """
    spark = late_readings.sparkSession
    table = Warehouse(spark, report_folder).report
    affected_months = checkpoint(
        late_readings.groupBy("system_id", *year_and_month("measured_on")).agg(
            count("*").alias("late_readings")
        )
    )
    monthly = recompute_monthly_performance(
        Warehouse(spark, telemetry_folder), affected_months, policy
    )
    with written(
        score_months(
            monthly, *Warehouse(spark, records_folder).checked_records(), policy
        )
    ) as restated:
        table.upsert(restated, MONTH_KEY)
    return affected_months


def recompute_monthly_performance(
    warehouse: Warehouse, months: DataFrame, policy: CompliancePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute ``monthly_performance`` for the given system-months, pruning other partitions and rows first."""
    keys = months.select(
        "system_id", period().cast("timestamp_ntz").alias("measured_on")
    )
    bounds = months.agg(F.min(period()), add_months(F.max(period()), 1)).first()
    start, end = (bound or date.min for bound in bounds)
    in_range = (col("measured_on") >= timestamp_ntz_literal(start)) & (
        col("measured_on") < timestamp_ntz_literal(end)
    )
    readings = warehouse.telemetry_as_stored.read(near=keys).where(in_range)
    return monthly_performance(
        filter_by_keys(
            readings, keys, "system_id", unix_date(month_start("measured_on"))
        ),
        policy,
    )


def _write_report(report: DataFrame, warehouse: Warehouse) -> ReportResult:
    warehouse.report.replace(report)
    stored_report = warehouse.report.read()
    result = ReportResult(
        stored_report,
        status_share(stored_report).collect(),
        worst_systems(stored_report).collect(),
    )
    log.info("%s", result)
    return result
