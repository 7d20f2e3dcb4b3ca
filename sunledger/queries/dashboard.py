"""Dashboard queries over the compliance report and tickets.

They read the report stored in the warehouse, and compute it from the readings only if none exists.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sunledger.jobs.dashboard import (
    DashboardFilters,
    Dashboard,
    export_heatmap,
    refresh_dashboard,
)
from sunledger.jobs.report import build_report
from sunledger.plans import heatmap, overview, sites, trends
from sunledger.plans import incident_board as board
from sunledger.plans.compliance import compliance_report
from sunledger.plans.incident_board import IncidentFilter
from sunledger.policy import SEVERITIES, CompliancePolicy
from sunledger.scratch import checkpoint, create_run_folder
from sunledger.sources.warehouse import Warehouse


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and the datasets for all five tabs, and return the datasets' row counts."""
    target = Warehouse(spark, create_run_folder(spark, "dashboard"))
    target.report.replace(_build_report(spark, data_dir))
    return refresh_dashboard(spark, target.folder, data_dir, target.folder)


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    readings_per_hour: float = 2,
    start: date = date(2024, 2, 15),
    end: date = date(2024, 11, 1),
    severities: Sequence[str] = ("P1", "P2"),
) -> DataFrame:
    """Write the report and tickets, and return the metrics of five views under default and custom filters.

    The custom filters select the given dates and severities, the last site by name and the lowest-scoring systems.
    """
    target = Warehouse(spark, create_run_folder(spark, "dashboard"))
    run = build_report(
        spark, data_dir, data_dir, target.folder, CompliancePolicy(readings_per_hour)
    )
    target.incidents.replace(Warehouse(spark, data_dir).incidents.read())
    last_site = run.report.agg(F.max("system_name")).first()[0]
    custom_filters = DashboardFilters(
        last_site,
        start,
        end,
        IncidentFilter(severities, [row.system_id for row in run.worst_systems]),
    )
    metric_dfs = [
        _collect_dashboard_metrics(
            Dashboard.open(spark, target.folder, target.folder, filters)
        ).select(lit(name).alias("selection"), "*")
        for name, filters in (
            ("default", DashboardFilters()),
            ("chosen", custom_filters),
        )
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of report rows that are compliant, at risk or in breach."""
    return overview.status_share(_build_report(spark, data_dir))


def worst_systems(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the systems with the lowest mean score."""
    return overview.worst_systems(_build_report(spark, data_dir), count)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known compliance results for each system."""
    return overview.latest_snapshot(_build_report(spark, data_dir))


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs of the fleet overview."""
    return overview.fleet_kpis(_build_report(spark, data_dir))


def fleet_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count systems by their status in their latest month."""
    return overview.fleet_status_counts(_build_report(spark, data_dir))


def system_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every system with its latest status, lowest score first."""
    return overview.system_status_table(_build_report(spark, data_dir))


def compliance_trend(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the fleet's monthly overall, uptime and energy compliance rates."""
    return trends.compliance_trend(_build_report(spark, data_dir), start, end)


def compliance_rates_in_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return monthly compliance rates in a date range; the bounds default to the report's first and last month."""
    return trends.compliance_rates_in_range(_build_report(spark, data_dir), start, end)


def compliance_rates_in_example_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly compliance rates for an example date range.

    Months are filtered on their first day, so March 2023 is excluded and October 2024 is included.
    """
    return compliance_rates_in_range(
        spark, data_dir, date(2023, 3, 15), date(2024, 10, 1)
    )


def breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive months in breach."""
    return trends.breach_streaks(_build_report(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-to-month status transitions."""
    return trends.status_transitions(_build_report(spark, data_dir))


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's mean score, its four penalty components and its trend."""
    return trends.score_breakdown(_build_report(spark, data_dir))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the report by site and year, with site and fleet totals."""
    return trends.fleet_rollup(_build_report(spark, data_dir))


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score for each system name and month."""
    return heatmap.risk_heatmap(_build_report(spark, data_dir))


def risk_heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full and yearly heatmaps, and return the latter: one row per name and year, with twelve months."""
    return export_heatmap(
        _build_report(spark, data_dir), create_run_folder(spark, "heatmap")
    )


def risk_heatmap_full_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the heatmap for display: one row per system name and one column per month in the data."""
    return heatmap.full_matrix(checkpoint(risk_heatmap(spark, data_dir)))


def system_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable systems and the system id that each name resolves to."""
    return sites.system_directory(_build_report(spark, data_dir))


def site_profiles(
    spark: SparkSession, data_dir: str, system_id: int | None = None
) -> DataFrame:
    """Return location, capacity and SLA terms for every site, or only for ``system_id``."""
    return sites.site_profiles(_build_report(spark, data_dir), system_id)


def site_drilldown(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return one site's monthly uptime and energy against its contract. Defaults to the first site by name."""
    warehouse = Warehouse(spark, data_dir)
    report = _build_report(spark, data_dir)
    if warehouse.report.exists():
        return sites.site_drilldown(report, name)
    system_id = sites.resolve_system_name_from_records(
        warehouse.telemetry.read(),
        warehouse.systems.read(),
        warehouse.contracts.read(),
        name,
    )
    return sites.site_series(report, system_id)


def site_incident_history(
    spark: SparkSession, data_dir: str, system_id: int | None = None
) -> DataFrame:
    """Return the ticket history of every system, or only of ``system_id``, newest first."""
    return board.site_incident_history(
        Warehouse(spark, data_dir).incidents.read(), system_id
    )


def incident_board(
    spark: SparkSession,
    data_dir: str,
    severities: Sequence[str] = SEVERITIES,
    system_ids: Sequence[int] = (),
) -> DataFrame:
    """Return the fleet's tickets filtered by severity and system, newest first."""
    return board.incident_board(
        Warehouse(spark, data_dir).incidents.read(),
        IncidentFilter(severities, system_ids),
    )


def incident_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident board's KPIs under five preset filters."""
    incidents = Warehouse(spark, data_dir).incidents.read()
    presets = {
        "default": IncidentFilter(),
        "unfiltered": IncidentFilter(severities=[]),
        "critical": IncidentFilter(severities=["P1"]),
        "unknown_severity": IncidentFilter(severities=["P0"]),
        "busiest_system": IncidentFilter(
            severities=["P1", "P2"],
            system_ids=board.get_top_systems_by_tickets(incidents),
        ),
    }
    return board.incident_kpis(incidents, presets)


def incident_kpis_by_system(
    spark: SparkSession, data_dir: str, severities: Sequence[str] = SEVERITIES
) -> DataFrame:
    """Return the incident board's KPIs for each system that has tickets."""
    return board.incident_kpis_by_system(
        Warehouse(spark, data_dir).incidents.read(), severities
    )


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if warehouse.report.exists() or warehouse.report.is_half_written():
        return warehouse.report.read()
    return compliance_report(warehouse.telemetry.read(), *warehouse.records())


def _collect_dashboard_metrics(dashboard: Dashboard) -> DataFrame:
    """Unpivot five dashboard views into one row per view, item and metric."""
    view_specs = {
        "fleet_kpis": (
            lit("fleet"),
            "total_systems pct_compliant active_breaches avg_risk_score",
        ),
        "worst_systems": (col("system_id"), "mean_score"),
        "compliance_rates_in_range": (
            col("period"),
            "overall_compliant uptime_compliant energy_compliant",
        ),
        "site_drilldown": (
            col("period"),
            "uptime_percent sla_percent energy_actual_kwh energy_expected_kwh",
        ),
        "incident_board": (col("ticket_id"), "response_hrs resolution_hrs"),
    }

    def unpivot_view(name: str, item: Column, metrics: list[str]) -> DataFrame:
        id_cols = lit(name).alias("view_name"), item.cast("string").alias("item")
        wide_df = dashboard.view(name).select(
            *id_cols, *(col(metric).cast("double") for metric in metrics)
        )
        return wide_df.unpivot(["view_name", "item"], metrics, "metric", "metric_value")

    views = [
        unpivot_view(name, item, metrics.split())
        for name, (item, metrics) in view_specs.items()
    ]
    return reduce(DataFrame.unionByName, views)
