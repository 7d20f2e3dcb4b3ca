"""Views for the five dashboard tabs, queried on demand or exported as datasets from the stored report and tickets."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from sunledger.jobs.publish import count_table_rows
from sunledger.plans import heatmap, incident_board, overview, sites, trends
from sunledger.plans.incident_board import IncidentFilter
from sunledger.scratch import checkpoint
from sunledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DashboardFilters:
    """User-selected filters. Each view applies only the filters relevant to it; None means unfiltered."""

    site: str | None = None
    start: date | None = None
    end: date | None = None
    tickets: IncidentFilter = field(default_factory=IncidentFilter)


@dataclass(frozen=True)
class Dashboard:
    """The stored report and tickets, together with the user's filters."""

    report: DataFrame
    incidents: DataFrame
    choices: DashboardFilters

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        report_folder: str,
        records_folder: str,
        filters: DashboardFilters,
    ) -> Dashboard:
        """Load the report and incidents tables. Raises if either is missing or partially written."""
        report = Warehouse(spark, report_folder).report
        incidents = Warehouse(spark, records_folder).incidents
        return cls(report.read(), incidents.read(), filters)

    def view(self, name: str) -> DataFrame:
        return VIEWS[name](self)

    def of_site(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected site, if any. An unknown site name matches no rows."""
        if self.choices.site is None:
            return df
        return df.where(
            col("system_id")
            == lit(sites.resolve_system_name(self.report, self.choices.site))
        )


VIEWS: dict[str, Callable[[Dashboard], DataFrame]] = {
    "status_share": lambda d: overview.status_share(d.report),
    "worst_systems": lambda d: overview.worst_systems(d.report),
    "latest_snapshot": lambda d: overview.latest_snapshot(d.report),
    "fleet_kpis": lambda d: overview.fleet_kpis(d.report),
    "fleet_status_counts": lambda d: overview.fleet_status_counts(d.report),
    "system_status_table": lambda d: overview.system_status_table(d.report),
    "compliance_trend": lambda d: trends.compliance_trend(
        d.report, d.choices.start, d.choices.end
    ),
    "compliance_rates_in_range": lambda d: trends.compliance_rates_in_range(
        d.report, d.choices.start, d.choices.end
    ),
    "breach_streaks": lambda d: trends.breach_streaks(d.report),
    "status_transitions": lambda d: trends.status_transitions(d.report),
    "score_breakdown": lambda d: trends.score_breakdown(d.report),
    "fleet_rollup": lambda d: trends.fleet_rollup(d.report),
    "risk_heatmap": lambda d: heatmap.risk_heatmap(d.report),
    "risk_heatmap_matrix": lambda d: heatmap.yearly_matrix(d.view("risk_heatmap")),
    "risk_heatmap_full_matrix": lambda d: heatmap.full_matrix(d.view("risk_heatmap")),
    "system_directory": lambda d: sites.system_directory(d.report),
    "site_profiles": lambda d: sites.site_profiles(d.of_site(d.report)),
    "site_drilldown": lambda d: sites.site_drilldown(d.report, d.choices.site),
    "site_incident_history": lambda d: incident_board.site_incident_history(
        d.of_site(d.incidents)
    ),
    "incident_board": lambda d: incident_board.incident_board(
        d.incidents, d.choices.tickets
    ),
    "incident_kpis": lambda d: incident_board.incident_kpis(
        d.incidents, {"chosen": d.choices.tickets}
    ),
    "incident_kpis_by_system": lambda d: incident_board.incident_kpis_by_system(
        d.incidents, d.choices.tickets.severities
    ),
}

# Maps each view exported as a dataset to its dashboard tab.
DATASETS = {
    "fleet_kpis": "overview",
    "fleet_status_counts": "overview",
    "system_status_table": "overview",
    "compliance_trend": "trends",
    "site_profiles": "drilldown",
    "site_incident_history": "drilldown",
    "incident_board": "incidents",
    "risk_heatmap": "heatmap",
}


def refresh_dashboard(
    spark: SparkSession, report_folder: str, records_folder: str, output_folder: str
) -> DataFrame:
    """Rebuild every dataset in ``DATASETS`` from the stored report and tickets, and return their row counts.

    The datasets are independent, so their Spark jobs run concurrently.
    """
    dashboard = Dashboard.open(spark, report_folder, records_folder, DashboardFilters())

    def write_view(name: str) -> DataFrame:
        return _write_dataset(
            Warehouse(spark, output_folder), name, dashboard.view(name)
        )

    with ThreadPoolExecutor(len(DATASETS)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_view), name)
            for name in DATASETS
        }
    counts_df = count_table_rows(
        {name: future.result() for name, future in futures.items()}, "data_set"
    )
    tab_col = coalesce(
        *[when(col("data_set") == name, tab) for name, tab in DATASETS.items()]
    )
    return counts_df.select("data_set", tab_col.alias("tab"), "row_count")


def export_heatmap(report: DataFrame, output_folder: str) -> DataFrame:
    """Write the heatmap as two sorted tables and return the stored ``risk_heatmap_by_year`` table.

    ``risk_heatmap_by_year`` always has twelve month columns; ``risk_heatmap_matrix`` has one for each month present.
    """
    store = Warehouse(report.sparkSession, output_folder)
    heatmap_df = checkpoint(heatmap.risk_heatmap(report))
    _write_dataset(store, "risk_heatmap_matrix", heatmap.full_matrix(heatmap_df))
    return _write_dataset(
        store, "risk_heatmap_by_year", heatmap.yearly_matrix(heatmap_df)
    )


def _write_dataset(store: Warehouse, name: str, df: DataFrame) -> DataFrame:
    table = store.table(name, df.schema)
    table.replace(df)
    return table.read()
