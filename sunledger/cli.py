"""Command-line interface: one subcommand per job, plus ``query`` and ``sql`` for querying a warehouse."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunledger.errors import SunledgerError
from sunledger.jobs import (
    dashboard,
    ingest,
    migrate,
    nightly,
    publish,
    records,
    report,
    upkeep,
)
from sunledger.plans.incident_board import IncidentFilter
from sunledger.policy import (
    DEFAULT_POLICY,
    DEFAULT_TERMS,
    SEVERITIES,
    CompliancePolicy,
    StandardTerms,
)
from sunledger.queries import discover_queries
from sunledger.schemas import INCIDENT_UPDATES, INCIDENTS, TELEMETRY
from sunledger.session import build_session
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming import alerts, status, tickets
from sunledger.streaming.batches import read_parquet_stream
from sunledger.streaming.ingest import start_distinct_readings, start_file_ingest

Action = Callable[[SparkSession, Namespace], object]

FOLDER_ARG_HELP = {
    "raw": "folder tree of logger CSV files",
    "export": "catalog CSV file, or a folder of them",
    "source": "folder to read from",
    "feed": "folder with the table incident_updates",
    "warehouse": "folder of stored tables",
    "output": "folder to write to",
    "readings": "inbox in which Parquet files of readings appear",
    "tickets": "inbox in which Parquet files of new tickets appear",
    "updates": "inbox in which Parquet files of ticket updates appear",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and output its result. On ``SunledgerError``, print the message and return exit code 1."""
    args = build_parser().parse_args(argv)
    try:
        result = args.action(build_session(args.master, dict(args.conf)), args)
    except SunledgerError as error:
        print(f"sunledger: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif result is not None:
        print(result)
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="sunledger",
        description="Check a fleet of solar systems against its contracts.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default what spark-submit sets, else local"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows of a resulting table to print",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write a resulting table to a new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, folder_args: str, action: Action
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for arg_name in folder_args.split():
            subparser.add_argument(arg_name, help=FOLDER_ARG_HELP[arg_name])
        subparser.set_defaults(action=action)
        return subparser

    for add_group in (
        _add_telemetry_commands,
        _add_record_commands,
        _add_reporting_commands,
        _add_streaming_commands,
    ):
        add_group(add_command)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_telemetry_commands(command: Callable[..., ArgumentParser]) -> None:
    command(
        "ingest",
        "clean logger files into the warehouse, replacing the systems they cover",
        "raw warehouse",
        lambda spark, args: ingest.ingest_telemetry(
            spark, args.raw, args.warehouse, args.strict
        ),
    ).add_argument(
        "--strict",
        action="store_true",
        help="stop at a rejected line instead of setting it aside",
    )
    command(
        "merge-deliveries",
        "upsert new logger files into the stored readings",
        "raw warehouse",
        lambda spark, args: ingest.merge_deliveries(spark, args.raw, args.warehouse),
    )
    command(
        "copy-telemetry",
        "copy stored readings into a new warehouse with the chosen layout",
        "source output",
        lambda spark, args: ingest.copy_telemetry(
            spark, args.source, args.output, args.split_by
        ),
    ).add_argument("--split-by", choices=["system", "month"], default="month")
    command(
        "compact",
        "write one reading per system and time, the last received",
        "source output",
        lambda spark, args: ingest.compact_readings(spark, args.source, args.output),
    )
    command(
        "merge-files",
        "merge the small files that streams and deliveries leave, in place, changing no row",
        "warehouse",
        lambda spark, args: upkeep.compact_small_files(spark, args.warehouse),
    )
    command(
        "curate",
        "write a copy of the readings with impossible and stuck values quarantined",
        "source output",
        lambda spark, args: upkeep.curate_readings(spark, args.source, args.output),
    )
    command(
        "import-parquet",
        "convert per-system Parquet files of differing schemas, with any contracts and incidents",
        "source warehouse",
        lambda spark, args: migrate.import_parquet(spark, args.source, args.warehouse),
    )


def _add_record_commands(command: Callable[..., ArgumentParser]) -> None:
    command(
        "load-catalog",
        "replace the systems table with a catalog export",
        "export warehouse",
        lambda spark, args: records.load_catalog(spark, args.export, args.warehouse),
    )
    command(
        "refresh-catalog",
        "upsert a catalog export into the systems table, setting conflicts aside",
        "export warehouse",
        lambda spark, args: records.refresh_catalog(spark, args.export, args.warehouse),
    )
    issue_parser = command(
        "issue-contracts",
        "replace the contracts with standard terms for every system",
        "warehouse",
        lambda spark, args: records.issue_contracts(
            spark,
            args.warehouse,
            args.warehouse,
            StandardTerms(args.sla, args.start, args.end),
        ),
    )
    issue_parser.add_argument(
        "--sla",
        type=float,
        default=DEFAULT_TERMS.uptime_sla,
        help="promised uptime, a fraction of 1",
    )
    issue_parser.add_argument(
        "--start", type=date.fromisoformat, default=DEFAULT_TERMS.effective_date
    )
    issue_parser.add_argument(
        "--end", type=date.fromisoformat, default=DEFAULT_TERMS.expiry_date
    )
    command(
        "copy-tickets",
        "copy tickets into a warehouse, in the layout that takes updates",
        "source warehouse",
        lambda spark, args: records.copy_tickets(spark, args.source, args.warehouse),
    )
    command(
        "merge-tickets",
        "upsert the source's incident_updates table into the warehouse's tickets",
        "source warehouse",
        lambda spark, args: records.merge_ticket_updates(
            spark, args.source, args.warehouse
        ),
    )


def _add_reporting_commands(command: Callable[..., ArgumentParser]) -> None:
    def build_policy(args: Namespace) -> CompliancePolicy:
        return CompliancePolicy(readings_per_hour=args.readings_per_hour)

    def run_restate(spark: SparkSession, args: Namespace) -> DataFrame:
        late_df = report.received_since(
            Warehouse(spark, args.warehouse).telemetry.read(), args.received_since
        )
        return report.restate_report(
            late_df,
            args.warehouse,
            args.records or args.warehouse,
            args.warehouse,
            build_policy(args),
        )

    def run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
        table_names = publish.publish_warehouse(
            spark,
            args.warehouse,
            args.records or args.warehouse,
            args.database,
            build_policy(args),
        )
        return (
            spark.sql(args.statement)
            if args.statement
            else publish.audit_published(spark, table_names)
        )

    def run_view(spark: SparkSession, args: Namespace) -> DataFrame:
        filters = dashboard.DashboardFilters(
            args.site,
            args.start,
            args.end,
            IncidentFilter(args.severities, args.systems),
        )
        return dashboard.Dashboard.open(
            spark, args.warehouse, args.records or args.warehouse, filters
        ).view(args.name)

    report_parser = command(
        "report",
        "rebuild the compliance report and print a summary",
        "warehouse",
        lambda spark, args: report.build_report(
            spark,
            args.warehouse,
            args.records or args.warehouse,
            args.output or args.warehouse,
            build_policy(args),
        ),
    )
    report_parser.add_argument(
        "--output", help="folder for the report, if not the warehouse"
    )
    run_parser = command(
        "run",
        "ingest, publish and report in one go; resumes after a stop",
        "raw warehouse",
        lambda spark, args: report.run_from_raw_files(
            spark,
            args.raw,
            args.records or args.warehouse,
            args.warehouse,
            build_policy(args),
        ),
    )
    nightly_parser = command(
        "nightly",
        "apply new logger files, ticket changes and a catalog export, and restate the report",
        "raw feed export warehouse",
        lambda spark, args: nightly.run_nightly_update(
            spark,
            args.warehouse,
            args.raw,
            args.feed,
            args.export,
            policy=build_policy(args),
        ),
    )
    restate_parser = command(
        "restate",
        "recompute the report months that got late readings",
        "warehouse",
        run_restate,
    )
    restate_parser.add_argument(
        "--received-since", type=date.fromisoformat, required=True, metavar="DATE"
    )
    sql_parser = command(
        "sql",
        "run SQL over the tables and monthly views, or list their row counts",
        "warehouse",
        run_sql,
    )
    sql_parser.add_argument("statement", nargs="?")
    sql_parser.add_argument(
        "--database", help="also save the tables and views in this catalog database"
    )
    for subparser in (
        report_parser,
        run_parser,
        nightly_parser,
        restate_parser,
        sql_parser,
    ):
        subparser.add_argument(
            "--readings-per-hour", type=float, default=DEFAULT_POLICY.readings_per_hour
        )

    dashboard_parser = command(
        "dashboard",
        "write the data sets of the dashboard from the stored report and tickets",
        "warehouse output",
        lambda spark, args: dashboard.refresh_dashboard(
            spark, args.warehouse, args.records or args.warehouse, args.output
        ),
    )
    view_parser = command(
        "view",
        "answer one dashboard view from the stored report and tickets",
        "warehouse",
        run_view,
    )
    view_parser.add_argument(
        "name", choices=dashboard.VIEWS, metavar="VIEW", help=", ".join(dashboard.VIEWS)
    )
    view_parser.add_argument("--site", metavar="NAME", help="a system's exact name")
    view_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        metavar="DATE",
        help="by default the report's first month",
    )
    view_parser.add_argument(
        "--end",
        type=date.fromisoformat,
        metavar="DATE",
        help="by default the report's last month",
    )
    view_parser.add_argument(
        "--severities",
        nargs="*",
        default=SEVERITIES,
        metavar="LEVEL",
        help="none for all tickets",
    )
    view_parser.add_argument(
        "--systems",
        nargs="*",
        type=int,
        default=(),
        metavar="ID",
        help="by default all",
    )
    for subparser in (
        report_parser,
        run_parser,
        restate_parser,
        sql_parser,
        dashboard_parser,
        view_parser,
    ):
        subparser.add_argument(
            "--records",
            help="folder of the systems, contracts and incidents, if not the warehouse",
        )

    command(
        "heatmap",
        "write the stored report's scores as matrices of system name by month",
        "warehouse output",
        lambda spark, args: dashboard.export_heatmap(
            Warehouse(spark, args.warehouse).report.read(), args.output
        ),
    )
    queries = discover_queries()
    command(
        "query",
        "run a ready-made query",
        "warehouse",
        lambda spark, args: queries[args.name](spark, args.warehouse),
    ).add_argument("name", choices=queries, metavar="NAME", help=", ".join(queries))


def _add_streaming_commands(command: Callable[..., ArgumentParser]) -> None:
    schemas = {"readings": TELEMETRY, "tickets": INCIDENTS, "updates": INCIDENT_UPDATES}

    def add_stream(
        name: str,
        description: str,
        inputs: str,
        start_query: Callable[..., StreamingQuery],
    ) -> None:
        """Register a streaming subcommand. ``inputs`` lists the arguments ``start_query`` takes before the store."""

        def action(spark: SparkSession, args: Namespace) -> StreamingQuery:
            store = Warehouse(spark, args.warehouse)

            def resolve_input(input_name: str) -> DataFrame | str:
                if input_name == "contracts":
                    return store.contracts.read()
                return (
                    args.raw
                    if input_name == "raw"
                    else read_parquet_stream(
                        spark, getattr(args, input_name), schemas[input_name]
                    )
                )

            return start_query(*map(resolve_input, inputs.split()), store, args.every)

        subparser = command(
            f"stream-{name}",
            description,
            f"{inputs.removesuffix(' contracts')} warehouse",
            action,
        )
        subparser.add_argument(
            "--every",
            help='keep running, with a batch every "5 minutes"; else stop when caught up',
        )

    add_stream(
        "ingest", "append logger files as they are delivered", "raw", start_file_ingest
    )
    add_stream(
        "distinct", "append each reading once", "readings", start_distinct_readings
    )
    add_stream(
        "summary",
        "keep the monthly verdicts current",
        "readings contracts",
        status.start_compliance_summary,
    )
    add_stream(
        "windows",
        "keep sliding 24-hour uptime current",
        "readings contracts",
        status.start_uptime_windows,
    )
    add_stream(
        "state",
        "keep each system's last reading current",
        "readings",
        status.start_last_readings,
    )
    add_stream(
        "alerts",
        "keep an alert for each burst of offline readings",
        "readings",
        alerts.start_outage_alerts,
    )
    add_stream(
        "metrics",
        "keep the tickets and their metrics current",
        "updates contracts",
        tickets.start_ticket_metrics,
    )
    add_stream(
        "matches",
        "tell which tickets follow a recorded fault",
        "tickets readings",
        tickets.start_fault_matches,
    )
