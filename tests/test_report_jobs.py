"""Test the CLI and the jobs that write and publish the report. All file contents are synthetic."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunledger import CompliancePolicy, MissingInputError, Warehouse
from sunledger.cli import main
from sunledger.jobs import report
from sunledger.jobs.dashboard import (
    DATASETS,
    VIEWS,
    DashboardFilters,
    Dashboard,
    refresh_dashboard,
)
from sunledger.jobs.publish import publish_warehouse
from sunledger.queries import dashboard
from sunledger.queries.sql import build_sql
from sunledger.schemas import MONTH_KEY, TELEMETRY
from sunledger.sources.stored_table import StoredTable
from tests.compare import assert_same_rows, run_sql
from tests.faults import get_file_mtimes, stopping
from tests.rows import (
    to_datetime,
    contract,
    make_reading,
    system,
    make_ticket,
    to_sorted_tuples,
    write_files,
    write_fleet,
    write_rows,
)

RAW_FILES = {
    "system_id=1/year=2020/a.csv": "measured_on,ac_power\n2020-01-01 12:00:00,800\n"
}


def test_stored_report_is_globally_sorted_across_part_files(
    spark, awkward_fleet, as_if_huge, tmp_path
):
    report.build_report(spark, awkward_fleet, awkward_fleet, str(tmp_path))
    part_files = sorted(tmp_path.glob("compliance_report.parquet/part-*"))
    keys = [
        tuple(row.values())
        for part_file in part_files
        for row in pq.read_table(part_file, columns=MONTH_KEY).to_pylist()
    ]
    assert len(part_files) > 1
    assert keys == sorted(keys)


def test_pipeline_resumes_without_reingesting_unless_files_change(spark, tmp_path):
    records_dir = write_fleet(
        tmp_path / "records", systems=[system(1)], contracts=[contract(1)]
    )

    def run_pipeline():
        return report.run_from_raw_files(
            spark, str(tmp_path / "raw"), records_dir, str(tmp_path / "out")
        ).report

    write_files(tmp_path / "raw", RAW_FILES)
    with stopping(report, "ingest_files", after=True):
        run_pipeline()
    with stopping(report, "publish_warehouse"):
        run_pipeline()
    mtimes_after_ingest = get_file_mtimes(tmp_path / "out/telemetry.parquet")
    assert to_sorted_tuples(run_pipeline(), "energy_actual_kwh") == [(200,)]
    assert get_file_mtimes(tmp_path / "out/telemetry.parquet") == mtimes_after_ingest

    write_files(
        tmp_path / "raw",
        {path.replace("a.csv", "b.csv"): text for path, text in RAW_FILES.items()},
    )
    assert to_sorted_tuples(run_pipeline(), "energy_actual_kwh") == [(400,)]


def test_pipeline_validates_inputs_before_ingesting(spark, tmp_path):
    with pytest.raises(MissingInputError, match="table 'systems'"):
        report.run_from_raw_files(
            spark,
            write_files(tmp_path / "raw", RAW_FILES),
            str(tmp_path),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_restate_report_recomputes_only_months_with_late_readings_and_is_idempotent(
    spark, tmp_path
):
    reference_tables = {
        "systems": [system(1), system(2)],
        "contracts": [contract(1), contract(2)],
    }
    on_time_readings = [
        make_reading(1, "2020-01-05", 4),
        make_reading(2, "2020-01-05", 4),
    ]
    late_readings = [
        make_reading(1, day, 8, received_at=to_datetime("2020-06-01"))
        for day in ("2020-01-31 23:59:59", "2020-03-01")
    ]
    ignored_readings = [make_reading(2, "2020-01-06", 400)]
    initial_dir = write_fleet(
        tmp_path / "before", telemetry=on_time_readings, **reference_tables
    )
    updated_warehouse = Warehouse(
        spark,
        write_fleet(
            tmp_path / "after",
            telemetry=on_time_readings + late_readings + ignored_readings,
            **reference_tables,
        ),
    )
    output_warehouse = Warehouse(spark, str(tmp_path / "out"))
    report.build_report(spark, initial_dir, initial_dir, output_warehouse.folder)
    for _ in range(2):
        late_df = report.received_since(
            updated_warehouse.telemetry.read(), to_datetime("2020-06-01")
        )
        report.restate_report(
            late_df,
            updated_warehouse.folder,
            updated_warehouse.folder,
            output_warehouse.folder,
        )
        restated_rows = to_sorted_tuples(
            output_warehouse.report.read(), "system_id", "month", "energy_actual_kwh"
        )
        assert restated_rows == [(1, 1, 3), (1, 3, 2), (2, 1, 1)]


def test_dashboard_datasets_match_their_sql_definitions(spark, awkward_fleet, tmp_path):
    with pytest.raises(MissingInputError, match="table 'compliance_report'"):
        refresh_dashboard(spark, str(tmp_path), awkward_fleet, str(tmp_path))
    report.build_report(spark, awkward_fleet, awkward_fleet, str(tmp_path))
    for _ in range(2):
        refresh_dashboard(spark, str(tmp_path), awkward_fleet, str(tmp_path))
    for name in DATASETS:
        assert_same_rows(
            pq.read_table(tmp_path / f"{name}.parquet"),
            run_sql(build_sql(name), awkward_fleet),
        )


def test_published_tables_and_views_are_queryable_and_replaced_on_republish(
    spark, awkward_fleet, empty_fleet, tmp_path
):
    publish_warehouse(spark, empty_fleet, empty_fleet, database="default")
    publish_warehouse(spark, awkward_fleet, awkward_fleet, database="default")
    assert_same_rows(
        spark.sql("FROM compliance_summary"),
        run_sql(build_sql("compliance_summary"), awkward_fleet),
    )
    online_count_df = spark.sql(
        "SELECT count(*) FROM default.performance WHERE status = 'online'"
    )
    assert to_sorted_tuples(online_count_df) == to_sorted_tuples(
        spark.sql("SELECT sum(online_intervals) FROM monthly_performance")
    )
    with pytest.raises(MissingInputError, match="table 'telemetry'"):
        publish_warehouse(spark, str(tmp_path), awkward_fleet)


def test_cli_runs_end_to_end_from_csv_to_dashboard(spark, tmp_path, capsys):
    raw_dir = write_files(tmp_path / "raw", RAW_FILES)
    warehouse_dir = str(tmp_path / "store")
    export_dir = write_files(
        tmp_path / "export",
        {"a.csv": "system_id,system_public_name,dc_capacity_kW\n1,Roof,2\n"},
    )
    tickets_dir = write_fleet(
        tmp_path / "desk", incidents=[make_ticket("T1", 1, "2020-01-02", 9, 10)]
    )
    write_rows(
        tmp_path / "inbox/1.parquet", [make_reading(1, "2020-02-01", 4)], TELEMETRY
    )
    commands = [
        ["refresh-catalog", export_dir, warehouse_dir],
        ["issue-contracts", warehouse_dir, "--sla", "0.99"],
        ["copy-tickets", tickets_dir, warehouse_dir],
        ["run", raw_dir, warehouse_dir],
        ["dashboard", warehouse_dir, str(tmp_path / "tabs")],
        ["heatmap", warehouse_dir, str(tmp_path / "tabs")],
        ["restate", warehouse_dir, "--received-since", "2020-01-01"],
        ["stream-summary", str(tmp_path / "inbox"), warehouse_dir],
        ["--save", str(tmp_path / "kpis"), "query", warehouse_dir, "fleet_kpis"],
        [
            "sql",
            warehouse_dir,
            "SELECT 'judged ' || uptime_status FROM compliance_summary",
        ],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    stdout = capsys.readouterr().out
    assert "1. Roof (id 1): 75.0" in stdout
    assert "judged AT_RISK" in stdout
    matrix = pq.read_table(tmp_path / "tabs/risk_heatmap_matrix.parquet")
    assert matrix.to_pylist() == [{"system_name": "Roof", "2020-01": 75.0}]
    assert pq.read_table(tmp_path / "kpis")["avg_risk_score"] == pa.chunked_array(
        [[75.0]]
    )
    assert pq.read_table(tmp_path / "store/compliance_summary.parquet")[
        "energy_status"
    ].to_pylist() == ["BREACH"]


def test_cli_reports_missing_input_as_one_line_error(spark, tmp_path, capsys):
    assert main(["report", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith("sunledger: table 'telemetry' not found")


def test_published_views_retain_their_policy_in_new_session(spark, awkward_fleet):
    policy = CompliancePolicy(
        readings_per_hour=12, uptime_margin=0.001, energy_headroom=3
    )
    published = publish_warehouse(spark, awkward_fleet, awkward_fleet, "fleet", policy)
    for name in ("monthly_performance", "compliance_summary"):
        assert_same_rows(spark.newSession().table(f"fleet.{name}"), published[name])


def test_duplicate_system_ids_fail_jobs_that_would_fan_out_rows(
    spark, tmp_path, capsys
):
    warehouse_dir = str(tmp_path / "store")
    write_fleet(
        tmp_path / "store",
        telemetry=[make_reading(7, "2020-01-01")],
        contracts=[contract(7)],
    )
    assert (
        main(
            [
                "load-catalog",
                write_files(tmp_path / "export", {"a.csv": "system_id\n7\n7\n8\n9\n9"}),
                warehouse_dir,
            ]
        )
        == 0
    )
    for command in (
        ["issue-contracts", warehouse_dir],
        ["report", warehouse_dir],
        ["run", write_files(tmp_path / "raw", RAW_FILES), warehouse_dir],
    ):
        assert main(command) == 1
        assert (
            "table 'systems' repeats system ids, such as 7, 9"
            in capsys.readouterr().err
        )


def test_views_apply_filters_and_do_not_require_telemetry(spark, tmp_path):
    fleet_dir = write_fleet(
        tmp_path / "fleet",
        telemetry=[
            make_reading(i, f"2025-0{month}-10", 12 * i)
            for i in (1, 2)
            for month in (1, 2, 3)
        ],
        systems=[system(1, "Barn"), system(2, "Mill")],
        contracts=[contract(1), contract(2)],
        incidents=[
            make_ticket(f"T{i}{severity}", i, "2025-01-05", severity=severity)
            for i in (1, 2)
            for severity in ("P1", "P3")
        ],
    )
    warehouse_dir = str(tmp_path / "store")
    assert (
        main(
            [
                "report",
                fleet_dir,
                "--output",
                warehouse_dir,
                "--readings-per-hour",
                "12",
            ]
        )
        == 0
    )
    assert main(["view", warehouse_dir, "fleet_kpis"]) == 1
    assert main(["copy-tickets", fleet_dir, warehouse_dir]) == 0

    def get_output_values(column, *cli_args):
        output_path = tmp_path / "shown" / "_".join(cli_args)
        assert (
            main(
                ["--save", str(output_path), cli_args[0], warehouse_dir, *cli_args[1:]]
            )
            == 0
        )
        return sorted(map(str, pq.read_table(output_path)[column].to_pylist()))

    assert (
        get_output_values(
            "energy_actual_kwh", "view", "site_drilldown", "--site", "Mill"
        )
        == ["2.0"] * 3
    )
    assert (
        get_output_values("energy_actual_kwh", "query", "site_drilldown") == ["1.0"] * 3
    )
    assert len(get_output_values("period", "query", "compliance_rates_in_range")) == 3
    date_range_args = ["--start", "2025-01-15", "--end", "2025-02-01"]
    assert get_output_values(
        "period", "view", "compliance_rates_in_range", *date_range_args
    ) == ["2025-02-01"]
    assert get_output_values(
        "ticket_id", "view", "incident_board", "--severities", "P1", "--systems", "2"
    ) == ["T2P1"]
    assert get_output_values(
        "ticket_id", "view", "site_incident_history", "--site", "Barn"
    ) == ["T1P1", "T1P3"]

    default_dashboard = Dashboard.open(
        spark, warehouse_dir, warehouse_dir, DashboardFilters()
    )
    for name in VIEWS.keys() - {"incident_kpis"}:
        assert_same_rows(
            default_dashboard.view(name), getattr(dashboard, name)(spark, warehouse_dir)
        )


@pytest.mark.parametrize(
    "stopped_table", ["telemetry", "incidents", "compliance_report"]
)
def test_interrupted_nightly_update_completes_on_rerun(spark, tmp_path, stopped_table):
    ticket_reassignment = {
        "update_id": 1,
        "updated_at": to_datetime("2025-01-01"),
    } | make_ticket("T1", 2, "2019-05-02")
    fleet_dir = write_fleet(
        tmp_path / "fleet",
        telemetry=[
            make_reading(1, "2019-05-01", 4),
            make_reading(2, "2019-05-01", 8),
            make_reading(1, "2020-01-01 12:00", 4),
        ],
        incidents=[make_ticket("T1", 1, "2019-05-02")],
        incident_updates=[ticket_reassignment],
    )
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    write_rows(
        tmp_path / "store/systems.parquet/a.parquet",
        [system(1, "Old")],
        warehouse.systems.schema,
    )
    write_rows(
        tmp_path / "store/contracts.parquet",
        [contract(1), contract(2)],
        warehouse.contracts.schema,
    )
    for command in (
        ["copy-telemetry", fleet_dir],
        ["copy-tickets", fleet_dir],
        ["report"],
    ):
        assert main([*command, warehouse.folder]) == 0
    export_dir = write_files(
        tmp_path / "export", {"a.csv": "system_id,system_public_name\n1,Renamed\n2,New"}
    )
    run_nightly = partial(
        main,
        [
            "nightly",
            write_files(tmp_path / "raw", RAW_FILES),
            fleet_dir,
            export_dir,
            warehouse.folder,
        ],
    )

    with stopping(
        StoredTable, "_apply", only_if=lambda table, *_: table.name == stopped_table
    ):
        run_nightly()
    assert run_nightly() == 0
    assert to_sorted_tuples(
        warehouse.report.read(),
        "system_id",
        "year",
        "system_name",
        "energy_actual_kwh",
        "total_incidents",
    ) == [
        (1, 2019, "Renamed", 1, 0),
        (1, 2020, "Renamed", 200, 0),
        (2, 2019, "New", 2, 1),
    ]
