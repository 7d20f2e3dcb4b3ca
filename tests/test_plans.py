"""Test the physical plan properties that let the queries scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from sunledger import Warehouse, scratch, settings
from sunledger.errors import SunledgerError
from sunledger.plans.compliance import compliance_report
from sunledger.queries import (
    discover_queries,
    dashboard,
    ingest,
    models,
    telemetry,
    tickets,
)
from sunledger.sources import logger_files
from tests.rows import to_datetime, make_reading, write_fleet

ANALYSIS_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__
    in {module.__name__ for module in (dashboard, telemetry, tickets, models)}
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


def test_report_scans_telemetry_once_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_fleet
):
    warehouse = Warehouse(spark, sample_fleet)
    plan_lines = get_physical_plan(
        compliance_report(warehouse.telemetry.read(), *warehouse.records())
    ).splitlines()
    (scan_index,) = [
        index for index, line in enumerate(plan_lines) if "telemetry.parquet" in line
    ]
    scanned_columns = re.findall(
        r"(\w+):", plan_lines[scan_index].split("ReadSchema: ")[1]
    )
    assert scanned_columns == [
        "system_id",
        "measured_on",
        "ac_power",
        "inverter_error_code",
        "has_error_code",
    ]
    first_shuffle_index = max(
        index for index in range(scan_index) if "Exchange" in plan_lines[index]
    )
    assert "partial_sum" in plan_lines[first_shuffle_index + 1]


def test_site_drilldown_pushes_system_filter_down_to_telemetry_scan(
    spark, sample_fleet
):
    (scan,) = re.findall(
        r"telemetry\.parquet.*",
        get_physical_plan(dashboard.site_drilldown(spark, sample_fleet)),
    )
    assert "EqualTo(system_id," in scan


def test_outage_episodes_shuffles_readings_once(spark, sample_fleet):
    plan = get_physical_plan(telemetry.outage_episodes(spark, sample_fleet))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert [re.sub(r"#\w+", "", keys) for keys in shuffle_keys] == [
        "system_id, _lane",
        "system_id, _block",
    ]


@pytest.mark.parametrize(
    "name", ["outage_ticket_match", "system_reliability", "stuck_irradiance_runs"]
)
def test_run_detection_stage_buffers_readings_once(
    spark, sample_fleet, monkeypatch, name
):
    plans = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_physical_plan(ANALYSIS_QUERIES[name](spark, sample_fleet)))
    *_, block_stage, scan_stage = plans[0].split("Exchange")
    assert "telemetry.parquet" in scan_stage
    assert re.findall(r"- (Sort|\w+Aggregate)\b", block_stage) == ["Sort"]


@pytest.mark.parametrize(
    "name", ["outage_episodes", "system_reliability", "stuck_irradiance_runs"]
)
def test_cross_block_merge_parallelism_scales_with_run_count(
    spark, tmp_path, configure, name
):
    num_tasks = 3 * max(settings.get_default_task_count(spark), 8)
    flapping_readings = [
        make_reading(
            1, to_datetime("2024-01-01", hours=i), code=i % 2, poa_irradiance=i
        )
        for i in range(10 * num_tasks)
    ]
    configure(settings.ROWS_PER_TASK.key, 10)
    plan = get_physical_plan(
        ANALYSIS_QUERIES[name](
            spark, write_fleet(tmp_path, telemetry=flapping_readings)
        )
    )
    assert re.findall(
        r"Exchange hashpartitioning\(system_id#\w+, _lane#\w+, (\d+)\)", plan
    ) == [str(num_tasks)]


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_plans_avoid_cross_joins_single_partition_sorts_and_row_wise_python_udfs(
    spark, awkward_fleet, monkeypatch, name
):
    plans = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_physical_plan(ANALYSIS_QUERIES[name](spark, awkward_fleet)))
    for plan in plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert not re.search(r"(Window|Sort) .*\n.*Exchange SinglePartition", plan)


def test_parsed_lines_are_not_auto_broadcast(spark, sample_fleet):
    files = logger_files.find_logger_files(
        spark, ingest.unpack_deliveries(spark, sample_fleet)
    )
    incoming_df = logger_files.filter_accepted_readings(
        logger_files.parse_lines(logger_files.read_file_splits(files))
    )
    stored_df = Warehouse(spark, sample_fleet).telemetry.read()
    assert "Broadcast" not in get_physical_plan(
        stored_df.join(incoming_df, "system_id", "anti")
    )


def test_run_folder_is_created_under_checkpoint_dir(spark):
    assert scratch.create_run_folder(spark, "test").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/test-"
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SunledgerError, match="set spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
