"""Scalability tests for task counts, shuffles and broadcasts. All readings and files are synthetic."""

import pytest

from sunledger import Warehouse, settings
from sunledger.jobs.ingest import compact_readings, copy_telemetry, merge_deliveries
from sunledger.jobs.upkeep import curate_readings, compact_small_files
from sunledger.queries import discover_queries, streams
from sunledger.queries.sql import build_sql
from sunledger.schemas import LONG, TELEMETRY, build_schema
from sunledger.sources import stored_table
from sunledger.sources.drifting import read_parquet_with_schema_drift
from tests.compare import assert_same_rows, run_sql
from tests.costs import measure_shuffle_bytes, count_tasks_per_stage
from tests.rows import (
    to_datetime,
    make_df,
    make_reading,
    make_ticket,
    to_sorted_tuples,
    write_files,
    write_fleet,
    write_rows,
)

RUN_DETECTION_QUERIES = [
    "outage_episodes",
    "outage_ticket_match",
    "system_reliability",
    "stuck_irradiance_runs",
]


def test_schema_drift_reader_avoids_one_listing_task_per_file(spark, tmp_path):
    session = spark.newSession()
    schema = build_schema(id=LONG)
    num_files = 40 * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        write_rows(tmp_path / f"{i}.parquet", [{"id": i}], schema)
    assert (
        max(
            count_tasks_per_stage(
                spark,
                lambda: read_parquet_with_schema_drift(session, str(tmp_path), schema),
            )
        )
        <= num_files / 5
    )
    assert (
        session.conf.get(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism", None
        )
        is None
    )


@pytest.mark.parametrize("dense_day_rows", [100_000, 10, 1])
@pytest.mark.parametrize("name", RUN_DETECTION_QUERIES)
def test_run_detection_task_count_scales_with_row_count(
    spark, tmp_path, configure, name, dense_day_rows
):
    num_tasks = 3 * max(settings.get_default_task_count(spark), 8)
    timestamps = [
        to_datetime("2024-01-01", hours=hour) for hour in range(5 * num_tasks)
    ]
    readings = [
        make_reading(1, ts, code=i // 7 % 2, poa_irradiance=i // 7)
        for i, ts in enumerate(timestamps)
    ] * 2
    fleet = write_fleet(
        tmp_path, telemetry=readings, incidents=[make_ticket("T1", 1, "2024-01-02")]
    )
    configure(settings.ROWS_PER_TASK.key, 10)
    configure(settings.DENSE_DAY_ROWS.key, dense_day_rows)
    expected = run_sql(build_sql(name), fleet)
    assert num_tasks in count_tasks_per_stage(
        spark,
        lambda: assert_same_rows(discover_queries()[name](spark, fleet), expected),
    )


def test_high_frequency_logger_does_not_shuffle_per_minute_runs_to_one_task(
    spark, tmp_path, configure
):
    readings = [
        make_reading(
            1, to_datetime("2024-01-01", minutes=i), poa_irradiance=max(i, 199)
        )
        for i in range(20 * 1440)
    ]
    fleet = write_fleet(tmp_path, telemetry=readings)
    query = discover_queries()["stuck_irradiance_runs"]
    expected = run_sql(build_sql("stuck_irradiance_runs"), fleet)

    def measure_query_shuffle(dense_day_rows: int) -> int:
        configure(settings.DENSE_DAY_ROWS.key, dense_day_rows)
        return measure_shuffle_bytes(
            spark, lambda: assert_same_rows(query(spark, fleet), expected)
        )

    assert measure_query_shuffle(dense_day_rows=1000) < 1.5 * measure_query_shuffle(
        dense_day_rows=2000
    )


@pytest.fixture(scope="module")
def one_shuffle(spark, sample_fleet):
    """Return the size in bytes of one full shuffle of the sample readings, as a baseline."""
    readings_df = (
        Warehouse(spark, sample_fleet)
        .telemetry.read()
        .repartition(8, "system_id", "measured_on")
    )
    return measure_shuffle_bytes(
        spark, readings_df.write.format("noop").mode("append").save
    )


def test_curation_shuffles_full_rows_once(spark, sample_fleet, tmp_path, one_shuffle):
    assert (
        measure_shuffle_bytes(
            spark, lambda: curate_readings(spark, sample_fleet, str(tmp_path))
        )
        < 2 * one_shuffle
    )


def test_merge_rewrites_large_partitions_without_shuffling_them(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "_ONE_WRITER_BYTES", 0)
    raw_dir = write_files(
        tmp_path / "raw",
        {"system_id=1/year=2024/a.csv": "measured_on,ac_power\n2024-01-01 00:00:00,9"},
    )

    def measure_merge_shuffle(days: int) -> int:
        history = [
            make_reading(1, to_datetime("2024-01-01", minutes=minute))
            for minute in range(1440 * days)
        ]
        store = Warehouse(spark, str(tmp_path / f"out{days}"))
        copy_telemetry(
            spark,
            write_fleet(tmp_path / f"in{days}", telemetry=history),
            store.folder,
            "month",
        )
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: merge_deliveries(spark, raw_dir, store.folder)
        )
        assert to_sorted_tuples(store.telemetry.read().groupBy("ac_power").count()) == [
            (1, len(history) - 1),
            (9, 1),
        ]
        return shuffle_bytes

    assert 0 < measure_merge_shuffle(days=30) < 1.5 * measure_merge_shuffle(days=3)


def test_compaction_shuffles_readings_once(spark, sample_fleet, tmp_path, one_shuffle):
    assert (
        measure_shuffle_bytes(
            spark, lambda: compact_readings(spark, sample_fleet, str(tmp_path))
        )
        < 1.3 * one_shuffle
    )


def test_streaming_deduplication_shuffles_readings_once(
    spark, sample_fleet, one_shuffle
):
    assert (
        measure_shuffle_bytes(
            spark, lambda: streams.stream_distinct_readings(spark, sample_fleet)
        )
        < 1.3 * one_shuffle
    )


@pytest.mark.parametrize("split_by", ["month", "system"])
def test_initial_load_task_count_scales_with_row_count(
    spark, tmp_path, configure, split_by
):
    num_tasks = 3 * max(settings.get_default_task_count(spark), 8)
    history = [
        make_reading(hour % 3, to_datetime("2024-01-01", hours=hour))
        for hour in range(10 * num_tasks)
    ]
    fleet = write_fleet(tmp_path / "in", telemetry=history)
    store_dir = str(tmp_path / "out")
    configure(settings.ROWS_PER_TASK.key, 10)
    assert num_tasks in count_tasks_per_stage(
        spark, lambda: copy_telemetry(spark, fleet, store_dir, split_by)
    )
    assert to_sorted_tuples(
        Warehouse(spark, store_dir).telemetry.read()
    ) == to_sorted_tuples(Warehouse(spark, fleet).telemetry.read())


def test_small_file_compaction_task_count_scales_with_row_count(
    spark, tmp_path, configure
):
    num_tasks = 3 * max(settings.get_default_task_count(spark), 8)
    store = Warehouse(spark, str(tmp_path))
    for day in ("2024-01-01", "2024-01-02"):
        store.telemetry_by_system.append(
            make_df(
                spark, [make_reading(i, day) for i in range(2 * num_tasks)], TELEMETRY
            )
        )
    configure(settings.ROWS_PER_TASK.key, 4)
    assert num_tasks in count_tasks_per_stage(
        spark, lambda: compact_small_files(spark, store.folder)
    )
    assert (
        store.telemetry.read().count() == 4 * num_tasks
        and len(store.telemetry.read().inputFiles()) == 2 * num_tasks
    )
