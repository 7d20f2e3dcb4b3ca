"""Tests for the streaming jobs, including failure recovery and late-arriving data."""

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from sunledger import MissingInputError, Warehouse
from sunledger.jobs.ingest import ingest_telemetry, merge_deliveries
from sunledger.jobs.records import copy_tickets
from sunledger.jobs.upkeep import compact_small_files
from sunledger.queries import streams
from sunledger.queries.sql import build_sql
from sunledger.schemas import INCIDENT_UPDATES, INCIDENTS, TELEMETRY, TICKET_METRICS
from sunledger.sources.stored_table import StoredTable
from sunledger.streaming import alerts, ingest, status, tickets
from sunledger.streaming.batches import read_parquet_stream
from sunledger.streaming.replay import NUM_DELIVERIES
from tests.compare import assert_same_rows, run_sql
from tests.costs import measure_shuffle_bytes
from tests.faults import get_file_mtimes, stopping
from tests.rows import (
    to_datetime,
    contract,
    make_reading,
    make_ticket,
    to_sorted_tuples,
    write_files,
    write_fleet,
    write_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a Parquet file to an input directory and reads the directory as a stream."""

    def write_and_read_stream(input_dir, rows, schema):
        file_index = len(list(tmp_path.glob(f"{input_dir}/*")))
        write_rows(tmp_path / input_dir / f"{file_index}.parquet", rows, schema)
        return read_parquet_stream(spark, str(tmp_path / input_dir), schema)

    return write_and_read_stream


@pytest.mark.parametrize(
    "name, write, call, after",
    [
        ("stream_ingest_files", "append", 2, True),
        ("stream_ingest_files", "_apply", 2, False),
        ("stream_distinct_readings", "append", 1, True),
        ("stream_compliance_summary", "_apply", 1, True),
        ("stream_uptime_windows", "_apply", 1, False),
        ("stream_system_state", "_apply", 1, True),
        ("stream_outage_alerts", "_apply", 1, False),
        ("stream_outage_alerts", "upsert", 1, True),
        ("stream_ticket_metrics", "upsert", 1, True),
        ("stream_ticket_metrics", "_apply", 2, False),
        ("stream_ticket_fault_match", "upsert", 1, True),
    ],
)
def test_input_is_processed_exactly_once_after_mid_batch_failure(
    spark, awkward_fleet, monkeypatch, name, write, call, after
):
    def backfill_with_failure(start_job, *replays):
        for delivery_index in range(NUM_DELIVERIES):
            for replay in replays:
                replay.deliver(delivery_index)
            if delivery_index == 1:
                with stopping(StoredTable, write, call, after):
                    start_job().awaitTermination()
            else:
                start_job().awaitTermination()

    monkeypatch.setattr(streams, "backfill", backfill_with_failure)
    assert_same_rows(
        getattr(streams, name)(spark, awkward_fleet),
        run_sql(build_sql(name), awkward_fleet),
    )


def test_late_reading_merges_alerts_across_month_boundary(store, deliver):
    def run_batch(*timestamps):
        stream = deliver(
            "readings", [make_reading(1, ts, code=5.0) for ts in timestamps], TELEMETRY
        )
        alerts.start_outage_alerts(stream, store).awaitTermination()
        return to_sorted_tuples(
            alerts.alerts_table(store).read(),
            "first_offline_at",
            "last_offline_at",
            "offline_readings",
        )

    first_ts = to_datetime("2024-01-31 23:00")
    last_ts = to_datetime("2024-02-01 02:00")
    assert run_batch(first_ts, last_ts) == [
        (first_ts, first_ts, 1),
        (last_ts, last_ts, 1),
    ]
    assert run_batch("2024-02-01 00:30") == [(first_ts, last_ts, 3)]


def test_ticket_update_moves_metrics_to_new_system_and_month(
    spark, store, deliver, tmp_path
):
    contracts = [contract(1), contract(2)]
    source_dir = write_fleet(
        tmp_path / "source",
        incidents=[make_ticket("T1", 1, "2024-01-05")],
        contracts=contracts,
    )
    copy_tickets(spark, source_dir, store.folder)
    updated_ticket = {
        "update_id": 1,
        "updated_at": to_datetime("2025-01-01"),
    } | make_ticket("T1", 2, "2024-02-05", 5, 6)
    updates_stream = deliver("updates", [updated_ticket], INCIDENT_UPDATES)
    tickets.start_ticket_metrics(
        updates_stream, Warehouse(spark, source_dir).contracts.read(), store
    ).awaitTermination()
    assert to_sorted_tuples(
        tickets.ticket_metrics_table(store).read(), *TICKET_METRICS.names
    ) == [(2, 2024, 2, 1, 0, 1, 0)]


def test_fault_matches_next_month_ticket_regardless_of_arrival_order(store, deliver):
    def run_batch(new_tickets, fault_times):
        tickets_stream = deliver("tickets", new_tickets, INCIDENTS)
        readings_stream = deliver(
            "readings",
            [make_reading(1, ts, code=None) for ts in fault_times],
            TELEMETRY,
        )
        tickets.start_fault_matches(
            tickets_stream, readings_stream, store
        ).awaitTermination()
        return to_sorted_tuples(
            tickets.ticket_fault_matches_table(store).read(),
            "ticket_id",
            "offline_readings",
            "first_offline_at",
        )

    assert run_batch([], ["2024-01-31 23:30", "2024-01-31 22:59:59"]) == []
    assert run_batch([make_ticket("T1", 1, "2024-02-01 01:00")], []) == [
        ("T1", 1, to_datetime("2024-01-31 23:30"))
    ]
    assert run_batch([], ["2024-01-31 23:00"]) == [
        ("T1", 2, to_datetime("2024-01-31 23:00"))
    ]


def test_fault_match_batch_broadcasts_time_buckets_once(store, deliver, monkeypatch):
    original_broadcast = broadcast
    broadcast_columns = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_columns.append(df.columns) or original_broadcast(df),
    )
    tickets_stream = deliver(
        "tickets", [make_ticket("T1", 1, "2024-02-01 01:00")], INCIDENTS
    )
    readings_stream = deliver(
        "readings", [make_reading(1, "2024-02-01 00:30", code=5.0)], TELEMETRY
    )
    tickets.start_fault_matches(
        tickets_stream, readings_stream, store
    ).awaitTermination()
    assert to_sorted_tuples(
        tickets.ticket_fault_matches_table(store).read(),
        "ticket_id",
        "offline_readings",
    ) == [("T1", 1)]
    assert (
        len([columns for columns in broadcast_columns if columns != ["ticket_id"]]) == 1
    )


def test_running_ingest_handles_new_headers_and_files_with_old_mtimes(store, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw",
        {"system_id=1/year=2024/a.csv": "measured_on,ac_power\n2024-01-01 10:00:00,1"},
    )
    query = ingest.start_file_ingest(raw_dir, store, every="100 milliseconds")

    def wait_for_files(count):
        deadline = time.monotonic() + 120
        while sum(progress.numInputRows for progress in query.recentProgress) < count:
            assert not query.awaitTermination(0.1) and time.monotonic() < deadline

    try:
        wait_for_files(1)
        # The row with a missing timestamp is synthetic test data.
        write_files(
            tmp_path, {"b.csv": "ac_power__7,measured_on\n2,2023-01-01 10:00:00\n3,\n"}
        )
        os.utime(tmp_path / "b.csv", (1e9, 1e9))
        (tmp_path / "b.csv").rename(tmp_path / "raw/system_id=1/year=2024/b.csv")
        wait_for_files(2)
    finally:
        query.stop()
    assert to_sorted_tuples(store.telemetry.read(), "ac_power") == [(1,), (2,)]
    assert to_sorted_tuples(store.rejected_lines.read()) == [
        ("system_id=1/year=2024/b.csv", 3, "3,", "missing_time")
    ]


def test_stream_and_batch_ingest_read_the_same_files(spark, store, tmp_path):
    file_names = ["a.csv", "_b.csv", ".c.csv", "_d/e.csv", "f.csv.tmp"]
    csv_prefix = "measured_on,ac_power\n2024-01-01 10:00:00,"
    files = {
        f"system_id=1/year=2024/{name}": f"{csv_prefix}{power}"
        for power, name in enumerate(file_names)
    }
    raw_dir = write_files(tmp_path / "raw", files)
    batch_store = Warehouse(spark, str(tmp_path / "batch"))
    ingest.start_file_ingest(raw_dir, store).awaitTermination()
    ingest_telemetry(spark, raw_dir, batch_store.folder)
    assert to_sorted_tuples(store.telemetry.read(), "ac_power") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(store.telemetry_by_system.read()) == to_sorted_tuples(
        batch_store.telemetry_by_system.read()
    )


def test_streaming_ingest_resumes_after_in_place_compaction(spark, store, tmp_path):
    def write_daily_file(folder, day, power):
        csv_text = f"measured_on,ac_power,wind\n2024-01-0{day} 10:00:00,{power},calm"
        return write_files(
            tmp_path / folder, {f"system_id=1/year=2024/{day}.csv": csv_text}
        )

    for day in (1, 2):
        ingest.start_file_ingest(
            write_daily_file("raw", day, day), store
        ).awaitTermination()
    with stopping(StoredTable, "_apply"):
        compact_small_files(spark, store.folder)
    with pytest.raises(MissingInputError, match="is incomplete"):
        store.telemetry.read()
    compact_small_files(spark, store.folder)
    compacted_mtimes = get_file_mtimes(tmp_path / "store/telemetry.parquet")
    compact_small_files(spark, store.folder)
    assert (
        len(compacted_mtimes) == 1
        and get_file_mtimes(tmp_path / "store/telemetry.parquet") == compacted_mtimes
    )

    ingest.start_file_ingest(write_daily_file("raw", 3, 3), store).awaitTermination()
    merge_deliveries(spark, write_daily_file("correction", 1, 9), store.folder)
    stored_rows = to_sorted_tuples(
        store.telemetry_by_system.read(), "ac_power", "other_sensors"
    )
    assert stored_rows == [(power, {"wind": "calm"}) for power in (2, 3, 9)]


def test_compaction_preserves_aggregates_and_leaves_one_file_per_month(
    spark, sample_fleet
):
    result = streams.compact_streamed_store(spark, sample_fleet).toArrow()
    assert_same_rows(
        result.select(result.schema.names[:-2]),
        run_sql(build_sql("ingested_months"), sample_fleet),
    )
    assert (
        set(result["files_after"].to_pylist()) == {1}
        and max(result["files_before"].to_pylist()) > 1
    )


@pytest.mark.parametrize("job", ["distinct", "windows", "metrics", "matches"])
def test_single_row_batch_shuffle_does_not_scale_with_store_size(
    spark, deliver, tmp_path, configure, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def measure_batch_shuffle(num_systems: int) -> int:
        reading_keys = [
            (i, to_datetime("2024-01-01", hours=hour))
            for i in range(num_systems)
            for hour in range(100)
        ]
        fault_rows = [make_reading(i, ts, code=5.0) for i, ts in reading_keys]
        ticket_rows = [make_ticket(f"T{i} {ts}", i, ts) for i, ts in reading_keys]
        source_dir = write_fleet(
            tmp_path / f"in{num_systems}",
            incidents=ticket_rows,
            contracts=[*map(contract, range(num_systems))],
        )
        store = Warehouse(spark, str(tmp_path / f"out{num_systems}"))
        contracts_df = Warehouse(spark, source_dir).contracts.read()
        copy_tickets(spark, source_dir, store.folder)
        readings_stream = deliver(f"r{num_systems}", fault_rows, TELEMETRY)
        tickets_stream = deliver(f"t{num_systems}", ticket_rows, INCIDENTS)
        updates_stream = deliver(f"u{num_systems}", [], INCIDENT_UPDATES)
        start_job = {
            "distinct": lambda: ingest.start_distinct_readings(readings_stream, store),
            "windows": lambda: status.start_uptime_windows(
                readings_stream, contracts_df, store
            ),
            "metrics": lambda: tickets.start_ticket_metrics(
                updates_stream, contracts_df, store
            ),
            "matches": lambda: tickets.start_fault_matches(
                tickets_stream, readings_stream, store
            ),
        }[job]
        start_job().awaitTermination()
        deliver(
            f"r{num_systems}",
            [make_reading(1, "2024-01-02 10:30", code=5.0)],
            TELEMETRY,
        )
        deliver(
            f"u{num_systems}",
            [
                ticket_rows[0]
                | {"update_id": 1, "updated_at": to_datetime("2025-01-01")}
            ],
            INCIDENT_UPDATES,
        )
        return measure_shuffle_bytes(spark, lambda: start_job().awaitTermination())

    assert (
        0
        < measure_batch_shuffle(num_systems=200)
        < 1.5 * measure_batch_shuffle(num_systems=20)
    )
