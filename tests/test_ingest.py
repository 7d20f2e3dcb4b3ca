"""Tests for logger file ingestion. All file contents, including the malformed ones, are synthetic."""

import os

import pytest

from sunledger import MissingInputError, RejectedLinesError, Warehouse, settings
from sunledger.jobs.ingest import (
    compact_readings,
    copy_telemetry,
    ingest_telemetry,
    merge_deliveries,
)
from sunledger.schemas import CATALOG_FILES
from sunledger.sources import file_tree, logger_files
from sunledger.sources.file_tree import unpack_archive
from sunledger.sources.logger_files import with_sensor_columns
from sunledger.sources.stored_table import StoredTable
from tests.faults import get_file_mtimes, stopping
from tests.rows import (
    to_datetime,
    make_df,
    make_reading,
    to_sorted_tuples,
    write_files,
    write_fleet,
)


def make_logger_file(header: str, *rows: str) -> str:
    """Build CSV text with rows at one-minute intervals starting at 2020-01-01 00:00."""
    return "\n".join(
        [
            f"measured_on,{header}",
            *[f"2020-01-01 00:{i:02d}:00,{row}" for i, row in enumerate(rows)],
        ]
    )


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the store"))


@pytest.fixture
def ingest(spark, tmp_path_factory, store):
    def run_ingest(files, **options):
        raw_dir = write_files(tmp_path_factory.mktemp("raw") / "a b", files)
        return ingest_telemetry(spark, raw_dir, store.folder, **options)

    return run_ingest


def test_blank_error_code_is_offline_but_missing_code_column_is_online(ingest, store):
    summary_df = ingest(
        {
            "system_id=1/year=2020/a.csv": make_logger_file(
                "ac_power__10,inverter_error_code__11", "1,0", "2,7", "3,"
            ),
            "system_id=1/year=2020/month=2/day=1/b.csv": make_logger_file(
                "ac_power__10", "4"
            ),
        }
    )
    stored_rows = to_sorted_tuples(
        store.telemetry_by_system.read(), "ac_power", "inverter_error_code", "status"
    )
    assert stored_rows == [
        (1, 0, "online"),
        (2, 7, "offline"),
        (3, None, "offline"),
        (4, None, "online"),
    ]
    assert to_sorted_tuples(summary_df) == [(1, 2, 4)]


def test_columns_resolve_by_name_to_leftmost_match_even_if_empty(ingest, store):
    ingest(
        {
            "system_id=2/year=2020/c.csv": make_logger_file(
                "poa_irradiance,ac_power__9,ac_power__3", "800,1,2", "801,,2"
            ),
            "system_id=2/year=2021/d.csv": make_logger_file(
                "ac_power__9,poa_irradiance__5", "1.5,700", "NaN,NA"
            ),
        }
    )
    stored_rows = to_sorted_tuples(store.telemetry.read(), "poa_irradiance", "ac_power")
    assert stored_rows == [(None, None), (700, 1.5), (800, 1), (801, None)]


def test_other_sensors_are_preserved_by_name_and_null_when_absent(ingest, store):
    ingest(
        {
            "system_id=3/year=2020/e.csv": make_logger_file(
                "ac_power,x__1__2,y__a,Y__a,dc_power", '1,"a, ""b""",2,, 9.5'
            ),
            "system_id=3/year=2020/f.csv": make_logger_file(
                "dc_power,ac_power", "ERR,2"
            ),
            "system_id=3/year=2020/g.csv": make_logger_file(
                "ac_power,module_temp__8", "3,40"
            ),
        }
    )
    stored_df = with_sensor_columns(
        store.telemetry_by_system.read(), dc_power="double", y__a="int"
    )
    assert to_sorted_tuples(
        stored_df, "ac_power", "module_temp", "dc_power", "y__a", "other_sensors"
    ) == [
        (
            1,
            None,
            9.5,
            2,
            {"x__1": 'a, "b"', "y__a": "2", "Y__a": None, "dc_power": "9.5"},
        ),
        (2, None, None, None, {"dc_power": "ERR"}),
        (3, 40, None, None, {}),
    ]


def test_files_are_selected_only_by_path_pattern(ingest, store):
    matching_paths = [
        "system_id=1/year=2020/_late/_a.csv",
        "system_id=1/year=2020/12:00 [b]%20.csv",
    ]
    ignored_paths = [
        "system_id=1/c.csv",
        "system_id=1/year=2020/d.CSV",
        "old/system_id=1/year=2020/e.csv",
    ]
    ingest(
        {
            path: make_logger_file("ac_power", str(i))
            for i, path in enumerate(matching_paths + ignored_paths)
        }
    )
    assert to_sorted_tuples(store.telemetry.read(), "ac_power") == [(0,), (1,)]


@pytest.mark.parametrize("piece_bytes", [1, 23, 1 << 20])
def test_line_numbers_are_independent_of_file_split_size(
    ingest, store, configure, piece_bytes
):
    configure(settings.FILE_SPLIT_BYTES.key, piece_bytes)
    lines = [
        "\ufeff",
        "system_id,measured_on,note",
        "5,2020-01-01T00:00:00.25,Lüfter",
        "",
    ]
    lines += [
        "5,2020-02-30 00:00:00,ü",
        lines[1],
        "5, ",
        ",2020-01-01 00:00:00",
        "5,2020-01-01 00:15:00",
    ]
    ingest(
        {
            "system_id=none/year=2020/a.csv": "\r\n".join(lines),
            "system_id=6/year=2020/b.csv": "time\n1\n",
        }
    )
    assert to_sorted_tuples(store.telemetry.read(), "measured_on") == [
        (to_datetime("2020-01-01 00:00:00.25"),),
        (to_datetime("2020-01-01 00:15"),),
    ]
    assert to_sorted_tuples(
        store.rejected_lines.read(), "line_no", "line_text", "reason"
    ) == [
        (2, "1", "no_time_column"),
        (5, lines[4], "bad_time"),
        (6, lines[5], "bad_time"),
        (7, lines[6], "missing_time"),
        (8, lines[7], "no_system_id"),
    ]


def test_strict_mode_reports_rejected_line_and_writes_nothing(ingest, store):
    with pytest.raises(RejectedLinesError, match=r"a\.csv, line 3: bad_time"):
        ingest(
            {
                "system_id=1/year=2020/a.csv": make_logger_file("ac_power", "1")
                + "\nnoon,2"
            },
            strict=True,
        )
    assert not store.telemetry.exists()


def test_reingesting_fixed_file_clears_only_its_rejected_lines(ingest, store):
    ingest({f"system_id={i}/year=2020/a.csv": "measured_on\nnoon" for i in (1, 2)})
    ingest(
        {"system_id=1/year=2020/a.csv": make_logger_file("ac_power", "1")}, strict=True
    )
    assert to_sorted_tuples(store.rejected_lines.read(), "file_path") == [
        ("system_id=2/year=2020/a.csv",)
    ]


def test_missing_input_raises_error(spark, ingest, store, tmp_path):
    with pytest.raises(MissingInputError, match="no file matching"):
        ingest({"notes.txt": "nothing here"})
    with pytest.raises(MissingInputError, match="input folder not found"):
        ingest_telemetry(spark, str(tmp_path / "nowhere"), store.folder)


def test_ingest_overwrites_only_input_system_partitions_even_after_crash(
    ingest, store, tmp_path
):
    ingest(
        {
            f"system_id={i}/year=2020/a.csv": make_logger_file("ac_power", "1", "2")
            for i in (1, 2)
        }
    )
    mtimes_before = get_file_mtimes(
        tmp_path / "the store/telemetry.parquet/system_id=2"
    )
    rerun_files = {
        f"system_id={i}/year=2020/b.csv": make_logger_file("ac_power", "9")
        for i in (1, 3)
    }
    with stopping(StoredTable, "replace_folders", after=True):
        ingest(rerun_files)
    ingest(rerun_files)
    assert to_sorted_tuples(store.telemetry.read(), "system_id", "ac_power") == [
        (1, 9),
        (2, 1),
        (2, 2),
        (3, 9),
    ]
    assert (
        get_file_mtimes(tmp_path / "the store/telemetry.parquet/system_id=2")
        == mtimes_before
    )


def test_merge_upserts_idempotently_and_preserves_other_months(spark, store, tmp_path):
    history = [
        make_reading(1, "2020-01-01", 1),
        make_reading(1, "2020-01-02", 2),
    ] * 2 + [make_reading(1, "2019-05-01", 3)]
    copy_telemetry(
        spark, write_fleet(tmp_path / "fleet", telemetry=history), store.folder, "month"
    )
    may_mtimes = get_file_mtimes(
        tmp_path / "the store/telemetry.parquet/month_start=2019-05-01"
    )
    raw_dir = write_files(
        tmp_path / "raw",
        {
            "system_id=1/year=2020/a_newer.csv": make_logger_file("ac_power", "8"),
            "system_id=1/year=2020/b_older.csv": make_logger_file("ac_power", "7", "9"),
        },
    )
    os.utime(tmp_path / "raw/system_id=1/year=2020/b_older.csv", (0, 0))

    with stopping(StoredTable, "upsert"):
        merge_deliveries(spark, raw_dir, store.folder)
    for inserted, updated in [(1, 1), (0, 2)]:
        assert to_sorted_tuples(merge_deliveries(spark, raw_dir, store.folder)) == [
            (1, 2020, 1, inserted, updated)
        ]
        assert to_sorted_tuples(store.telemetry.read(), "ac_power") == [
            (2,),
            (2,),
            (3,),
            (8,),
            (9,),
        ]
    assert (
        get_file_mtimes(tmp_path / "the store/telemetry.parquet/month_start=2019-05-01")
        == may_mtimes
    )


def test_merge_after_ingest_rewrites_only_affected_system_partitions(
    spark, ingest, store, tmp_path
):
    ingest(
        {
            f"system_id={i}/year=2020/a.csv": make_logger_file("ac_power", "1", "2")
            for i in (1, 2)
        }
    )
    mtimes_before = get_file_mtimes(
        tmp_path / "the store/telemetry.parquet/system_id=2"
    )
    delivery_files = {
        f"system_id={i}/year=2020/b.csv": make_logger_file("ac_power", "9")
        for i in (1, 3)
    }
    raw_dir = write_files(tmp_path / "raw", delivery_files)
    assert to_sorted_tuples(merge_deliveries(spark, raw_dir, store.folder)) == [
        (1, 2020, 1, 0, 1),
        (3, 2020, 1, 1, 0),
    ]
    assert to_sorted_tuples(store.telemetry.read(), "system_id", "ac_power") == [
        (1, 2),
        (1, 9),
        (2, 1),
        (2, 2),
        (3, 9),
    ]
    assert (
        get_file_mtimes(tmp_path / "the store/telemetry.parquet/system_id=2")
        == mtimes_before
    )


def test_updating_one_system_in_every_month_leaves_most_files_unchanged(
    spark, store, tmp_path
):
    days = [
        f"{year}-{month:02d}-10 12:00:00"
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    history = [
        make_reading(system_id, day, 1) for system_id in range(12) for day in days
    ]
    copy_telemetry(
        spark, write_fleet(tmp_path / "fleet", telemetry=history), store.folder, "month"
    )
    mtimes_before = get_file_mtimes(tmp_path / "the store/telemetry.parquet")
    updates_csv = "\n".join(["measured_on,ac_power", *(f"{day},2" for day in days)])
    inserts_csv = updates_csv.replace("-10 ", "-11 ")
    delivery_files = {
        "system_id=3/year=0/a.csv": updates_csv,
        "system_id=4/year=0/a.csv": inserts_csv,
    }
    raw_dir = write_files(tmp_path / "raw", delivery_files)

    merge_deliveries(spark, raw_dir, store.folder)
    rewritten_files = (
        mtimes_before.items()
        - get_file_mtimes(tmp_path / "the store/telemetry.parquet").items()
    )
    assert (
        len({path.parent for path, _ in rewritten_files}) == len(days)
        and len(rewritten_files) < len(mtimes_before) / 4
    )
    assert to_sorted_tuples(store.telemetry.read().groupBy("ac_power").count()) == [
        (1, 11 * 24),
        (2, 2 * 24),
    ]


def test_each_file_is_read_once_for_readings_rejects_and_counts(
    spark, ingest, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    original_read = logger_files.read_text_pieces

    def read_and_count(root_uri, batches):
        for batch in original_read(root_uri, batches):
            read_count.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(logger_files, "read_text_pieces", read_and_count)
    summary_df = ingest(
        {
            f"system_id={i}/year=2020/a.csv": make_logger_file("ac_power", "1")
            + "\nnoon,2"
            for i in (1, 2)
        }
    )
    assert to_sorted_tuples(summary_df) == [(1, 1, 1), (2, 1, 1)]
    assert read_count.value == 2


def test_compaction_preserves_all_sensors_of_deduplicated_row(
    spark, ingest, store, tmp_path
):
    ingest(
        {
            f"system_id=1/year=2020/{kw}.csv": make_logger_file(
                "ac_power,wind", f"{kw},w{kw}"
            )
            for kw in (1, 2)
        }
    )
    compacted_df = compact_readings(spark, store.folder, str(tmp_path / "compacted"))
    assert to_sorted_tuples(
        compacted_df, "ac_power", "status", "copies", "other_sensors"
    ) == [(2, "online", 2, {"wind": "w2"})]


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive_df = make_df(
        spark, [{"file_path": "a/../../escaped.csv", "file_text": "x"}], CATALOG_FILES
    )
    with pytest.raises(Exception, match="leads out of the folder"):
        unpack_archive(archive_df, str(tmp_path / "raw"))
    assert not (tmp_path / "escaped.csv").exists()


def test_unpack_archive_writes_exact_bytes_in_small_batches(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    large_batch_count = spark.sparkContext.accumulator(0)
    original_write = file_tree.write_text_files

    def write_and_count_large_batches(root_uri, batches):
        yield from original_write(
            root_uri,
            (
                large_batch_count.add(int(batch.nbytes > 100_000)) or batch
                for batch in batches
            ),
        )

    monkeypatch.setattr(file_tree, "write_text_files", write_and_count_large_batches)
    files = {
        "a/large.csv": "\ufeff" + "Lüfter,\U0001f31e\r\n" * 50_000,
        "empty.csv": "",
        "even.csv": "x" * 2048,
    }
    archive_df = make_df(
        spark,
        [{"file_path": path, "file_text": text} for path, text in files.items()],
        CATALOG_FILES,
    )
    unpack_archive(archive_df.coalesce(1), str(tmp_path))
    assert all(
        (tmp_path / path).read_bytes() == text.encode() for path, text in files.items()
    )
    assert large_batch_count.value == 0
