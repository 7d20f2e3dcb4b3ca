"""Test that upserts rewrite only the affected partitions and that interrupted writes lose no data."""

import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from sunledger import MissingInputError, Warehouse, settings
from sunledger.errors import SunledgerError
from sunledger.schemas import LONG, STRING, TIMESTAMP, build_schema
from sunledger.sources.location import Location
from sunledger.sources.stored_table import StoredTable
from sunledger.sources.warehouse import partition_by_month, with_hash_buckets
from tests.faults import get_file_mtimes, stopping
from tests.rows import to_datetime, make_df, to_sorted_tuples

NOTES_SCHEMA = build_schema(id=LONG, day=TIMESTAMP, text=STRING)
INITIAL_ROWS = [(1, 1, "old"), (2, 1, "old"), (3, 2, "old"), (4, 3, "old")]


@pytest.fixture
def notes(spark):
    def make_notes_df(*rows):
        return make_df(
            spark,
            [
                {"id": i, "day": to_datetime(f"2024-0{month}-15"), "text": text}
                for i, month, text in rows
            ],
            NOTES_SCHEMA,
        )

    return make_notes_df


@pytest.fixture
def table(spark, tmp_path, notes):
    table = Warehouse(spark, str(tmp_path)).table(
        "notes", NOTES_SCHEMA, split_by=partition_by_month("day")
    )
    table.replace(notes(*INITIAL_ROWS))
    return table


def test_upsert_leaves_other_partitions_untouched_and_cleans_up_staging(
    table, notes, tmp_path
):
    march_mtimes = get_file_mtimes(tmp_path / "notes.parquet/month_start=2024-03-01")
    table.upsert(notes((1, 1, "new"), (5, 4, "new")), ["id"])
    assert to_sorted_tuples(table.read(), "id", "text") == [
        (1, "new"),
        (2, "old"),
        (3, "old"),
        (4, "old"),
        (5, "new"),
    ]
    assert (
        get_file_mtimes(tmp_path / "notes.parquet/month_start=2024-03-01")
        == march_mtimes
    )
    assert not list((tmp_path / "notes.parquet.staged").iterdir())


def test_upsert_can_move_row_and_leave_its_old_partition_empty(table, notes):
    table.upsert(
        notes((3, 1, "moved")), ["id"], removed=notes((3, 2, "old"), (4, 3, "old"))
    )
    assert to_sorted_tuples(table.read(), "id", "text") == [
        (1, "old"),
        (2, "old"),
        (3, "moved"),
    ]


def test_interrupted_overwrite_loses_no_rows(table, notes, tmp_path):
    with stopping(StoredTable, "_apply"):
        table.upsert(notes((1, 1, "new")), ["id"], removed=notes((3, 2, "old")))
    shutil.rmtree(tmp_path / "notes.parquet/month_start=2024-01-01")

    table.upsert(notes((4, 3, "later")), ["id"])
    assert to_sorted_tuples(table.read(), "id", "text") == [
        (1, "new"),
        (2, "old"),
        (4, "later"),
    ]

    table.upsert(notes((1, 1, "newest")), ["id"])
    assert to_sorted_tuples(table.read_for_update(), "id", "text") == [
        (1, "newest"),
        (2, "old"),
        (4, "later"),
    ]


def test_partially_staged_upsert_is_ignored(table, notes):
    with stopping(Location, "move_to"):
        table.upsert(notes((1, 1, "new")), ["id"])
    assert to_sorted_tuples(table.read_for_update()) == to_sorted_tuples(
        notes(*INITIAL_ROWS)
    )


def test_replace_discards_interrupted_upsert(table, notes):
    with stopping(StoredTable, "_apply"):
        table.upsert(notes((1, 1, "new")), ["id"])
    table.replace(notes((9, 1, "only")))
    assert to_sorted_tuples(table.read_for_update(), "id") == [(9,)]


def test_unpartitioned_table_can_be_upserted_and_emptied(spark, tmp_path, notes):
    table = Warehouse(spark, str(tmp_path)).table("flat", NOTES_SCHEMA, sort_by=["id"])
    table.upsert(notes(*INITIAL_ROWS), ["id"])
    table.upsert(notes((2, 5, "new")), ["id"], removed=notes((1, 1, "old")))
    assert to_sorted_tuples(table.read(), "id", "text") == [
        (2, "new"),
        (3, "old"),
        (4, "old"),
    ]
    table.upsert(notes(), ["id"], removed=notes(*INITIAL_ROWS))
    assert table.read().isEmpty()


def test_upsert_rejects_mismatched_partition_layout(spark, tmp_path, notes):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table("flat", NOTES_SCHEMA).replace(notes(*INITIAL_ROWS))
    with pytest.raises(SunledgerError, match="must be split by month_start"):
        warehouse.table(
            "flat", NOTES_SCHEMA, split_by=partition_by_month("day")
        ).upsert(notes((1, 1, "new")), ["id"])
    warehouse.table("split", NOTES_SCHEMA, split_by=partition_by_month("day")).replace(
        notes(*INITIAL_ROWS)
    )
    with pytest.raises(SunledgerError, match="must be split by nothing"):
        warehouse.table("split", NOTES_SCHEMA).upsert(notes((1, 1, "new")), ["id"])


def test_partially_replaced_table_rejects_reads_and_upserts(table, notes):
    with stopping(DataFrameWriter, "parquet"):
        table.replace(notes((9, 1, "only")))
    for operation in (table.read, lambda: table.upsert(notes((1, 1, "new")), ["id"])):
        with pytest.raises(MissingInputError, match="table 'notes' is incomplete"):
            operation()
    table.replace(notes((9, 1, "only")))
    assert to_sorted_tuples(table.read(), "id") == [(9,)]


@pytest.mark.parametrize("has_folders", [True, False])
@pytest.mark.parametrize(
    "change, failing_write", [("upsert", 2), ("replace_folders", 1)]
)
def test_table_is_unreadable_until_failed_write_is_retried(
    spark, tmp_path, notes, has_folders, change, failing_write
):
    table = Warehouse(spark, str(tmp_path)).table(
        "notes",
        NOTES_SCHEMA,
        split_by=partition_by_month("day") if has_folders else None,
    )
    table.replace(notes(*INITIAL_ROWS))
    updated_df = notes(*[(i, month, "new") for i, month, _ in INITIAL_ROWS])

    def write():
        (
            table.upsert(updated_df, ["id"])
            if change == "upsert"
            else table.replace_folders(updated_df)
        )

    with stopping(DataFrameWriter, "parquet", failing_write):
        write()
    with pytest.raises(MissingInputError, match="table 'notes' is incomplete"):
        table.read()
    write()
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(updated_df)


@pytest.mark.parametrize("after", [False, True])
def test_named_batch_append_is_idempotent_and_preserves_existing_files(
    table, notes, tmp_path, after
):
    initial_mtimes = get_file_mtimes(tmp_path / "notes.parquet")
    batch = [(1, 1, "again"), (5, 4, "new")]
    with stopping(Location, "move_data_files_into", after=after):
        table.append(notes(*batch), "first")
    with pytest.raises(MissingInputError, match="is incomplete"):
        table.read()
    for batch_name in ("first", "first", "second"):
        table.append(notes(*batch), batch_name)
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        notes(*INITIAL_ROWS, *batch, *batch)
    )
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path / "notes.parquet").items()


def test_table_keeps_original_bucket_count_after_config_change(
    spark, tmp_path, notes, configure
):
    def open_table():
        return with_hash_buckets(
            Warehouse(spark, str(tmp_path)).table(
                "notes", NOTES_SCHEMA, split_by=partition_by_month("day")
            ),
            "id",
        )

    open_table().replace(notes(*INITIAL_ROWS))
    configure(settings.NUM_BUCKETS.key, 3)
    for year in range(1990, 2020):
        (tmp_path / f"notes.parquet/month_start={year}-01-01").mkdir()
    open_table().upsert(notes((1, 1, "new")), ["id"], removed=notes((3, 2, "old")))
    assert open_table().stored_levels() == ["month_start", "bucket_of_8"]
    assert to_sorted_tuples(open_table().read(), "id", "text") == [
        (1, "new"),
        (2, "old"),
        (4, "old"),
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="table 'contracts' not found"):
        Warehouse(spark, str(tmp_path)).contracts.read()


@pytest.fixture
def by_id(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a b%20")).table(
        "notes", NOTES_SCHEMA, ["day"], {"id": col("id")}
    )


def test_id_partitioned_append_writes_and_moves_files_on_executors(
    by_id, notes, monkeypatch
):
    monkeypatch.delattr(Location, "_merge")
    monkeypatch.delattr(DataFrameWriter, "parquet")
    batch = [(i, 1, "new") for i in (None, -1, *range(40))]
    for rows in (INITIAL_ROWS, [], batch):
        by_id.append(notes(*rows))
    assert to_sorted_tuples(by_id.read()) == to_sorted_tuples(
        notes(*INITIAL_ROWS, *batch)
    )


def test_id_partitioned_append_resumes_after_partial_file_move(by_id, notes, tmp_path):
    by_id.append(notes(*INITIAL_ROWS), "first")
    with stopping(Location, "move_data_files_into"):
        by_id.append(notes(*INITIAL_ROWS), "second")
    (staged_file,) = tmp_path.glob("*/notes.parquet.staged/*/id=1/part-*")
    staged_file.rename(f"{by_id.path}/id=1/{staged_file.name}")
    by_id.append(notes(*INITIAL_ROWS), "second")
    assert to_sorted_tuples(by_id.read()) == to_sorted_tuples(
        notes(*INITIAL_ROWS, *INITIAL_ROWS)
    )


def test_id_partitioned_table_is_unreadable_until_replace_completes(by_id, notes):
    by_id.replace(notes(*INITIAL_ROWS))
    with stopping(StoredTable, "_write_in_tasks", after=True):
        by_id.replace(notes((8, 1, "lost")))
    with pytest.raises(MissingInputError, match="is incomplete"):
        by_id.read()
    by_id.replace(notes((9, 1, "only")))
    assert to_sorted_tuples(by_id.read()) == to_sorted_tuples(notes((9, 1, "only")))


def test_partition_spanning_multiple_arrow_batches_is_written_as_one_file(
    spark, by_id, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    input_df = spark.range(500).select(
        (col("id") % 2).alias("id"), col("id").cast("string").alias("text")
    )
    by_id.replace(input_df, lambda df: df.coalesce(1))
    assert to_sorted_tuples(by_id.read(), "id", "text") == to_sorted_tuples(input_df)
    assert len(by_id.read().inputFiles()) == 2
