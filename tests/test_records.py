"""Test the catalog, ticket and import jobs. All file contents are synthetic."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunledger import MissingInputError, Warehouse
from sunledger.jobs import records
from sunledger.jobs.migrate import import_parquet
from sunledger.plans.compliance import monthly_performance
from sunledger.schemas import TELEMETRY
from sunledger.sources.drifting import read_parquet_with_schema_drift
from sunledger.sources.stored_table import StoredTable
from tests.faults import stopping
from tests.rows import (
    to_datetime,
    contract,
    system,
    make_ticket,
    to_sorted_tuples,
    write_files,
    write_fleet,
)


def test_load_catalog_parses_each_file_with_its_own_header(spark, tmp_path):
    export_files = {
        "a.csv": "System_ID,note,system_public_name,dc_capacity_kW\r\n"
        '1,x,"Old\r\n""Mill"", 2",5.5\r\n\r\nnew,y,Lost,1\r\n',
        "more/b.csv": "dc_capacity_kw,system_id,system_public_name\nNaN,2, Padded \n7,3\n",
    }
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    catalog_df = records.load_catalog(
        spark, write_files(tmp_path / "export", export_files), warehouse.folder
    )
    assert to_sorted_tuples(
        catalog_df, "system_id", "system_public_name", "dc_capacity_kw", "years"
    ) == [
        (1, 'Old\r\n"Mill", 2', 5.5, None),
        (2, " Padded ", None, None),
        (3, None, 7, None),
    ]
    assert to_sorted_tuples(
        warehouse.rejected_systems.read(), "system_id", "system_public_name"
    ) == [("new", "Lost")]
    assert to_sorted_tuples(
        records.load_catalog(spark, str(tmp_path / "export/a.csv"), warehouse.folder),
        "system_id",
    ) == [(1,)]


def test_load_catalog_does_not_drop_files_columns_or_characters(spark, tmp_path):
    header = "system_id,system_public_name,years\n"
    export_files = {
        "_b.csv": header + '1,"x\r"\r\n,,\n',
        ".c.csv": "\ufeff" + header + '2,5" panel',
        "_d/e.csv": "\n" + header + "3," + "long" * 100_000,
        "wide.csv": "," * 198
        + "system_public_name,system_id\n"
        + "0," * 198
        + "Wide,4",
        "empty.csv": "",
    }
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    catalog_df = records.load_catalog(
        spark, write_files(tmp_path / "export", export_files), warehouse.folder
    )
    expected = [(1, "x\r"), (2, '5" panel'), (3, "long" * 100_000), (4, "Wide")]
    assert to_sorted_tuples(catalog_df, "system_id", "system_public_name") == expected
    assert to_sorted_tuples(
        warehouse.rejected_systems.read(), "file_path", "system_id"
    ) == [("_b.csv", None)]


def test_refresh_catalog_upserts_changes_and_quarantines_conflicts(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        write_fleet(
            tmp_path / "store",
            systems=[system(i, "Old", None, None) for i in (1, 2, 3)],
        ),
    )
    csv_text = "system_id,system_public_name\n1,New\n2,Either\n2,Or\n2,Or\n4,Added\n4,Added\n5,This\n5,That\n"
    export_dir = write_files(tmp_path / "export", {"a.csv": csv_text})
    first_actions = to_sorted_tuples(
        records.refresh_catalog(spark, export_dir, warehouse.folder),
        "system_id",
        "action",
    )
    assert first_actions == [
        (1, "updated"),
        (2, "conflict"),
        (3, "missing"),
        (4, "inserted"),
        (5, "conflict"),
    ]
    rerun_actions = to_sorted_tuples(
        records.refresh_catalog(spark, export_dir, warehouse.folder),
        "system_id",
        "action",
    )
    assert rerun_actions == [
        (1, "unchanged"),
        (2, "conflict"),
        (3, "missing"),
        (4, "unchanged"),
        (5, "conflict"),
    ]
    stored_rows = to_sorted_tuples(
        warehouse.systems.read(), "system_id", "system_public_name"
    )
    assert stored_rows == [(1, "New"), (2, "Old"), (3, "Old"), (4, "Added")]
    quarantined_rows = to_sorted_tuples(
        warehouse.conflicting_systems.read(), "system_public_name"
    )
    assert quarantined_rows == [("Either",), ("Or",), ("That",), ("This",)]


def test_merge_ticket_updates_is_idempotent_and_ignores_stale_updates(spark, tmp_path):
    def make_update(update_id, updated_at, created_at, status):
        return {
            "update_id": update_id,
            "updated_at": to_datetime(updated_at),
        } | make_ticket("T1", 1, created_at, status=status)

    source_dir = write_fleet(
        tmp_path / "source",
        incidents=[
            make_ticket("T1", 1, "2024-01-05"),
            make_ticket("T2", 1, "2024-02-05"),
        ],
        incident_updates=[make_update(1, "2025-01-09", "2024-02-06", "resolved")],
    )
    late_feed_dir = write_fleet(
        tmp_path / "late",
        incident_updates=[make_update(2, "2025-01-02", "2024-01-05", "stale")],
    )
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    records.copy_tickets(spark, source_dir, warehouse.folder)
    with stopping(StoredTable, "_apply"):
        records.merge_ticket_updates(spark, source_dir, warehouse.folder)
    for feed_dir in (source_dir, late_feed_dir):
        records.merge_ticket_updates(spark, feed_dir, warehouse.folder)
        stored_rows = to_sorted_tuples(
            warehouse.incidents.read(), "ticket_id", "created_at", "status"
        )
        assert stored_rows == [
            ("T1", to_datetime("2024-02-06"), "resolved"),
            ("T2", to_datetime("2024-02-05"), "open"),
        ]


def test_parquet_files_with_schema_drift_are_read_as_one_table(spark, tmp_path):
    (tmp_path / "system_id=2/_temporary").mkdir(parents=True)
    integer_codes_table = pa.table({"inverter_error_code": list(range(900))})
    pq.write_table(
        integer_codes_table, tmp_path / "system_id=1.parquet", row_group_size=50
    )
    extra_columns_table = pa.table(
        {"ac_power": [2], "inverter_error_code": [0.5], "x": ["y"]}
    )
    pq.write_table(extra_columns_table, tmp_path / "system_id=2/a [1].parquet")
    pq.write_table(
        pa.table({"ac_power": [-1.0]}), tmp_path / "system_id=2/_temporary/b.parquet"
    )
    df = read_parquet_with_schema_drift(spark, str(tmp_path), TELEMETRY)
    expected = [(1, None, code) for code in range(900)] + [(2, 2, 0.5)]
    assert (
        to_sorted_tuples(df, "system_id", "ac_power", "inverter_error_code") == expected
    )

    plan = (
        df.where("inverter_error_code = 0.5")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "FileScan parquet" in plan and "EqualTo(inverter_error_code,0.5)" in plan
    assert "Arrow" not in plan and "Python" not in plan


def test_import_parquet_reads_files_written_by_pandas(spark, tmp_path):
    times = pd.to_datetime(["2020-01-01 00:00:00.123456789", "2020-01-01 00:15:00.0"])
    readings_pdf = pd.DataFrame(
        {"measured_on": times, "ac_power": [4, 8], "status": ["online", "offline"]}
    )
    readings_pdf.assign(
        inverter_error_code=None, wind=[1.5, None], relay="on"
    ).to_parquet(tmp_path / "system_id=4.parquet")
    readings_pdf.head(1).to_parquet(tmp_path / "system_id=5.parquet")
    pd.DataFrame([contract(4)]).to_parquet(tmp_path / "contracts.parquet")
    warehouse = Warehouse(spark, str(tmp_path / "store"))

    assert to_sorted_tuples(
        import_parquet(spark, str(tmp_path), warehouse.folder),
        "system_id",
        "power_values",
    ) == [(4, 2), (5, 1)]
    stored_df = warehouse.telemetry_by_system.read()
    assert to_sorted_tuples(
        monthly_performance(stored_df), "total_ac_energy_kwh", "uptime_pct"
    ) == [(1, 1), (3, 0.5)]
    assert to_sorted_tuples(stored_df, "system_id", "ac_power", "other_sensors") == [
        (4, 4, {"wind": "1.5", "relay": "on"}),
        (4, 8, {"wind": None, "relay": "on"}),
        (5, 4, {}),
    ]
    assert to_sorted_tuples(
        warehouse.contracts.read(), "system_id", "effective_date"
    ) == [(4, to_datetime("2015-01-01"))]
    with pytest.raises(MissingInputError, match=r"system_id=\*\.parquet"):
        import_parquet(spark, warehouse.folder, str(tmp_path / "other"))
