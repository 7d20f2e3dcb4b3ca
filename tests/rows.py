"""Helpers for building test rows and writing them as a fleet dataset."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger import schemas

TABLE_SCHEMAS = {
    "telemetry": schemas.TELEMETRY,
    "telemetry_files": schemas.TELEMETRY_FILES,
    "systems": schemas.SYSTEMS,
    "catalog_files": schemas.CATALOG_FILES,
    "contracts": schemas.CONTRACTS,
    "incidents": schemas.INCIDENTS,
    "incident_updates": schemas.INCIDENT_UPDATES,
}


def to_datetime(timestamp: str | datetime, **offset: float) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    ) + timedelta(**offset)


def make_reading(
    system_id: int,
    measured_on: str | datetime,
    power: float | None = 1,
    code: float | None = 0,
    **more,
) -> dict:
    return {
        "system_id": system_id,
        "measured_on": to_datetime(measured_on),
        "ac_power": power,
        "inverter_error_code": code,
        "has_error_code": True,
        "received_at": to_datetime(measured_on, hours=12),
        **more,
    }


def system(
    system_id: int,
    name: str | None = "Roof",
    location: str | None = "Town",
    kw: float | None = 10.0,
) -> dict:
    return {
        "system_id": system_id,
        "system_public_name": name,
        "site_location": location,
        "dc_capacity_kw": kw,
    }


def contract(
    system_id: int,
    sla: float = 0.95,
    kwh: float = 100.0,
    hours: tuple[int, int] = (4, 24),
    **more,
) -> dict:
    return {
        "contract_id": f"C{system_id}",
        "system_id": system_id,
        "effective_date": to_datetime("2015-01-01"),
        "expiry_date": to_datetime("2030-12-31"),
        "uptime_sla_pct": sla,
        "min_monthly_kwh": kwh,
        "response_time_hrs": hours[0],
        "resolution_time_hrs": hours[1],
        **more,
    }


def make_ticket(
    ticket_id: str,
    system_id: int,
    created_at: str | datetime,
    response_hrs: float | None = None,
    resolution_hrs: float | None = None,
    **more,
) -> dict:
    return {
        "ticket_id": ticket_id,
        "system_id": system_id,
        "created_at": to_datetime(created_at),
        "responded_at": (
            None
            if response_hrs is None
            else to_datetime(created_at, hours=response_hrs)
        ),
        "resolved_at": (
            None
            if resolution_hrs is None
            else to_datetime(created_at, hours=resolution_hrs)
        ),
        "severity": "P2",
        "category": "inverter_fault",
        "status": "open" if resolution_hrs is None else "resolved",
        **more,
    }


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_fleet(folder: Path, **tables: list[dict]) -> str:
    """Write every fleet table as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_files(root: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
