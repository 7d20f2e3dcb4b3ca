"""Table definitions for a fleet, each stored at ``<folder>/<name>.parquet``.

Jobs write the same layout that queries read, so one job's output directory can be the next job's input.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from sunledger import schemas
from sunledger.errors import DuplicateKeyError, SunledgerError
from sunledger.functions.clock import month_start
from sunledger.functions.readings import is_offline, status_label
from sunledger.settings import NUM_BUCKETS
from sunledger.sources.location import Location
from sunledger.sources.stored_table import StoredTable

MONTH_PARTITION_COLUMN = "month_start"
_MAX_IDS_IN_ERROR = 5


def partition_by_system() -> dict[str, Column]:
    return {"system_id": col("system_id")}


def partition_by_month(timestamp_col: Column | str) -> dict[str, Column]:
    return {MONTH_PARTITION_COLUMN: month_start(timestamp_col)}


def with_hash_buckets(table: StoredTable, column: str) -> StoredTable:
    """Add an innermost partition column that hash-buckets ``column``. Its name encodes the number of buckets."""
    bucket_match = re.search(r"bucket_of_(\d+)", "/".join(table.stored_levels() or []))
    num_buckets = int(bucket_match[1]) if bucket_match else NUM_BUCKETS.of(table.spark)
    return replace(
        table,
        split_by={
            **table.split_by,
            f"bucket_of_{num_buckets}": pmod(xxhash64(column), lit(num_buckets)),
        },
    )


def require_unique_systems(**tables: DataFrame) -> None:
    """Raise ``DuplicateKeyError`` if a table has a duplicate ``system_id``, which would cause join fan-out."""
    id_dfs = [
        df.select(lit(name).alias("table"), "system_id") for name, df in tables.items()
    ]
    duplicates = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("table", "system_id")
        .count()
        .where(col("count") > 1)
    )
    if examples := duplicates.orderBy(desc("table"), "system_id").take(
        _MAX_IDS_IN_ERROR
    ):
        example_ids = ", ".join(
            str(row.system_id) for row in examples if row.table == examples[0].table
        )
        raise DuplicateKeyError(
            f"table '{examples[0].table}' repeats system ids, such as {example_ids}"
        )


def with_status(telemetry: DataFrame) -> DataFrame:
    """Add a ``status`` label to each reading for consumers that query the stored table directly."""
    return telemetry.withColumn("status", status_label(is_offline()))


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under one root directory."""

    spark: SparkSession
    folder: str

    def table(
        self,
        name: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
        split_by: Mapping[str, Column] | None = None,
    ) -> StoredTable:
        return StoredTable(
            self.spark,
            posixpath.join(self.folder, f"{name}.parquet"),
            schema,
            sort_by,
            split_by or {},
        )

    def apart_from(self, source: Warehouse) -> Warehouse:
        """Return this warehouse, raising if it has the same path as ``source`` so a job cannot overwrite its input."""
        if (
            Location(self.spark, self.folder).path
            == Location(source.spark, source.folder).path
        ):
            raise SunledgerError(
                f"the output folder must differ from the input folder {source.folder}"
            )
        return self

    def records(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the systems, contracts and incidents tables, in the order the report expects them."""
        return self.systems.read(), self.contracts.read(), self.incidents.read()

    def checked_records(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Like ``records``, but require unique system ids in systems and contracts. For jobs that write a report."""
        systems, contracts, incidents = self.records()
        require_unique_systems(systems=systems, contracts=contracts)
        return systems, contracts, incidents

    @property
    def telemetry(self) -> StoredTable:
        """Readings with only the columns common to all telemetry sources."""
        return self.table(
            "telemetry", schemas.TELEMETRY, ["measured_on"], partition_by_system()
        )

    @property
    def telemetry_by_system(self) -> StoredTable:
        """Readings as written by ingest: partitioned by system, so each system is overwritten as a unit."""
        return self.table(
            "telemetry", schemas.READINGS, ["measured_on"], partition_by_system()
        )

    @property
    def telemetry_by_month(self) -> StoredTable:
        """Readings partitioned by month and system hash bucket, so a correction rewrites only one partition."""
        monthly_table = self.table(
            "telemetry",
            schemas.READINGS,
            schemas.READING_KEY,
            partition_by_month("measured_on"),
        )
        return with_hash_buckets(monthly_table, "system_id")

    @property
    def telemetry_as_stored(self) -> StoredTable:
        """Readings partitioned by month or by system, whichever matches the stored data."""
        monthly_table = self.telemetry_by_month
        return (
            monthly_table
            if monthly_table.stored_levels() and monthly_table.fits_stored_layout()
            else self.telemetry_by_system
        )

    @property
    def rejected_lines(self) -> StoredTable:
        return self.table("rejected_lines", schemas.REJECTED_LINES)

    @property
    def quarantined_values(self) -> StoredTable:
        return self.table("quarantined_values", schemas.QUARANTINED_VALUES)

    @property
    def systems(self) -> StoredTable:
        return self.table("systems", schemas.SYSTEMS)

    @property
    def rejected_systems(self) -> StoredTable:
        return self.table("rejected_systems", schemas.CATALOG_RECORDS)

    @property
    def conflicting_systems(self) -> StoredTable:
        return self.table("conflicting_systems", schemas.SYSTEMS)

    @property
    def contracts(self) -> StoredTable:
        return self.table("contracts", schemas.CONTRACTS)

    @property
    def incidents(self) -> StoredTable:
        return self.table("incidents", schemas.INCIDENTS)

    @property
    def versioned_incidents(self) -> StoredTable:
        """Incident tickets with the id and timestamp of their last applied update, or nulls if never updated."""
        return with_hash_buckets(
            self.table("incidents", schemas.INCIDENT_UPDATES, ["ticket_id"]),
            "ticket_id",
        )

    @property
    def incident_updates(self) -> StoredTable:
        return self.table("incident_updates", schemas.INCIDENT_UPDATES)

    @property
    def report(self) -> StoredTable:
        return self.table(
            "compliance_report", schemas.COMPLIANCE_REPORT, schemas.MONTH_KEY
        )

    @property
    def telemetry_files(self) -> StoredTable:
        """Archive of delivered logger files, one row per file."""
        return self.table("telemetry_files", schemas.TELEMETRY_FILES)

    @property
    def catalog_files(self) -> StoredTable:
        """Archive of the latest catalog export, one row per file."""
        return self.table("catalog_files", schemas.CATALOG_FILES)
