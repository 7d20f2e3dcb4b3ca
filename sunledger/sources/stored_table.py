"""A plain Parquet table with a declared schema, supporting overwrite, append and upsert.

A table supports one writer at a time and is readable by any Parquet reader. Marker files next to the table
identify interrupted writes. Until such a write completes, ``read`` raises instead of returning partial data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType, MapType, StructType

from sunledger.errors import MissingInputError, SunledgerError
from sunledger.operators.lookup import (
    broadcast_if_small,
    is_broadcastable,
    skew_safe_join,
)
from sunledger.settings import few_listing_tasks, estimate_task_count
from sunledger.sources.location import Location
from sunledger.tasks.parquet import HIVE_DEFAULT_PARTITION, write_folders

# Distributes rows across write tasks.
WriteLayout = Callable[[DataFrame], DataFrame]

# Marker files in a staging directory: the change is fully staged, and it has been applied to the table.
_READY = "_READY"
_APPLIED = "_APPLIED"

# Marker files next to the table: two flag an overwrite in progress, and one stores the last appended batch key.
_REPLACE_MARKER = "replacing"
_REPLACE_PARTITIONS_MARKER = "replacing_folders"
_LAST_BATCH_MARKER = "last_batch"

# Up to this size, rewriting in a single task is faster than shuffling to several.
_ONE_WRITER_BYTES = 32 << 20
_MAX_SINGLE_WRITER_PARTITIONS = 8


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in schema order, filling missing columns with null."""
    existing_columns = set(rows.columns)
    return rows.select(
        *[
            (col(f.name) if f.name in existing_columns else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def as_they_lie(rows: DataFrame) -> DataFrame:
    """Keep the current partitioning, avoiding a shuffle for rows already clustered by table partition."""
    return rows


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table's path, schema, partitioning and sort order.

    ``split_by`` maps each partition column to the expression that computes it. ``sort_by`` orders
    the rows within each file or, for an unpartitioned table, across all files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    sort_by: Sequence[str] = ()
    split_by: Mapping[str, Column] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def stored_levels(self) -> list[str] | None:
        """Return the partition columns of the stored data, or None if there are no data files."""
        path_segments = Location(self.spark, self.path).any_data_file()
        return path_segments and [
            segment.partition("=")[0] for segment in path_segments[:-1]
        ]

    def fits_stored_layout(self) -> bool:
        return self.stored_levels() in (None, list(self.split_by))

    def is_half_written(self) -> bool:
        return (
            self._has_note(_REPLACE_MARKER)
            or self._has_note(_REPLACE_PARTITIONS_MARKER)
            or bool(self._interrupted_changes())
        )

    def require(self) -> StoredTable:
        """Return this table, raising ``MissingInputError`` if it does not exist or has an incomplete write."""
        if self.is_half_written():
            raise self._incomplete()
        Location(self.spark, self.path).require(f"table '{self.name}'")
        return self

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or prune the scan to the partitions that the rows in ``near`` belong to.

        Raises ``MissingInputError`` instead of returning partial data.
        """
        return (
            self.require()._scan_near(near)
            if near is not None
            else self.require()._scan()
        )

    def read_with_files(self) -> DataFrame:
        """Read the whole table, adding each row's source file path as ``data_file``."""
        df = self.require()._open(self.schema)
        return df.select(
            *self.schema.names, col("_metadata.file_path").alias("data_file")
        )

    def read_for_update(self, condition: Column | None = None) -> DataFrame:
        """Recover any interrupted change, then read the table. The result is empty before the first write.

        ``condition`` may reference partition columns, which enables partition pruning.
        """
        return self.recover()._scan(condition)

    def folder_mates(self, rows: DataFrame) -> DataFrame:
        """Like ``read_for_update``, but read only the partitions that ``rows`` belong to."""
        return self.recover()._scan_near(rows)

    def recover(self) -> StoredTable:
        """Apply any staged changes left by an interrupted writer and return this table, ready for writing."""
        if self._has_note(_REPLACE_PARTITIONS_MARKER):
            raise self._incomplete()
        self._finish_staged_changes()
        return self

    def replace(self, rows: DataFrame, arrange: WriteLayout | None = None) -> None:
        """Overwrite the table with ``rows``. Spark deletes it first, so a marker blocks other jobs until it is done."""
        arrow_rows = (
            self._arranged(rows, arrange) if self._has_mounted_folder_per_id() else None
        )
        writer = self._writer(
            rows if arrow_rows is None else rows.limit(0), "static", arrange
        )
        marker = self._beside(_REPLACE_MARKER)
        marker.write_text("")
        for staging_dir in self._interrupted_changes():
            (staging_dir / _APPLIED).write_text("")
        self._overwrite(writer)
        if arrow_rows is not None:
            self._write_in_tasks(arrow_rows, Location(self.spark, self.path))
        marker.remove()

    def replace_folders(
        self, rows: DataFrame, arrange: WriteLayout | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        If interrupted, the table is unavailable until the overwrite is rerun.
        """
        self._finish_staged_changes()
        self._overwrite(self._writer(rows, "dynamic", arrange))

    def append(
        self,
        rows: DataFrame,
        batch: str | None = None,
        arrange: WriteLayout | None = None,
    ) -> None:
        """Atomically append ``rows`` as new files. This is a no-op if ``batch`` matches the last appended batch."""
        self.recover()
        if (
            batch
            and self._has_note(_LAST_BATCH_MARKER)
            and self._beside(_LAST_BATCH_MARKER).read_text() == batch
        ):
            return
        staging_dir = self._new_change()
        if self._has_mounted_folder_per_id():
            self._write_in_tasks(self._arranged(rows, arrange), staging_dir)
        else:
            self._writer(rows, "static", arrange).parquet(staging_dir.path)
        self._commit(staging_dir, {"appends": True, "batch": batch})

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        group: Column | None = None,
    ) -> None:
        """Upsert ``rows`` by ``key`` and delete the existing rows whose key is in ``removed``.

        Only the affected partitions are rewritten, so a row that moves to another partition must also
        be in ``removed`` with its old values. Both inputs are evaluated more than once; cache them if
        they are expensive to compute.

        ``group`` is an expression derived from the key and shared by many changed rows, such as a hash of the
        system and day. If the changed groups can be broadcast, existing rows in other groups are not shuffled.
        """
        self.recover()
        changed = (
            rows
            if removed is None
            else rows.unionByName(removed, allowMissingColumns=True)
        )
        partitions = self._folders_of(changed) if self._has_listable_folders() else None
        existing = (
            self._scan_near(changed)
            if partitions is None
            else self._scan(self._is_in(partitions))
        )
        affected, unaffected = _split_affected_rows(existing, changed, group)
        retained = affected.join(
            broadcast_if_small(changed.select(*key)), list(key), "anti"
        )
        merged = retained.unionByName(conform_to_schema(rows, self.schema))
        if unaffected is not None:
            merged = unaffected.unionByName(
                self._arranged(merged).select(*self.schema.names)
            )
        staging_dir = self._stage(merged)

        may_empty = partitions and removed is not None
        emptied = (
            sorted(
                set(partitions) - set(self._folders_of(self._staged_rows(staging_dir)))
            )
            if may_empty
            else []
        )
        has_few_partitions = not self.split_by or (
            partitions is not None and len(partitions) <= _MAX_SINGLE_WRITER_PARTITIONS
        )
        if (
            has_few_partitions or unaffected is not None
        ) and staging_dir.size_bytes() <= _ONE_WRITER_BYTES:
            arrange = _coalesce_to_one_partition if has_few_partitions else None
        else:
            arrange = None if unaffected is None else as_they_lie
        self._commit(staging_dir, {"emptied": emptied}, arrange)

    def rewrite_folders(self, rows: DataFrame, arrange: WriteLayout) -> None:
        """Like ``replace_folders``, but stage the rows first so that data derived from this table survives a crash."""
        self.recover()._commit(self._stage(rows), {"emptied": []}, arrange)

    def in_counted_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows into partitions small enough to sort in memory. Use for rows that are cheap to count."""
        return self._in_even_ranges(rows, estimate_task_count(rows))

    def folder_name(self) -> Column:
        """Return each row's partition path, relative to the table root."""
        return _partition_path(self.split_by)

    def _has_listable_folders(self) -> bool:
        """Return whether the partitions are few enough to collect to the driver.

        Months and buckets are bounded, but a data column such as the system id can have high cardinality.
        """
        return bool(self.split_by) and not set(self.split_by) & set(self.schema.names)

    def _has_mounted_folder_per_id(self) -> bool:
        """Return whether the table is partitioned by a single integer column on a mounted file system.

        Spark's writer is slowest in this case: it may spawn a process per file, and it commits partitions serially.
        """
        integer_partition_specs = [
            [f.name] for f in self.schema if isinstance(f.dataType, IntegralType)
        ]
        return (
            list(self.split_by) in integer_partition_specs
            and Location(self.spark, self.path).is_mounted()
        )

    def _folders_of(self, rows: DataFrame) -> list[str]:
        return [row[0] for row in rows.select(self.folder_name()).distinct().collect()]

    def _is_in(self, partitions: list[str]) -> Column:
        return _partition_path({name: col(name) for name in self.split_by}).isin(
            partitions
        )

    def _scan(self, condition: Column | None = None) -> DataFrame:
        if not self.exists():
            return conform_to_schema(self.spark.range(0).drop("id"), self.schema)
        if condition is None:
            return self._open(self.schema).select(*self.schema.names)
        full_schema = (
            conform_to_schema(self.spark.range(0).drop("id"), self.schema)
            .withColumns(dict(self.split_by))
            .schema
        )
        return self._open(full_schema).where(condition).select(*self.schema.names)

    def _open(self, schema: StructType) -> DataFrame:
        with few_listing_tasks(self.spark):
            return self.spark.read.schema(schema).parquet(self.path)

    def _scan_near(self, rows: DataFrame) -> DataFrame:
        if not self.split_by:
            return self._scan()
        if self._has_listable_folders():
            return self._scan(self._is_in(self._folders_of(rows)))
        (partition_col,) = self.split_by
        return skew_safe_join(
            self._scan(), rows.select(partition_col).distinct(), partition_col
        )

    def _arranged(
        self, rows: DataFrame, arrange: WriteLayout | None = None
    ) -> DataFrame:
        rows = conform_to_schema(rows, self.schema).withColumns(dict(self.split_by))
        rows = (arrange or self._in_even_ranges)(rows)
        sort_cols = [*self.split_by, *self.sort_by]
        return rows.sortWithinPartitions(*sort_cols) if sort_cols else rows

    def _writer(
        self, rows: DataFrame, overwrite_mode: str, arrange: WriteLayout | None = None
    ) -> DataFrameWriter:
        rows = self._arranged(rows, arrange)
        return (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(*self.split_by)
        )

    def _write_in_tasks(self, sorted_rows: DataFrame, folder: Location) -> None:
        (partition_col,) = self.split_by
        # Spark takes quadratic time to convert consecutive null maps to Arrow, so send empty maps with a null flag.
        empty_maps = {
            f.name: create_map().cast(f.dataType)
            for f in self.schema
            if isinstance(f.dataType, MapType)
        }
        flagged = sorted_rows.withColumns(
            {f"{name} is null": col(name).isNull() for name in empty_maps}
        )
        rows = flagged.withColumns(
            {name: coalesce(name, empty_map) for name, empty_map in empty_maps.items()}
        )
        file_counts = rows.mapInArrow(
            partial(
                write_folders,
                folder.uri,
                partition_col,
                list(empty_maps),
                uuid.uuid4().hex,
            ),
            "files long",
        )
        file_counts.write.format("noop").mode("append").save()

    def _in_even_ranges(self, rows: DataFrame, tasks: int | None = None) -> DataFrame:
        """Range-partition rows evenly, so a small table partition gets one file and a large one gets many writers.

        The source partition id breaks ties, so even duplicate rows are spread across tasks.
        """
        if not (sort_cols := [*self.split_by, *self.sort_by]):
            return rows
        repartition_args = [tasks, *sort_cols] if tasks else sort_cols
        return (
            rows.withColumn("_origin", spark_partition_id())
            .repartitionByRange(*repartition_args, "_origin")
            .drop("_origin")
        )

    def _overwrite(self, writer: DataFrameWriter) -> None:
        marker = self._beside(_REPLACE_PARTITIONS_MARKER)
        marker.write_text("")
        writer.parquet(self.path)
        marker.remove()

    def _new_change(self) -> Location:
        return self._beside("staged") / uuid.uuid4().hex

    def _stage(self, rows: DataFrame) -> Location:
        staging_dir = self._new_change()
        rows.write.parquet(staging_dir.path)
        return staging_dir

    def _commit(
        self, staging_dir: Location, manifest: dict, arrange: WriteLayout | None = None
    ) -> None:
        """Mark a staged change as ready and apply it. If interrupted, the next writer completes it."""
        temp_manifest = staging_dir / f"{_READY}.draft"
        temp_manifest.write_text(json.dumps(manifest))
        temp_manifest.move_to(staging_dir / _READY)
        self._apply(staging_dir, arrange)
        (staging_dir / _READY).remove()
        staging_dir.remove()

    def _apply(self, staging_dir: Location, arrange: WriteLayout | None = None) -> None:
        manifest = json.loads((staging_dir / _READY).read_text())
        if manifest.get("appends"):
            target = Location(self.spark, self.path)
            staging_dir.move_data_files_into(
                target, len(self.split_by), in_tasks=self._has_mounted_folder_per_id()
            )
            if manifest["batch"]:
                self._beside(_LAST_BATCH_MARKER).write_text(manifest["batch"])
            return
        rows = self._staged_rows(staging_dir)
        self._writer(rows, "dynamic", arrange).parquet(self.path)
        for partition in manifest["emptied"]:
            rows.limit(0).write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def _finish_staged_changes(self) -> None:
        if self._has_note(_REPLACE_MARKER):
            raise self._incomplete()
        if not self.fits_stored_layout():
            expected_layout = ", then ".join(self.split_by) or "nothing"
            raise SunledgerError(
                f"{self.path} must be split by {expected_layout} for this job"
            )
        for staging_dir in self._interrupted_changes():
            self._apply(staging_dir)
            (staging_dir / _APPLIED).write_text("")

    def _incomplete(self) -> MissingInputError:
        return MissingInputError(
            f"table '{self.name}' is incomplete; the job that was writing it must finish first"
        )

    def _interrupted_changes(self) -> list[Location]:
        staging_root = self._beside("staged")
        staging_dirs = [staging_root / name for name in staging_root.child_names()]
        return [
            path
            for path in staging_dirs
            if (path / _READY).exists() and not (path / _APPLIED).exists()
        ]

    def _has_note(self, suffix: str) -> bool:
        return self._beside(suffix).exists()

    def _beside(self, suffix: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}.{suffix}")

    def _staged_rows(self, staging_dir: Location) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_dir.path)


def _coalesce_to_one_partition(rows: DataFrame) -> DataFrame:
    return rows.coalesce(1)


def _split_affected_rows(
    existing: DataFrame, changed: DataFrame, group: Column | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split existing rows into (possibly affected, unaffected), or return (existing, None) if that needs a shuffle."""
    if group is None or not is_broadcastable(
        changed_groups := changed.select(group.alias("_group")).distinct()
    ):
        return existing, None
    same_group = group.eqNullSafe(col("_group"))
    return existing.join(broadcast(changed_groups), same_group, "semi"), existing.join(
        broadcast(changed_groups), same_group, "anti"
    )


def _partition_path(partition_cols: Mapping[str, Column]) -> Column:
    """Build the Hive-style partition path that Spark writes, using the default partition name for nulls."""
    values = (
        coalesce(value.cast("string"), lit(HIVE_DEFAULT_PARTITION))
        for value in partition_cols.values()
    )
    return concat_ws(
        "/",
        *(
            concat(lit(f"{name}="), value)
            for name, value in zip(partition_cols, values)
        ),
    )
