"""Helpers for large numbers of small Parquet files: footer-based Spark schema inference and partitioned writes."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Collection, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sunledger.tasks.files import Batches, resolve_filesystem

# Field metadata marking a timestamp column that Spark can only read as integer nanoseconds.
NANOSECOND_METADATA = {"unit": "ns"}

# Spark's placeholder for a null partition value in a directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_BATCHES_PER_ROW_GROUP = 20
_SPARK_WRITE_OPTIONS = {"store_schema": False, "write_page_checksum": True}


def read_footers(
    root_uri: str, wanted: Collection[str] | None, batches: Batches
) -> Batches:
    """Add each file's Spark schema as JSON in ``columns``, restricted to the ``wanted`` columns if given."""
    filesystem, root = resolve_filesystem(root_uri)

    def read_schema_json(path: str) -> str:
        full_path = posixpath.join(root, path)
        with pq.ParquetFile(
            full_path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
        ) as file:
            fields = [
                field
                for field in file.schema_arrow
                if wanted is None or field.name in wanted
            ]
        typed_fields = sorted(
            (field for field in fields if not pa.types.is_null(field.type)),
            key=lambda field: field.name,
        )
        return StructType(
            [_to_spark_field(field.name, field.type) for field in typed_fields]
        ).json()

    for batch in batches:
        yield batch.append_column(
            "columns",
            pa.array(
                map(read_schema_json, batch["file_path"].to_pylist()), pa.string()
            ),
        )


def _to_spark_field(name: str, arrow_type: pa.DataType) -> StructField:
    if pa.types.is_dictionary(arrow_type):
        return _to_spark_field(name, arrow_type.value_type)
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        return StructField(name, LongType(), metadata=NANOSECOND_METADATA)
    if pa.types.is_timestamp(arrow_type):
        return StructField(name, TimestampNTZType())
    if pa.types.is_unsigned_integer(arrow_type):
        return StructField(
            name, DecimalType(20) if arrow_type.bit_width == 64 else LongType()
        )
    return StructField(name, from_arrow_type(arrow_type))


def write_folders(
    root_uri: str, level: str, maps: list[str], write_id: str, batches: Batches
) -> Batches:
    """Write one file per ``<level>=<value>`` directory. Rows must be sorted by the integer partition column ``level``.

    Each file is written atomically and named after the task's partition ID, so task retries are safe.
    Each column in ``maps`` must have a null indicator column named ``<name> is null``.
    """
    filesystem, root = resolve_filesystem(root_uri)
    file_name = f"part-{TaskContext.get().partitionId():05d}-{write_id}.parquet"
    for value, runs in groupby(
        _group_by_sorted_column(_restore_null_maps(batches, maps), level), itemgetter(0)
    ):
        folder = posixpath.join(
            root, f"{level}={HIVE_DEFAULT_PARTITION if value is None else value}"
        )
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        partition_batches = map(itemgetter(1), runs)
        filesystem.create_dir(folder)
        row_group = list(islice(partition_batches, _BATCHES_PER_ROW_GROUP))
        with pq.ParquetWriter(
            temp_path,
            row_group[0].schema,
            filesystem=filesystem,
            **_SPARK_WRITE_OPTIONS,
        ) as writer:
            while row_group:
                writer.write_table(pa.Table.from_batches(row_group))
                row_group = list(islice(partition_batches, _BATCHES_PER_ROW_GROUP))
        filesystem.move(temp_path, f"{folder}/{file_name}")
    yield from ()


def _restore_null_maps(batches: Batches, maps: list[str]) -> Batches:
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        for name in maps:
            is_null = columns.pop(f"{name} is null").to_numpy(zero_copy_only=False)
            columns[name] = columns[name].take(
                pa.array(np.arange(batch.num_rows), mask=is_null)
            )
        yield pa.record_batch(columns)


def _group_by_sorted_column(
    batches: Batches, level: str
) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Split each batch into runs of equal ``level`` values, yielding the value and the run's remaining columns."""
    for batch in batches:
        encoded = pc.run_end_encode(batch[level])
        data_cols = [name for name in batch.schema.names if name != level]
        run_ends = encoded.run_ends.to_pylist()
        data = batch.select(data_cols)
        for value, start, end in zip(
            encoded.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield value, data.slice(start, end - start)
