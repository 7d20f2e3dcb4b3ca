"""Distributed listing and reading of directory trees with very many files.

Spark's file sources hold every path on the driver, and skip empty files and names that begin
with ``_``. A raw tree has one file per logger per day, and all of them must be accounted for, so
the listing here is itself a DataFrame.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    decode,
    encode,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.errors import MissingInputError
from sunledger.functions.clock import from_epoch_micros
from sunledger.functions.numeric import coalesce_zero
from sunledger.operators.numbering import with_running_totals
from sunledger.scratch import checkpoint
from sunledger.settings import FILE_SPLIT_BYTES, get_default_task_count
from sunledger.sources.location import Location
from sunledger.tasks.files import LISTING_SCHEMA, list_folders, write_text_files

# Target bytes per read task. Each file counts as its size plus a fixed open cost.
_BYTES_PER_TASK = 64 << 20
_OPEN_COST_BYTES = 4 << 10

# Spark sends Python thousands of rows per batch, so files are split into small chunks. The last chunk is empty.
_CHUNK_PATTERN = r"(?s).{0,1024}"
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class FileSet:
    """A listing of ``root``: one row per file with its relative ``file_path``, ``size_bytes`` and ``delivered_at``."""

    root: Location
    files: DataFrame

    @cached_property
    def _totals(self) -> Row:
        return self.files.agg(
            count("*").alias("files"),
            coalesce_zero(F.sum("size_bytes")).alias("bytes"),
            coalesce_zero(
                bit_xor(xxhash64("file_path", "size_bytes", "delivered_at"))
            ).alias("digest"),
        ).first()

    def fingerprint(self) -> str:
        """Return a short string that changes when any file is added, removed or rewritten."""
        return f"{self.root.path} {self._totals.files} {self._totals.bytes} {self._totals.digest}"

    def where(self, condition: Column) -> FileSet:
        return FileSet(self.root, self.files.where(condition))

    def require(self, what: str) -> FileSet:
        if not self._totals.files:
            raise MissingInputError(f"no {what} under {self.root.path}")
        return self

    def with_delivery_times(self, deliveries: DataFrame) -> FileSet:
        """Override ``delivered_at`` from a delivery log, falling back to the file system time for unlogged files."""
        delivery_times = deliveries.select(
            "file_path", col("delivered_at").alias("logged_at")
        )
        files = self.files.join(delivery_times, "file_path", "left")
        return FileSet(
            self.root,
            files.withColumn("delivered_at", coalesce("logged_at", "delivered_at")),
        )

    def pieces(self) -> DataFrame:
        """Split the files into byte ranges, so that no file is too large for one task.

        Splits are range-partitioned by path so that each task has an equal read cost. A small folder
        therefore stays in one task, while a large folder or file is spread across many.
        """
        spark = self.root.spark
        split_bytes = FILE_SPLIT_BYTES.of(spark)
        start_offsets = sequence(
            lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(split_bytes)
        )
        start = col("piece_start")
        end = col("piece_end")
        splits = self.files.withColumn("piece_start", explode(start_offsets)).select(
            "file_path",
            "delivered_at",
            start,
            least(start + split_bytes, "size_bytes").alias("piece_end"),
        )

        total_cost = self._totals.bytes + self._totals.files * _OPEN_COST_BYTES
        num_partitions = max(
            get_default_task_count(spark), math.ceil(total_cost / _BYTES_PER_TASK)
        )
        split_cost = end - start + when(start == 0, _OPEN_COST_BYTES).otherwise(0)
        partition_id = floor(
            (col("work_so_far") - split_cost) * (num_partitions / max(total_cost, 1))
        ).cast("int")
        cumulative_df = with_running_totals(
            splits, ["file_path", "piece_start"], work_so_far=split_cost
        )
        return cumulative_df.repartitionById(num_partitions, partition_id).drop(
            "work_so_far"
        )


def list_files(
    spark: SparkSession, root: str, fan_out: int = 2, what: str = "input folder"
) -> FileSet:
    """List every file at or below ``root``, using its modification time (UTC) as ``delivered_at``.

    Entries are repartitioned after each of the first ``fan_out`` levels, so a large subtree is not
    traversed by a single task. The listing is checkpointed, so all later steps see the same snapshot.
    """
    folder = Location(spark, root).require(what)
    root_entry = ("", True, 0, 0)
    if folder.is_file():
        folder, root_entry = folder.parent, (
            folder.name,
            False,
            folder.size_bytes(),
            folder.modified_micros(),
        )
    schema = from_arrow_schema(LISTING_SCHEMA)
    # Spark derives size estimates for everything read from these files from this one row. Unlike a range,
    # a Python list has no size statistics, so nothing downstream is broadcast before its size is measured.
    entries = spark.createDataFrame([root_entry], schema)
    for _ in range(fan_out):
        entries = entries.mapInArrow(partial(list_folders, folder.uri, False), schema)
        entries = entries.repartition(get_default_task_count(spark), "file_path")
    files = entries.mapInArrow(partial(list_folders, folder.uri, True), schema)
    delivered_at = from_epoch_micros("modified_micros").alias("delivered_at")
    return FileSet(
        folder,
        checkpoint(
            files.where(~col("is_folder")).select(
                "file_path", "size_bytes", delivered_at
            )
        ),
    )


def unpack_archive(archive: DataFrame, root: str) -> str:
    """Extract a table of ``file_path`` and ``file_text`` to files under ``root``, and return ``root``."""
    folder = Location(archive.sparkSession, root)
    folder.make_folder()
    content = decode(col("file_text").cast("binary"), _SINGLE_BYTE_ENCODING)
    text_chunks = archive.select(
        "file_path",
        explode_outer(regexp_extract_all(content, lit(_CHUNK_PATTERN), 0)).alias(
            "chunk"
        ),
    )
    binary_chunks = text_chunks.withColumn(
        "chunk", encode("chunk", _SINGLE_BYTE_ENCODING)
    )
    file_counts = binary_chunks.mapInArrow(
        partial(write_text_files, folder.uri), "files long"
    )
    file_counts.write.format("noop").mode("append").save()
    return root
