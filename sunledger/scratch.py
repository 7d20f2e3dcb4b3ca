"""Fault-tolerant storage for intermediate results that must survive executor loss.

All files are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sunledger.errors import SunledgerError
from sunledger.sources.location import Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder. If none is set, fall back to a temporary folder in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise SunledgerError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    temp_folder = Location(spark, tempfile.mkdtemp(prefix="sunledger-"))
    temp_folder.remove_at_exit()
    spark.sparkContext.setCheckpointDir(temp_folder.path)
    return temp_folder


def create_run_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique shared folder that is deleted when the Spark application exits, and return its path."""
    folder = get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"
    folder.make_folder()
    folder.remove_at_exit()
    return folder.path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession).path)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def written(rows: DataFrame, rows_per_file: int | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet files, deleted after the block so long-running jobs don't leak storage.

    A task reads a few dozen files at most, so ``rows_per_file`` bounds the rows per task regardless of compression.
    """
    spark = rows.sparkSession
    folder = get_shared_folder(spark) / f"rows-{uuid.uuid4().hex}"
    try:
        (
            rows.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else rows.write
        ).parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()
