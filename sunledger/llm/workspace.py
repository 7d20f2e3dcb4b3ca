"""Materialize a job's intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from sunledger.scratch import create_run_folder
from sunledger.sources.location import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager that materializes tables and deletes them on exit, except those saved with ``result``."""

    def __init__(self, spark: SparkSession, job_name: str) -> None:
        self.spark = spark
        self._root = Location(spark, create_run_folder(spark, job_name))
        self._numbers = count()
        self._folders: dict[DataFrame, Location] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage."""
        location = self._root / f"table-{next(self._numbers)}"
        with _shuffle_cleanup_enabled(self.spark):
            df.write.parquet(location.path)
        table = self.spark.read.schema(df.schema).parquet(location.path)
        self._folders[table] = location
        return table

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and keep it for the lifetime of the Spark application."""
        table = self.store(df)
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of stored tables. The tables must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files on completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
