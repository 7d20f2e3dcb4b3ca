"""Backfill a streaming job by replaying a stored table in its original arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from sunledger.scratch import create_run_folder
from sunledger.settings import get_default_task_count
from sunledger.sources.file_tree import unpack_archive
from sunledger.sources.location import Location
from sunledger.streaming.batches import read_parquet_stream

NUM_DELIVERIES = 3
_MIN_ROWS_PER_FILE = 100_000


class TableReplay:
    """Replay a table in deliveries split by ``arrival_col``. ``deliver`` makes each one visible to ``stream``."""

    def __init__(
        self, df: DataFrame, arrival_col: str, num_deliveries: int = NUM_DELIVERIES
    ) -> None:
        spark = df.sparkSession
        folder = Location(spark, create_run_folder(spark, "replay"))
        self.deliveries = num_deliveries
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        numbered = df.withColumn(
            "delivery", _delivery_number(df, arrival_col, num_deliveries)
        )
        # History is usually stored in arrival order, so few tasks write each delivery. Cap file size to parallelize reads.
        rows_per_file = max(
            df.count() // (num_deliveries * get_default_task_count(spark)),
            _MIN_ROWS_PER_FILE,
        )
        numbered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            "delivery"
        ).parquet(self._waiting.path)
        self._inbox.make_folder()
        self.stream = read_parquet_stream(spark, self._inbox.path, df.schema)

    def deliver(self, index: int) -> None:
        delivery = self._waiting / f"delivery={index}"
        if delivery.exists():
            delivery.move_to(self._inbox / str(index))


class FileReplay:
    """Replay an archive of logger files by unpacking it into ``raw_folder`` one delivery at a time."""

    def __init__(
        self, archive: DataFrame, num_deliveries: int = NUM_DELIVERIES
    ) -> None:
        self.deliveries = num_deliveries
        self.raw_folder = create_run_folder(archive.sparkSession, "raw")
        self._archive = archive.withColumn(
            "delivery", _delivery_number(archive, "delivered_at", num_deliveries)
        )

    def deliver(self, index: int) -> None:
        unpack_archive(self._archive.where(col("delivery") == index), self.raw_folder)


def backfill(
    start_job: Callable[[], StreamingQuery], *replays: TableReplay | FileReplay
) -> None:
    """Resume the job from its checkpoint after each delivery and run it to completion, like a nightly schedule."""
    for index in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            replay.deliver(index)
        start_job().awaitTermination()


def _delivery_number(df: DataFrame, arrival_col: str, num_deliveries: int) -> Column:
    """Return each row's delivery index, using approximate quantiles so that deliveries are similar in size."""
    quantiles = [index / num_deliveries for index in range(1, num_deliveries + 1)]
    upper_bounds = (
        df.agg(
            percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    data_type = df.schema[arrival_col].dataType
    return sum(
        (
            (col(arrival_col) > lit(bound).cast(data_type)).cast("int")
            for bound in upper_bounds[:-1]
        ),
        lit(0),
    )
