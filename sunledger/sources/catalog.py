"""Reader for the system catalog's CSV export: one file per operator, with quoted fields that may span lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger.functions.parsing import (
    CATALOG_TIMESTAMP_PATTERN,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from sunledger.schemas import CATALOG_RECORDS, DOUBLE, LONG, STRING, SYSTEMS, TIMESTAMP
from sunledger.settings import get_default_task_count
from sunledger.sources.file_tree import list_files
from sunledger.tasks.files import read_named_fields

_PARSERS = {
    LONG: parse_integer,
    DOUBLE: parse_number,
    TIMESTAMP: lambda text: parse_timestamp(text, CATALOG_TIMESTAMP_PATTERN),
    STRING: lambda text: text,
}


def read_catalog_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the export as strings: ``file_path`` and the eight ``systems`` columns. Empty fields become null.

    Every file at or below ``path`` is read, regardless of its name or column count. Column order varies by
    operator, so fields are matched case-insensitively against each file's header. Only empty lines are
    skipped. Quoted line breaks make a file unsplittable, so each file is streamed by a single task.
    """
    listing = list_files(spark, path, fan_out=1, what="catalog export")
    paths = listing.files.select("file_path").repartition(get_default_task_count(spark))
    return paths.mapInArrow(
        partial(read_named_fields, listing.root.uri, SYSTEMS.names), CATALOG_RECORDS
    )


def has_system_id() -> Column:
    return parse_integer(col("system_id")).isNotNull()


def parse_system_records(records: DataFrame) -> DataFrame:
    """Parse records with an integer ID into the ``systems`` schema. Duplicates are kept and strings are unchanged."""
    return records.where(has_system_id()).select(
        *[_PARSERS[f.dataType](col(f.name)).alias(f.name) for f in SYSTEMS]
    )
