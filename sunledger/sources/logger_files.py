"""Read raw logger CSV files, parsing each with its own header.

A single ``spark.read.csv`` would apply one header to all files by position, and one scan per distinct
header would grow the query plan with the fleet. Instead, the header is treated as data: tasks read file
splits along with their file's header, and Spark expressions resolve each column by name. One plan
handles any mix of headers, and parsing does not shuffle any lines.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    get,
    length,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    split,
    substr,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.functions.numeric import coalesce_zero
from sunledger.functions.parsing import (
    with_pushdown_barrier,
    split_csv_line,
    parse_integer,
    parse_number,
    parse_timestamp,
    sensor_name,
)
from sunledger.schemas import READING_KEY, SENSORS, build_schema
from sunledger.scratch import written
from sunledger.sources.file_tree import FileSet, list_files
from sunledger.sources.warehouse import with_status
from sunledger.tasks.files import SPLIT_TEXT_SCHEMA, read_text_pieces

# Logger file paths relative to the raw directory, as a human-readable glob and as a regex.
LAYOUT_GLOB = "system_id=*/year=*/**/*.csv"
_LAYOUT_PATTERN = r"(?s)\Asystem_id=[^/]*/year=[^/]*/.*\.csv\z"

# Columns that are parsed to their declared types; all others are passed through as strings.
_DECLARED_COLUMNS = READING_KEY + SENSORS

# Sort key that uniquely identifies each line and preserves the original write order.
LINE_ORDER = ["file_path", "piece_start", "line_index"]


def is_logger_file() -> Column:
    return col("file_path").rlike(_LAYOUT_PATTERN)


def system_folder() -> Column:
    return substring_index("file_path", "/", 1)


def folder_system_id() -> Column:
    """Parse the system id from a file's top-level directory; null for names such as ``system_id=unassigned``."""
    return parse_integer(substr(system_folder(), lit(len("system_id=") + 1)))


def find_logger_files(spark: SparkSession, raw_folder: str) -> FileSet:
    """List the files to ingest, excluding backups, partially written ``.tmp`` files and other non-matching paths."""
    return list_files(spark, raw_folder).where(is_logger_file())


def read_file_splits(files: FileSet) -> DataFrame:
    """Return one row per file split, with the file's ``header`` and the split's complete lines as ``text``."""
    return _read_split_text(files, files.pieces())


def read_headers(files: FileSet) -> DataFrame:
    """Return each ``file_path`` and its ``header`` (first non-empty line) without reading the rest of the file."""
    header_splits = (
        files.pieces()
        .where(col("piece_start") == 0)
        .withColumn("piece_end", col("piece_start"))
    )
    return _read_split_text(files, header_splits).select("file_path", "header")


def split_lines(splits: DataFrame) -> DataFrame:
    """Return one row per data line, with its ``fields``, normalized column ``names``, timestamp and system id.

    The system id in the line takes precedence over the one in the path. The timestamp and system id are null
    if they cannot be parsed.
    """
    return _explode_lines(splits).where(col("line_text") != "")


def _explode_lines(splits: DataFrame) -> DataFrame:
    column_names = transform(split_csv_line(col("header")), sensor_name)
    other_names = array_except("names", lit(_DECLARED_COLUMNS))
    file_metadata = with_pushdown_barrier(
        **{f"{name}_at": _position(lit(name)) for name in _DECLARED_COLUMNS},
        other_names=other_names,
        others_at=transform(other_names, _position),
        folder_id=folder_system_id(),
    )
    return (
        splits.select("*", with_pushdown_barrier(names=column_names))
        .select("*", file_metadata)
        .select("*", posexplode(split("text", "\n")).alias("line_index", "line_text"))
        .select("*", with_pushdown_barrier(fields=split_csv_line(col("line_text"))))
        .select(
            "*",
            with_pushdown_barrier(
                measured_on=parse_timestamp(_get_field("measured_on")),
                system_id=coalesce(parse_integer(_get_field("system_id")), "folder_id"),
            ),
        )
        .drop("text", "header", "piece_end")
    )


def is_accepted() -> Column:
    """Return whether a line has a timestamp and a system id. Invalid sensor values never cause a rejection."""
    return col("measured_on").isNotNull() & col("system_id").isNotNull()


def parse_lines(splits: DataFrame) -> DataFrame:
    """Parse each line once into a reading, or its raw text and a rejection ``reason``, with ``LINE_ORDER`` columns.

    Blank lines have neither a reading nor a reason. They are kept so that every split has a first row to hold
    its line count.
    """
    other_values = transform(
        "others_at", lambda position: nullif(trim(get("fields", position)), lit(""))
    )
    reason = (
        when(is_accepted() | (col("line_text") == ""), None)
        .when(col("measured_on_at") < 0, "no_time_column")
        .when(
            coalesce_zero(length(trim(_get_field("measured_on")))) == 0, "missing_time"
        )
        .when(col("measured_on").isNull(), "bad_time")
        .otherwise("no_system_id")
    )
    return _explode_lines(splits).select(
        *READING_KEY,
        *[parse_number(_get_field(name)).alias(name) for name in SENSORS],
        (col("inverter_error_code_at") >= 0).alias("has_error_code"),
        col("delivered_at").alias("received_at"),
        map_from_arrays("other_names", other_values).alias("other_sensors"),
        *LINE_ORDER,
        reason.alias("reason"),
        when(~is_accepted(), col("line_text")).alias("line_text"),
        "header_lines",
        "lines",
    )


def stage_parsed_lines(files: FileSet) -> AbstractContextManager[DataFrame]:
    """Materialize the ``parse_lines`` output as a staging table, to be reused for readings, rejects and counts."""
    return written(parse_lines(read_file_splits(files)))


def filter_accepted_readings(lines: DataFrame) -> DataFrame:
    """Return the cleaned readings from ``parse_lines``, including duplicates, with their ``LINE_ORDER`` columns."""
    return with_status(
        lines.where(is_accepted()).drop("reason", "line_text", "header_lines", "lines")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the ``parse_lines`` rows that lack a valid timestamp or system id, with line number and reason."""
    preceding_splits = (
        Window.partitionBy("file_path")
        .orderBy("piece_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = col("header_lines") + coalesce_zero(
        F.sum("lines").over(preceding_splits)
    )
    line_offsets = lines.where(col("line_index") == 0).select(
        *LINE_ORDER[:2], lines_before.alias("lines_before")
    )
    line_no = col("lines_before") + col("line_index") + 1
    rejects = lines.where(col("reason").isNotNull()).join(line_offsets, LINE_ORDER[:2])
    return rejects.select("file_path", line_no.alias("line_no"), "line_text", "reason")


def with_sensor_columns(readings: DataFrame, **sensor_types: str) -> DataFrame:
    """Extract ``other_sensors`` entries into typed columns, e.g. ``dc_power="double"``. Missing entries are null."""

    def extract_sensor(name: str, data_type: str) -> Column:
        raw_value = try_element_at("other_sensors", lit(name))
        return (
            parse_number(raw_value)
            if data_type == "double"
            else raw_value.try_cast(data_type)
        )

    return readings.withColumns(
        {
            name: extract_sensor(name, data_type)
            for name, data_type in sensor_types.items()
        }
    )


def _read_split_text(files: FileSet, splits: DataFrame) -> DataFrame:
    schema = build_schema(splits.schema, from_arrow_schema(SPLIT_TEXT_SCHEMA))
    return splits.mapInArrow(partial(read_text_pieces, files.root.uri), schema)


def _position(name: Column) -> Column:
    """Return the zero-based index of the first header column with this name, or -1 if there is none."""
    return array_position("names", name).cast("int") - 1


def _get_field(name: str) -> Column:
    """Return a line's raw value for the named column; null if the column is missing or the line is truncated."""
    return get("fields", col(f"{name}_at"))
