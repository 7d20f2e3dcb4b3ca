"""Profile a raw data folder: file listings, header mappings, sensor coverage and ingestion outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    posexplode,
    transform,
)

from sunledger.functions.numeric import coalesce_zero
from sunledger.functions.parsing import (
    with_pushdown_barrier,
    split_csv_line,
    parse_number,
    sensor_name,
)
from sunledger.operators.numbering import with_row_number
from sunledger.schemas import SENSORS
from sunledger.sources.logger_files import folder_system_id, is_accepted, system_folder


def file_listing(files: DataFrame) -> DataFrame:
    """List files with the system ID parsed from their path, numbered in path order within each system folder."""
    numbered = with_row_number(
        files.withColumn("folder", system_folder()), ["file_path"], within=["folder"]
    )
    return numbered.select(
        "file_path",
        folder_system_id().alias("system_id"),
        col("row_no").alias("file_no"),
        "size_bytes",
    )


def sensor_header_map(headers: DataFrame) -> DataFrame:
    """Map each file's raw column names to normalized names; ``kept`` marks the first occurrence of each name."""
    return (
        headers.withColumn("raw_names", split_csv_line(col("header")))
        .select("*", with_pushdown_barrier(names=transform("raw_names", sensor_name)))
        .select("*", posexplode("raw_names").alias("position", "raw_name"))
        .withColumns(
            {
                "column_no": col("position") + 1,
                "sensor_name": get("names", col("position")),
            }
        )
        .withColumn(
            "kept", array_position("names", col("sensor_name")) == col("column_no")
        )
        .select("file_path", "column_no", "raw_name", "sensor_name", "kept")
    )


def sensor_coverage(lines: DataFrame) -> DataFrame:
    """Count accepted lines with and without each sensor's column, and compute its value range, per system."""
    # Every accepted line has the timestamp column, so profiling it too gives each system's total in the same pass.
    known_positions = array_remove(
        array(*[f"{name}_at" for name in ("measured_on", *SENSORS)]), -1
    )
    numeric_value = col("number")
    total_lines = F.max("rows_with_column").over(Window.partitionBy("system_id"))
    return (
        lines.where(is_accepted())
        .withColumn("position", explode(concat(known_positions, "others_at")))
        .select(
            "*",
            with_pushdown_barrier(number=parse_number(get("fields", col("position")))),
        )
        .groupBy("system_id", get("names", col("position")).alias("sensor_name"))
        .agg(
            count("*").alias("rows_with_column"),
            count(numeric_value).alias("numeric_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
        .select(
            "system_id",
            "sensor_name",
            "rows_with_column",
            (total_lines - col("rows_with_column")).alias("rows_without_column"),
            "numeric_values",
            "min_value",
            "max_value",
        )
        .where(col("sensor_name") != "measured_on")
    )


def ingest_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count files and accepted, rejected and misfiled (mismatched system ID) lines per system folder."""
    outcomes = {
        "accepted_rows": is_accepted(),
        "rejected_rows": ~is_accepted(),
        "misfiled_rows": is_accepted() & ~col("system_id").eqNullSafe(col("folder_id")),
    }
    counts_per_file = lines.groupBy("file_path").agg(
        *[count_if(condition).alias(name) for name, condition in outcomes.items()]
    )
    return (
        files.join(counts_per_file, "file_path", "left")
        .groupBy(system_folder().alias("system_folder"))
        .agg(
            count("*").alias("file_count"),
            count_if(col("accepted_rows").isNull()).alias("files_without_data"),
            *[coalesce_zero(F.sum(name)).alias(name) for name in outcomes],
        )
    )
