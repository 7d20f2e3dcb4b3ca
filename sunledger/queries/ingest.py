"""Ingestion queries over raw logger files and stored readings. Files come from the warehouse's delivery archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from sunledger.functions.readings import is_online
from sunledger.jobs import ingest
from sunledger.plans import ingest_profile
from sunledger.plans.compliance import monthly_performance
from sunledger.schemas import MONTH_KEY, READING_KEY, TELEMETRY
from sunledger.scratch import create_run_folder
from sunledger.sources import logger_files
from sunledger.sources.file_tree import FileSet, unpack_archive
from sunledger.sources.warehouse import Warehouse


def unpack_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived logger files into a raw folder, and return its path."""
    return unpack_archive(
        Warehouse(spark, data_dir).telemetry_files.read(),
        create_run_folder(spark, "raw"),
    )


def telemetry_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that ingestion would read, numbered within each system's folder."""
    return ingest_profile.file_listing(_find_delivered_files(spark, data_dir).files)


def sensor_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column name mapping for each file's header, including which duplicates are dropped."""
    return ingest_profile.sensor_header_map(
        logger_files.read_headers(_find_delivered_files(spark, data_dir))
    )


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors each system reports, with their line counts and value ranges."""
    file_splits = logger_files.read_file_splits(_find_delivered_files(spark, data_dir))
    return ingest_profile.sensor_coverage(logger_files.split_lines(file_splits))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and accepted, rejected and misfiled lines for each system's folder."""
    file_set = _find_delivered_files(spark, data_dir)
    return ingest_profile.ingest_audit(
        file_set.files,
        logger_files.split_lines(logger_files.read_file_splits(file_set)),
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines, and return them with their source location and rejection reason."""
    quarantine = Warehouse(spark, create_run_folder(spark, "quarantine")).rejected_lines
    with logger_files.stage_parsed_lines(
        _find_delivered_files(spark, data_dir)
    ) as lines:
        quarantine.replace(logger_files.rejected_lines(lines))
    return quarantine.read()


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files into a new warehouse, and return the stored readings' main columns."""
    target = Warehouse(spark, create_run_folder(spark, "ingest"))
    ingest.ingest_files(
        ingest.require_logger_files(spark, unpack_deliveries(spark, data_dir)), target
    )
    readings = target.telemetry_by_system.read()
    return readings.select(
        *READING_KEY, "ac_power", "poa_irradiance", "inverter_error_code", "status"
    )


def ingest_replace_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a copy of the stored readings, and return each system's row counts and whether it was overwritten."""
    target = Warehouse(spark, create_run_folder(spark, "ingest"))
    ingest.copy_telemetry(spark, data_dir, target.folder, split_by="system")
    load_summary = ingest.ingest_telemetry(
        spark, unpack_deliveries(spark, data_dir), target.folder
    )
    system_stats = (
        target.telemetry.read()
        .groupBy("system_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_online()).alias("online_rows"),
            F.min("measured_on").alias("first_measured_on"),
            F.max("measured_on").alias("last_measured_on"),
        )
    )
    return system_stats.join(
        load_summary.select("system_id", "file_count"), "system_id", "left"
    ).select(
        "system_id",
        col("file_count").isNotNull().alias("replaced"),
        *system_stats.columns[1:]
    )


def merge_telemetry_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered files into a copy of the stored readings, and return monthly change counts and metrics."""
    target = Warehouse(spark, create_run_folder(spark, "merge"))
    ingest.copy_telemetry(spark, data_dir, target.folder, split_by="month")
    delivery_log = Warehouse(spark, data_dir).telemetry_files.read()
    merge_stats = ingest.merge_deliveries(
        spark, unpack_deliveries(spark, data_dir), target.folder, delivery_log
    )
    return (
        monthly_performance(target.telemetry.read())
        .join(merge_stats, MONTH_KEY, "left")
        .fillna(0, ["inserted_keys", "updated_keys"])
        .select(
            *merge_stats.columns, "total_intervals", "total_ac_energy_kwh", "uptime_pct"
        )
    )


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored readings by system and timestamp, and return the compacted table's main columns."""
    compacted = ingest.compact_readings(
        spark, data_dir, create_run_folder(spark, "compacted")
    )
    return compacted.select(*TELEMETRY.names, "copies")


def _find_delivered_files(spark: SparkSession, data_dir: str) -> FileSet:
    return logger_files.find_logger_files(spark, unpack_deliveries(spark, data_dir))
