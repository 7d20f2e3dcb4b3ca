"""Queries that backfill a streaming job from historical warehouse data and return its final output table."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    count,
    count_distinct,
    count_if,
    map_values,
    size,
    transform,
)

from sunledger.functions.clock import year_and_month
from sunledger.functions.parsing import parse_number
from sunledger.functions.readings import is_online, nominal_kwh, reading_date
from sunledger.jobs.records import copy_tickets
from sunledger.jobs.upkeep import compact_small_files
from sunledger.schemas import MONTH_KEY, SENSORS, TICKET_METRICS
from sunledger.scratch import checkpoint, create_run_folder
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming import alerts, ingest, status, tickets
from sunledger.streaming.replay import FileReplay, TableReplay, backfill


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logger files in delivery order, and return row counts and energy by system and date."""
    return (
        _build_streamed_store(spark, data_dir)
        .telemetry.read()
        .groupBy("system_id", reading_date())
        .agg(*_totals())
    )


def compact_streamed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files from streaming ingestion, and return monthly totals with file counts before and after."""
    store = _build_streamed_store(spark, data_dir)

    def group_by_system_month() -> GroupedData:
        return store.telemetry_as_stored.read_with_files().groupBy(
            "system_id", *year_and_month("measured_on")
        )

    before_df = checkpoint(
        group_by_system_month().agg(count_distinct("data_file").alias("files_before"))
    )
    compact_small_files(spark, store.folder)
    sensor_values = concat(
        array(*SENSORS), transform(map_values("other_sensors"), parse_number)
    )
    numeric_value_count = F.sum(size(array_compact(sensor_values))).alias(
        "numeric_values"
    )
    after_df = group_by_system_month().agg(
        *_totals(),
        numeric_value_count,
        count_distinct("data_file").alias("files_after")
    )
    return after_df.join(before_df, MONTH_KEY).select(
        *after_df.columns[:-1], "files_before", "files_after"
    )


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of readings, since loggers resend some of them."""
    readings = _create_readings_replay(spark, data_dir)
    store = _create_store(spark)
    backfill(lambda: ingest.start_distinct_readings(readings.stream, store), readings)
    return ingest.distinct_readings_table(store).read()


def stream_compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly uptime and energy compliance statuses as readings arrive."""
    readings = _create_readings_replay(spark, data_dir)
    store = _create_store(spark)
    contracts = Warehouse(spark, data_dir).contracts.read()
    backfill(
        lambda: status.start_compliance_summary(readings.stream, contracts, store),
        readings,
    )
    return status.compliance_summary_table(store).read()


def stream_uptime_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime over sliding 24-hour windows, and flag windows below the SLA."""
    readings = _create_readings_replay(spark, data_dir)
    store = _create_store(spark)
    contracts = Warehouse(spark, data_dir).contracts.read()
    backfill(
        lambda: status.start_uptime_windows(readings.stream, contracts, store), readings
    )
    return (
        status.uptime_windows_table(store)
        .read()
        .select(*status.UPTIME_WINDOWS_SCHEMA.names)
    )


def stream_system_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each system as online, offline or silent (not reporting) at the end of the stream."""
    readings = _create_readings_replay(spark, data_dir)
    store = _create_store(spark)
    backfill(lambda: status.start_last_readings(readings.stream, store), readings)
    return status.classify_system_states(status.last_readings_table(store).read())


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per burst of offline readings, merging alerts when late readings connect two bursts."""
    readings = _create_readings_replay(spark, data_dir)
    store = _create_store(spark)
    backfill(lambda: alerts.start_outage_alerts(readings.stream, store), readings)
    return alerts.alerts_table(store).read().drop("batch_id")


def stream_ticket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly ticket metrics as tickets are opened, resolved, reopened or moved."""
    warehouse = Warehouse(spark, data_dir)
    store = _create_store(spark)
    copy_tickets(spark, data_dir, store.folder)
    updates = TableReplay(warehouse.incident_updates.read(), "update_id")
    backfill(
        lambda: tickets.start_ticket_metrics(
            updates.stream, warehouse.contracts.read(), store
        ),
        updates,
    )
    return tickets.ticket_metrics_table(store).read().select(*TICKET_METRICS.names)


def stream_ticket_fault_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets created within two hours after an offline reading, regardless of arrival order."""
    readings = _create_readings_replay(spark, data_dir)
    store = _create_store(spark)
    incidents = TableReplay(Warehouse(spark, data_dir).incidents.read(), "created_at")
    backfill(
        lambda: tickets.start_fault_matches(incidents.stream, readings.stream, store),
        incidents,
        readings,
    )
    return tickets.ticket_fault_matches_table(store).read().drop("created_at")


def _build_streamed_store(spark: SparkSession, data_dir: str) -> Warehouse:
    file_replay = FileReplay(Warehouse(spark, data_dir).telemetry_files.read())
    store = _create_store(spark)
    backfill(
        lambda: ingest.start_file_ingest(file_replay.raw_folder, store), file_replay
    )
    return store


def _totals() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_if(is_online()).alias("online_rows"),
        F.sum(nominal_kwh()).alias("energy_kwh"),
    ]


def _create_readings_replay(spark: SparkSession, data_dir: str) -> TableReplay:
    return TableReplay(Warehouse(spark, data_dir).telemetry.read(), "received_at")


def _create_store(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_run_folder(spark, "stream"))
