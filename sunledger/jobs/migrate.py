"""Migrate data into a warehouse from single-node tools that wrote one Parquet file per system and per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from sunledger.plans.quality import sensor_value_counts
from sunledger.policy import OFFLINE
from sunledger.schemas import READINGS
from sunledger.sources.drifting import read_parquet_with_schema_drift
from sunledger.sources.warehouse import Warehouse, with_status


def import_parquet(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Convert ``system_id=*.parquet``, ``contracts.parquet`` and ``incidents.parquet`` to the declared schemas.

    The files may differ in columns and numeric types and may have nanosecond timestamps. Contracts and
    incidents are optional. Returns value counts of the stored readings for reconciliation with the source.
    """
    source = Warehouse(spark, input_folder)
    store = Warehouse(spark, output_folder)
    readings = read_parquet_with_schema_drift(
        spark, input_folder, READINGS, "system_id="
    )
    # Legacy files store a status instead of has_error_code. An offline row with a null code implies the column existed.
    had_code_column = col("inverter_error_code").isNotNull() | col("status").eqNullSafe(
        OFFLINE
    )
    backfilled_columns = {
        "has_error_code": coalesce("has_error_code", had_code_column),
        "received_at": coalesce("received_at", "measured_on"),
    }
    store.telemetry_by_system.replace_folders(
        with_status(readings.withColumns(backfilled_columns))
    )

    for source_table, target_table in (
        (source.contracts, store.contracts),
        (source.incidents, store.incidents),
    ):
        if source_table.exists():
            target_table.replace(
                read_parquet_with_schema_drift(
                    spark,
                    input_folder,
                    target_table.schema,
                    f"{source_table.name}.parquet",
                )
            )
    return sensor_value_counts(store.telemetry.read())
