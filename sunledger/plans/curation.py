"""Detect, extract and nullify invalid sensor values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    exists,
    explode,
    inline,
    lit,
    months_between,
    sequence,
    struct,
    when,
    xxhash64,
)

from sunledger.functions.clock import month_start
from sunledger.functions.readings import invalid_power_reason
from sunledger.operators.lookup import skew_safe_join
from sunledger.policy import MAX_PLAUSIBLE_IRRADIANCE
from sunledger.schemas import READING_KEY

# Maps each validated sensor to the column that holds its failure reason.
QUALITY_FLAG_COLUMNS = {"ac_power": "power_flaw", "poa_irradiance": "irradiance_flaw"}


def with_quality_flags(
    readings: DataFrame, systems: DataFrame, stuck_runs: DataFrame
) -> DataFrame:
    """Add the ``QUALITY_FLAG_COLUMNS`` to each reading; a flag is null if the value is valid or missing."""
    capacities = systems.select("system_id", "dc_capacity_kw")
    enriched = _with_is_stuck(
        skew_safe_join(readings, capacities, how="left"), stuck_runs
    )
    is_out_of_range = ~col("poa_irradiance").between(0, MAX_PLAUSIBLE_IRRADIANCE)
    irradiance_flag = when(is_out_of_range, "out_of_range").when(
        col("is_stuck"), "stuck"
    )
    return enriched.select(
        *readings.columns,
        invalid_power_reason().alias("power_flaw"),
        irradiance_flag.alias("irradiance_flaw")
    )


def extract_invalid_values(flagged_readings: DataFrame) -> DataFrame:
    """Return one row per value flagged by ``with_quality_flags``, with its ``sensor`` and ``reason``."""
    sensor_structs = [
        struct(
            lit(sensor).alias("sensor"),
            col(sensor).alias("value"),
            col(flag_col).alias("reason"),
        )
        for sensor, flag_col in QUALITY_FLAG_COLUMNS.items()
    ]
    return flagged_readings.select(*READING_KEY, inline(array(*sensor_structs))).where(
        col("reason").isNotNull()
    )


def nullify_invalid_values(flagged_readings: DataFrame) -> DataFrame:
    """Replace the values flagged by ``with_quality_flags`` with null and drop the flag columns."""
    cleaned_cols = {
        sensor: when(col(flag_col).isNull(), col(sensor))
        for sensor, flag_col in QUALITY_FLAG_COLUMNS.items()
    }
    return flagged_readings.withColumns(cleaned_cols).drop(
        *QUALITY_FLAG_COLUMNS.values()
    )


def _with_is_stuck(readings: DataFrame, stuck_runs: DataFrame) -> DataFrame:
    """Add ``is_stuck``, true if the reading falls within a stuck run with the same system and irradiance value.

    The join key is a hash of system, value and month. Runs last hours and do not overlap, so each key has few runs.
    """

    def join_key(value_col: str, month: Column) -> Column:
        return xxhash64("system_id", col(value_col).cast("double"), month).alias(
            "_place"
        )

    def contains_reading(run: Column) -> Column:
        keys_match = (run.system_id == col("system_id")) & (
            run.stuck_value == col("poa_irradiance")
        )
        return keys_match & col("measured_on").between(run.started_at, run.ended_at)

    first_month = month_start("started_at")
    extra_months = F.round(months_between(month_start("ended_at"), first_month)).cast(
        "int"
    )
    runs_by_key = (
        stuck_runs.withColumn("_step", explode(sequence(lit(0), extra_months)))
        .groupBy(join_key("stuck_value", add_months(first_month, "_step")))
        .agg(
            collect_list(
                struct("system_id", "stuck_value", "started_at", "ended_at")
            ).alias("_runs")
        )
    )
    keyed_readings = readings.select(
        "*", join_key("poa_irradiance", month_start("measured_on"))
    )
    return skew_safe_join(keyed_readings, runs_by_key, "_place", "left").withColumn(
        "is_stuck", exists("_runs", contains_reading)
    )
