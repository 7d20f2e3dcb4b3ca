"""Column expressions that derive status, validity and performance metrics from a single reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from sunledger.functions.clock import ColumnOrName, as_column, date_of
from sunledger.policy import (
    DEFAULT_POLICY,
    MAX_PLAUSIBLE_IRRADIANCE,
    MIN_USABLE_IRRADIANCE,
    OFFLINE,
    ONLINE,
    PANEL_WARMING_AT_RATED_IRRADIANCE,
    PLAUSIBLE_TEMPERATURES,
    POWER_SENTINEL,
    RATED_IRRADIANCE,
    RATED_TEMPERATURE,
    TYPICAL_AIR_TEMPERATURE,
    CompliancePolicy,
)


def is_offline() -> Column:
    """Return true if the error code is nonzero or null. Loggers that do not report error codes count as online."""
    return col("has_error_code") & ~col("inverter_error_code").eqNullSafe(0.0)


def is_online() -> Column:
    return ~is_offline()


def is_fault() -> Column:
    """Return true for offline readings with an explicit nonzero error code."""
    return col("has_error_code") & (col("inverter_error_code") != 0.0)


def status_label(offline: Column) -> Column:
    """Map the offline flag to ``online`` or ``offline``, preserving nulls."""
    return when(offline, OFFLINE).when(~offline, ONLINE)


def reading_date() -> Column:
    return date_of("measured_on").alias("reading_date")


def nominal_kwh(
    power_kw: ColumnOrName = "ac_power", policy: CompliancePolicy = DEFAULT_POLICY
) -> Column:
    """Convert power to energy using the sampling rate contracts assume, regardless of the logger's actual rate."""
    return as_column(power_kw) / policy.readings_per_hour


def invalid_power_reason() -> Column:
    """Return the reason a power value is invalid, or null if it is valid. Requires ``dc_capacity_kw``."""
    power = col("ac_power")
    capacity = col("dc_capacity_kw")
    return when(power == POWER_SENTINEL, "marker").when(
        (capacity > 0) & (F.abs(power) > capacity), "beyond_capacity"
    )


def has_usable_irradiance() -> Column:
    """Return true if irradiance is high enough for a meaningful conversion ratio and is not a sensor error."""
    return col("poa_irradiance").between(
        MIN_USABLE_IRRADIANCE, MAX_PLAUSIBLE_IRRADIANCE
    )


def expected_power_kw() -> Column:
    """Return the expected power from the system's nameplate capacity and the measured irradiance."""
    return col("dc_capacity_kw") * col("poa_irradiance") / RATED_IRRADIANCE


def degrees_above_rated_temp() -> Column:
    """Return module minus rated temperature, falling back to an estimate from ambient temperature and irradiance."""

    def null_if_implausible(column_name: str) -> Column:
        return when(col(column_name).between(*PLAUSIBLE_TEMPERATURES), col(column_name))

    ambient_temp = coalesce(
        null_if_implausible("ambient_temp"), lit(TYPICAL_AIR_TEMPERATURE)
    )
    estimated_temp = (
        ambient_temp
        + PANEL_WARMING_AT_RATED_IRRADIANCE * col("poa_irradiance") / RATED_IRRADIANCE
    )
    return (
        coalesce(null_if_implausible("module_temp"), estimated_temp) - RATED_TEMPERATURE
    )
