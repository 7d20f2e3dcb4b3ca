"""Telemetry queries beyond the compliance report: data quality, energy, outages and efficiency."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans import (
    efficiency,
    energy,
    outages,
    quality,
    shared_faults,
    sketches,
)
from sunledger.sources.warehouse import Warehouse


def telemetry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspect readings by system and month."""
    warehouse = Warehouse(spark, data_dir)
    return quality.telemetry_quality(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each system's actual reporting interval with the 15 minutes assumed by the energy calculation."""
    return quality.reporting_cadence(Warehouse(spark, data_dir).telemetry.read())


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than a day, which uptime computed from received readings does not capture."""
    return quality.telemetry_gaps(Warehouse(spark, data_dir).telemetry.read())


def stuck_irradiance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an irradiance sensor repeats the same positive value for hours."""
    return quality.stuck_irradiance_runs(Warehouse(spark, data_dir).telemetry.read())


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's daily energy, peak power and uptime."""
    return energy.daily_performance(Warehouse(spark, data_dir).telemetry.read())


def resample_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings of any cadence to 15-minute intervals."""
    return energy.resample(Warehouse(spark, data_dir).telemetry.read())


def time_weighted_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly energy integrated over actual elapsed time, alongside the compliance report's value."""
    return energy.time_weighted_energy(Warehouse(spark, data_dir).telemetry.read())


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outage with its start time, recovery time and fault code."""
    return outages.outage_episodes(Warehouse(spark, data_dir).telemetry.read())


def system_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's availability, mean time between failures and mean time to recovery."""
    return outages.system_reliability(Warehouse(spark, data_dir).telemetry.read())


def error_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank inverter error codes by the downtime they cause."""
    return outages.error_code_ranking(Warehouse(spark, data_dir).telemetry.read())


def shared_fault_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of systems that repeatedly fail together."""
    warehouse = Warehouse(spark, data_dir)
    return shared_faults.shared_fault_groups(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def performance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly output as a fraction of the theoretical output given capacity and irradiance."""
    warehouse = Warehouse(spark, data_dir)
    return efficiency.performance_ratio(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def outage_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the energy lost to outages each month."""
    warehouse = Warehouse(spark, data_dir)
    return efficiency.outage_energy_loss(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def yearly_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's year-over-year change in conversion efficiency."""
    warehouse = Warehouse(spark, data_dir)
    return efficiency.yearly_degradation(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def peer_yield_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each system's midday yield with that of its peers on the same day."""
    warehouse = Warehouse(spark, data_dir)
    return efficiency.peer_yield_comparison(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def hourly_shading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the hours of the day in which a system's conversion efficiency is below its baseline."""
    warehouse = Warehouse(spark, data_dir)
    return efficiency.hourly_shading_profile(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each system's typical and near-peak power output."""
    return sketches.power_quantiles(Warehouse(spark, data_dir).telemetry.read())


def approx_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting systems, faulty systems and readings by month, by year and overall."""
    return sketches.fleet_activity(Warehouse(spark, data_dir).telemetry.read())


def approx_frequent_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent (system, error code) pairs across the fleet."""
    return sketches.frequent_faults(Warehouse(spark, data_dir).telemetry.read())
