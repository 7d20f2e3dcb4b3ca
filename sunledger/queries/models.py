"""Model fitting, forecasting and diagnostic queries. Predictions are made on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sunledger.models import (
    breach_risk,
    change_points,
    daily_shapes,
    energy_forecast,
    expected_energy,
    loss_causes,
    resolution_time,
    robust_fit,
)
from sunledger.plans.compliance import compliance_report
from sunledger.sources.warehouse import Warehouse

# Train/test cutoff: predictive models train on data before this date and score data on or after it.
TRAIN_BEFORE = date(2024, 7, 1)


def robust_efficiency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each system's conversion efficiency with a fit that is robust to outages and shading."""
    warehouse = Warehouse(spark, data_dir)
    return robust_fit.robust_efficiency_fit(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily production curves into four clusters by shape."""
    warehouse = Warehouse(spark, data_dir)
    return daily_shapes.daily_shape_clusters(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def expected_energy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected energy on held-out days."""
    warehouse = Warehouse(spark, data_dir)
    return expected_energy.score_held_out_days(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def performance_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates on which a system's conversion efficiency dropped or recovered."""
    warehouse = Warehouse(spark, data_dir)
    return change_points.performance_change_points(
        warehouse.telemetry.read(), warehouse.systems.read()
    )


def production_loss_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each monthly energy shortfall to weather, degradation, shading, equipment and missing data."""
    warehouse = Warehouse(spark, data_dir)
    return loss_causes.production_loss_causes(
        warehouse.telemetry.read(), *warehouse.records()
    )


def next_month_breach_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each month's SLA breach probability from the preceding months."""
    warehouse = Warehouse(spark, data_dir)
    return breach_risk.predict_breaches(
        compliance_report(warehouse.telemetry.read(), *warehouse.records()),
        train_before,
    )


def resolution_time_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the resolution time of each new ticket, in hours."""
    systems, contracts, incidents = Warehouse(spark, data_dir).records()
    return resolution_time.predict_resolution_hours(
        incidents, contracts, systems, train_before
    )


def daily_energy_forecast(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Forecast each system's energy one day ahead."""
    warehouse = Warehouse(spark, data_dir)
    return energy_forecast.forecast_daily_energy(
        warehouse.telemetry.read(), warehouse.systems.read(), train_before
    )
