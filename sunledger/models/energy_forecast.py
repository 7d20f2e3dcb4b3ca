"""Forecast each system's next-day energy from a rolling baseline, corrected for recent deviations from it."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log, try_divide, unix_date

from sunledger.functions.numeric import clamp
from sunledger.functions.readings import nominal_kwh, reading_date
from sunledger.models.regression import fit_linear_regression
from sunledger.plans.efficiency import filter_within_capacity
from sunledger.scratch import checkpoint


def forecast_daily_energy(
    readings: DataFrame,
    systems: DataFrame,
    train_before: date,
    baseline_days: int = 21,
    ridge: float = 0.001,
) -> DataFrame:
    """Return a day-ahead ``forecast_kwh`` for each date on or after ``train_before`` whose previous day has readings.

    A regression trained on earlier dates estimates how much low sunlight or an outage persists into the next day.
    """
    date_window = Window.partitionBy("system_id").orderBy(unix_date("reading_date"))

    def trailing_mean(days: int) -> Column:
        return avg("actual_kwh").over(date_window.rangeBetween(-days, -1))

    def log_ratio_to_baseline(kwh_col: str) -> Column:
        return log(clamp(try_divide(kwh_col, "level_kwh"), 0.4, 2.5))

    lookback_days = {"previous_kwh": 1, "week_kwh": 7, "level_kwh": baseline_days}
    daily_df = checkpoint(
        filter_within_capacity(readings, systems)
        .groupBy("system_id", reading_date())
        .agg(F.sum(nominal_kwh()).alias("actual_kwh"))
        .withColumns(
            {name: trailing_mean(days) for name, days in lookback_days.items()}
        )
        .where(col("previous_kwh").isNotNull())
    )
    had_outage = col("previous_kwh") < 0.05 * col("level_kwh")
    log_correction = fit_linear_regression(
        daily_df.where((col("reading_date") < train_before) & (col("level_kwh") > 0)),
        features=[
            log_ratio_to_baseline("previous_kwh"),
            log_ratio_to_baseline("week_kwh"),
            had_outage,
        ],
        label=log_ratio_to_baseline("actual_kwh"),
        ridge=ridge,
    )
    forecast = (col("level_kwh") * exp(log_correction)).alias("forecast_kwh")
    return daily_df.where(col("reading_date") >= train_before).select(
        "system_id", "reading_date", "previous_kwh", "actual_kwh", forecast
    )
