"""Predict the probability that a system is in breach next month from its report history and seasonality."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, cos, count, count_if, lag, log, sin, try_divide

from sunledger.functions.clock import month_index, period
from sunledger.functions.numeric import clamp
from sunledger.models.regression import fit_logistic_regression
from sunledger.policy import BREACH
from sunledger.schemas import MONTH_KEY
from sunledger.scratch import checkpoint


def predict_breaches(
    report: DataFrame, train_before: date, ridge: float = 0.05
) -> DataFrame:
    """Train on months before ``train_before`` and return ``breached`` and ``breach_probability`` for the rest.

    Only months that directly follow a reported month are used for training or scored.
    """
    history_window = Window.partitionBy("system_id").orderBy("year", "month")
    features = _build_breach_features(history_window)
    features_df = checkpoint(
        report.select(
            *MONTH_KEY,
            (col("overall_status") == BREACH).alias("breached"),
            (month_index() - lag(month_index()).over(history_window)).alias(
                "months_since_last"
            ),
            *[feature.alias(name) for name, feature in features.items()],
        ).where(col("months_since_last") == 1)
    )
    train_df = features_df.where(period() < train_before)
    probability = fit_logistic_regression(
        train_df, [col(name) for name in features], col("breached"), ridge
    )
    return features_df.where(period() >= train_before).select(
        *MONTH_KEY, "breached", probability.alias("breach_probability")
    )


def _build_breach_features(history_window: WindowSpec) -> dict[str, Column]:
    """Build monthly features from only the calendar, the contract and prior months, to avoid target leakage."""

    def lag_one_month(metric: Column) -> Column:
        return lag(metric).over(history_window)

    def smoothed_breach_rate(status_col: str) -> Column:
        prior_months = history_window.rowsBetween(Window.unboundedPreceding, -1)
        return (count_if(col(status_col) == BREACH).over(prior_months) + 0.5) / (
            count("*").over(prior_months) + 2
        )

    log_energy_ratio = log(
        clamp(try_divide("energy_actual_kwh", "energy_expected_kwh"), 0.5, 2.0)
    )
    month_angle = col("month") * (2 * math.pi / 12)
    return {
        "last_breached": lag_one_month(col("overall_status") == BREACH),
        "last_energy_cover": lag_one_month(log_energy_ratio),
        "last_uptime_margin": lag_one_month(
            clamp(col("uptime_pct") - col("uptime_sla_pct"), -0.05, 0.05)
        ),
        "uptime_breach_share": smoothed_breach_rate("uptime_status"),
        "energy_breach_share": smoothed_breach_rate("energy_status"),
        "promised_uptime": col("uptime_sla_pct"),
        "season_sine": sin(month_angle),
        "season_cosine": cos(month_angle),
    }
