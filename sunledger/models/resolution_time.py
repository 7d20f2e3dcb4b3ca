"""Predict a ticket's resolution time from features available when it is created."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, lit, log, log1p, lower, trim, when

from sunledger.functions.clock import timestamp_ntz_literal
from sunledger.functions.numeric import clamp
from sunledger.functions.tickets import RESOLUTION_SLA
from sunledger.models.regression import fit_linear_regression
from sunledger.operators.lookup import skew_safe_join
from sunledger.policy import CATEGORIES, SEVERITIES

# Clamp resolution time to about 1/20x to 20x the SLA hours so that outliers (tickets closed
# immediately or forgotten) do not dominate the fit.
_LOG_RATIO_LIMIT = 3.0


def predict_resolution_hours(
    incidents: DataFrame,
    contracts: DataFrame,
    systems: DataFrame,
    train_before: date,
    ridge: float = 0.01,
) -> DataFrame:
    """Train on tickets resolved before ``train_before`` and return ``predicted_hrs`` for those created on or after it.

    The model is multiplicative: severity, category and system capacity each scale the contract's SLA hours.
    """
    contract_terms = contracts.join(systems, "system_id", "left").select(
        "system_id", RESOLUTION_SLA.allowed_hours, "dc_capacity_kw"
    )
    resolution_hours = RESOLUTION_SLA.hours_taken()
    tickets = skew_safe_join(incidents, contract_terms).withColumn(
        "actual_hrs", when(resolution_hours > 0, resolution_hours)
    )

    sla_hours = greatest(RESOLUTION_SLA.allowed_hours, lit(1))
    cutoff = timestamp_ntz_literal(train_before)
    log_ratio = fit_linear_regression(
        tickets.where(col("actual_hrs").isNotNull() & (col("resolved_at") < cutoff)),
        features=[
            *_one_hot_encode("severity", SEVERITIES),
            *_one_hot_encode("category", CATEGORIES),
            log(sla_hours),
            log1p(greatest("dc_capacity_kw", lit(0.0))),
        ],
        label=_clamp_log_ratio(log(col("actual_hrs") / sla_hours)),
        ridge=ridge,
    )
    return tickets.where(col("created_at") >= cutoff).select(
        "ticket_id",
        "system_id",
        "actual_hrs",
        (sla_hours * exp(_clamp_log_ratio(log_ratio))).alias("predicted_hrs"),
    )


def _one_hot_encode(col_name: str, categories: tuple[str, ...]) -> list[Column]:
    """Return one boolean column per category, ignoring case and surrounding spaces. Unknown values match none."""
    return [lower(trim(col_name)) == value.lower() for value in categories]


def _clamp_log_ratio(log_ratio: Column) -> Column:
    return clamp(log_ratio, -_LOG_RATIO_LIMIT, _LOG_RATIO_LIMIT)
