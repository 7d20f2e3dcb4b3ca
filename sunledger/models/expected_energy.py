"""Model a system's expected energy from irradiance and temperature.

expected = rated energy * system efficiency * (1 + fleet-wide temperature coefficient * degrees above 25 Celsius)

System efficiency is the median over the training days, which makes it robust to periods of low output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    lit,
    median,
    regr_sxx,
    regr_sxy,
)

from sunledger.functions.numeric import clamp
from sunledger.functions.readings import (
    degrees_above_rated_temp,
    is_online,
    nominal_kwh,
    expected_power_kw,
    reading_date,
)
from sunledger.plans.efficiency import usable_readings
from sunledger.scratch import checkpoint

# Fallback efficiency, used only when the training set is empty.
TYPICAL_EFFICIENCY = 0.8

# Days that deviate more than this from their system's median ratio reflect faults rather than temperature.
_INLIER_TOLERANCE = 0.2


@dataclass(frozen=True)
class ExpectedEnergyModel:
    """Fitted ``efficiency`` per ``system_id``, plus the fleet-wide mean efficiency and temperature coefficient."""

    efficiencies: DataFrame
    fleet_efficiency: float
    change_per_degree: float

    @classmethod
    def fit(cls, daily_df: DataFrame) -> ExpectedEnergyModel:
        """Fit the model on the output of ``production_days``, which has at most one row per system and date."""
        ratio = col("actual_kwh") / col("rated_kwh")
        regression_sums = (
            daily_df.withColumn(
                "relative", ratio / median(ratio).over(Window.partitionBy("system_id"))
            )
            .where(F.abs(col("relative") - 1) <= _INLIER_TOLERANCE)
            .groupBy("system_id")
            .agg(
                regr_sxy("relative", "heat").alias("sxy"),
                regr_sxx("relative", "heat").alias("sxx"),
            )
        )
        # The +1 is a ridge penalty that shrinks the slope toward 0 when temperature variance is low.
        temp_coefficient = (
            regression_sums.agg(F.sum("sxy") / (F.sum("sxx") + 1)).first()[0] or 0.0
        )
        efficiencies = checkpoint(
            daily_df.groupBy("system_id").agg(
                median(ratio / _temperature_factor(temp_coefficient)).alias(
                    "efficiency"
                )
            )
        )
        fleet_efficiency = (
            efficiencies.agg(avg("efficiency")).first()[0] or TYPICAL_EFFICIENCY
        )
        return cls(efficiencies, fleet_efficiency, temp_coefficient)

    def predict(self, daily_df: DataFrame) -> DataFrame:
        """Add ``expected_kwh``. Systems not seen in training fall back to the fleet efficiency."""
        efficiency = coalesce("efficiency", lit(self.fleet_efficiency))
        expected = (
            col("rated_kwh") * efficiency * _temperature_factor(self.change_per_degree)
        )
        return daily_df.join(self.efficiencies, "system_id", "left").select(
            *daily_df.columns, expected.alias("expected_kwh")
        )


def production_days(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Return actual and rated energy and irradiance-weighted ``heat`` per system and day with online production."""
    return (
        usable_readings(readings.where(is_online()), systems)
        .groupBy("system_id", reading_date())
        .agg(
            count("*").alias("reading_count"),
            F.sum(nominal_kwh()).alias("actual_kwh"),
            F.sum(nominal_kwh(expected_power_kw())).alias("rated_kwh"),
            (
                F.sum(expected_power_kw() * degrees_above_rated_temp())
                / F.sum(expected_power_kw())
            ).alias("heat"),
        )
        .where(col("actual_kwh") > 0)
    )


def score_held_out_days(
    readings: DataFrame, systems: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Hold out every nth day of the month, fit on the rest, and return actual and expected energy for the holdout."""
    daily_df = checkpoint(production_days(readings, systems))
    is_holdout = dayofmonth("reading_date") % hold_out_every == 0
    return (
        ExpectedEnergyModel.fit(daily_df.where(~is_holdout))
        .predict(daily_df.where(is_holdout))
        .drop("rated_kwh", "heat")
    )


def _temperature_factor(temp_coefficient: float) -> Column:
    return clamp(1 + temp_coefficient * col("heat"), 0.5, 1.5)
