"""Numeric column expressions shared by the query plans."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count, count_if, lit, rint, try_divide, when

from sunledger.functions.clock import ColumnOrName


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows matching ``condition``, or null for an empty group."""
    return try_divide(count_if(condition), count("*"))


def round_to_one_decimal(value: Column) -> Column:
    """Round to one decimal place using half-even rounding."""
    return rint(value * 10) / 10


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
