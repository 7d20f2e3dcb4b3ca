"""Single-pass statistics over the full history, using mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
    when,
    xxhash64,
)

from sunledger.functions.clock import month_start
from sunledger.functions.readings import is_fault, is_offline

POWER_QUANTILES = {"p50_kw": 0.5, "p95_kw": 0.95, "p99_kw": 0.99}


def power_quantiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each system's power quantiles while producing, for comparison with its rated capacity."""
    estimates = percentile_approx(
        "ac_power", list(POWER_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        readings.where(col("ac_power") > 0)
        .groupBy("system_id")
        .agg(
            count("*").alias("reading_count"),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(POWER_QUANTILES)
            ],
        )
    )


def fleet_activity(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct counts of reporting systems, faulty systems and readings by month, by year and for ``all``.

    HyperLogLog sketches are built once per month and then rolled up; 14 bits give a standard error of 0.8%.
    """
    sketch_inputs = {
        "reporting_systems": col("system_id"),
        "faulty_systems": when(is_offline(), col("system_id")),
        "distinct_readings": xxhash64("system_id", "measured_on"),
    }
    monthly_sketches = readings.groupBy(month_start("measured_on").alias("period")).agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(value, precision_bits).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    period_str = col("period").cast("string")
    labels = array(
        substring_index(period_str, "-", 2),
        substring_index(period_str, "-", 1),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period_label", explode(labels))
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
    )


def frequent_faults(readings: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the (system, error code) pairs that account for at least ``min_share`` of all fault readings.

    Error codes have low cardinality per system, so exact partial counts are as small as a sketch would be.
    """
    fault_counts = (
        readings.where(is_fault())
        .groupBy("system_id", "inverter_error_code")
        .agg(count("*").alias("estimated_readings"))
    )
    return fault_counts.withColumn(
        "total_faults", fault_counts.agg(F.sum("estimated_readings")).scalar()
    ).where(col("estimated_readings") >= min_share * col("total_faults"))
