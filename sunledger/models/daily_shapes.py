"""Cluster daily production curves to distinguish shaded, east-facing and west-facing systems from typical ones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    try_divide,
    when,
)

from sunledger.functions.readings import is_online, reading_date
from sunledger.plans.efficiency import filter_within_capacity
from sunledger.scratch import checkpoint

# Start hour of each two-hour band in a daily curve.
BAND_START_HOURS = (8, 10, 12, 14)
SHARE_COLUMNS = [f"share_{hour:02d}" for hour in BAND_START_HOURS]


def daily_shapes(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Return mean online power per band, normalized to sum to 1, for days with production and all four bands."""
    hour = F.hour("measured_on")
    band_means = [
        avg(when(hour.between(start, start + 1), col("ac_power"))).alias(name)
        for start, name in zip(BAND_START_HOURS, SHARE_COLUMNS)
    ]
    total = sum(col(name) for name in SHARE_COLUMNS)
    return (
        filter_within_capacity(readings.where(is_online()), systems)
        .groupBy("system_id", reading_date())
        .agg(*band_means)
        .where(total > 0)
        .withColumns({name: try_divide(name, total) for name in SHARE_COLUMNS})
    )


def daily_shape_clusters(
    readings: DataFrame, systems: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return the daily shapes with a k-means ``cluster_id``, ordered from morning-heavy to afternoon-heavy."""
    shapes = checkpoint(daily_shapes(readings, systems))
    if shapes.isEmpty():
        return shapes.withColumn("cluster_id", lit(0))
    features_df = shapes.select(
        array_to_vector(array(*SHARE_COLUMNS)).alias("features")
    )
    centroids = (
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-4)
        .fit(features_df)
        .clusterCenters()
    )
    squared_distances = array(
        *[
            sum(
                (col(name) - float(share)) ** 2
                for name, share in zip(SHARE_COLUMNS, centroid)
            )
            for centroid in sorted(
                centroids, key=lambda centroid: centroid @ BAND_START_HOURS
            )
        ]
    )
    return shapes.withColumn(
        "cluster_id",
        array_position(squared_distances, array_min(squared_distances)).cast("int") - 1,
    )
