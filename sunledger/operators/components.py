"""Connected components using alternating large-star and small-star operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
It converges in few iterations even on long chains, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from sunledger.operators.lookup import salted_join
from sunledger.scratch import checkpoint


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, where the root is the minimum node of its component."""
    current_edges = checkpoint(_canonicalize_edges(edges, src_col, dst_col))
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(checkpoint(_large_star(current_edges))))
    return current_edges


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops, direct each edge from its larger ``node`` to its smaller ``root``, and deduplicate."""
    return (
        edges.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbours, "root", spread_by="node", how="left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    rewired_edges = salted_join(edges, min_neighbours, "node", spread_by="root").select(
        col("root").alias("node"), "lowest"
    )
    return _canonicalize_edges(
        rewired_edges.unionByName(min_neighbours), "node", "lowest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_leaf").alias("roots"), count("*").alias("edges")
    )
    return degrees.where((col("roots") > 0) & (col("edges") > 1)).isEmpty()
