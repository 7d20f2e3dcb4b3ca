"""Group systems at the same site by co-occurring faults, which indicate a shared grid connection.

A fault that affects n systems produces about n² pairs, so links are never materialized as rows. Systems
with identical shared-fault histories are collapsed into one weighted node, each site is hash-partitioned
into tiles of bounded size, and each task compares two tiles as a matrix. A task returns one row per node:
its overlap count and the representative of its connected component within those tiles.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    hour,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    unix_date,
    xxhash64,
)

from sunledger.functions.clock import date_of
from sunledger.functions.numeric import coalesce_zero
from sunledger.functions.readings import is_fault
from sunledger.operators.components import connected_components
from sunledger.operators.lookup import skew_safe_join, salted_join
from sunledger.scratch import checkpoint
from sunledger.settings import OVERLAP_TILE_SIZE
from sunledger.tasks.overlap import compute_tile_overlaps

# A fault event is identified by site, date, hour and error code.
_EVENT_KEY = ["site_location", "event"]


def shared_fault_groups(
    readings: DataFrame, systems: DataFrame, min_dates: int = 2
) -> DataFrame:
    """Return every registered system with its group id, group size and number of direct links.

    Two systems at the same site are linked if they had the same fault in the same hour on at least
    ``min_dates`` dates. The group id is the lowest system id in the group; an unlinked system forms its own group.
    """
    class_id = unhex(sha2(to_json(struct("site_location", "events")), 256))
    histories = checkpoint(
        _collect_shared_fault_events(readings, systems, min_dates).withColumn(
            "class_id", class_id
        )
    )
    classes = histories.groupBy("class_id").agg(
        F.min("system_id").alias("node"), count("*").alias("weight")
    )
    node_events = histories.select(
        col("system_id").alias("node"), "site_location", "events"
    )
    overlaps = checkpoint(_compare_tiles(classes.join(node_events, "node"), min_dates))

    # Subtract 1 to exclude each system's overlap with itself.
    link_counts = overlaps.groupBy("node").agg(
        (F.sum("overlaps") - 1).alias("link_count")
    )
    roots = connected_components(overlaps, "node", "leader")
    nodes = classes.join(link_counts, "node").join(roots, "node", "left")
    nodes = checkpoint(nodes.withColumn("root", coalesce("root", "node")))
    group_sizes = nodes.groupBy("root").agg(F.sum("weight").alias("group_size"))
    class_groups = salted_join(nodes, group_sizes, "root", spread_by="node")
    members = salted_join(
        histories.select("system_id", "class_id"),
        class_groups,
        "class_id",
        spread_by="system_id",
    )
    return systems.join(members, "system_id", "left").select(
        "system_id",
        coalesce("root", "system_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce_zero("link_count").alias("link_count"),
    )


def _collect_shared_fault_events(
    readings: DataFrame, systems: DataFrame, min_dates: int
) -> DataFrame:
    """Collect the sorted ``events`` that each system shares with any other system at its site.

    Systems with shared events on fewer than ``min_dates`` dates cannot be linked and are dropped.
    The array size is bounded by the number of calendar hours times the number of inverter error codes.
    """
    event = struct(
        unix_date(date_of("measured_on")).alias("day"),
        hour("measured_on").alias("hour"),
        "inverter_error_code",
    )
    faults = (
        readings.where(is_fault())
        .select("system_id", event.alias("event"))
        .distinct()
        .join(systems.select("system_id", "site_location").dropna(), "system_id")
    )
    shared_events = faults.groupBy(*_EVENT_KEY).count().where(col("count") > 1)
    return (
        faults.join(shared_events, _EVENT_KEY, "semi")
        .groupBy("system_id", "site_location")
        .agg(sort_array(collect_list("event")).alias("events"))
        .where(size(array_distinct("events.day")) >= min_dates)
    )


def _compare_tiles(classes: DataFrame, min_dates: int) -> DataFrame:
    """Compute ``node``, ``leader`` and ``overlaps`` for each pair of a site's tiles that share an event."""

    def compare_tile_pair(events: pa.Table) -> pa.Table:
        return compute_tile_overlaps(events, min_dates)

    tile_size = OVERLAP_TILE_SIZE.of(classes.sparkSession)
    tile_counts = classes.groupBy("site_location").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    event_members = (
        skew_safe_join(classes, tile_counts, "site_location")
        .withColumn("event", explode("events"))
        .groupBy(*_EVENT_KEY, pmod(xxhash64("node"), "tiles").alias("tile"))
        .agg(collect_list(struct("node", "weight")).alias("members"))
    )
    left = event_members.toDF(*_EVENT_KEY, "left_tile", "left")
    right = event_members.toDF(*_EVENT_KEY, "right_tile", "right")
    return (
        left.join(right, _EVENT_KEY)
        .where(col("left_tile") <= col("right_tile"))
        .select(
            "site_location", "left_tile", "right_tile", "event.day", "left", "right"
        )
        .groupBy("site_location", "left_tile", "right_tile")
        .applyInArrow(compare_tile_pair, "node long, leader long, overlaps long")
    )
