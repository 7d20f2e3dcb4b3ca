"""Near-duplicate detection using LSH banding over SetSketch registers, with exact verification.

1. Compute a sketch of each text map-side, and deduplicate identical texts into a single node.
2. Assign nodes with a matching band of registers to the same bucket.
3. Compare each node with the lowest node in each of its buckets. This takes linear work and connects almost all
   members of a near-duplicate cluster, regardless of its size.
4. In buckets that still contain multiple components, compare all cross-component pairs so that no edge is missed.
   In large buckets, such as those caused by shared boilerplate, an exact upper bound prunes most pairs first.

Each comparison computes a likelihood-based similarity estimate, then verifies plausible pairs on the full shingle sets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from sunledger.llm.arrays import build_binary_array, build_list_array
from sunledger.llm.batches import make_arrow_udf
from sunledger.llm.corpus import (
    keep_rows_by_key,
    select_keyed_texts,
    deduplicate_by_key,
)
from sunledger.llm.setsketch import compute_sketches
from sunledger.llm.tiles import (
    BAND_BYTES,
    BAND_REGISTERS,
    SimilarityConfig,
    verified_links,
)
from sunledger.llm.words import TokenizedWords, shingle_hashes
from sunledger.llm.workspace import Workspace
from sunledger.operators.components import connected_components


def find_near_duplicates(
    documents_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Two texts are linked when the Jaccard similarity of
    their full shingle sets is at least the threshold; a text shorter than a shingle is treated as one shingle.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null, empty and whitespace-only texts are never linked. ``component_id`` is null only if the component has no
    non-null id. Repeated rows get identical results. Other columns are ignored, and an empty corpus returns no rows.
    """
    doc_id = col("row_key.doc_id")
    component_id = col("first_row.doc_id")
    return _assign_components(documents_df, similarity).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each connected component, with all columns."""
    return keep_rows_by_key(
        documents_df,
        _assign_components(documents_df, similarity).where(
            col("row_key") == col("first_row")
        ),
    )


def _assign_components(
    documents_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``row_key``, ``n_shingles`` and ``first_row``, the smallest row key in the row's component.

    Aggregates are materialized before being joined back, because Spark only splits skewed keys in joins between
    plain tables.
    """
    if not 0 < similarity.threshold <= 1 or similarity.shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle must have a word at least"
        )
    spark = documents_df.sparkSession
    texts_df = select_keyed_texts(documents_df)
    sketch_udf = make_arrow_udf(
        spark, partial(_sketch_texts, similarity), "n_shingles bigint, registers binary"
    )
    with Workspace(spark, "near-dedup") as workspace:
        sketches_df = texts_df.select(
            "row_key",
            unhex(sha2("text", 256)).alias("digest"),
            octet_length("text").alias("n_bytes"),
            sketch_udf("text").alias("sketch"),
        )
        rows_df = workspace.store(
            sketches_df.select("row_key", "digest", "n_bytes", "sketch.*")
        )
        # Assign node ids in row key order, so that the root of each component is the row to keep.
        deduplicated_df = deduplicate_by_key(
            rows_df.where(col("n_shingles") > 0), "digest", first_by="row_key"
        ).orderBy("row_key")
        nodes_df = workspace.store(
            deduplicated_df.withColumn("node", monotonically_increasing_id())
        )

        labels_df = _with_component(
            nodes_df.select("digest", "node"),
            _link_nodes(workspace, nodes_df, texts_df, similarity),
        )
        roots_df = nodes_df.select(
            col("node").alias("component"), col("row_key").alias("first_row")
        )
        first_rows_df = workspace.store(
            labels_df.join(roots_df, "component").select("digest", "first_row")
        )
        first_row = coalesce("first_row", "row_key").alias("first_row")
        return workspace.result(
            rows_df.join(first_rows_df, "digest", "left").select(
                "row_key", "n_shingles", first_row
            )
        )


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = shingle_hashes(
        TokenizedWords(texts).hashes(), similarity.shingle_words
    ).distinct()
    registers = compute_sketches(shingle_sets, similarity.bands * BAND_REGISTERS)
    packed = build_binary_array(
        registers.ravel().view(np.uint8),
        np.arange(len(texts) + 1) * similarity.bands * BAND_BYTES,
    )
    return pa.StructArray.from_arrays(
        [pa.array(shingle_sets.lengths), packed], ["n_shingles", "registers"]
    )


def _link_nodes(
    workspace: Workspace,
    nodes_df: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``node`` and its component ``root`` for each node connected to a node with a lower id."""
    members_df = _build_lsh_buckets(workspace, nodes_df, similarity.bands)
    bucketed_nodes_df = nodes_df.join(members_df.select("node").distinct(), "node")
    candidates_df = workspace.store(
        deduplicate_by_key(texts, "row_key")
        .join(bucketed_nodes_df, "row_key")
        .drop("row_key", "digest")
    )

    components_df = connected_components(
        verified_links(
            workspace, _build_star_groups(members_df), candidates_df, similarity
        ),
        "left",
        "right",
    )
    new_edges_df = verified_links(
        workspace,
        _build_unresolved_groups(
            workspace, members_df, components_df, candidates_df, similarity
        ),
        candidates_df,
        similarity,
    )
    if new_edges_df.isEmpty():
        return components_df
    return connected_components(
        components_df.toDF("left", "right").union(new_edges_df), "left", "right"
    )


def _build_lsh_buckets(
    workspace: Workspace, nodes_df: DataFrame, n_bands: int
) -> DataFrame:
    """Return ``bucket``, ``node``, ``band`` and ``leader`` (the lowest node) for buckets with at least two nodes."""
    band = col("band")
    banded_df = nodes_df.select(
        "node", "registers", explode(sequence(lit(0), lit(n_bands - 1))).alias("band")
    )
    band_registers = substring("registers", band * BAND_BYTES + 1, lit(BAND_BYTES))
    bucketed_df = banded_df.select(
        xxhash64(band, band_registers).alias("bucket"), "node", "band"
    )
    buckets_df = bucketed_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return workspace.store(
        bucketed_df.join(
            workspace.store(buckets_df.where(col("size") > 1).drop("size")), "bucket"
        )
    )


def _build_star_groups(members_df: DataFrame) -> DataFrame:
    """Build one group per leader, in which the leader is compared with the nodes of every bucket it leads."""
    star_groups_df = members_df.select(col("leader").alias("group"), "node").distinct()
    return star_groups_df.withColumns(
        {
            "component": col("node"),
            "band": lit(0),
            "probing": col("node") == col("group"),
        }
    )


def _build_unresolved_groups(
    workspace: Workspace,
    members_df: DataFrame,
    components_df: DataFrame,
    nodes_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build one group per multi-component bucket, with the nodes outside its largest component as the probe side."""
    labeled_df = workspace.store(
        _with_component(
            members_df.select(col("bucket").alias("group"), "node", "band"),
            components_df,
        )
    )
    component_sizes_df = labeled_df.groupBy("group", "component").count()
    buckets_df = component_sizes_df.groupBy("group").agg(
        max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("probes"),
    )
    unresolved_df = workspace.store(buckets_df.where(col("probes") > 0))

    def get_group_members(groups_df: DataFrame) -> DataFrame:
        is_probe = (col("component") != col("largest")).alias("probing")
        return labeled_df.join(groups_df, "group").select(*labeled_df.columns, is_probe)

    is_large_group = col("probes") > similarity.block_members
    if unresolved_df.where(is_large_group).isEmpty():
        return get_group_members(unresolved_df)
    pruned_df = _prune_large_groups(
        workspace,
        get_group_members(unresolved_df.where(is_large_group)),
        nodes_df,
        similarity,
    )
    return get_group_members(unresolved_df.where(~is_large_group)).unionByName(
        pruned_df
    )


def _prune_large_groups(
    workspace: Workspace,
    members_df: DataFrame,
    nodes_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Prune comparisons in large groups using a Jaccard upper bound derived from each member's unique shingles.

    A shingle unique to one member counts toward every union with it but no intersection. Members that cannot reach
    the threshold even with the best possible match in their group are dropped. Low-overlap members cannot reach it
    with each other, so they need not probe; they replace the largest component as the non-probe side when they
    outnumber it.
    """
    shingles_udf = make_arrow_udf(
        workspace.spark,
        partial(_compute_shingle_lists, similarity.shingle_words),
        "array<bigint>",
    )
    texts_df = nodes_df.join(members_df.select("node").distinct(), "node")
    shingles_df = texts_df.select(
        "node", explode(shingles_udf("text")).alias("shingle")
    )
    shingle_counts_df = shingles_df.groupBy("shingle").agg(
        count("*").alias("nodes"), F.min("node").alias("node")
    )
    unique_counts_df = (
        shingle_counts_df.where(col("nodes") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    node_stats_df = (
        nodes_df.select("node", "n_shingles")
        .join(unique_counts_df, "node", "left")
        .fillna(0, ["own"])
    )

    member_stats_df = workspace.store(members_df.join(node_stats_df, "node"))
    n_shingles = col("n_shingles")
    n_unique = col("own")
    is_low_overlap = ~similarity.reached_by(
        n_shingles - n_unique, n_shingles + n_unique
    )
    bounds_df = member_stats_df.groupBy("group").agg(
        F.min(n_unique).alias("fewest_own"),
        F.min(n_shingles).alias("smallest"),
        (count_if(is_low_overlap) > count_if(~col("probing"))).alias("mostly_weak"),
    )
    min_union_size = greatest(
        n_shingles + col("fewest_own"), n_unique + col("smallest")
    )
    return (
        member_stats_df.join(workspace.store(bounds_df), "group")
        .where(similarity.reached_by(n_shingles - n_unique, min_union_size))
        .withColumn(
            "probing",
            when(col("mostly_weak"), ~is_low_overlap).otherwise(col("probing")),
        )
        .select(members_df.columns)
    )


def _compute_shingle_lists(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingle_sets = shingle_hashes(
        TokenizedWords(texts).hashes(), shingle_words
    ).distinct()
    return build_list_array(shingle_sets.values.view(np.int64), shingle_sets.offsets)


def _with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    return (
        df.join(components_df, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )
