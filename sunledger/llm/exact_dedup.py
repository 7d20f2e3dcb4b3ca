"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition is a leaf that sorts its text digests into runs. At each step of a binomial tree, the runs of
adjacent nodes are combined in one multiway merge and reduced to one entry per text. A run therefore holds at most one
entry for a text, however many duplicates it has. Digests are also hash-partitioned into lanes that are merged in
parallel, which keeps every run short, even at the root.
"""

from __future__ import annotations

import math
import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    inline_outer,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    translate,
    xxhash64,
)

from sunledger.errors import SunledgerError
from sunledger.llm.corpus import keep_rows_by_key, select_keyed_texts
from sunledger.llm.workspace import Workspace

KeepStrategy = Literal["smallest", "largest"]

# Each shuffle covers two levels of the binomial tree, so each merge combines four runs.
FAN_IN = 4
# Expected number of entries in a lane's run at the root.
RUN_ENTRIES = 1024

# Functions that select the id to keep: an aggregate for rows, and an array function for entries of merged runs.
_KEEP_FUNCTIONS = {"smallest": (F.min, array_min), "largest": (F.max, array_max)}


def find_exact_duplicates(
    documents_df: DataFrame, keep: KeepStrategy = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Rows are duplicates if their full texts are identical, after lowercasing A-Z when ``fold_case`` is set. Null text
    is treated as empty. Each group keeps its smallest or largest id, according to ``keep``; a null id is kept only if
    the group has no non-null id. Repeated rows each count toward ``group_size`` and get identical results. Other
    columns are ignored, and an empty corpus returns no rows.
    """
    return _resolve_duplicates(documents_df, keep, fold_case).drop("row_key")


def drop_exact_duplicates(
    documents_df: DataFrame, keep: KeepStrategy = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return one row per distinct text, with all columns, even if the kept row occurs more than once."""
    return keep_rows_by_key(
        documents_df,
        _resolve_duplicates(documents_df, keep, fold_case)
        .where("kept")
        .dropDuplicates(["text_sha256"]),
    )


def _resolve_duplicates(
    documents_df: DataFrame, keep: KeepStrategy, fold_case: bool
) -> DataFrame:
    if keep not in _KEEP_FUNCTIONS:
        raise ValueError(f"keep must be one of {', '.join(_KEEP_FUNCTIONS)}")
    texts_df = select_keyed_texts(documents_df)
    normalized_text = (
        translate("text", string.ascii_uppercase, string.ascii_lowercase)
        if fold_case
        else col("text")
    )
    with Workspace(documents_df.sparkSession, "exact-dedup") as workspace:
        digests_df = workspace.store(
            texts_df.withColumn("text", normalized_text).select(
                "row_key",
                fingerprint(col("text")).alias("digest"),
                spark_partition_id().alias("node"),
            )
        )
        groups_df = workspace.store(_tree_merge(digests_df, keep))
        members_df = workspace.result(digests_df.drop("node").join(groups_df, "digest"))
        duplicates_df = (
            members_df.where(col("group_size") > 1)
            .select("row_key", "digest")
            .distinct()
        )
        _check_hash_collisions(
            workspace,
            texts_df.join(duplicates_df, "row_key").select(
                "digest", normalized_text.alias("text")
            ),
        )
    return members_df.select(
        "row_key",
        "row_key.doc_id",
        "keep_id",
        "group_size",
        col("row_key.doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest.sha256").alias("text_sha256"),
    )


def fingerprint(text: Column) -> Column:
    """Build a struct of SHA-256, byte length and an independent hash. Entries merge only if all three match."""
    return struct(
        sha2(text, 256).alias("sha256"),
        octet_length(text).alias("n_bytes"),
        xxhash64(text).alias("witness"),
    )


def _tree_merge(digests_df: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for each distinct text."""
    n_rows, max_node = digests_df.agg(count("*"), F.max("node")).first()
    lane = pmod(col("digest.witness"), lit(max(1, math.ceil(n_rows / RUN_ENTRIES))))
    entries_df = digests_df.groupBy("node", "digest").agg(
        _KEEP_FUNCTIONS[keep][0]("row_key.doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
    runs_df = entries_df.groupBy("node", lane.alias("lane")).agg(
        sort_array(collect_list(struct("digest", "keep_id", "group_size"))).alias("run")
    )
    while max_node:
        runs_df = _merge_step(runs_df, keep)
        max_node = max_node // FAN_IN
    # Plain inline would add an empty-run filter, into which Spark copies the merge expression once per entry.
    return runs_df.select(inline_outer("run"))


def _merge_step(runs_df: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Shuffle runs to their parent nodes, merge them, and aggregate to one entry per digest."""
    merged = col("merged")
    group_starts = col("heads")

    def is_group_start(index: Column) -> Column:
        return ~get(merged, index)["digest"].eqNullSafe(
            get(merged, index - 1)["digest"]
        )

    def slice_group(start: Column, group_index: Column) -> Column:
        return F.slice(
            merged,
            start + 1,
            coalesce(get(group_starts, group_index + 1), size(merged)) - start,
        )

    def aggregate_group(entries: Column) -> Column:
        return struct(
            entries[0]["digest"].alias("digest"),
            _KEEP_FUNCTIONS[keep][1](entries["keep_id"]).alias("keep_id"),
            aggregate(
                entries["group_size"], lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("group_size"),
        )

    # Spark sorts arrays of structs with a merge sort that takes advantage of existing sorted runs.
    merged_df = runs_df.groupBy(floor(col("node") / FAN_IN).alias("node"), "lane").agg(
        sort_array(flatten(collect_list("run"))).alias("merged")
    )
    indexed_df = merged_df.withColumn(
        "heads", F.filter(sequence(lit(0), size(merged) - 1), is_group_start)
    )
    return indexed_df.select(
        "node",
        "lane",
        transform(transform(group_starts, slice_group), aggregate_group).alias("run"),
    )


def _check_hash_collisions(workspace: Workspace, copies: DataFrame) -> None:
    """Raise if texts that share a digest are not byte-identical, so no row is dropped on a hash match alone."""
    text_counts_df = copies.distinct().groupBy("digest").count()
    if collision := workspace.store(text_counts_df.where(col("count") > 1)).first():
        raise SunledgerError(
            f"different texts share the digest {collision.digest.sha256}"
        )
