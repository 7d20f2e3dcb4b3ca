"""Pairwise text comparison within groups of any size, split into tiles of bounded size.

A group's members are hash-partitioned into blocks, and a tile is a pair of blocks. Candidate pairs are only
materialized inside a task: the sketches filter out most members, the remaining ones are joined with their texts,
and only edges that merge two components are emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sunledger.llm.arrays import (
    change_mask,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from sunledger.llm.batches import Batches, map_batches
from sunledger.llm.setsketch import REGISTER_DTYPE, JointLikelihood
from sunledger.llm.words import TokenizedWords, shingle_ids
from sunledger.llm.workspace import Workspace

Numbers = TypeVar("Numbers", np.ndarray, Column)

BAND_REGISTERS = 4
BAND_BYTES = BAND_REGISTERS * REGISTER_DTYPE.itemsize

_TILE_KEY_COLUMNS = ["group", "left_block", "right_block"]
_PAIRS_PER_BATCH = 1 << 14
# Each text counts as at least this many bytes when sizing blocks, which bounds the number of pairs in a tile.
_MIN_TEXT_BYTES = 4096


class SimilarityConfig(NamedTuple):
    """Settings for the similarity criterion, the false negative rate allowed for sketches, and the block size."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 5e-8
    block_bytes: int = 2 << 20

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to miss a pair at the threshold with probability at most ``miss_probability``."""
        p_band_mismatch = max(1 - self.threshold**BAND_REGISTERS, self.miss_probability)
        return math.ceil(math.log(self.miss_probability) / math.log(p_band_mismatch))

    @property
    def block_members(self) -> int:
        """Target maximum number of texts per block."""
        return max(1, self.block_bytes // _MIN_TEXT_BYTES)

    def reached_by(self, intersection_size: Numbers, union_size: Numbers) -> Numbers:
        """Return whether ``intersection_size / union_size`` is at least the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def verified_links(
    space: Workspace, members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough (``left``, ``right``) edges between components to connect all similar members of each group.

    ``members`` has the columns ``group``, ``node``, ``component``, ``band`` and ``probing``. Two members are compared
    if at least one is probing, their components differ, and their sketches share no band before ``band``. ``nodes``
    provides each node's ``n_bytes``, ``n_shingles``, ``registers`` and ``text``.
    """
    with_sketches = space.store(members.join(nodes.drop("text"), "node"))
    tiled = _assign_tiles(space, with_sketches, similarity.block_bytes)
    candidates = space.store(
        map_batches(
            _partition_by_tile(tiled),
            partial(_filter_candidate_members, similarity),
            tiled.schema.toDDL(),
        )
    )
    with_texts = candidates.join(nodes.select("node", "text"), "node")
    edges = space.store(
        map_batches(
            _partition_by_tile(with_texts),
            partial(_verify_candidate_pairs, similarity),
            "left long, right long",
        )
    )
    space.release(with_sketches, candidates)
    return edges


def _assign_tiles(space: Workspace, members: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per member and tile. Probing members fill the first blocks, and every tile has a probing block."""
    is_probing = col("probing")
    first_passive = col("first_passive")
    n_blocks = col("blocks")
    block_fraction = greatest("n_bytes", lit(_MIN_TEXT_BYTES)) / block_bytes
    probing_blocks, passive_blocks = (
        ceil(F.sum(when(condition, block_fraction).otherwise(0)))
        for condition in (is_probing, ~is_probing)
    )
    block_counts = members.groupBy("group").agg(
        probing_blocks.alias("first_passive"),
        (probing_blocks + passive_blocks).alias("blocks"),
    )
    node_hash = xxhash64("node")
    block = when(is_probing, pmod(node_hash, first_passive)).otherwise(
        first_passive + pmod(node_hash, n_blocks - first_passive)
    )
    partner_blocks = sequence(
        lit(0), when(is_probing, n_blocks).otherwise(first_passive) - 1
    )
    exploded = members.join(space.store(block_counts), "group").select(
        *members.columns, block.alias("block"), explode(partner_blocks).alias("partner")
    )
    tile_columns = {
        "left_block": least("block", "partner"),
        "right_block": greatest("block", "partner"),
    }
    return exploded.withColumns(tile_columns).drop("partner", "probing", "n_bytes")


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "block"
    )


def _filter_candidate_members(
    similarity: SimilarityConfig, batches: Batches
) -> Batches:
    for tiles in _align_batches_to_tiles(batches):
        is_candidate = np.zeros(tiles.num_rows, bool)
        for left, right in _find_candidate_pairs(tiles, similarity):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.filter(is_candidate)


def _verify_candidate_pairs(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Verify candidate pairs against their full shingle sets, skipping pairs already connected by earlier edges."""
    for tiles in _align_batches_to_tiles(batches):
        shingle_sets = shingle_ids(
            TokenizedWords(tiles["text"]).numbers(), similarity.shingle_words
        ).distinct()
        sizes = shingle_sets.lengths
        components = tiles["component"].to_numpy()
        labels = components.copy()
        last_seen_row = np.full(len(shingle_sets.values), -1)
        edges = []
        for left_rows, right_rows in _find_candidate_pairs(tiles, similarity):
            run_starts = np.flatnonzero(change_mask(left_rows))
            for row, candidates in zip(
                left_rows[run_starts], np.split(right_rows, run_starts[1:])
            ):
                candidates = candidates[labels[candidates] != labels[row]]
                if not len(candidates):
                    continue
                last_seen_row[
                    shingle_sets.values[
                        shingle_sets.offsets[row] : shingle_sets.offsets[row + 1]
                    ]
                ] = row
                candidate_shingles = shingle_sets.values[
                    concat_ranges(shingle_sets.offsets[candidates], sizes[candidates])
                ]
                intersection_sizes = row_sums(
                    last_seen_row[candidate_shingles] == row,
                    lengths_to_offsets(sizes[candidates]),
                )
                for neighbor in candidates[
                    similarity.reached_by(
                        intersection_sizes,
                        sizes[row] + sizes[candidates] - intersection_sizes,
                    )
                ]:
                    if labels[neighbor] != labels[row]:
                        labels[labels == labels[neighbor]] = labels[row]
                        edges.append((components[row], components[neighbor]))
        left, right = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"left": left, "right": right})


def _find_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs that could meet the similarity threshold, based on their set sizes and sketches."""
    sizes, components, first_band = (
        tiles[name].to_numpy() for name in ("n_shingles", "component", "band")
    )
    registers = (
        flatten_bytes(tiles["registers"])[0]
        .view(REGISTER_DTYPE)
        .reshape(tiles.num_rows, -1)
    )
    bands = registers.view(f"u{BAND_BYTES}")
    for left, right in _iter_row_pairs(tiles):
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        is_eligible = (components[left] != components[right]) & similarity.reached_by(
            min_sizes, max_sizes
        )
        left = left[is_eligible]
        right = right[is_eligible]
        no_earlier_collision = (bands[left] == bands[right]).argmax(
            axis=1
        ) >= first_band[left]
        left = left[no_earlier_collision]
        right = right[no_earlier_collision]

        likelihood = JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        estimate = likelihood.estimate()
        log_likelihood_ratio = likelihood.log_likelihood(
            np.maximum(estimate, similarity.threshold)
        ) - likelihood.log_likelihood(estimate)
        is_candidate = log_likelihood_ratio >= math.log(similarity.miss_probability)
        yield left[is_candidate], right[is_candidate]


def _iter_row_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row of a tile's left block with each later row of its right block, in batches of bounded size."""
    offsets = _compute_tile_offsets(tiles)
    block, left_block, right_block = (
        tiles[name].to_numpy() for name in ("block", "left_block", "right_block")
    )
    tile_index = offsets_to_row_indices(offsets)
    rows = np.arange(tiles.num_rows)
    tile_end = offsets[tile_index + 1]
    right_starts = np.maximum(
        rows + 1, tile_end - row_sums(block == right_block, offsets)[tile_index]
    )
    pair_counts = np.where(block == left_block, tile_end - right_starts, 0)
    for batch_rows in np.split(
        rows,
        np.flatnonzero(change_mask(np.cumsum(pair_counts) // _PAIRS_PER_BATCH))[1:],
    ):
        yield np.repeat(batch_rows, pair_counts[batch_rows]), concat_ranges(
            right_starts[batch_rows], pair_counts[batch_rows]
        )


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch the rows so that no tile is split across batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_tile_start = _compute_tile_offsets(combined)[-2]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        pending = combined.slice(last_tile_start)
    if pending is not None:
        yield pending


def _compute_tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    is_tile_start = np.logical_or.reduce(
        [change_mask(batch[name].to_numpy()) for name in _TILE_KEY_COLUMNS]
    )
    return np.append(np.flatnonzero(is_tile_start), batch.num_rows)
