"""Detect benchmark items in a corpus, including copies with different case, different punctuation or minor edits.

Each text is scanned with a sliding window of each item's length, one word at a time. Windows whose SimHash is within
a Hamming radius of an item's are candidates, which are then verified by weighted Jaccard similarity. Shingles are
weighted by word length, so short words common to all texts contribute little.

Exact copies are always detected. An edited copy is detected if at least one window over it is within the radius. With
the default settings, this is nearly certain at a similarity of 0.8 or above, and likely down to the threshold.

The benchmark is broadcast in shards of bounded size, with one pass over the corpus per shard.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)

from sunledger.llm.arrays import concat_ranges
from sunledger.llm.batches import Batches, map_batches, cache_per_worker
from sunledger.llm.corpus import (
    ROW_KEY_TYPE,
    drop_rows_by_key,
    select_keyed_texts,
    text_or_empty,
)
from sunledger.llm.simhash import HammingIndex, compute_window_fingerprints
from sunledger.llm.words import (
    WHITESPACE_BYTES,
    RaggedArray,
    TokenizedWords,
    shingle_hashes,
    shingle_sums,
)
from sunledger.llm.workspace import Workspace
from sunledger.operators.numbering import with_running_totals

_SEPARATORS = WHITESPACE_BYTES + string.punctuation.encode()
_MAX_WORD_WEIGHT = 16
# Minimum size counted per item when sharding, to account for its index entries.
_MIN_ITEM_BYTES = 512
_PRESENCE_BITS = 22
_WINDOWS_PER_BATCH = 2048

_MATCH_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, item_id bigint, first_word bigint, similarity double"
)


class MatchConfig(NamedTuple):
    """Match criteria for benchmark items, and the size of the shard a worker holds at a time."""

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 17
    shard_bytes: int = 4 << 20


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for every input row.

    ``benchmark_df`` must have an integer ``item_id`` and a ``text`` column. ``matches`` lists each matched item with
    the zero-based ``first_word`` and the ``similarity`` of its best window; ties go to the earliest window. Texts are
    lowercased and tokenized on whitespace and ASCII punctuation. A text shorter than an item is a single window.

    Null or empty texts are never flagged, and items with fewer words than a shingle never match. Null ids are
    preserved. Duplicate rows get identical results, and duplicate items count once. Other columns are ignored. An
    empty benchmark flags no rows, and an empty corpus returns no rows.
    """
    match_struct = struct("item_id", "first_word", "similarity")
    with Workspace(documents_df.sparkSession, "contamination") as workspace:
        matches_df = _find_matches(workspace, documents_df, benchmark_df, config)
        row_matches_df = workspace.result(
            matches_df.groupBy("row_key").agg(
                sort_array(collect_set(match_struct)).alias("matches")
            )
        )
    joined_df = (
        select_keyed_texts(documents_df)
        .select("row_key")
        .join(row_matches_df, "row_key", "left")
    )
    return joined_df.select(
        "row_key.doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, with all columns."""
    with Workspace(documents_df.sparkSession, "contamination") as workspace:
        contaminated_df = workspace.result(
            _find_matches(workspace, documents_df, benchmark_df, config)
            .select("row_key")
            .distinct()
        )
    return drop_rows_by_key(documents_df, contaminated_df)


def _find_matches(
    workspace: Workspace,
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig,
) -> DataFrame:
    if not 0 < config.min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    items_df = benchmark_df.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = greatest(octet_length("text"), lit(_MIN_ITEM_BYTES))
    shard = floor((col("bytes_so_far") - item_bytes) / config.shard_bytes)
    sharded_df = workspace.store(
        with_running_totals(
            items_df, items_df.columns, bytes_so_far=item_bytes
        ).withColumn("shard", shard)
    )

    match_dfs = []
    for shard_id in range((sharded_df.agg(F.max("shard")).first()[0] or 0) + 1):
        shard_items = (
            sharded_df.where(col("shard") == shard_id)
            .select(items_df.columns)
            .toArrow()
        )
        get_index = cache_per_worker(
            workspace.spark, partial(BenchmarkIndex, config), shard_items
        )
        match_dfs.append(
            workspace.store(
                map_batches(
                    select_keyed_texts(documents_df),
                    partial(_search_batches, get_index),
                    _MATCH_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.union, match_dfs)


def _search_batches(search: Callable[[], BenchmarkIndex], batches: Batches) -> Batches:
    for batch in batches:
        if best_matches := search().best_windows(batch["text"]):
            (rows, items), (similarities, first_words) = zip(*best_matches), zip(
                *best_matches.values()
            )
            columns = {
                "row_key": batch["row_key"].take(list(rows)),
                "item_id": search().item_ids.take(list(items)),
            }
            yield pa.record_batch(
                columns
                | {"first_word": list(first_words), "similarity": list(similarities)}
            )


class WeightedShingles:
    """Shingle hashes and weights for a batch of texts, stored as flat arrays with per-text offsets."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        words = TokenizedWords(pc.utf8_lower(texts), _SEPARATORS)
        self.word_counts = np.diff(words.offsets)
        self.hashes, self.offsets = shingle_hashes(words.hashes(), shingle_words)
        self.weights = shingle_sums(
            RaggedArray(np.minimum(words.sizes, _MAX_WORD_WEIGHT), words.offsets),
            shingle_words,
        )[0]

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag = Counter()
        for shingle, weight in zip(
            self.hashes[start:end].tolist(), self.weights[start:end].tolist()
        ):
            bag[shingle] = bag.get(shingle, 0) + weight
        return bag


class BenchmarkIndex:
    """Search index over one benchmark shard."""

    def __init__(self, config: MatchConfig, items: pa.Table) -> None:
        self._matching = config
        self._items = shingles = WeightedShingles(
            items["text"].combine_chunks(), config.shingle_words
        )
        valid_indices = np.flatnonzero(shingles.word_counts >= config.shingle_words)
        self.item_ids = items["item_id"].combine_chunks().take(valid_indices)
        self._starts = shingles.offsets[valid_indices]
        self._ends = shingles.offsets[valid_indices + 1]
        fingerprints = [self._fingerprint(item) for item in range(len(valid_indices))]
        self._index = HammingIndex(
            np.array(fingerprints, np.uint64), self._ends - self._starts, config.radius
        )

        self._maybe_known = np.zeros(1 << _PRESENCE_BITS, bool)
        self._maybe_known[shingles.hashes >> (64 - _PRESENCE_BITS)] = True
        self._known = np.unique(shingles.hashes)
        self._fewest_hits: dict[int, int] = {}
        for start, end in zip(self._starts.tolist(), self._ends.tolist()):
            cumulative_weights = np.cumsum(np.sort(shingles.weights[start:end])[::-1])
            min_hits = 1 + int(
                np.searchsorted(
                    cumulative_weights / cumulative_weights[-1], config.min_similarity
                )
            )
            self._fewest_hits[end - start] = min(
                min_hits, self._fewest_hits.get(end - start, min_hits)
            )

    def best_windows(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        """Map each matching (row, item) pair to the similarity and first word index of its best window."""
        shingles = WeightedShingles(texts, self._matching.shingle_words)
        best_matches: dict[tuple[int, int], tuple[float, int]] = {}
        for row, start, end, item in self._candidates(shingles):
            best_similarity = best_matches.get((row, item), (0.0,))[0]
            if best_similarity < 1:
                window_bag = shingles.bag(start, end)
                item_bag = self._items.bag(self._starts[item], self._ends[item])
                intersection_weight = (window_bag & item_bag).total()
                similarity = intersection_weight / (
                    window_bag.total() + item_bag.total() - intersection_weight
                )
                if (
                    similarity >= self._matching.min_similarity
                    and similarity > best_similarity
                ):
                    best_matches[row, item] = similarity, start - int(
                        shingles.offsets[row]
                    )
        return best_matches

    def _fingerprint(self, item: int) -> np.uint64:
        window = self._starts[item : item + 1], self._ends[item : item + 1]
        return compute_window_fingerprints(
            self._items.hashes, self._items.weights, *window
        )[0]

    def _candidates(
        self, shingles: WeightedShingles
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, start, end, item) for each window within the Hamming radius of an item of the same size."""
        hits = np.flatnonzero(
            self._maybe_known[shingles.hashes >> (64 - _PRESENCE_BITS)]
        )
        insertion_points = np.searchsorted(self._known, shingles.hashes[hits])
        hits = hits[
            self._known.take(insertion_points, mode="clip") == shingles.hashes[hits]
        ]
        hit_rows = np.searchsorted(shingles.offsets, hits, "right") - 1
        for window_size, min_hits in self._fewest_hits.items():
            candidate_starts = _find_candidate_starts(
                hits, hit_rows, shingles.offsets, window_size, min_hits
            )
            for batch_start in range(0, len(candidate_starts), _WINDOWS_PER_BATCH):
                starts = candidate_starts[
                    batch_start : batch_start + _WINDOWS_PER_BATCH
                ]
                rows = np.searchsorted(shingles.offsets, starts, "right") - 1
                ends = np.minimum(starts + window_size, shingles.offsets[rows + 1])
                fingerprints = compute_window_fingerprints(
                    shingles.hashes, shingles.weights, starts, ends
                )
                matched, items = self._index.search(fingerprints, window_size)
                yield from zip(
                    rows[matched].tolist(),
                    starts[matched].tolist(),
                    ends[matched].tolist(),
                    items.tolist(),
                )


def _find_candidate_starts(
    hits: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    min_hits: int,
) -> np.ndarray:
    """Return the start offsets of the windows with at least ``min_hits`` shingles that occur in the benchmark.

    Other windows cannot reach the similarity threshold for any item, so they do not need to be fingerprinted.
    """
    n_spans = max(0, len(hits) - min_hits + 1)
    first_hits = hits[:n_spans]
    last_hits = hits[min_hits - 1 :]
    valid_spans = np.flatnonzero(
        (last_hits - first_hits < window_size)
        & (rows[:n_spans] == rows[min_hits - 1 :])
    )
    text_start = offsets[rows[valid_spans]]
    text_end = offsets[rows[valid_spans] + 1]
    min_starts = np.maximum(last_hits[valid_spans] - window_size + 1, text_start)
    max_starts = np.minimum(
        first_hits[valid_spans], np.maximum(text_end - window_size, text_start)
    )
    min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
    return concat_ranges(min_starts, max_starts - min_starts + 1)
