"""Exact substring deduplication using a distributed suffix sort.

Sorting a suffix shuffles about a hundred bytes, so input that cannot affect the result is pruned first: provably
unique text, and all but the first copy of byte-identical chunks. The sort flags every repeat among the distinct
chunks. Their unflagged windows are first occurrences, and all other candidate windows are repeats.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from sunledger.llm.arrays import (
    build_binary_array,
    change_mask,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_true_runs,
)
from sunledger.llm.batches import Batches, make_arrow_udf, map_batches
from sunledger.llm.corpus import ROW_KEY_TYPE, select_keyed_texts, deduplicate_by_key
from sunledger.llm.difference_cover import (
    flag_repeated_prefixes,
    find_full_prefix_starts,
)
from sunledger.llm.repeat_candidates import (
    RUN_ARRAY_TYPE,
    mask_unique_windows,
    find_candidate_chunks,
    build_run_lists,
)
from sunledger.llm.sample_sort import SampleSorter, pack, unpack
from sunledger.llm.workspace import Workspace

# Each byte is encoded as its value plus one, because 0 is reserved for the separator.
_ALPHABET_SIZE = 257
_CHUNKS_PER_BATCH = 8192


def remove_repeated_passages(
    documents: DataFrame, window: int = 100, block_bytes: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes for every row.

    Texts are processed in full, as UTF-8. A byte is removed if it lies in a ``window``-byte substring that also
    starts earlier, either in a document with a smaller id or at a lower offset in the same document. Matches may
    overlap but never span documents, and are evaluated against the original input. Ranges are maximal and
    end-exclusive. ``kept`` is binary because a range may end inside a multi-byte character. ``block_bytes`` limits
    how much a task sorts at a time and does not affect the result.

    A null text is treated as empty, and a text shorter than ``window`` is left unchanged. Null ids sort last.
    Different texts with the same id are ordered by hash. Duplicate rows count as one document and get identical
    results. Other columns are ignored, and an empty corpus returns no rows.
    """
    if window < 1:
        raise ValueError("a window must have a byte at least")
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    with Workspace(spark, "substring-dedup") as space:
        sorter = SampleSorter(space, range_items=max(1, block_bytes // 2))
        candidates = find_candidate_chunks(sorter, texts, window)
        blocks = _build_distinct_chunk_blocks(
            space, texts, candidates, window, block_bytes
        )
        # Deduplicating the chunks makes many of the remaining windows unique, so prune again.
        masked_blocks = mask_unique_windows(
            sorter, blocks.select("block", "values"), window
        )
        repeat_flags = flag_repeated_prefixes(
            sorter, masked_blocks, _ALPHABET_SIZE, window
        )
        flagged_blocks = blocks.join(
            repeat_flags.withColumnRenamed("values", "repeated"), "block"
        )
        first_occurrences = map_batches(
            flagged_blocks,
            partial(_find_first_occurrences, window),
            f"row_key {ROW_KEY_TYPE}, start long, end long",
        )
        occurrences_by_key = first_occurrences.groupBy("row_key").agg(
            collect_list(struct("start", "end")).alias("firsts")
        )
        edits = space.result(candidates.join(occurrences_by_key, "row_key", "left"))
    remove_repeats_udf = make_arrow_udf(
        spark,
        partial(_remove_repeated_ranges, window),
        f"removed {RUN_ARRAY_TYPE}, kept binary",
    )
    edited = texts.join(edits, "row_key", "left").withColumn(
        "cut", remove_repeats_udf("text", "chunks", "firsts")
    )
    return edited.select(
        "row_key.doc_id", octet_length("text").cast("long").alias("n_bytes"), "cut.*"
    )


def _build_distinct_chunk_blocks(
    space: Workspace,
    texts: DataFrame,
    candidates: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Build the suffix sort input: the first copy of each chunk, packed into blocks and numbered in corpus order."""
    with_text = deduplicate_by_key(texts, "row_key").join(candidates, "row_key")
    chunks = map_batches(
        with_text,
        partial(_extract_chunk_bytes, window),
        f"row_key {ROW_KEY_TYPE}, start long, bytes binary",
    )
    earliest_chunks = chunks.groupBy("bytes").agg(
        F.min(struct("row_key", "start")).alias("place")
    )
    distinct_chunks = space.store(earliest_chunks.select("place.*", "bytes"))
    sorted_chunks = distinct_chunks.repartitionByRange(
        "row_key", "start"
    ).sortWithinPartitions("row_key", "start")
    schema = f"values binary, row_keys array<{ROW_KEY_TYPE}>, starts array<bigint>"
    packed_blocks = map_batches(
        sorted_chunks, partial(_pack_chunks_into_blocks, window, block_bytes), schema
    )
    blocks = space.store(
        packed_blocks.withColumn("block", monotonically_increasing_id())
    )
    space.release(distinct_chunks)
    return blocks


def _flatten_runs(run_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every run."""
    runs, offsets = flatten_lists(run_lists)
    return (
        offsets_to_row_indices(offsets),
        runs.field("start").to_numpy(),
        runs.field("end").to_numpy(),
    )


def _extract_chunk_bytes(window: int, batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        chunks = np.stack(_flatten_runs(batch["chunks"]))
        for batch_start in range(0, chunks.shape[1], _CHUNKS_PER_BATCH):
            rows, starts, ends = chunks[
                :, batch_start : batch_start + _CHUNKS_PER_BATCH
            ]
            lengths = ends - starts + window - 1
            chunk_bytes = build_binary_array(
                data[concat_ranges(offsets[rows] + starts, lengths)],
                lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(rows),
                    "start": starts,
                    "bytes": chunk_bytes,
                }
            )


def _pack_chunks_into_blocks(
    window: int, block_bytes: int, batches: Batches
) -> Batches:
    for batch in batches:
        block_starts = np.flatnonzero(
            change_mask(flatten_bytes(batch["bytes"])[1][:-1] // block_bytes)
        ).tolist()
        for start, end in zip(block_starts, [*block_starts[1:], batch.num_rows]):
            yield _build_block(batch.slice(start, end - start), window)


def _build_block(chunks: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Build a block by merging adjacent chunks of the same text into segments, each terminated by a separator."""
    data, offsets = flatten_bytes(chunks["bytes"])
    starts = chunks["start"].to_numpy()
    lengths = np.diff(offsets)
    key_parts = (
        part.cast(pa.int64()).fill_null(0).to_numpy()
        for part in chunks["row_key"].flatten()
    )
    is_segment_start = np.logical_or.reduce([change_mask(part) for part in key_parts])
    is_segment_start[1:] |= starts[1:] != (starts + lengths - window + 1)[:-1]
    overlap = np.where(is_segment_start, 0, window - 1)
    symbols = (
        data[concat_ranges(offsets[:-1] + overlap, lengths - overlap)].astype(np.int16)
        + 1
    )
    first_chunk_indices = np.flatnonzero(is_segment_start)
    segment_ends = lengths_to_offsets(lengths - overlap)[
        np.append(first_chunk_indices[1:], len(starts))
    ]
    list_offsets = np.array([0, len(first_chunk_indices)])
    return pa.record_batch(
        {
            "values": [pack(np.insert(symbols, segment_ends, 0))],
            "row_keys": build_list_array(
                chunks["row_key"].take(first_chunk_indices), list_offsets
            ),
            "starts": build_list_array(starts[first_chunk_indices], list_offsets),
        }
    )


def _find_first_occurrences(window: int, batches: Batches) -> Batches:
    """Yield the runs of windows not flagged as repeats, mapped back to offsets in the source texts."""
    for batch in batches:
        columns = (batch[name] for name in ("values", "repeated", "row_keys", "starts"))
        for values, repeat_flags, row_keys, text_starts in zip(*columns):
            symbols = unpack(values.as_py())[0]
            is_window_start = np.zeros(len(symbols), bool)
            is_window_start[find_full_prefix_starts(symbols, window)] = True
            starts, ends = find_true_runs(
                is_window_start & (unpack(repeat_flags.as_py())[0] == 0)
            )
            separators = np.flatnonzero(symbols == 0)
            segment_indices = np.searchsorted(separators, starts)
            shift = (text_starts.values.to_numpy() - np.append(0, separators[:-1] + 1))[
                segment_indices
            ]
            text_ranges = {"start": starts + shift, "end": ends + shift}
            yield pa.record_batch(
                {"row_key": row_keys.values.take(segment_indices)} | text_ranges
            )


def _remove_repeated_ranges(
    window: int, texts: pa.Array, chunks: pa.ListArray, firsts: pa.ListArray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    # Map all texts to global offsets, with one position of padding after each. First occurrences lie within chunks,
    # so the sorted boundaries of both alternate between the start and the end of a run of repeated windows.
    base_offsets = offsets + np.arange(len(offsets))
    runs = [_flatten_runs(chunks), _flatten_runs(firsts)]
    boundaries = np.sort(
        np.concatenate(
            [
                base_offsets[rows] + endpoint
                for rows, *endpoints in runs
                for endpoint in endpoints
            ]
        )
    )
    starts, ends = boundaries.reshape(-1, 2)[boundaries[::2] < boundaries[1::2]].T
    ends = ends + window - 1
    gap_indices = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gap_indices + 1])
    ends = np.append(ends[gap_indices], ends[-1:])

    span_offsets = np.searchsorted(starts, base_offsets)
    rows = offsets_to_row_indices(span_offsets)
    span_lengths = np.diff(
        np.column_stack([starts - rows, ends - rows]).ravel(),
        prepend=0,
        append=len(data),
    )
    is_kept = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    kept_bytes = build_binary_array(
        data[is_kept], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    removed_ranges = build_run_lists(
        starts - base_offsets[rows], ends - base_offsets[rows], span_offsets
    )
    return pa.StructArray.from_arrays([removed_ranges, kept_bytes], ["removed", "kept"])
