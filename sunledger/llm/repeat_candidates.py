"""Prefilter a corpus to the ranges that may contain a repeated byte window, with no false negatives.

Each window is represented by its minimiser: the leftmost n-gram with the lowest hash. Identical windows have the
same minimiser at different positions, so a window whose minimiser occurs only once is unique. Hash collisions can
only cause false positives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from sunledger.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_1,
    change_mask,
    flatten_bytes,
    build_list_array,
    mix64,
    concat_ranges,
    find_true_runs,
)
from sunledger.llm.batches import Batches, map_batches
from sunledger.llm.corpus import ROW_KEY_TYPE, deduplicate_by_key
from sunledger.llm.sample_sort import (
    BlockItems,
    SampleSorter,
    count_smaller_tuples,
    pack,
    unpack,
)

RUN_ARRAY_TYPE = "array<struct<start: bigint, end: bigint>>"

# Texts are hashed in slices that fit in the CPU cache.
_WINDOWS_PER_SLICE = 1 << 15
# Average minimisers per chunk. Boundaries are content-defined, so copies of a passage split the same way at any offset.
_MINIMISERS_PER_CHUNK = 4
_MAX_CHUNK_LENGTH = 1 << 16


def find_candidate_chunks(
    sorter: SampleSorter, texts: DataFrame, window: int
) -> DataFrame:
    """Return ``row_key`` and ``chunks`` (start offset ranges of windows that may repeat) for texts with candidates."""
    workspace = sorter.space
    schema = f"values binary, layout binary, row_keys array<{ROW_KEY_TYPE}>"
    minimisers_df = map_batches(texts, partial(_build_minimiser_blocks, window), schema)
    blocks = workspace.store(
        minimisers_df.withColumn("block", monotonically_increasing_id())
    )
    repeat_flags_df = sorter.ask(
        "elsewhere",
        blocks.select("block", "values"),
        _values_to_items,
        count_smaller_tuples,
    )
    chunks_df = map_batches(
        blocks.drop("values").join(repeat_flags_df, "block"),
        _build_chunks,
        f"row_key {ROW_KEY_TYPE}, chunks {RUN_ARRAY_TYPE}",
    )
    candidates_df = workspace.store(deduplicate_by_key(chunks_df, "row_key"))
    workspace.release(blocks, repeat_flags_df)
    return candidates_df


def mask_unique_windows(
    sorter: SampleSorter, blocks: DataFrame, window: int
) -> DataFrame:
    """Return the blocks with every byte symbol outside all candidate windows replaced by the separator 0."""
    repeat_flags_df = sorter.ask(
        "elsewhere",
        blocks,
        partial(_build_minimiser_items, window),
        count_smaller_tuples,
    )
    flagged_df = blocks.join(
        repeat_flags_df.withColumnRenamed("values", "shared"), "block"
    )
    masked_df = sorter.space.store(
        map_batches(
            flagged_df, partial(_mask_batches, window), "block bigint, values binary"
        )
    )
    sorter.space.release(repeat_flags_df)
    return masked_df


def build_run_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return build_list_array(
        pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(ends)], ["start", "end"]
        ),
        offsets,
    )


def _values_to_items(values: np.ndarray) -> BlockItems:
    return BlockItems(
        len(values), np.arange(len(values)), lambda indices: values[None, indices]
    )


def _build_minimiser_blocks(window: int, batches: Batches) -> Batches:
    """Yield one block per batch with the hash and layout of each run of windows that share a minimiser."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, ends, hashes = _find_runs_in_texts(
            data, offsets[:-1], offsets[1:], window
        )
        if not len(rows):
            continue
        is_chunk_start = change_mask(rows) | change_mask(
            (starts - offsets[rows]) // _MAX_CHUNK_LENGTH
        )
        is_chunk_start |= (hashes % _MINIMISERS_PER_CHUNK == 0) & change_mask(hashes)
        layout = np.stack([rows, ends - starts, is_chunk_start])
        row_keys = build_list_array(batch["row_key"], np.array([0, batch.num_rows]))
        yield pa.record_batch(
            {"values": [pack(hashes)], "layout": [pack(layout)], "row_keys": row_keys}
        )


def _find_runs_in_symbols(symbols: np.ndarray, window: int) -> np.ndarray:
    return _find_runs_in_texts(
        symbols.astype(np.uint8), *find_true_runs(symbols > 0), window
    )


def _build_minimiser_items(window: int, symbols: np.ndarray) -> BlockItems:
    return _values_to_items(_find_runs_in_symbols(symbols, window)[-1])


def _mask_batches(window: int, batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            symbols = unpack(row["values"])[0]
            _, starts, ends, _ = _find_runs_in_symbols(symbols, window)[
                :, unpack(row["shared"])[0] > 0
            ]
            coverage_ends = np.zeros_like(symbols)
            coverage_ends[starts] = ends + window - 1
            is_covered = np.maximum.accumulate(coverage_ends) > np.arange(len(symbols))
            yield pa.record_batch(
                {"block": [row["block"]], "values": [pack(symbols * is_covered)]}
            )


def _find_runs_in_texts(
    data: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, window: int
) -> np.ndarray:
    """Return the text index, start, end and hash of each minimiser run.

    Runs are computed over the whole buffer in one pass, then clipped to text boundaries.
    """
    last_starts = text_ends - window
    rows = np.flatnonzero(last_starts >= text_starts)
    if not len(rows):
        return np.zeros((4, 0), np.int64)
    run_starts, run_hashes = _find_minimiser_runs(data, window)
    first_run, last_run = (
        np.searchsorted(run_starts, positions[rows], "right") - 1
        for positions in (text_starts, last_starts)
    )
    runs, rows = concat_ranges(first_run, last_run - first_run + 1), np.repeat(
        rows, last_run - first_run + 1
    )
    starts = np.maximum(run_starts[runs], text_starts[rows])
    ends = np.minimum(np.append(run_starts, len(data))[runs + 1], last_starts[rows] + 1)
    return np.stack([rows, starts, ends, (mix64(run_hashes[runs]) >> 8).view(np.int64)])


def _find_minimiser_runs(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and minimiser hash of each run of consecutive windows that share a minimiser."""
    ngram_size = 1 << (max(1, 2 * window // 3).bit_length() - 1)
    position_bits = (_WINDOWS_PER_SLICE + window).bit_length()
    positions = np.arange(_WINDOWS_PER_SLICE + window, dtype=np.uint64)
    starts, hashes, prev_position = [], [], -1
    for slice_start in range(0, len(data) - window + 1, _WINDOWS_PER_SLICE):
        ngram_hashes = _hash_ngrams(
            data[slice_start : slice_start + _WINDOWS_PER_SLICE + window - 1],
            ngram_size,
        )
        min_keys = (
            ngram_hashes >> position_bits << position_bits
            | positions[: len(ngram_hashes)]
        )
        width = 1
        while step := min(width, window - ngram_size + 1 - width):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        run_starts = np.flatnonzero(change_mask(min_keys))
        min_positions = (min_keys[run_starts] & ((1 << position_bits) - 1)).view(
            np.int64
        )
        continues_run = int(slice_start + min_positions[0] == prev_position)
        prev_position = slice_start + min_positions[-1]
        starts.append(slice_start + run_starts[continues_run:])
        hashes.append(ngram_hashes[min_positions[continues_run:]])
    return np.concatenate(starts), np.concatenate(hashes)


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram at each position using prefix doubling. ``ngram_size`` must be a power of two."""
    width = min(ngram_size, 8)
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
        * GOLDEN_GAMMA
    )
    while width < ngram_size:
        hashes ^= hashes >> 29
        hashes = hashes[:-width] * MIX_MULTIPLIER_1 + hashes[width:]
        width = 2 * width
    return hashes


def _build_chunks(batches: Batches) -> Batches:
    for batch in batches:
        for layout, repeat_flags, row_keys in zip(
            batch["layout"], batch["values"], batch["row_keys"]
        ):
            rows, lengths, is_chunk_start = unpack(layout.as_py())
            is_repeated = unpack(repeat_flags.as_py())[0] > 0
            run_offsets = np.cumsum(lengths) - lengths
            starts = run_offsets - np.maximum.accumulate(
                run_offsets * change_mask(rows)
            )
            first_runs = np.flatnonzero((is_chunk_start > 0) | change_mask(is_repeated))
            last_runs = np.append(first_runs[1:], len(rows)) - 1
            first_runs, last_runs = (
                first_runs[is_repeated[first_runs]],
                last_runs[is_repeated[first_runs]],
            )
            list_offsets = np.flatnonzero(change_mask(rows[first_runs]))
            chunks = build_run_lists(
                starts[first_runs],
                starts[last_runs] + lengths[last_runs],
                np.append(list_offsets, len(first_runs)),
            )
            yield pa.record_batch(
                {
                    "row_key": row_keys.values.take(rows[first_runs[list_offsets]]),
                    "chunks": chunks,
                }
            )
