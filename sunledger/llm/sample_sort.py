"""Distributed sample sort of short integer tuples that returns each result to the tuple's original position.

A suffix sort has one item per byte, far too many to store one per Spark row, so items are shuffled as packed
arrays. Each block sorts and deduplicates its items locally, then range-partitions them by the splitters. One task
per range merges the messages and returns results in the same order. A hot key is thus sent at most once per block.

The fan-out of each block is bounded. If that leaves the ranges too large for one task, the messages for each range
are coalesced into bundles, which are treated as blocks and recursively partitioned into finer ranges. Task size,
message list length and sample size therefore stay bounded; only the number of rounds grows, logarithmically.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from sunledger.llm.arrays import change_mask
from sunledger.llm.batches import Batches, map_batches, map_groups
from sunledger.llm.workspace import Workspace
from sunledger.operators.lookup import salted_join

# "name": a positive, order-preserving rank that only equal items share.
# "earlier": 1 if a duplicate occurs in a lower block or earlier in the same block. "elsewhere": 1 if any duplicate exists.
SortMode = Literal["name", "earlier", "elsewhere"]

_SAMPLES_PER_RANGE = 32

_MESSAGE_SCHEMA = "range bigint, block bigint, payload binary"
# ``senders`` holds the source block and item count of each message in the bundle.
_BUNDLE_SCHEMA = "range bigint, size bigint, senders binary, payload binary"


class BlockItems(NamedTuple):
    """Item positions in a block of length ``size``, and an accessor that returns their tuples, one per column."""

    size: int
    positions: np.ndarray
    tuples_at: Callable[[np.ndarray], np.ndarray]


class SampleSorter(NamedTuple):
    """Sample sorter that merges about ``range_items`` items per task, with at most ``fan_out`` ranges per block."""

    space: Workspace
    range_items: int
    fan_out: int = 4096

    def ask(
        self,
        question: SortMode,
        blocks: DataFrame,
        items_of: Callable[..., BlockItems],
        count_smaller: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Sort the items and return a materialized DataFrame of ``block`` and packed ``values``.

        ``values`` holds the result for each position, or 0 where there is no item. ``items_of`` receives the
        unpacked columns that follow ``block``. ``count_smaller`` defines the sort order.
        """
        sample = self._sample(blocks, items_of)
        splitters = (
            _select_splitters(count_smaller, self.fan_out, sample)
            if sample.size
            else sample
        )
        messages = map_batches(
            blocks,
            partial(_partition_blocks, question, items_of, count_smaller, splitters),
            _MESSAGE_SCHEMA,
        )
        if sample.shape[1] < _SAMPLES_PER_RANGE * self.fan_out:
            return self._settle(question, count_smaller, messages)
        return self._relay(question, count_smaller, messages)

    def _sample(
        self, blocks: DataFrame, items_of: Callable[..., BlockItems]
    ) -> np.ndarray:
        """Sample enough tuples for ranges of the target size, capped at the number needed for ``fan_out`` ranges."""
        sample_fn = partial(
            _sample_blocks, items_of, _SAMPLES_PER_RANGE / self.range_items
        )
        sampled = map_batches(blocks, sample_fn, "lot double, item array<bigint>")
        items = (
            sampled.orderBy("lot")
            .limit(_SAMPLES_PER_RANGE * self.fan_out)
            .toArrow()["item"]
            .combine_chunks()
        )
        return (
            items.flatten().to_numpy().reshape(len(items), -1).T
            if len(items)
            else np.zeros((0, 0), np.int64)
        )

    def _settle(
        self, question: SortMode, count_smaller: Callable, messages: DataFrame
    ) -> DataFrame:
        """Compute the results for each source block, processing each range in a single task."""
        return self._deliver(
            map_groups(
                messages,
                "range",
                partial(_compute_range_results, question, count_smaller),
                _MESSAGE_SCHEMA,
            )
        )

    def _relay(
        self,
        question: SortMode,
        count_smaller: Callable,
        messages: DataFrame,
        prev_max_size: float = math.inf,
    ) -> DataFrame:
        """Compute the results for each source block by subdividing the ranges, keeping the splitters on the executors."""
        metadata, bundles = self._bundles(messages)
        max_size = (
            bundles.groupBy("range")
            .agg(F.sum("size").alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )
        pieces = min(self.fan_out, math.ceil(max_size / self.range_items))
        samples = map_batches(
            bundles,
            partial(_sample_bundles, _SAMPLES_PER_RANGE * pieces / max_size),
            _MESSAGE_SCHEMA,
        )
        select_fn = partial(_select_range_splitters, count_smaller, pieces)
        splitters = self.space.store(
            map_groups(samples, "range", select_fn, "range bigint, splitters binary")
        )

        with_splitters = salted_join(
            bundles.drop("senders"), splitters, "range", spread_by="block"
        )
        subrange_messages = map_batches(
            with_splitters,
            partial(_partition_bundles, question, count_smaller, pieces),
            _MESSAGE_SCHEMA,
        )
        if pieces * self.range_items < max_size < prev_max_size:
            values = self._relay(question, count_smaller, subrange_messages, max_size)
        else:
            values = self._settle(question, count_smaller, subrange_messages)

        results = map_batches(
            bundles.drop("payload").join(values, "block"),
            _unbundle_results,
            _MESSAGE_SCHEMA,
        )
        block_results = self._deliver(results.unionByName(metadata))
        self.space.release(metadata, bundles, splitters, values)
        return block_results

    def _bundles(self, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the metadata messages, and the data messages in bundles whose ``block`` ids preserve source order."""
        messages = self.space.store(messages)
        is_metadata = col("range") < 0
        sorted_messages = (
            messages.where(~is_metadata)
            .repartitionByRange("range", "block")
            .sortWithinPartitions("range", "block")
        )
        bundled = map_batches(
            sorted_messages, partial(_bundle_messages, self.range_items), _BUNDLE_SCHEMA
        )
        bundles = self.space.store(
            bundled.withColumn("block", monotonically_increasing_id())
        )
        metadata = self.space.store(messages.where(is_metadata))
        self.space.release(messages)
        return metadata, bundles

    def _deliver(self, results: DataFrame) -> DataFrame:
        return self.space.store(
            map_groups(
                results, "block", _assemble_block_results, "block bigint, values binary"
            )
        )


def pack(numbers: np.ndarray) -> bytes:
    """Serialize rows of integers by splitting them into byte planes, dropping all-zero planes and compressing."""
    table = np.ascontiguousarray(np.atleast_2d(numbers), "<i8")
    plane_ids = np.flatnonzero(
        np.bitwise_or.reduce(table, axis=1).view(np.uint8)
    ).tolist()
    byte_view = table.view(np.uint8)
    planes = np.empty((len(plane_ids), table.shape[1]), np.uint8)
    for plane, plane_id in zip(planes, plane_ids):
        plane[:] = byte_view[plane_id // 8, plane_id % 8 :: 8]
    return (
        struct.pack("<3q", *table.shape, len(plane_ids))
        + bytes(plane_ids)
        + pa.compress(planes.ravel(), "zstd", asbytes=True)
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack``. The result is always a 2-D array."""
    n_rows, n_cols, n_planes = struct.unpack_from("<3q", packed)
    plane_ids = packed[24 : 24 + n_planes]
    body = packed[24 + n_planes :]
    planes = np.frombuffer(
        pa.decompress(body, n_planes * n_cols, "zstd"), np.uint8
    ).reshape(n_planes, n_cols)
    table = np.zeros((n_rows, n_cols), "<i8")
    byte_view = table.view(np.uint8)
    for plane, plane_id in zip(planes, plane_ids):
        byte_view[plane_id // 8, plane_id % 8 :: 8] = plane
    return table


def radix_sort(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of non-negative integer tuples and, per sorted position, the start of its tie group.

    Each pass sorts plain 64-bit integers, with a key digit in the high bits and the current position in the low bits.
    """
    indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    digits = list(_iter_radix_digits(columns, 63 - index_bits))
    order = indices
    for digit in digits:
        order = order[
            np.sort(digit[order] << index_bits | indices) & ((1 << index_bits) - 1)
        ]
    is_group_start = np.zeros(len(indices), bool)
    for digit in digits:
        is_group_start |= change_mask(digit[order])
    return order, np.maximum.accumulate(indices * is_group_start)


def count_smaller_tuples(tuples: np.ndarray) -> np.ndarray:
    """Return the number of lexicographically smaller tuples for each tuple."""
    order, group_starts = radix_sort(tuples)
    ranks = np.empty_like(order)
    ranks[order] = group_starts
    return ranks


def _iter_radix_digits(
    columns: Sequence[np.ndarray], width: int
) -> Iterator[np.ndarray]:
    """Yield the concatenated bits of the columns as ``width``-bit digits, least significant first."""
    digit, used_bits = 0, 0
    for column in reversed(columns):
        remaining = column - (column.min() if len(column) else 0)
        bits = int(remaining.max(initial=0)).bit_length()
        while used_bits + bits > width:
            free_bits = width - used_bits
            yield digit | (remaining & ((1 << free_bits) - 1)) << used_bits
            digit = 0
            used_bits = 0
            remaining = remaining >> free_bits
            bits = bits - free_bits
        digit = digit | remaining << used_bits
        used_bits = used_bits + bits
    yield digit


class _TieGroups:
    """Groups of equal items in ascending order, built from each item's rank (the number of smaller items)."""

    def __init__(self, ranks: np.ndarray) -> None:
        sizes = np.bincount(ranks)
        self.smaller = np.flatnonzero(sizes)
        self.size = sizes[self.smaller]
        self.of_item = np.cumsum(sizes > 0)[ranks] - 1
        self.first = np.full(len(self.size), len(ranks))
        np.minimum.at(self.first, self.of_item, np.arange(len(ranks)))

    def has_equal(self, question: SortMode) -> np.ndarray:
        flags = np.full(len(self.of_item), question != "name")
        flags[self.first if question == "earlier" else self.first[self.size == 1]] = (
            False
        )
        return flags


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_blocks(
    batches: Batches, items_of: Callable[..., BlockItems]
) -> Iterator[tuple[int, BlockItems]]:
    for row in _iter_rows(batches):
        block_id, *packed = row.values()
        yield block_id, items_of(*(unpack(values)[0] for values in packed))


def _bundle_to_items(bundle: dict) -> BlockItems:
    return BlockItems(
        bundle["size"],
        np.arange(bundle["size"]),
        partial(unpack(bundle["payload"]).take, axis=1),
    )


def _sample_tuples(
    items: BlockItems, rate: float, rng: np.random.Generator
) -> np.ndarray:
    return items.tuples_at(
        rng.choice(items.positions, rng.binomial(len(items.positions), min(1.0, rate)))
    )


def _sample_blocks(
    items_of: Callable[..., BlockItems], rate: float, batches: Batches
) -> Batches:
    for block_id, items in _iter_blocks(batches, items_of):
        rng = np.random.default_rng(block_id)
        tuples = pa.array(
            _sample_tuples(items, rate, rng).T.tolist(), pa.list_(pa.int64())
        )
        yield pa.record_batch({"lot": rng.random(len(tuples)), "item": tuples})


def _sample_bundles(rate: float, batches: Batches) -> Batches:
    for bundle in _iter_rows(batches):
        tuples = _sample_tuples(
            _bundle_to_items(bundle), rate, np.random.default_rng(bundle["block"])
        )
        yield pa.record_batch(
            {
                "range": [bundle["range"]],
                "block": [bundle["block"]],
                "payload": [pack(tuples)],
            }
        )


def _select_splitters(
    count_smaller: Callable, max_ranges: int, sample: np.ndarray
) -> np.ndarray:
    sorted_indices = _TieGroups(count_smaller(sample)).first
    step = max(_SAMPLES_PER_RANGE, math.ceil(len(sorted_indices) / max_ranges))
    return sample[:, sorted_indices[step::step]]


def _select_range_splitters(
    count_smaller: Callable, pieces: int, samples: pa.Table
) -> pa.Table:
    sample = np.hstack([unpack(payload) for payload in samples["payload"].to_pylist()])
    return pa.table(
        {
            "range": samples["range"][:1],
            "splitters": [pack(_select_splitters(count_smaller, pieces, sample))],
        }
    )


def _partition_blocks(
    question: SortMode,
    items_of: Callable[..., BlockItems],
    count_smaller: Callable,
    splitters: np.ndarray,
    batches: Batches,
) -> Batches:
    for block_id, items in _iter_blocks(batches, items_of):
        yield _build_messages(
            question, count_smaller, block_id, items, splitters, first_range=0
        )


def _partition_bundles(
    question: SortMode, count_smaller: Callable, pieces: int, batches: Batches
) -> Batches:
    for bundle in _iter_rows(batches):
        items = _bundle_to_items(bundle)
        splitters = unpack(bundle["splitters"])
        yield _build_messages(
            question,
            count_smaller,
            bundle["block"],
            items,
            splitters,
            bundle["range"] * pieces,
        )


def _build_messages(
    question: SortMode,
    count_smaller: Callable,
    block_id: int,
    items: BlockItems,
    splitters: np.ndarray,
    first_range: int,
) -> pa.RecordBatch:
    """Partition a block's distinct items into one message per range.

    An extra metadata message, keyed by a negative range id, maps the results back to positions in the block.
    """
    tuples = items.tuples_at(items.positions)
    tuples = np.hstack([tuples, splitters.reshape(len(tuples), -1)])
    item_ranks, splitter_ranks = np.split(count_smaller(tuples), [len(items.positions)])
    groups = _TieGroups(item_ranks)
    metadata = np.zeros((2, items.size), np.int64)
    metadata[0, items.positions], metadata[1, items.positions] = (
        groups.of_item + 1,
        groups.has_equal(question),
    )
    payloads = {-1 - block_id: pack(metadata)}
    for range_offset, item_indices in enumerate(
        np.split(groups.first, np.searchsorted(groups.smaller, splitter_ranks))
    ):
        if len(item_indices):
            payloads[first_range + range_offset] = pack(
                tuples.take(item_indices, axis=1)
            )
    key_columns = {"range": list(payloads), "block": [block_id] * len(payloads)}
    return pa.record_batch(key_columns | {"payload": list(payloads.values())})


def _bundle_messages(size: int, batches: Batches) -> Batches:
    """Coalesce consecutive messages for the same range, flushing a bundle once it reaches ``size`` items."""
    for range_id, messages in groupby(_iter_rows(batches), itemgetter("range")):
        runs, n_items = {}, 0
        for message in messages:
            runs[message["block"]] = run = unpack(message["payload"])
            n_items += run.shape[1]
            if n_items >= size:
                yield _build_bundle(range_id, runs)
                runs, n_items = {}, 0
        if runs:
            yield _build_bundle(range_id, runs)


def _build_bundle(range_id: int, runs: dict[int, np.ndarray]) -> pa.RecordBatch:
    tuples = np.hstack(list(runs.values()))
    senders = np.array([list(runs), [run.shape[1] for run in runs.values()]])
    packed = {"senders": [pack(senders)], "payload": [pack(tuples)]}
    return pa.record_batch({"range": [range_id], "size": [tuples.shape[1]]} | packed)


def _unbundle_results(batches: Batches) -> Batches:
    """Split each bundle's values into one result per original message."""
    for bundle in _iter_rows(batches):
        block_ids, sizes = unpack(bundle["senders"])
        results = [
            pack(part)
            for part in np.split(unpack(bundle["values"])[0], np.cumsum(sizes[:-1]))
        ]
        yield pa.record_batch(
            {
                "range": [bundle["range"]] * len(block_ids),
                "block": block_ids,
                "payload": results,
            }
        )


def _compute_range_results(
    question: SortMode, count_smaller: Callable, messages: pa.Table
) -> pa.Table:
    range_id = messages["range"][0].as_py()
    if range_id < 0:
        return messages
    messages = messages.sort_by("block")
    runs = [unpack(payload) for payload in messages["payload"].to_pylist()]
    boundaries, runs = np.cumsum(
        [run.shape[1] for run in runs[:-1]], dtype=np.int64
    ), np.hstack(runs)
    groups = _TieGroups(count_smaller(runs))
    # Ranks need not be dense, so a range does not depend on the item counts of the preceding ranges.
    results = (
        (range_id << 32) + groups.of_item + 1
        if question == "name"
        else groups.has_equal(question)
    )
    return messages.set_column(
        2, "payload", pa.array([pack(part) for part in np.split(results, boundaries)])
    )


def _assemble_block_results(messages: pa.Table) -> pa.Table:
    (result_indices, is_local_duplicate), *results = map(
        unpack, messages.sort_by("range")["payload"].to_pylist()
    )
    values = (
        np.concatenate([[0], *(result[0] for result in results)])[result_indices]
        | is_local_duplicate
    )
    return pa.table({"block": messages["block"][:1], "values": [pack(values)]})
