"""Distributed suffix sorting by the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

1. The triples that start at positions 1 and 2 modulo 3 are sorted and replaced by names.
2. The suffixes of the string of names are sorted recursively, which ranks the suffixes at those positions.
3. Any two suffixes reach such positions after the same 0, 1 or 2 symbols, so a few symbols and a rank compare
   them. That merges the remaining suffixes in, and tells whether neighbours in the order begin alike.

Suffixes are compared to a given depth only. Each level divides the depth by three, so the number of sorts does not
depend on the data. Comparisons are exact; nothing is hashed.

The string lies in blocks of packed symbols. Symbol 0 is a separator that no prefix crosses, and so is a block's end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sunledger.llm.arrays import lengths_to_offsets
from sunledger.llm.sample_sort import (
    BlockItems,
    SortMode,
    SampleSorter,
    count_smaller_tuples,
    radix_sort,
)

# Shorter prefixes are no longer than the tuples that would stand for them.
_MIN_RECURSIVE_DEPTH = 5

# The columns of a suffix's tuple: its position modulo 3, the ranks at the next positions 1 and 2 modulo 3, its
# first two symbols, and from _TAIL on the symbols that a rank may not reach.
_PHASE = 0
_RANK_AT_ONE = 1
_RANK_AT_TWO = 2
_HEAD = 3
_TAIL = 5


class _RecursionLevel(NamedTuple):
    """A string of the recursion: stored blocks, how to get its symbols from them, and a bound on those if known."""

    blocks: DataFrame
    symbols_of: Callable[[np.ndarray], np.ndarray] = np.asarray
    alphabet: int | None = None


def flag_repeated_prefixes(
    sorter: SampleSorter, blocks: DataFrame, alphabet: int, depth: int
) -> DataFrame:
    """For each block, 1 at the positions whose next ``depth`` symbols also start at an earlier position."""
    return _sort_suffixes(
        sorter, _RecursionLevel(blocks, alphabet=alphabet), depth, "earlier"
    )


def _sort_suffixes(
    sorter: SampleSorter, level: _RecursionLevel, depth: int, question: SortMode
) -> DataFrame:
    if depth < _MIN_RECURSIVE_DEPTH:
        return sorter.ask(
            question,
            level.blocks,
            partial(_build_prefix_items, level.symbols_of, depth),
            count_smaller_tuples,
        )
    names = _rank_sampled_triples(sorter, level)
    ranks = _sort_suffixes(sorter, names, _count_full_triples(depth), "name")
    if names.blocks is not level.blocks:
        sorter.space.release(names.blocks)
    ranked = level.blocks.join(ranks.withColumnRenamed("values", "ranks"), "block")
    merged = sorter.ask(
        question,
        ranked,
        partial(_build_suffix_items, level.symbols_of, depth),
        count_smaller_suffixes,
    )
    sorter.space.release(ranks)
    return merged


def _count_full_triples(depth: int) -> int:
    """How many whole triples a prefix still has after a shift of up to two symbols."""
    return (depth - 2) // 3


def _rank_sampled_triples(
    sorter: SampleSorter, level: _RecursionLevel
) -> _RecursionLevel:
    """Triples of bytes, read as numbers, are their own names in sorted order. Larger ones need a sort."""
    if level.alphabet and level.alphabet**3 < 1 << 63:
        return _RecursionLevel(
            level.blocks,
            partial(_encode_triples, level.symbols_of, level.alphabet),
            level.alphabet**3,
        )
    return _RecursionLevel(
        sorter.ask(
            "name",
            level.blocks,
            partial(_build_triple_items, level.symbols_of),
            count_smaller_tuples,
        )
    )


def _sample_triples(symbols: np.ndarray) -> np.ndarray:
    """The triples at 1, 4, 7, ... and then those at 2, 5, 8, ... Each series ends with one that has a separator."""
    count = len(symbols) // 3 + 1
    padded = np.pad(symbols, (0, 3 * count + 2 - len(symbols)))
    return np.stack(
        [
            np.concatenate([padded[1 + at :: 3][:count], padded[2 + at :: 3][:count]])
            for at in range(3)
        ]
    )


def _encode_triples(
    symbols_of: Callable, alphabet: int, stored: np.ndarray
) -> np.ndarray:
    triples = _sample_triples(symbols_of(stored))
    return ((triples[0] * alphabet + triples[1]) * alphabet + triples[2]) * triples.all(
        axis=0
    )


def _build_triple_items(symbols_of: Callable, stored: np.ndarray) -> BlockItems:
    triples = _sample_triples(symbols_of(stored))
    return BlockItems(
        triples.shape[1],
        np.flatnonzero(triples.all(axis=0)),
        partial(triples.take, axis=1),
    )


def find_full_prefix_starts(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The positions from which ``depth`` symbols follow without a separator."""
    separators_before = lengths_to_offsets(symbols == 0)
    return np.flatnonzero(separators_before[depth:] == separators_before[:-depth])


def _build_prefix_items(
    symbols_of: Callable, depth: int, stored: np.ndarray
) -> BlockItems:
    symbols = symbols_of(stored)
    return BlockItems(
        len(symbols),
        find_full_prefix_starts(symbols, depth),
        lambda at: symbols[at + np.arange(depth)[:, None]],
    )


def _build_suffix_items(
    symbols_of: Callable, depth: int, stored: np.ndarray, ranks: np.ndarray
) -> BlockItems:
    symbols = symbols_of(stored)
    ranks_at_one, ranks_at_two = np.split(ranks, 2)
    spelled_out = [0, 1, *range(3 * _count_full_triples(depth), depth)]

    def tuples_at(at: np.ndarray) -> np.ndarray:
        spelled = (symbols[offset:][at] for offset in spelled_out)
        return np.stack(
            [at % 3, ranks_at_one[(at + 1) // 3], ranks_at_two[at // 3], *spelled]
        )

    return BlockItems(len(symbols), find_full_prefix_starts(symbols, depth), tuples_at)


def count_smaller_suffixes(tuples: np.ndarray) -> np.ndarray:
    """Merge the suffixes of the three phases: each one's place is the number of smaller ones of every phase.

    Each shift brings one phase to position 1 and the next to position 2, and so puts those two in one order. The
    first phase takes its count of both from that order, and the second only its count of the first.
    """
    smaller = np.zeros(tuples.shape[1], np.int64)
    of_phase = [np.flatnonzero(tuples[_PHASE] == phase) for phase in range(3)]
    for shift in range(3):
        at_one = of_phase[(1 - shift) % 3]
        at_two = of_phase[(2 - shift) % 3]
        both = np.concatenate([at_one, at_two])
        ranks = np.concatenate(
            [tuples[_RANK_AT_ONE, at_one], tuples[_RANK_AT_TWO, at_two]]
        )
        head = tuples[_HEAD : _HEAD + shift]
        tail = tuples[_TAIL + shift :]
        order, first_equal = radix_sort(
            [*head.take(both, axis=1), ranks, *tail.take(both, axis=1)]
        )
        is_at_one = order < len(at_one)
        smaller[both[order]] += np.where(
            is_at_one, first_equal, lengths_to_offsets(is_at_one)[first_equal]
        )
    return smaller
