"""Vectorized word tokenization and shingling for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sunledger.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    change_mask,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

WHITESPACE_BYTES = string.whitespace.encode()
_SPACE_BYTE = ord(" ")


class RaggedArray(NamedTuple):
    """Variable-length rows, one per text, stored as flat values and row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        offsets = self.offsets.tolist()
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        is_first_occurrence = change_mask(values)
        is_first_occurrence[self.offsets[:-1][self.lengths > 0]] = True
        return RaggedArray(
            values[is_first_occurrence],
            lengths_to_offsets(row_sums(is_first_occurrence, self.offsets)),
        )


class TokenizedWords:
    """A batch of texts split into words on ASCII ``separators``, with A-Z lowercased."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> None:
        data, text_offsets = flatten_bytes(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        # Pad the buffer so that eight-byte reads of the last word stay in bounds.
        self._data = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = self._data != _SPACE_BYTE
        prev_in_word = np.roll(in_word, 1)
        continues_word = in_word & prev_in_word
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(in_word ^ continues_word)
        self.sizes = np.flatnonzero(prev_in_word ^ continues_word) - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word that is stable across batches."""
        hashes = mix64(
            self._eight_bytes(self._starts, self.sizes)
            + self.sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_indices = np.flatnonzero(self.sizes > 8)
        extra_chunk_counts = (self.sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        extra_chunks = self._eight_bytes(
            self._starts[word_indices] + chunk_offsets,
            self.sizes[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(extra_chunks ^ mix64(chunk_offsets.view(np.uint64))),
        )
        return RaggedArray(hashes, self.offsets)

    def numbers(self) -> RaggedArray:
        """Dictionary-encode the words as 1-based ids, which are collision-free but valid only within this batch."""
        words = build_binary_array(
            self._data[self._data != _SPACE_BYTE], lengths_to_offsets(self.sizes)
        )
        return RaggedArray(
            words.dictionary_encode().indices.to_numpy() + 1, self.offsets
        )

    def _eight_bytes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return uint64_view[starts] << (8 * np.maximum(8 - remaining_bytes, 0)).view(
            np.uint64
        )


def shingle_hashes(word_hashes: RaggedArray, size: int) -> RaggedArray:
    """Hash every ``size`` consecutive words. A shorter text yields one shingle, and a text without words yields none."""
    windows, starts, offsets = _sliding_windows(word_hashes, size)
    window_hashes = windows[:, 0].copy()
    for position in range(1, size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += windows[:, position]
    return RaggedArray(mix64(window_hashes[starts]), offsets)


def shingle_ids(word_ids: RaggedArray, size: int) -> RaggedArray:
    """Like ``shingle_hashes``, but return collision-free ids that are valid only within this batch."""
    windows, starts, offsets = _sliding_windows(word_ids, size)
    shingle_bytes = windows[starts].ravel().view(np.uint8)
    shingles = build_binary_array(
        shingle_bytes, np.arange(len(starts) + 1) * size * windows.itemsize
    )
    return RaggedArray(shingles.dictionary_encode().indices.to_numpy(), offsets)


def shingle_sums(word_values: RaggedArray, size: int) -> RaggedArray:
    """Sum the word values in each shingle."""
    windows, starts, offsets = _sliding_windows(word_values, size)
    return RaggedArray(
        sum(windows[:, position] for position in range(size))[starts], offsets
    )


def _sliding_windows(
    words: RaggedArray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad each text and return all sliding windows, the indices of the shingles among them, and row offsets."""
    word_counts = words.lengths
    padded_starts = words.offsets[:-1] + (size - 1) * np.arange(len(word_counts))
    padded = np.zeros(
        len(words.values) + (size - 1) * len(word_counts) + size, words.values.dtype
    )
    padded[concat_ranges(padded_starts, word_counts)] = words.values
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    return (
        sliding_window_view(padded, size),
        concat_ranges(padded_starts, shingle_counts),
        lengths_to_offsets(shingle_counts),
    )
