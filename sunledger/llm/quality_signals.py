"""Text features for the quality model: length, character distribution, word lengths and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from sunledger.llm.arrays import change_mask, flatten_bytes, row_sums
from sunledger.llm.words import RaggedArray, TokenizedWords, shingle_hashes

_PROSE_MARKS = ".,;:?'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PROSE_MARKS)

# Scaling constants that normalise the signals to [0, 1].
_WORD_COUNT_SCALE = 100_000
_LONG_WORD_BYTES = 20
_SHORT_WORD_BYTES = 3


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of signals in [0, 1] per full text. The first signal is 0 only if the text has no words."""
    data, offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()
    n_bytes = np.diff(offsets)

    def count_chars(characters: str) -> np.ndarray:
        is_member = bytes(chr(byte) in characters for byte in range(256))
        return row_sums(
            np.frombuffer(raw_bytes.translate(is_member), np.uint8), offsets
        )

    words = TokenizedWords(texts)
    hashes = words.hashes()
    n_words = hashes.lengths
    is_consecutive_repeat = ~change_mask(hashes.values)
    is_consecutive_repeat[hashes.offsets[:-1][n_words > 0]] = False
    signals = [
        np.log1p(n_words) / np.log1p(_WORD_COUNT_SCALE),
        _safe_ratio(count_chars(string.ascii_uppercase), n_bytes),
        _safe_ratio(count_chars(string.digits), n_bytes),
        _safe_ratio(count_chars(_SYMBOLS), n_words),
        _safe_ratio(count_chars(_PROSE_MARKS), n_words),
        _safe_ratio(count_chars("\n"), n_words),
        _safe_ratio(row_sums(words.sizes, words.offsets), n_words * _LONG_WORD_BYTES),
        _safe_ratio(row_sums(words.sizes <= _SHORT_WORD_BYTES, words.offsets), n_words),
        _safe_ratio(row_sums(is_consecutive_repeat, words.offsets), n_words),
        _duplicate_ratio(hashes),
        _duplicate_ratio(shingle_hashes(hashes, 3)),
    ]
    return np.column_stack(signals).clip(0, 1).astype(np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    return _safe_ratio(items.lengths - items.distinct().lengths, items.lengths)
