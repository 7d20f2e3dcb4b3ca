"""Cached tokenization that encodes each distinct word once instead of at every occurrence.

A byte-level tokenizer pre-tokenizes text with a fixed regex and encodes each part independently. This module splits
only where that regex splits regardless of context, so concatenating the pieces' token ids gives the ids of the text.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunledger.llm.arrays import build_binary_array, flatten_bytes, build_list_array

# Per-worker cache limits: the number of pieces (about 120 MB in total) and the length of a piece in bytes.
REMEMBERED_PIECES = 1_000_000
MAX_CACHED_PIECE_LENGTH = 32

# Byte classes. Bytes in classes up to and including _MAYBE_SPACE can start a whitespace character.
_SPACE, _MAYBE_SPACE, _ALPHANUMERIC, _PUNCTUATION, _OTHER = range(5)
# The ASCII separator control characters and the UTF-8 lead bytes of all non-ASCII whitespace.
_MAYBE_SPACE_BYTES = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


def _build_byte_classes() -> bytes:
    classes = np.full(256, _OTHER, np.uint8)
    classes[list(string.whitespace.encode())] = _SPACE
    classes[list(_MAYBE_SPACE_BYTES)] = _MAYBE_SPACE
    classes[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
    classes[list(string.punctuation.encode())] = _PUNCTUATION
    return classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


def uses_standard_pretokenizer(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer splits on the ByteLevel regex with no normalizer or prefix space."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        tokenizer_config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )


class PieceEncoder:
    """Encodes batches of texts, calling ``encode_pieces`` only for cache misses."""

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Iterable[Sequence[int]]],
        special_tokens: Iterable[str],
    ) -> None:
        self._encode_pieces = encode_pieces
        self._special_pattern = "|".join(map(re.escape, special_tokens))
        self._remembered: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(texts, data, offsets)
        pieces = build_binary_array(data, boundaries).dictionary_encode()
        packed_ids = self._packed_ids(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, piece_offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(pieces.indices)
        )
        return build_list_array(
            id_bytes.view(np.int32),
            piece_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return piece boundaries, splitting before the last byte of a whitespace run and between a word and punctuation."""
        classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (classes[:-1] == _SPACE) & (classes[1:] > _MAYBE_SPACE)
        is_boundary[offsets[1:] - 1] = (
            False  # The lookahead from a text's last byte reads into the next text.
        )
        is_boundary[1:-1] |= (classes[:-1] == _ALPHANUMERIC) & (
            classes[1:] == _PUNCTUATION
        )
        if self._special_pattern:
            # Special tokens are matched before pre-tokenization, so texts that contain them are not split.
            has_special = pc.match_substring_regex(texts, self._special_pattern)
            for row in pc.indices_nonzero(has_special).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._remembered) > REMEMBERED_PIECES:
            self._remembered.clear()
        packed_ids = list(map(self._remembered.get, pieces))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        encoded = self._encode_pieces(
            [pieces[index].decode(errors="replace") for index in miss_indices]
        )
        for index, ids in zip(miss_indices, encoded, strict=True):
            packed_ids[index] = array("i", ids).tobytes()
            if len(pieces[index]) <= MAX_CACHED_PIECE_LENGTH:
                self._remembered[pieces[index]] = packed_ids[index]
        return packed_ids
