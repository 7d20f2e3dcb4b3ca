"""SimHash fingerprints of sliding windows, and an index that finds every fingerprint within a Hamming radius."""

from __future__ import annotations

import numpy as np

from sunledger.llm.arrays import lengths_to_offsets, concat_ranges

# Bit widths of the blocks that a 64-bit fingerprint is split into.
_BLOCK_BITS = (11, 11, 11, 11, 10, 10)
_BLOCK_SHIFTS = lengths_to_offsets(_BLOCK_BITS)[:-1].tolist()


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window of shingles by a weighted majority vote on each bit.

    ``starts`` and ``ends`` must both be ascending. A prefix sum makes the cost of a window independent of its length.
    """
    uncovered_starts = np.maximum(starts, np.concatenate([[0], ends[:-1]]))
    covered = concat_ranges(uncovered_starts, ends - uncovered_starts)
    bits = np.unpackbits(hashes[covered].view(np.uint8)).reshape(-1, 64).view(np.int8)
    vote_sums = np.zeros((len(covered) + 1, 64), np.int32)
    np.cumsum(
        (2 * bits - 1) * weights[covered, None].astype(np.int32),
        axis=0,
        out=vote_sums[1:],
    )
    end_offsets = np.cumsum(ends - uncovered_starts)
    return np.packbits(
        vote_sums[end_offsets] > vote_sums[end_offsets - (ends - starts)]
    ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012), partitioned by fingerprint class.

    Two fingerprints that differ in at most ``radius`` bits differ in at most ``radius // blocks`` bits in some
    block. Each fingerprint is indexed under every block value within that distance of its own, so one lookup per
    block gives no false negatives.
    """

    def __init__(
        self, fingerprints: np.ndarray, classes: np.ndarray, radius: int
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        keys = []
        for block, bits in enumerate(_BLOCK_BITS):
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(1 << bits)) <= radius // len(_BLOCK_BITS)
            )
            keys.append(
                _compute_block_keys(fingerprints, classes, block)[:, None] ^ flip_masks
            )
        index_keys = np.hstack(keys)
        order = np.argsort(index_keys, axis=None)
        self._keys = index_keys.ravel()[order]
        self._entries = (order // index_keys.shape[1]).astype(np.int32)

    def search(
        self, fingerprints: np.ndarray, class_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and index positions of all fingerprint pairs within the radius in the given class."""
        matches = []
        for block in range(len(_BLOCK_BITS)):
            keys = _compute_block_keys(fingerprints, class_id, block)
            starts = np.searchsorted(self._keys, keys)
            counts = np.searchsorted(self._keys, keys, "right") - starts
            probes = np.repeat(np.arange(len(keys)), counts)
            entries = self._entries[concat_ranges(starts, counts)]
            within_radius = (
                np.bitwise_count(fingerprints[probes] ^ self._fingerprints[entries])
                <= self._radius
            )
            matches.append(
                probes[within_radius] * len(self._fingerprints) + entries[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(matches)), len(self._fingerprints))


def _compute_block_keys(
    fingerprints: np.ndarray, classes: np.ndarray | int, block: int
) -> np.ndarray:
    values = (fingerprints >> _BLOCK_SHIFTS[block]) & ((1 << _BLOCK_BITS[block]) - 1)
    return ((classes * len(_BLOCK_BITS) + block) << max(_BLOCK_BITS)) | values.astype(
        np.int64
    )
