"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each register holds the minimum of exponentially distributed hash values, quantized to a power of BASE. The sketch
of a union is the element-wise maximum of the sketches, and the probability that two sets collide in a register is
at least their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from sunledger.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_row_indices
from sunledger.llm.words import RaggedArray

# The paper's parameters for 16-bit registers, valid for sets of up to 10^18 elements.
BASE = 1.001
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")

_POINTS_PER_BATCH = 1 << 19
_SEARCH_STEPS = 12
_NEGLIGIBLE_PROBABILITY = 1e-12


def compute_sketches(sets: RaggedArray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Each element seeds an ascending sequence of exponentially spaced points, each assigned to a random register.
    Sampling stops once an element's points are too large to lower any minimum, which is immediate in a large set.
    """
    minima = np.full((len(sets.lengths), n_registers), np.inf)
    state = sets.values
    row = offsets_to_row_indices(sets.offsets)
    last_point = np.zeros(len(sets.values))
    n_draws = 1
    while len(state):
        states = state[:, None] + GOLDEN_GAMMA * np.arange(
            1, n_draws + 1, dtype=np.uint64
        )
        random_bits = mix64(states)
        gaps = np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / -(
            RATE * n_registers
        )
        gaps[:, 0] += last_point
        points = gaps.cumsum(axis=1)
        register_index = ((random_bits & 0xFFFFFF).view(np.int64) * n_registers) >> 24
        np.minimum.at(
            minima.reshape(-1),
            (row[:, None] * n_registers + register_index).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[:, -1] < minima.max(axis=1)[row])
        state = states[active, -1]
        row = row[active]
        last_point = points[active, -1]
        n_draws = min(2 * n_draws, 1 + _POINTS_PER_BATCH // (1 + len(state)))
    return (
        np.floor(1 - np.log(minima) / np.log(BASE))
        .clip(0, np.iinfo(REGISTER_DTYPE).max)
        .astype(REGISTER_DTYPE)
    )


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union for each pair of sketches."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for pairs of sketches with known set cardinalities.

    It uses which of two registers is greater, not just whether they are equal, so it is more accurate than MinHash.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._greater = np.count_nonzero(left > right, axis=1)
        self._less = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._greater - self._less
        self._left = left_sizes / (left_sizes + right_sizes)
        self._right = 1 - self._left

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_greater, p_less, p_equal = self._chances(similarity)
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + self._equal * np.log(p_equal)
        )

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity, by bisection on the slope of the concave log-likelihood."""
        low = np.zeros(len(self._left))
        width = np.minimum(self._left / self._right, self._right / self._left)
        for _ in range(_SEARCH_STEPS):
            width /= 2
            p_greater, p_less, p_equal = self._chances(low + width)
            equal_term = self._equal / p_equal
            slope = (
                self._right * BASE**p_greater * (equal_term - self._greater / p_greater)
            )
            slope += self._left * BASE**p_less * (equal_term - self._less / p_less)
            low += width * (slope > 0)
        return low + width / 2

    def _chances(
        self, similarity: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities that a left register is greater than, less than and equal to the right one."""
        left_only = self._left - self._right * similarity
        right_only = self._right - self._left * similarity
        p_greater, p_less = (
            -np.log1p(-fraction * (BASE - 1) / BASE) / np.log(BASE)
            for fraction in (left_only, right_only)
        )
        return tuple(
            np.maximum(p, _NEGLIGIBLE_PROBABILITY)
            for p in (p_greater, p_less, 1 - p_greater - p_less)
        )
