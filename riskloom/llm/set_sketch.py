"""SetSketch registers of shingle sets, computed per chunk of documents within a task.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021. Each element generates
ascending points with exponential spacing, and each point is assigned to a random register. A register
stores its minimum point, quantized on a logarithmic scale. The sketch of a union is therefore the
element-wise maximum of its parts' registers, and two sets match in a register with probability equal
to their Jaccard similarity, independently of the other registers.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from riskloom.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_offsets,
    mix64,
    slice_by_size,
    ranges,
)

NUM_REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")

# The paper's base and rate for 16-bit registers. Unrelated sets collide in 1 of 4,000 registers.
BASE, RATE = 1.001, 20.0

# Maximum probability of missing a pair at the threshold; applies separately to banding and the estimate.
FALSE_NEGATIVE_RATE = 1e-6

# Sets larger than this are sketched in parts, which are then merged.
PART_ELEMENTS = 1 << 16

# Filling all registers takes about _POINTS_PER_SET points, however small the set is.
_POINTS_PER_SET, _POINTS_AT_ONCE = 2048, 1 << 17


def sketch(sets: RaggedArray, part_elements: int = PART_ELEMENTS) -> np.ndarray:
    """Compute a row of registers for each set of 64-bit hashes. Empty sets get all zeros."""
    n_parts = np.maximum(1, -(-sets.sizes // part_elements))
    starts = np.repeat(sets.bounds[:-1], n_parts) + ranges(0, n_parts) * part_elements
    parts = RaggedArray(sets.data.view(np.uint64), np.append(starts, len(sets.data)))
    registers = np.empty((len(starts), NUM_REGISTERS), REGISTER_TYPE)
    for batch in slice_by_size(parts.sizes + _POINTS_PER_SET, _POINTS_AT_ONCE):
        levels = 1 - np.log(
            _compute_register_minima(parts.take(np.r_[batch]))
        ) / math.log(BASE)
        registers[batch] = np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max)
    return np.maximum.reduceat(registers, sizes_to_offsets(n_parts)[:-1])


class JointEstimate:
    """Maximum-likelihood estimate of Jaccard similarity from pairs of sketches and their set sizes.

    For sets with fractions ``u`` and ``v`` of their summed sizes and similarity ``j``, a register of the
    first is larger with probability ``u - v j``, smaller with probability ``v - u j``, and otherwise equal.
    This holds for a base near 1, where the maximum-likelihood ``similarity`` has a closed form.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._larger = (left > right).sum(axis=-1)
        self._smaller = (left < right).sum(axis=-1)
        self._u = u = left_size / (left_size + right_size)
        self._v = v = 1 - u
        u_term = u * u * (NUM_REGISTERS - self._larger)
        v_term = v * v * (NUM_REGISTERS - self._smaller)
        sqrt_discriminant = np.hypot(
            u_term - v_term, 2 * u * v * np.sqrt(self._larger * self._smaller)
        )
        self.similarity = (u_term + v_term - sqrt_discriminant) / (
            2 * NUM_REGISTERS * u * v
        )

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        counts = (
            self._larger,
            self._smaller,
            NUM_REGISTERS - self._larger - self._smaller,
        )
        probs = (
            self._u - self._v * similarity,
            self._v - self._u * similarity,
            similarity,
        )
        return sum(
            n * np.log(np.maximum(prob, 1e-300)) for n, prob in zip(counts, probs)
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rejects every similarity at or above ``threshold``."""
        clamped = np.maximum(self.similarity, threshold)
        return self.log_likelihood(clamped) - self.log_likelihood(
            self.similarity
        ) >= math.log(FALSE_NEGATIVE_RATE)


class Banding(NamedTuple):
    """LSH banding: sets that meet ``threshold`` agree in at least ``matches`` bands of ``width`` registers."""

    threshold: Fraction
    width: int
    matches: int

    @classmethod
    def for_threshold(cls, threshold: float) -> Banding:
        """Choose the widest bands, then the most required matches, that stay within ``FALSE_NEGATIVE_RATE``."""
        if not 0.1 <= threshold <= 1:
            raise ValueError("threshold must be between 0.1 and 1")
        for width in (4, 2, 1):
            n_bands, match_prob = NUM_REGISTERS // width, threshold**width
            probs = (
                math.comb(n_bands, n)
                * match_prob**n
                * (1 - match_prob) ** (n_bands - n)
                for n in range(n_bands)
            )
            if matches := sum(
                cumulative_prob <= FALSE_NEGATIVE_RATE
                for cumulative_prob in accumulate(probs)
            ):
                break
        return cls(Fraction(threshold).limit_denominator(10_000), width, matches)

    @property
    def band_bytes(self) -> int:
        return self.width * REGISTER_TYPE.itemsize

    def is_reached(
        self,
        intersection_size: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        union_size = left_size + right_size - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def are_candidates(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Check whether each pair of sets passes the size, banding and joint-estimate filters."""
        band_dtype = f"<u{self.band_bytes}"
        return (
            self.is_reached(np.minimum(left_size, right_size), left_size, right_size)
            & (
                (left.view(band_dtype) == right.view(band_dtype)).sum(axis=-1)
                >= self.matches
            )
            & JointEstimate(left, right, left_size, right_size).may_reach(
                float(self.threshold)
            )
        )


def _compute_register_minima(sets: RaggedArray) -> np.ndarray:
    """Return each register's minimum point. An element stops sampling once it can lower none of its set's minima."""
    minima = np.full((len(sets.sizes), NUM_REGISTERS), np.inf)
    elements = sets.data
    set_indices = sets.owners()
    last_points = np.zeros(len(sets.data))
    n_draws = 0
    while len(elements):
        draw_indices = np.arange(
            n_draws + 1, n_draws + n_draws // 2 + 2, dtype=np.uint64
        )
        bits = mix64(draw_indices[:, None] * GOLDEN_RATIO_64 + elements)
        uniform = ((bits >> 11).view(np.int64) + 0.5) * 2.0**-53
        points = last_points - np.cumsum(np.log(uniform), axis=0) / (
            NUM_REGISTERS * RATE
        )
        register_indices = set_indices * NUM_REGISTERS + (
            bits.view(np.int64) & (NUM_REGISTERS - 1)
        )
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_points = points[-1][is_active]
        n_draws += len(draw_indices)
    return minima
