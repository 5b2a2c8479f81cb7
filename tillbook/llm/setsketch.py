"""SetSketch (Ertl, 2021): two-byte registers that retain the mergeability and locality sensitivity of MinHash.

Each element draws one exponentially distributed value per register. A register stores only the minimum,
quantised to a logarithmic scale with base `BASE`.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, random_constants

# Parameters from the paper for 16-bit registers.
BASE = 1.001
RATE = 20
TOP_LEVEL = 2**16 - 1

_LIKELIHOOD_GRID = np.linspace(0, 1, 41)
_EPSILON = 1e-300


def sketch(elements: np.ndarray, sizes: np.ndarray, register_count: int) -> np.ndarray:
    """Compute one row of registers per set from concatenated sets of hashes. Empty sets produce all zeros."""
    is_nonempty = sizes > 0
    starts = lengths_to_offsets(sizes)[:-1][is_nonempty]
    low = elements.astype(np.uint32)
    high = (elements >> 32).astype(np.uint32)
    min_hashes = np.empty((register_count, len(starts)), np.uint32)
    hashes = np.empty_like(low)
    for register, multiplier in enumerate(
        random_constants(register_count, seed=1).astype(np.uint32) | 1
    ):
        np.multiply(low, multiplier, out=hashes)
        hashes += high
        np.minimum.reduceat(hashes, starts, out=min_hashes[register])
    minima = -np.log1p(-(min_hashes.T + 0.5) / 2**32) / RATE
    registers = np.zeros((len(sizes), register_count), np.uint16)
    registers[is_nonempty] = np.floor(1 - np.log(minima) / np.log(BASE)).clip(
        0, TOP_LEVEL
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


@dataclass(frozen=True)
class RegisterComparison:
    """Register comparison counts between a query set and several other sets, with one row per pair."""

    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    # Size of the query set divided by the sum of both set sizes.
    share: np.ndarray

    @classmethod
    def of(
        cls,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ) -> Self:
        higher = (registers > other_registers).sum(axis=1, keepdims=True)
        lower = (registers < other_registers).sum(axis=1, keepdims=True)
        return cls(
            higher,
            lower,
            len(registers) - higher - lower,
            size / (size + other_sizes[:, np.newaxis]),
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed counts given a Jaccard similarity."""

        def exceedance_probability(share: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(share - (1 - share) * similarity, _EPSILON)
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_higher = exceedance_probability(self.share)
        p_lower = exceedance_probability(1 - self.share)
        p_equal = np.maximum(1 - p_higher - p_lower, _EPSILON)
        return (
            self.higher * np.log(p_higher)
            + self.lower * np.log(p_lower)
            + self.equal * np.log(p_equal)
        )

    def estimate(self) -> np.ndarray:
        """Return joint maximum-likelihood similarity estimates, bounded by the set sizes, as a column vector."""
        min_share = np.minimum(self.share, 1 - self.share)
        similarities = min_share / (1 - min_share) * _LIKELIHOOD_GRID
        return np.take_along_axis(
            similarities,
            self.log_likelihood(similarities).argmax(axis=1, keepdims=True),
            1,
        )
