"""SetSketch (Ertl, 2021): a compact sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates an ascending, exponentially spaced sequence of values, each assigned to a random
register. A register stores the minimum value ``x`` assigned to it, quantized to ``floor(1 - log_b x)``.
"""

from __future__ import annotations

import numpy as np

from kinfold.llm.words import GOLDEN_GAMMA, mix64, counts_to_run_ids

REGISTERS = 256
BASE = 1.001
# With these parameters, 16-bit registers support sets of 1 to 10^18 elements.
RATE = 20.0
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max


def sketch_sets(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of registers per set, all zeros for an empty set.

    ``hashes`` holds the concatenated 64-bit element hashes of all sets.
    """
    minima = np.full((len(sizes), REGISTERS), np.inf)
    set_ids = counts_to_run_ids(sizes)
    last_values = np.zeros(len(hashes))
    n_draws = 0
    while len(set_ids):
        steps = np.arange(n_draws + 1, n_draws + 2 + n_draws // 3, dtype=np.uint64)
        bits = mix64(steps[:, None] * GOLDEN_GAMMA + hashes)
        gaps = -np.log(((bits >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53)
        values = last_values + np.cumsum(gaps, axis=0)
        register_indices = set_ids * REGISTERS + (bits & np.uint64(REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), values.ravel())
        # Drop an element once its values are too large to update any register of its set.
        active = values[-1] < minima.max(axis=1)[set_ids]
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_values = values[-1][active]
        n_draws = n_draws + len(steps)
    quantized = np.floor(1 - np.log(minima / (RATE * REGISTERS)) / np.log(BASE))
    return np.clip(quantized, 0, _MAX_REGISTER_VALUE).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false negative rate at ``threshold`` is at most ``miss_rate``."""
    widths = [
        width
        for width in range(1, REGISTERS + 1)
        if (1 - threshold**width) ** (REGISTERS // width) <= miss_rate
    ]
    return max(widths, default=1)


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for pairs of sketches with known set sizes.

    Uses the number of registers that are greater on each side, which is more informative than the number
    of equal registers.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._greater = (left > right).sum(axis=1)
        self._less = (left < right).sum(axis=1)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity``, up to a constant."""
        u, v = self._left_share, 1 - self._left_share
        p_greater, p_less = (
            -np.log1p(-np.maximum(diff_fraction, 1e-12) * (BASE - 1) / BASE)
            / np.log(BASE)
            for diff_fraction in (u - v * similarity, v - u * similarity)
        )
        n_equal = REGISTERS - self._greater - self._less
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + n_equal * np.log1p(-p_greater - p_less)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity by bisecting on the slope of the concave log-likelihood."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(12):
            mid = (low + high) / 2
            is_increasing = self.log_at(mid + 1e-6) > self.log_at(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return high

    def may_reach(self, threshold: float, min_ratio: float) -> np.ndarray:
        """Return whether a similarity >= ``threshold`` is feasible and has a likelihood ratio >= ``min_ratio``."""
        mle = self.estimate()
        is_plausible = (mle >= threshold) | (
            self.log_at(threshold) - self.log_at(mle) >= np.log(min_ratio)
        )
        return is_plausible & (self._highest >= threshold - 1e-12)
