"""SetSketch: a mergeable, locality-sensitive sketch with a joint estimator for Jaccard similarity.

The method is from Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Every
element draws an exponentially distributed value for each register, and each register stores the
minimum, quantized to a power of ``BASE``. The probability that two sets have equal values in a
register approximates their Jaccard similarity.
"""

from collections.abc import Sequence

import numpy as np

from playtrail.llm.hashing import GOLDEN_GAMMA, mix

# The paper's parameters for 2-byte registers: the quantization base and the rate of the exponential distribution.
BASE = 1.001
RATE = 20.0


def sketch(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Return one row of registers per array of 64-bit element hashes. An empty set gives all zeros.

    Each element draws values in ascending order with exponential spacing, assigning each to a random register.
    It stops once it can no longer lower any register's minimum, so most elements of a large set draw only once.
    """
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    minima = np.full((len(sets), n_registers), np.inf)
    last_values, n_draws = np.zeros(len(elements)), 0
    while len(elements):
        draw_indices = np.arange(n_draws, n_draws + n_draws // 2 + 1, dtype=np.uint64)
        random_bits = mix(elements + draw_indices[:, None] * GOLDEN_GAMMA)
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
        register_indices = (random_bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
        values = last_values - np.log(uniform).cumsum(axis=0) / (RATE * n_registers)
        np.minimum.at(
            minima.reshape(-1),
            (set_indices * n_registers + register_indices).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_values = values[-1][active]
        n_draws = n_draws + len(draw_indices)
    return (
        np.floor(1 - np.log(minima) / np.log(BASE))
        .clip(0, np.iinfo(np.uint16).max)
        .astype(np.uint16)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, giving the sketch of each pair's union."""
    return np.maximum(left, right)


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit LSH key per band of consecutive registers in each sketch."""
    banded = sketches.reshape(len(sketches), n_bands, -1)
    keys = mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    for register in range(banded.shape[2]):
        keys = mix(keys + banded[:, :, register])
    return keys.view(np.int64)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of sketch pairs. The sets must be non-empty and of known size."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self.higher = np.count_nonzero(left > right, axis=1)
        self.lower = np.count_nonzero(left < right, axis=1)
        self.equal = left.shape[1] - self.higher - self.lower
        self.left_share = left_sizes / (left_sizes + right_sizes)
        self.right_share = 1 - self.left_share

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the similarity, using the closed form for a base close to 1."""
        left_term = self.left_share**2 * (self.equal + self.lower)
        right_term = self.right_share**2 * (self.equal + self.higher)
        share_product = self.left_share * self.right_share
        sqrt_discriminant = np.sqrt(
            (left_term - right_term) ** 2
            + 4 * self.higher * self.lower * share_product**2
        )
        return (left_term + right_term - sqrt_discriminant) / (
            2 * (self.higher + self.lower + self.equal) * share_product
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the counts of higher, lower and equal registers."""
        prob_higher = _prob_register_greater(
            self.left_share - self.right_share * similarity
        )
        prob_lower = _prob_register_greater(
            self.right_share - self.left_share * similarity
        )
        outcomes = (
            (self.higher, prob_higher),
            (self.lower, prob_lower),
            (self.equal, 1 - prob_higher - prob_lower),
        )
        return sum(
            count * np.log(np.maximum(prob, np.finfo(float).tiny))
            for count, prob in outcomes
        )

    def may_reach(self, threshold: float, n_sigma: float = 5.0) -> np.ndarray:
        """Return whether similarity may reach ``threshold``, by a likelihood-ratio test at ``n_sigma`` standard deviations."""
        estimate = self.estimate()
        test_statistic = 2 * (
            self.log_likelihood(estimate) - self.log_likelihood(threshold)
        )
        return (estimate >= threshold) | (test_statistic <= n_sigma**2)


def _prob_register_greater(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is higher, given the fraction of the union unique to that set."""
    return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / np.log(BASE)
