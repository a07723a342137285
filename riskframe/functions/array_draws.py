"""Vectorised hashing and deterministic sampling for use on executors. Different streams are independent."""

import math

import numpy as np

# Increment, shifts and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_FINAL_SHIFT = 31

# Inverse CDF lookup table for the Poisson distribution with mean 1.
_QUANTILE_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_QUANTILES = _POISSON_CDF.searchsorted(
    (np.arange(2**_QUANTILE_BITS) + 0.5) / 2**_QUANTILE_BITS
).astype(np.int8)


def bootstrap_counts(hashes: np.ndarray, stream: int) -> np.ndarray:
    """Return each row's count in one bootstrap resample, using Poisson(1) so rows can be sampled independently."""
    return _POISSON_QUANTILES.take(
        (splitmix64(hashes, stream) >> (64 - _QUANTILE_BITS)).view(np.int64)
    )


def splitmix64(values: np.ndarray, stream: int = 0) -> np.ndarray:
    """Return an unsigned hash of each 64-bit value. Distinct values never collide within a stream."""
    state = values.view(np.uint64) + (stream + 1) * _INCREMENT % 2**64
    for shift, multiplier in _MIXING_STEPS:
        state ^= state >> shift
        state *= multiplier
    return state ^ (state >> _FINAL_SHIFT)
