"""Deterministic pseudo-random numbers derived by hashing a row's key.

Unlike `rand()`, the results are independent of row order, file layout and task retries.
"""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Cumulative Poisson(1) probabilities of 0 to 15; the remaining tail mass is below 1e-13.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))
# For each CDF value, the smallest unsigned `draw` whose `uniform` is at least that value.
_POISSON_HASH_THRESHOLDS = [
    np.uint64(math.ceil(cdf * 2**53) << 11) for cdf in _POISSON_CDF
]
# The five XXH64 prime constants.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_XXHASH_PRIME_5 = 0x27D4EB2F165667C5


def draw(seed: int | str, *key: Column | str) -> Column:
    """Hash the seed and key to a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(str(seed)), *key)


def uniform(seed: int | str, *key: Column | str) -> Column:
    """Hash the seed and key to a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(draw(seed, *key), 11) / float(2**53)


def bootstrap_count(seed: int | str, *key: Column | str) -> Column:
    """Return a row's count in a Poisson bootstrap sample (about n of n rows, with replacement)."""
    uniform_value = uniform(seed, *key)
    return F.size(
        F.filter(F.lit(np.array(_POISSON_CDF)), lambda cdf: cdf <= uniform_value)
    )


def is_out_of_bag(seed: int | str, *key: Column | str) -> Column:
    """Return whether `bootstrap_count` is zero."""
    return uniform(seed, *key) < _POISSON_CDF[0]


def draw_numpy(seed_hash: int, keys: np.ndarray) -> np.ndarray:
    """Compute unsigned `draw(seed, key)` for bigint keys, where `seed_hash` is `draw(seed)`."""
    hashes = keys.view(np.uint64) * _PRIME_2
    _rotate_bits(hashes, 31)
    hashes *= _PRIME_1
    hashes ^= np.uint64((seed_hash + _XXHASH_PRIME_5 + 8) % 2**64)
    _rotate_bits(hashes, 27)
    hashes *= _PRIME_1
    hashes += _PRIME_4
    for shift, prime in ((33, _PRIME_2), (29, _PRIME_3)):
        hashes ^= hashes >> shift
        hashes *= prime
    hashes ^= hashes >> 32
    return hashes


def bootstrap_count_numpy(seed_hash: int, keys: np.ndarray) -> np.ndarray:
    """Compute `bootstrap_count` in NumPy, which avoids storing a count per row and sample."""
    hashes = draw_numpy(seed_hash, keys)
    counts = np.zeros(len(keys), np.uint8)
    for threshold in _POISSON_HASH_THRESHOLDS:
        if not (meets_threshold := hashes >= threshold).any():
            break
        counts += meets_threshold.view(np.uint8)
    return counts


def is_in_bag_numpy(seed_hash: int, keys: np.ndarray) -> np.ndarray:
    """Return whether `bootstrap_count_numpy` is greater than zero."""
    return draw_numpy(seed_hash, keys) >= _POISSON_HASH_THRESHOLDS[0]


def _rotate_bits(values: np.ndarray, shift: int) -> None:
    high_bits = values >> (64 - shift)
    values <<= shift
    values |= high_bits
