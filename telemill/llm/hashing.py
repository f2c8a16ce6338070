"""Polynomial rolling hashes modulo 2**64, for hashing any slice of a sequence in constant time."""

from __future__ import annotations

import math

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    # SplitMix64 finalizer.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def powers(base: int, count: int) -> np.ndarray:
    """Return `base` raised to the powers 0 through `count` - 1, modulo 2**64."""
    block_size = math.isqrt(count) + 1
    exponents = np.arange(block_size, dtype=np.uint64)
    high_powers = np.uint64(pow(base, block_size, 1 << 64)) ** exponents
    low_powers = np.uint64(base) ** exponents
    return np.multiply.outer(high_powers, low_powers).ravel()[:count]


def prefix_hashes(values: np.ndarray, base: int = BASE) -> np.ndarray:
    """Return the hash of every prefix. The hash of `values[a:b]` is `prefix[b] - prefix[a] * base ** (b - a)`."""
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.multiply(powers(pow(base, -1, 1 << 64), len(values)), values, out=prefix[1:])
    np.cumsum(prefix, out=prefix)
    prefix *= powers(base, len(prefix))
    return prefix


def slice_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a well-mixed hash of each slice `values[start:end]`."""
    prefix = prefix_hashes(values)
    lengths = ends - starts
    multipliers = powers(BASE, lengths.max(initial=0) + 1)[lengths]
    return mix64(
        prefix[ends] - prefix[starts] * multipliers + lengths.astype(np.uint64)
    )


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of every complete sliding window of `window_size` values."""
    prefix = prefix_hashes(values)
    return prefix[window_size:] - prefix[:-window_size] * np.uint64(
        pow(BASE, window_size, 1 << 64)
    )
