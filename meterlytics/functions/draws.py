"""Repeatable uniform draws.

A draw is a hash of its identity (seed, purpose, meter keys, week, path, step), so a
forecast does not depend on partitioning, on batch order, or on which other meters
are in the input, and the same seed always gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A draw function maps the identity columns of one draw to a double in [0, 1).
DrawFn = Callable[..., Column]

# Many draws of one series at once: an array in [0, 1) of the shape asked for, from the series' number.
PathDrawFn = Callable[[int, tuple[int, ...]], np.ndarray]

_MANTISSA_BITS = 53


def hashed_uniform(seed: int) -> DrawFn:
    """Draws from the top 53 bits of a 64-bit xxHash of the draw's identity."""

    def draw(*identity: Column) -> Column:
        h = F.xxhash64(F.lit(seed), *identity)
        top = F.shiftrightunsigned(h, 64 - _MANTISSA_BITS)
        return top.cast("double") / F.lit(float(2**_MANTISSA_BITS))

    return draw


def constant_draw(value: float) -> DrawFn:
    """Every draw equals ``value``; for hand-checked scenarios."""

    def draw(*identity: Column) -> Column:
        return F.lit(float(value))

    return draw


def hashed_paths(seed: int) -> PathDrawFn:
    """Draws from the top 53 bits of a 64-bit mix of the seed, the series' number and the place in the array."""

    def mixed(z: np.ndarray) -> np.ndarray:
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))

    def draw(series: int, shape: tuple[int, ...]) -> np.ndarray:
        start = mixed(np.array([series], np.int64).view(np.uint64) ^ mixed(np.array([seed], np.int64).view(np.uint64)))
        places = np.arange(1, np.prod(shape) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed(start + places) >> np.uint64(64 - _MANTISSA_BITS)) / 2.0**_MANTISSA_BITS).reshape(shape)

    return draw


def constant_paths(value: float) -> PathDrawFn:
    """Every draw equals ``value``; for hand-checked scenarios."""
    return lambda series, shape: np.full(shape, value)
