"""Arithmetic helpers and deterministic random values derived only from a row key and a seed.

Unlike ``rand``, these values are stable across repartitioning and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def smoothed_ratio(numerator: Column, denominator: Column, epsilon: float) -> Column:
    """Compute a ratio, adding ``epsilon`` to the non-negative denominator to avoid division by zero."""
    return numerator / (denominator + epsilon)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning zero instead of null for a group with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sql_double(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def seeded_hash(key: Sequence[Column | str], seed: int, stream: str) -> Column:
    """Return a seeded 64-bit hash of the key. Different ``stream`` names give independent values."""
    return F.xxhash64(F.lit(seed), F.lit(stream), *key)


def seeded_uniform(key: Sequence[Column | str], seed: int, stream: str) -> Column:
    """Return a uniform sample in [0, 1) for each key."""
    return F.shiftrightunsigned(
        seeded_hash(key, seed, stream), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)


def seeded_normal(key: Sequence[Column | str], seed: int, stream: str) -> Column:
    """Return a standard normal sample for each key, using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(1 - seeded_uniform(key, seed, f"{stream} radius")))
    return radius * F.cos(2 * math.pi * seeded_uniform(key, seed, f"{stream} angle"))
