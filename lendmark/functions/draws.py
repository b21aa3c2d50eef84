"""Seeded random draws as column expressions.

A draw is a 64-bit hash of (seed, field name, row key...) mapped to [0, 1):
it depends only on its inputs, never on partitioning, row order or retries, so
a generated table is reproducible on any cluster.  Each field uses its own name
in the hash, which makes the draws of different fields independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_SCALE = float(1 << 53)


def uniform(seed: int, field: str, *keys: Column) -> Column:
    """A uniform double in [0, 1)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *keys)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(_SCALE)


def uniform_between(low: Column | float, high: Column | float, seed: int, field: str, *keys: Column) -> Column:
    """A uniform double in [low, high]."""
    lo = low if isinstance(low, Column) else F.lit(float(low))
    hi = high if isinstance(high, Column) else F.lit(float(high))
    return lo + uniform(seed, field, *keys) * (hi - lo)


def integer_between(low: int, high: int, seed: int, field: str, *keys: Column) -> Column:
    """A uniform integer in [low, high], both ends included."""
    span = high - low + 1
    return (F.lit(low) + F.floor(uniform(seed, field, *keys) * F.lit(span))).cast("int")


def choice(values: Sequence[str], seed: int, field: str, *keys: Column) -> Column:
    """One of ``values``, each equally likely."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = F.floor(uniform(seed, field, *keys) * F.lit(len(values))).cast("int") + F.lit(1)
    return F.element_at(arr, idx)


def capitals(min_len: int, max_len: int, seed: int, field: str, *keys: Column) -> Column:
    """A word of ``min_len`` to ``max_len`` upper-case ASCII letters."""
    length = integer_between(min_len, max_len, seed, field + ":length", *keys)
    letters = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.chr(F.lit(65) + F.floor(uniform(seed, field, *keys, i) * F.lit(26)).cast("int")),
    )
    return F.array_join(letters, "")
