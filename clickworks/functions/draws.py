"""Seeded pseudo-random draws as column expressions.

A draw is a 64-bit xxHash of (seed, row key, purpose, indices) mapped to [0, 1). Draws
depend only on their inputs, so a recomputed task reproduces them exactly and the
same seed always gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, key: Column, purpose: str, *index: Column) -> Column:
    """A uniform double in [0, 1)."""
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), key, F.lit(purpose), *index)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, key: Column, purpose: str, low: int, high: int, *index: Column) -> Column:
    """A uniform integer in [low, high]."""
    span = high - low + 1
    return (F.floor(uniform(seed, key, purpose, *index) * F.lit(span)) + F.lit(low)).cast("int")


def shuffled(items: Column, seed: int, key: Column, purpose: str) -> Column:
    """The array in a uniformly random order (sorting by independent uniform keys)."""
    keyed = F.transform(
        items, lambda x, i: F.struct(uniform(seed, key, purpose, i).alias("k"), x.alias("v"))
    )
    return F.transform(F.array_sort(keyed), lambda s: s["v"])
