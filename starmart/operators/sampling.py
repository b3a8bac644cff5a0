"""Deterministic sampling by hashing a unique key.

`rand()` and `DataFrame.sample` depend on how the input is partitioned. Hashing selects the
same rows for the same seed on any cluster and after any retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BITS = 53


def sample_count(df: DataFrame, key: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample exactly `n` rows uniformly without replacement, or all rows if there are fewer."""
    return df.orderBy(_sampling_hash(key, seed), *key).limit(n)


def sample_fraction(
    df: DataFrame, key: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Return a Bernoulli sample that includes each row with probability `fraction`."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    return df.where(_sampling_hash(key, seed) < int(fraction * 2**_HASH_BITS))


def _sampling_hash(key: Sequence[str], seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 64 - _HASH_BITS)
