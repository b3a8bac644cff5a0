"""Surrogate keys hashed from natural keys, so fact tables need no dimension lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column

# Sentinel for a null natural key. It matches no dimension row.
PLACEHOLDER_KEY = "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def nullable_key(natural_key: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the key as a string, keeping nulls for optional foreign keys."""
    return F.md5(as_column(natural_key).cast("string"))


def surrogate_key(key_col: ColumnOrName, *other_cols: ColumnOrName) -> Column:
    """Build a non-null key, so a missing required value fails a referential integrity check.

    Each column of a composite key is hashed separately first, so ('a-', 'b') does not collide
    with ('a', '-b').
    """
    hashes = [
        F.coalesce(nullable_key(c), F.lit(PLACEHOLDER_KEY))
        for c in (key_col, *other_cols)
    ]
    return F.md5(F.concat(*hashes)) if other_cols else hashes[0]
