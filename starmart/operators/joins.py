"""Skew-tolerant many-to-one joins that broadcast only tables known to be small."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import hot_key_filter
from starmart.runtime.scratch import materialize
from starmart.runtime.sizes import get_broadcast_threshold, estimate_size_bytes

# Tables up to this size are broadcast even when automatic broadcast joins are disabled.
ALWAYS_SMALL_BYTES = 512 * 1024

# Maximum Bloom filter size in 64-bit words: a 3% false positive rate at 8 million keys.
MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4


def is_small(table: DataFrame, *, measure: bool = False) -> bool:
    """Whether Spark's estimate of the table is within `spark.sql.autoBroadcastJoinThreshold`.

    The estimate of a filtered or joined table is far too high. With `measure`, a table that
    looks too large is computed once to learn its real size.
    """
    threshold = max(get_broadcast_threshold(table.sparkSession), ALWAYS_SMALL_BYTES)
    if estimate_size_bytes(table) <= threshold:
        return True
    if not measure:
        return False
    size_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= threshold


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; otherwise let Spark pick the strategy."""
    return F.broadcast(table) if is_small(table, measure=True) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    measure: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has at most one row per join key.

    A small table is broadcast. Otherwise, rows with hot keys use a broadcast join against just
    those keys, and only the remaining rows are shuffled. In that case `rows` is read three times,
    so it should be a scan or similarly cheap to recompute.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup is an inner, left, semi or anti join, not {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(table, measure=measure):
        return rows.join(F.broadcast(table), join_keys, how)
    is_hot_key = hot_key_filter(rows, join_keys)
    if is_hot_key is None:
        return rows.join(table, join_keys, how)
    hot_joined_df = rows.where(is_hot_key).join(
        F.broadcast(table.where(is_hot_key)), join_keys, how
    )
    return (
        rows.where(~is_hot_key).join(table, join_keys, how).unionByName(hot_joined_df)
    )


def full_outer_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run a `lookup` that also keeps the unmatched rows of `table`.

    Spark can neither broadcast a full outer join nor split its skewed partitions.
    """
    unmatched_df = table.join(rows.select(key).distinct(), key, "anti")
    return lookup(rows, table, key).unionByName(unmatched_df, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in `table` and those whose key definitely is not.

    The table's keys are broadcast as a Bloom filter of bounded size, so neither output is
    shuffled. Exceeding the filter's capacity only adds false positives to the first output,
    which needs an exact join to confirm its matches.
    """
    key_count = table.agg(F.approx_count_distinct(key)).first()[0]
    word_count = min(key_count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType))
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % word_count
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.expr("1L"), offset.cast("int"))
        for offset in bit_offsets
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

    bloom_df = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_marks")
    )
    joined_df = rows.join(
        F.broadcast(materialize(bloom_df)), word_index == F.col("_word"), "left"
    )
    may_match = F.col("_marks").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined_df.where(condition).drop("_word", "_marks")
        for condition in (may_match, ~may_match)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
