"""Quarantine rows that fail data quality checks, along with the rows that depend on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.checks import Check, broken_rules
from starmart.operators.joins import lookup, split_by_bloom_filter
from starmart.runtime.scratch import materialize

OWN, INHERITED = "own", "inherited"

# Limit by row count, because violations are tens of times smaller on disk than when broadcast.
MAX_BROADCAST_FAULTS = 100_000


def find_violations(
    rows: DataFrame,
    key: Sequence[str],
    checks: Sequence[Check],
    parents: Mapping[str, DataFrame],
    invalid_parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the `key`, `rule` and `cause` of every violation, materialized to shared storage.

    The cause is "own" if the row fails a check against the unfiltered tables, and "inherited" if
    its foreign key references a row in `invalid_parents`.
    """
    checks_by_name = {
        f"{check.column_name} {check.check_type}": check for check in checks
    }
    row_rules = {name: check for name, check in checks_by_name.items() if check.rule}
    rule_violations_df = broken_rules(
        rows.withColumn("_key", F.struct(*key)), "_key", row_rules
    )
    violation_dfs = [
        rule_violations_df.select(
            "record_id.*", F.col("rule").cast("string"), F.lit(OWN).alias("cause")
        )
    ]

    for name, check in checks_by_name.items():
        if check.rule:
            continue
        columns = list(check.columns)
        non_null_df = (
            rows.where(check.scope).select(*dict.fromkeys([*key, *columns])).dropna()
        )
        if check.is_uniqueness:
            duplicate_keys_df = (
                non_null_df.groupBy(columns)
                .count()
                .where(F.col("count") > 1)
                .drop("count")
            )
            duplicates_df = lookup(
                non_null_df, materialize(duplicate_keys_df), columns, "semi"
            )
            violation_dfs.append(flag_violations(duplicates_df, key, name, OWN))
            continue
        parent, parent_key = check.parent
        parent_keys_df = parents[parent].select(parent_key).toDF(*columns)
        violation_dfs.append(
            flag_violations(
                lookup(non_null_df, parent_keys_df, columns, "anti"), key, name, OWN
            )
        )
        if parent in invalid_parents:
            invalid_keys_df = invalid_parents[parent].select(parent_key).toDF(*columns)
            dependents_df = lookup(non_null_df, invalid_keys_df, columns, "semi")
            violation_dfs.append(
                flag_violations(dependents_df, key, f"{parent} quarantined", INHERITED)
            )
    return materialize(reduce(DataFrame.unionByName, violation_dfs))


def flag_violations(
    rows: DataFrame, key: Sequence[str], rule: str, cause: str
) -> DataFrame:
    """Return one violation record per row with the given `rule` and `cause`."""
    return rows.select(*key, F.lit(rule).alias("rule"), F.lit(cause).alias("cause"))


def quarantine_rows(
    rows: DataFrame, key: Sequence[str], violations_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the quarantined rows with their `cause` and `broken_rules`.

    A small set of violations is broadcast. Otherwise, a Bloom filter selects the rows that may
    have a violation, and only those are shuffled, once for both outputs.
    """
    summary_df = violations_df.groupBy(*key).agg(
        F.when(F.bool_or(F.col("cause") == OWN), OWN)
        .otherwise(INHERITED)
        .alias("cause"),
        F.sort_array(F.collect_set("rule")).alias("broken_rules"),
    )
    if violations_df.count() <= MAX_BROADCAST_FAULTS:
        valid_df = rows.join(F.broadcast(violations_df), list(key), "anti")
        return valid_df, rows.join(F.broadcast(summary_df), list(key))

    candidates_df, known_valid_df = split_by_bloom_filter(rows, violations_df, key[0])
    summary_df = summary_df.select(
        *key, F.struct("cause", "broken_rules").alias("_verdict")
    )
    flagged_df = materialize(
        candidates_df.join(summary_df.hint("merge"), list(key), "left")
    )
    has_violation = F.col("_verdict").isNotNull()
    valid_df = (
        flagged_df.where(~has_violation).drop("_verdict").unionByName(known_valid_df)
    )
    return valid_df, flagged_df.where(has_violation).select("*", "_verdict.*").drop(
        "_verdict"
    )
