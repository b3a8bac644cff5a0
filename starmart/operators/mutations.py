"""INSERT, UPDATE, DELETE and ALTER as DataFrame transforms.

Chain them and pass the chain to `StoredTable.rewrite` to write all changes in one pass. As in
SQL, a condition that evaluates to null does not match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

INSERTED = "inserted"
DUPLICATE_KEY = "duplicate_key"
NOT_UNIQUE = "not_unique"


def add_column(df: DataFrame, name: str, default: Any) -> DataFrame:
    """Add a column, backfilling existing rows with `default`."""
    if name in df.columns:
        raise ValueError(f"Column {name!r} already exists")
    return df.withColumn(name, F.lit(default))


def rename_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename a column. Unlike `withColumnRenamed`, raise on a missing or conflicting name."""
    if old_name not in df.columns or new_name in df.columns:
        raise ValueError(
            f"Cannot rename {old_name!r} to {new_name!r} among {df.columns}"
        )
    return df.withColumnRenamed(old_name, new_name)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Update matching rows. Assignments read pre-update values and preserve column types."""
    return df.withColumns(
        {
            name: F.when(
                condition, _assignment_cast(value, df.schema[name].dataType)
            ).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows that match the condition."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def with_defaults(
    df: DataFrame, target_schema: StructType, defaults: Mapping[str, Any]
) -> DataFrame:
    """Add the `target_schema` columns missing from `df`, filled with their default or null."""
    missing_fields = [field for field in target_schema if field.name not in df.columns]
    return df.withColumns(
        {
            field.name: _assignment_cast(defaults.get(field.name), field.dataType)
            for field in missing_fields
        }
    )


def validate_inserts(
    df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    sequence: str,
    constraints: Mapping[str, Column],
) -> DataFrame:
    """Add the `outcome` each row would have if all rows were inserted in `sequence` order.

    The outcome is the name of the first constraint that evaluates to false, else "duplicate_key"
    if the key is in `existing_df` or a previously inserted row, else "inserted". `sequence` must
    be unique.
    """
    violations = [F.when(~condition, name) for name, condition in constraints.items()]
    checked_df = df.withColumn(
        "outcome", F.coalesce(*violations, F.lit(None).cast("string"))
    )
    return _accept_first_per_key(checked_df, existing_df, key, sequence, DUPLICATE_KEY)


def enforce_unique(
    validated_df: DataFrame,
    existing_df: DataFrame,
    columns: Sequence[str],
    sequence: str,
) -> DataFrame:
    """Change "inserted" to "not_unique" where `columns` duplicate an existing or earlier row.

    As in SQL, nulls never conflict. `validated_df` comes from `validate_inserts` and must contain
    each key only once; otherwise, rejecting a row here would have to free its key for a later row.
    """
    all_non_null = reduce(and_, (F.col(name).isNotNull() for name in columns))
    needs_check = (F.col("outcome") == INSERTED) & all_non_null
    pending_df = validated_df.withColumn(
        "outcome", F.when(~needs_check, F.col("outcome"))
    )
    return _accept_first_per_key(pending_df, existing_df, columns, sequence, NOT_UNIQUE)


def _accept_first_per_key(
    df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    sequence: str,
    reject_reason: str,
) -> DataFrame:
    """Resolve rows with a null `outcome`: accept the first per new key and reject the rest."""
    # Aggregate by key and join back on the sequence column to avoid skew from hot keys.
    accepted_df = (
        df.where(F.col("outcome").isNull())
        .groupBy(*key)
        .agg(F.min(sequence).alias("_first"))
        .join(existing_df, list(key), "anti")
        .select(F.col("_first").alias(sequence), F.lit(INSERTED).alias("_accepted"))
    )
    outcome = F.coalesce("outcome", "_accepted", F.lit(reject_reason))
    return (
        df.join(accepted_df, sequence, "left")
        .withColumn("outcome", outcome)
        .select(df.columns)
    )


def _assignment_cast(value: Any, column_type: DataType) -> Column:
    """Cast with SQL assignment semantics, rounding where Spark's integer cast would truncate."""
    value = F.lit(value)
    return (F.round(value) if isinstance(column_type, IntegralType) else value).cast(
        column_type
    )
