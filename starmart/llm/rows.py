"""Column expressions and DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.runtime.scratch import materialize

MAX_LONG = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def id_nulls_last() -> Column:
    """Return `doc_id` as a long, replacing nulls with `MAX_LONG` so they sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_LONG))


def wrap_with_identity(documents: DataFrame) -> DataFrame:
    """Key documents by `id, text_hash`, nesting their columns in `row` to avoid name collisions."""
    key_columns = id_nulls_last().alias("id"), F.xxhash64("text").alias("text_hash")
    return documents.select(*key_columns, F.struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the `row` struct, adding `new_columns` or replacing fields of the same name."""
    row = F.col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def to_hex(value: Column) -> Column:
    """Format the 64 bits of a long as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def uniform_hash(*columns: ColumnOrName) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows to shared storage and return them with the count from the file footers."""
    materialized = materialize(rows)
    return materialized, materialized.count()


def bounded_sample(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest key hashes, sorting only about twice as many."""
    key_hash = uniform_hash(*keys)
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return rows.where(key_hash < fraction).orderBy(key_hash).limit(max_rows)
