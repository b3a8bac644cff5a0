"""Partition a sort order into similarly sized ranges so ordered operations can run per range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starmart.functions import ColumnOrName, as_column
from starmart.functions.text import quoted_name
from starmart.runtime.session import get_shuffle_partitions
from starmart.sources.files import LOSSLESS_JSON_OPTIONS
from starmart.sources.frames import create_dataframe

RANGES_PER_TASK = 4
MIN_ROWS_PER_RANGE = 10_000
MAX_ROWS_PER_RANGE = 2_000_000
MIN_CUTS, MAX_CUTS = 31, 16_383
SAMPLES_PER_BOUNDARY = 40


def sort_key(*columns: ColumnOrName) -> Column:
    """Build a struct that sorts by the given columns in ascending order with nulls last."""
    fields = []
    for index, column in enumerate(map(as_column, columns)):
        fields += [column.isNull().alias(f"n{index}"), column.alias(f"v{index}")]
    return F.struct(*fields)


def key_part(key: Column, index: int) -> Column:
    """Extract the value of the column at `index` from a `sort_key` struct."""
    return key[f"v{index}"]


@dataclass(frozen=True)
class Ranges:
    """Rows with a sort `_key` and a `_range` number that is non-decreasing in key order.

    Odd-numbered ranges contain only rows equal to one boundary in `cuts`. Frequent values become
    boundaries, so even-numbered ranges stay small. There are at most `2 * MAX_CUTS + 1` ranges.
    `in_cut_group` is true for all rows of groups that span multiple ranges, and possibly others.
    """

    rows: DataFrame
    in_cut_group: Column
    by: Sequence[str]
    cuts: Sequence[str]

    def around_cuts(self) -> DataFrame:
        """Return each boundary's group with the `_range` before, at and after it; reads no data."""
        indexed_boundaries = list(enumerate(self.cuts))
        boundaries_df = create_dataframe(
            self.rows.sparkSession, indexed_boundaries, "_number int, _cut string"
        )
        key = F.from_json("_cut", self.rows.schema["_key"].dataType)
        adjacent_ranges = F.sequence(2 * F.col("_number"), 2 * F.col("_number") + 2)
        group_cols = [
            key_part(key, index).alias(name) for index, name in enumerate(self.by)
        ]
        return boundaries_df.select(
            *group_cols, F.explode(adjacent_ranges).alias("_range")
        )


def split_into_ranges(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    row_count: int | None = None,
) -> Ranges:
    """Assign range numbers to `rows`, ordered by group and then by `order`.

    Boundaries are computed once from a bounded sample and embedded in the plan as literals.
    Unlike `repartitionByRange`, the assignment therefore depends only on the row itself and is
    deterministic across passes over the data and task retries. Pass `row_count` to skip the count
    used to size the sample.
    """
    keyed_df = rows.withColumn("_key", sort_key(*by, *order))
    group_hash = f"xxhash64({', '.join(['0', *map(quoted_name, by)])})"
    boundaries = dict(
        _sample_boundaries(
            keyed_df, F.expr(group_hash), row_count or keyed_df.count() or 1
        )
    )
    in_boundary_group = (
        f"{group_hash} IN ({', '.join(map(str, set(boundaries.values()))) or 'NULL'})"
    )
    return Ranges(
        _with_range_number(keyed_df, list(boundaries)),
        F.expr(in_boundary_group),
        by,
        list(boundaries),
    )


def _sample_boundaries(
    keyed_df: DataFrame, group_hash: Column, row_count: int
) -> list[Row]:
    """Return evenly spaced sample keys in ascending order, each as JSON with its group hash."""
    target_count = _boundary_count(
        row_count, get_shuffle_partitions(keyed_df.sparkSession)
    )
    step = min(max(row_count // target_count, 1), SAMPLES_PER_BOUNDARY)
    return (
        keyed_df.select("_key", group_hash.alias("group"))
        .sample(fraction=min(1.0, target_count * step / row_count), seed=0)
        .repartition(1)
        .sortWithinPartitions("_key")
        .where(F.monotonically_increasing_id() % step == step - 1)
        .select(F.to_json("_key", LOSSLESS_JSON_OPTIONS), "group")
        .take(MAX_CUTS)
    )


def _boundary_count(row_count: int, task_count: int) -> int:
    """Target a few ranges per task to balance load, within the range size and count limits."""
    range_size = row_count // (RANGES_PER_TASK * task_count)
    range_size = min(max(range_size, MIN_ROWS_PER_RANGE), MAX_ROWS_PER_RANGE)
    return min(max(row_count // range_size, MIN_CUTS), MAX_CUTS)


def _with_range_number(keyed_df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Add `_range`: twice the number of boundaries below `_key`, plus 1 if a boundary equals it.

    The binary search uses one projection per step, which Spark compiles. Each step includes only
    the boundaries it can reach, so every boundary appears in the plan once.
    """
    key = F.col("_key")
    search_index = F.col("_below")
    is_boundary = F.col("_tied")
    boundaries_type = ArrayType(keyed_df.schema["_key"].dataType)
    keyed_df = keyed_df.withColumns({"_below": F.lit(0), "_tied": F.lit(False)})
    for power in reversed(range(len(boundaries).bit_length())):
        candidates_json = ",".join(boundaries[2**power - 1 :: 2 ** (power + 1)])
        boundary = F.get(
            F.from_json(F.lit(f"[{candidates_json}]"), boundaries_type), search_index
        )
        branch_bit = F.when(boundary < key, 1).otherwise(0)
        keyed_df = keyed_df.withColumns(
            {
                "_below": search_index * 2 + branch_bit,
                "_tied": is_boundary | boundary.eqNullSafe(key),
            }
        )
    return keyed_df.withColumn(
        "_range", search_index * 2 + is_boundary.cast("int")
    ).drop("_below", "_tied")
