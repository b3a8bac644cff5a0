"""Star schema queries that join the fact table only to the dimensions they reference."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.functions.numbers import sum_columns
from starmart.operators.joins import lookup
from starmart.runtime.scratch import materialize

# Maps each dimension name to the columns or aliased expressions to select from it.
Attributes = Mapping[str, Sequence[ColumnOrName]]


@dataclass(frozen=True)
class Star:
    """A fact table with additive `measures`, and its `dimensions` by name.

    `keys` maps each dimension to the columns that uniquely identify its rows. The fact table's
    foreign keys use the same column names.
    """

    fact: DataFrame
    measures: Sequence[str]
    dimensions: Mapping[str, DataFrame]
    keys: Mapping[str, Sequence[str]]
    is_summary: bool = False

    def where(self, dimension: str, condition: Column) -> Star:
        """Filter to the fact rows whose matching dimension row satisfies `condition`."""
        return self._filtered(dimension, condition, "semi")

    def where_labelled(self, dimension: str, values: Mapping[str, Any]) -> Star:
        """Filter to the fact rows that `totals` groups under these dimension attribute values."""
        matches = reduce(
            and_, (F.col(name).eqNullSafe(value) for name, value in values.items())
        )
        if any(value is not None for value in values.values()):
            return self._filtered(dimension, matches, "semi")
        # Unmatched fact rows also have null attributes, so use an anti join to keep them.
        return self._filtered(dimension, ~matches, "anti")

    def totals(
        self, by: Attributes, count_distinct: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Sum the measures by dimension attributes, grouping unmatched fact rows under null.

        `count_distinct` maps an output column to a dimension whose distinct keys are counted,
        including null. The fact table is pre-aggregated by key, so hot keys don't skew the joins.
        """
        count_distinct = count_distinct or {}
        keys = self._keys_of([*by, *count_distinct.values()])
        df = (
            self.fact
            if self.is_summary
            else self.fact.groupBy(keys).agg(*sum_columns(*self.measures))
        )
        group_cols = []
        for dimension, exprs in by.items():
            dim_df, attribute_names = self._describe(dimension, exprs)
            df = df.join(dim_df, self._keys_of([dimension]), "left")
            group_cols += attribute_names
        distinct_counts = [
            F.count_distinct(F.struct(*self.keys[dimension])).alias(output_col)
            for output_col, dimension in count_distinct.items()
        ]
        return df.groupBy(group_cols).agg(
            *sum_columns(*self.measures), *distinct_counts
        )

    def details(self, columns: Sequence[str], attributes: Attributes) -> DataFrame:
        """Return individual fact rows with the given `columns` and dimension `attributes`.

        Intended for drilling down after `where`. The filtered fact rows are materialized first,
        because a lookup against a large dimension scans them more than once.
        """
        keys = [key for key in self._keys_of(attributes) if key not in columns]
        materialized = replace(
            self, fact=materialize(self.fact.select(*columns, *keys))
        )
        return materialized.labelled(columns, attributes)

    def labelled(
        self, columns: Sequence[ColumnOrName], attributes: Attributes
    ) -> DataFrame:
        """Join dimension attributes like `details`, without materializing the fact rows first."""
        df = self.fact
        dim_cols = []
        for dimension, exprs in attributes.items():
            dim_df, attribute_names = self._describe(dimension, exprs)
            df = lookup(df, dim_df, self.keys[dimension])
            dim_cols += attribute_names
        return df.select(*columns, *dim_cols)

    def summaries(self, *grains: Sequence[str]) -> list[Star]:
        """Build an aggregated star per grain (list of dimension names) in one fact table scan."""
        grouping_sets = list(map(self._keys_of, grains))
        all_keys = self._keys_of(dimension for grain in grains for dimension in grain)
        grouped = self.fact.groupingSets(grouping_sets, *all_keys)
        aggregated = materialize(
            grouped.agg(*sum_columns(*self.measures), F.grouping_id().alias("_grain"))
        )

        def build_summary(keys: list[str]) -> Star:
            grouping_id = sum(
                1 << bit for bit, key in enumerate(all_keys[::-1]) if key not in keys
            )
            fact = aggregated.where(F.col("_grain") == grouping_id).select(
                *keys, *self.measures
            )
            return replace(self, fact=fact, is_summary=True)

        return list(map(build_summary, grouping_sets))

    def _filtered(self, dimension: str, condition: Column, how: str) -> Star:
        join_keys = self._keys_of([dimension])
        dim_df = self.dimensions[dimension].where(condition).select(join_keys)
        return replace(
            self, fact=lookup(self.fact, dim_df, join_keys, how, measure=True)
        )

    def _describe(
        self, dimension: str, exprs: Sequence[ColumnOrName]
    ) -> tuple[DataFrame, list[str]]:
        """Select a dimension's keys and `exprs`, returning the DataFrame and attribute names."""
        dim_df = self.dimensions[dimension].select(*self.keys[dimension], *exprs)
        return dim_df, dim_df.columns[len(self.keys[dimension]) :]

    def _keys_of(self, dimensions: Iterable[str]) -> list[str]:
        return list(
            dict.fromkeys(
                key for dimension in dimensions for key in self.keys[dimension]
            )
        )
