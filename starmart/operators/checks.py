"""Declarative data quality checks. A null value fails only `not_null` and `not_blank`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import zero_if_null
from starmart.functions.text import quoted_name, sql_literal
from starmart.operators.joins import is_small, lookup
from starmart.runtime.scratch import materialize
from starmart.sources.files import LOSSLESS_JSON_OPTIONS
from starmart.sources.frames import create_dataframe, create_empty_dataframe

CHECK_COLUMNS = ("model", "column_name", "check_type")


@dataclass(frozen=True)
class Check:
    """A table check: a row-level `rule`, a foreign key to `parent`, or otherwise uniqueness."""

    check_type: str
    column_name: str
    columns: tuple[str, ...] = ()
    rule: str | None = None
    parent: tuple[str, str] | None = None
    scope: str = "true"

    @property
    def is_uniqueness(self) -> bool:
        """Whether this is a uniqueness check on `columns`."""
        return not self.rule and not self.parent

    def only_where(self, condition: str) -> Check:
        """Return a copy of this check restricted to rows matching a SQL condition."""
        return replace(self, scope=condition)

    def reported_as(self, column_name: str) -> Check:
        """Return a copy of this check reported under a different column name."""
        return replace(self, column_name=column_name)


def satisfies(column: str, condition: str, check_type: str = "expression") -> Check:
    """Fail rows where a SQL condition is false. The condition may reference any column."""
    return Check(check_type, column, rule=condition)


def not_null(column: str) -> Check:
    """Fail rows whose value is null."""
    return satisfies(column, f"{quoted_name(column)} IS NOT NULL", "not_null")


def not_blank(column: str) -> Check:
    """Fail rows whose value is null, empty or only spaces, tabs and line breaks."""
    return satisfies(
        column, rf"coalesce({quoted_name(column)}, '') RLIKE '[^ \t\r\n]'", "not_blank"
    )


def accepted_values(column: str, values: Sequence[str | int]) -> Check:
    """Fail rows whose value is not in `values`."""
    values_sql = ", ".join(map(sql_literal, values))
    return satisfies(
        column, f"{quoted_name(column)} IN ({values_sql})", "accepted_values"
    )


def in_range(column: str, bounds: str) -> Check:
    """Fail rows whose value is outside `bounds`, such as ">= 0" or "BETWEEN 0 AND 1"."""
    return satisfies(column, f"{quoted_name(column)} {bounds}", "range")


def unique(*columns: str) -> Check:
    """Fail once for each duplicated value or combination of values."""
    return Check(
        "unique_combination" if columns[1:] else "unique", ",".join(columns), columns
    )


def primary_key_checks(column: str) -> list[Check]:
    """Return the uniqueness and not-null checks for a primary key column."""
    return [unique(column), not_null(column)]


def relationship(
    column: str, parent_model: str, parent_column: str | None = None
) -> Check:
    """Fail rows whose foreign key is missing from the parent table, comparing keys as strings."""
    parent = (parent_model, parent_column or column)
    return Check("relationships", column, (column,), parent=parent)


Suite = Mapping[str, Sequence[Check]]


class CheckRun:
    """The results of a suite, which maps each model name in `tables` to its checks.

    Uses one scan per table and a single shuffle, regardless of the number of checks. Each row
    emits an entry per check: keyed by value for uniqueness and relationship checks, and only on
    failure for row-level rules. Parent rows emit entries marking their keys as present. Entries
    are partially aggregated before the shuffle, so hot keys do not cause skew.
    """

    def __init__(self, tables: Mapping[str, DataFrame], suite: Suite):
        self._checks = dict(
            enumerate((model, check) for model in suite for check in suite[model])
        )
        parent_models = [
            check.parent[0] for _, check in self._checks.values() if check.parent
        ]
        self._tables = {model: tables[model] for model in (*suite, *parent_models)}
        self._findings = materialize(self._find_failures())

    def report(self) -> DataFrame:
        """Return one row per check with its `failures` count, including passing checks."""
        counts_df = self._findings.groupBy("check_no").agg(
            F.sum("failures").alias("failures")
        )
        report_df = self._listing().join(counts_df, "check_no", "left")
        return report_df.select(
            *CHECK_COLUMNS, zero_if_null("failures").alias("failures")
        )

    @property
    def failed(self) -> list[tuple[str, Check]]:
        """The failed checks as (model, check) pairs."""
        return [self._checks[check_no] for check_no in self._failed_numbers]

    def failing_rows(self) -> DataFrame:
        """Return one row per failed check and failing row, serialized as JSON in `record`.

        Only tables with a failed check are rescanned.
        """
        failed_models = dict.fromkeys(model for model, _ in self.failed)
        empty_df = create_empty_dataframe(
            self._findings.sparkSession, "check_no int, record string"
        )
        failing_df = reduce(
            DataFrame.unionByName, map(self._offenders, failed_models), empty_df
        )
        labeled_df = failing_df.join(F.broadcast(self._listing()), "check_no")
        return labeled_df.select(*CHECK_COLUMNS, "record")

    @cached_property
    def _failed_numbers(self) -> list[int]:
        failed_df = self._findings.select("check_no").distinct()
        return sorted(row.check_no for row in failed_df.collect())

    def _listing(self) -> DataFrame:
        """Return one row of metadata per declared check."""
        rows = [
            (check_no, model, check.column_name, check.check_type)
            for check_no, (model, check) in self._checks.items()
        ]
        schema = "check_no int, model string, column_name string, check_type string"
        return create_dataframe(self._findings.sparkSession, rows, schema)

    def _find_failures(self) -> DataFrame:
        """Count `failures` per check and failing `value`."""
        entries_df = reduce(DataFrame.unionByName, map(self._votes, self._tables))
        unique_check_nos = [
            check_no
            for check_no, (_, check) in self._checks.items()
            if check.is_uniqueness
        ]
        is_duplicate = F.sum("uses") > 1
        is_unmatched = F.min("uses") > 0
        failures = F.when(
            F.col("check_no").isin(unique_check_nos), is_duplicate.cast("bigint")
        )
        failures = failures.when(is_unmatched, F.sum("uses"))
        counts_df = entries_df.groupBy("check_no", "value").agg(
            failures.alias("failures")
        )
        return counts_df.where(F.col("failures") > 0)

    def _votes(self, model: str) -> DataFrame:
        """Return a model's check entries; `uses` is 1 for a checked row and 0 for a parent key."""

        def build_entry(
            check_no: int, condition: Column, value: Column, uses: int
        ) -> Column:
            fields = (
                F.lit(check_no).alias("check_no"),
                value.alias("value"),
                F.lit(uses).alias("uses"),
            )
            return F.when(condition, F.struct(*fields))

        entries = []
        for check_no, (check_model, check) in self._checks.items():
            if check_model == model and check.rule:
                entries.append(
                    build_entry(check_no, _violates_rule(check), F.lit(""), 1)
                )
            elif check_model == model:
                entries.append(
                    build_entry(
                        check_no, F.expr(check.scope), _key_text(*check.columns), 1
                    )
                )
            if check.parent and check.parent[0] == model:
                entries.append(
                    build_entry(check_no, F.lit(True), _key_text(check.parent[1]), 0)
                )
        return (
            self._tables[model]
            .select(F.inline(F.array(*entries)))
            .dropna(subset="value")
        )

    def _offenders(self, model: str) -> DataFrame:
        """Return a model's rows that violate a rule or have a failing key, once per failed check.

        Checks whose failing keys can be broadcast share one pass with no shuffle. Each remaining
        check uses its own lookup, which excludes null keys and handles hot keys separately.
        """
        source_df = joined_df = self._tables[model]
        failure_exprs, failing_dfs = [], []
        for check_no in self._failed_numbers:
            check_model, check = self._checks[check_no]
            if check_model != model:
                continue
            if check.rule:
                failure_exprs.append(F.when(_violates_rule(check), check_no))
                continue
            value_col = f"_bad_{check_no}"
            key = _key_text(*check.columns)
            bad_keys_df = self._findings.where(F.col("check_no") == check_no).select(
                F.col("value").alias(value_col)
            )
            if is_small(bad_keys_df, measure=True):
                joined_df = joined_df.join(
                    F.broadcast(bad_keys_df), key == F.col(value_col), "left"
                )
                failure_exprs.append(
                    F.when(F.expr(check.scope) & F.col(value_col).isNotNull(), check_no)
                )
            else:
                keyed_df = (
                    source_df.where(check.scope)
                    .withColumn(value_col, key)
                    .dropna(subset=value_col)
                )
                failing_dfs.append(
                    lookup(keyed_df, bad_keys_df, value_col, "semi").withColumn(
                        "_check_no", F.lit(check_no)
                    )
                )
        if failure_exprs:
            flagged_df = joined_df.withColumn(
                "_check_no", F.explode(F.array(*failure_exprs))
            )
            failing_dfs.append(flagged_df.dropna(subset="_check_no"))
        record = F.to_json(
            F.struct(*map(quoted_name, source_df.columns)), LOSSLESS_JSON_OPTIONS
        )
        columns = [F.col("_check_no").alias("check_no"), record.alias("record")]
        return reduce(DataFrame.unionByName, (df.select(columns) for df in failing_dfs))


def broken_rules(df: DataFrame, id_col: str, rules: Mapping[str, Check]) -> DataFrame:
    """Return one row with `rule` and `record_id` for each violation of a named row-level rule."""
    rule_names = F.array(
        *(F.when(_violates_rule(check), name) for name, check in rules.items())
    )
    violations_df = df.select(
        F.explode(rule_names).alias("rule"), F.col(id_col).alias("record_id")
    )
    return violations_df.dropna(subset="rule")


def reconcile(
    totals_df: DataFrame, lines_df: DataFrame, key: str, total_col: str, amount_col: str
) -> DataFrame:
    """Return each key's total, the sum of its lines (`lines_sum`) and their absolute `diff`.

    Keys present on only one side are dropped; use relationship checks to detect them.
    """
    sums_df = lines_df.groupBy(key).agg(F.sum(amount_col).alias("lines_sum"))
    joined_df = totals_df.select(key, total_col).join(sums_df, key)
    return joined_df.withColumn("diff", F.abs(F.col(total_col) - F.col("lines_sum")))


def _violates_rule(check: Check) -> Column:
    return F.expr(f"({check.scope}) AND NOT ({check.rule})")


def _key_text(*columns: str) -> Column:
    """Serialize a key to a string so that keys of any type can share one shuffle."""
    string_cols = [F.col(quoted_name(column)).cast("string") for column in columns]
    return F.to_json(F.array(*string_cols)) if string_cols[1:] else string_cols[0]
