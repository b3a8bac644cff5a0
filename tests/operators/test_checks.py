"""Tests that each data quality check reports exactly the injected violations."""

import json

import pytest
from pyspark.sql import functions as F

from starmart.operators import checks
from starmart.operators.profiling import compare_tables
from starmart.sources.frames import create_dataframe

PARENT_CHECK = checks.relationship("parent", "parents", "id")

# Maps each check to its expected failure count and failing row IDs.
EXPECTED_VIOLATIONS = {
    checks.unique("code"): (1, [1, 2, 3]),
    checks.unique("code", "parent"): (2, [1, 2, 4, 5]),
    checks.not_null("code"): (2, [4, 5]),
    checks.not_blank("code"): (3, [4, 5, 6]),
    checks.accepted_values("code", ["it's", "b"]): (1, [6]),
    checks.in_range("parent", "BETWEEN 1 AND 7"): (2, [3, 6]),
    checks.satisfies("id", "id <> parent"): (1, [1]),
    PARENT_CHECK: (2, [3, 6]),
    PARENT_CHECK.only_where("id > 3").reported_as("late"): (1, [6]),
    checks.unique("id"): (0, []),
}


@pytest.fixture(scope="module")
def run(spark):
    children = [
        (1, "it's", 1),
        (2, "it's", 1),
        (3, "it's", 8),
        (4, None, None),
        (5, None, None),
    ]
    children.append((6, " \t", 8))
    tables = {
        "children": create_dataframe(
            spark, children, "id int, code string, parent int"
        ),
        "parents": create_dataframe(spark, [(1,), (1,), (2,), (None,)], "id bigint"),
    }
    return checks.CheckRun(tables, {"children": list(EXPECTED_VIOLATIONS)})


def test_failures_are_counted_per_check(run):
    counts = {
        (row.column_name, row.check_type): row.failures
        for row in run.report().collect()
    }
    assert counts == {
        (check.column_name, check.check_type): count
        for check, (count, _) in EXPECTED_VIOLATIONS.items()
    }
    assert [check for _, check in run.failed] == list(EXPECTED_VIOLATIONS)[:-1]


def test_failing_rows_include_all_columns(run):
    failing_rows = run.failing_rows().collect()
    for check, (_, expected_ids) in EXPECTED_VIOLATIONS.items():
        check_key = (check.column_name, check.check_type)
        violations = [
            row
            for row in failing_rows
            if (row.column_name, row.check_type) == check_key
        ]
        records = [json.loads(row.record) for row in violations]
        assert sorted(record["id"] for record in records) == expected_ids
        assert all(list(record) == ["id", "code", "parent"] for record in records)


def test_hot_and_null_keys_do_not_skew_failing_row_partitions(spark, as_if_large):
    parent_key = F.expr("CASE id % 10 WHEN 0 THEN -1 WHEN 1 THEN -1 WHEN 2 THEN id END")
    children = spark.range(0, 8_000, 1, 8).withColumn("parent", parent_key)
    tables = {"children": children, "parents": spark.range(7_200)}
    suite = {"children": [PARENT_CHECK, checks.not_null("parent")]}
    failing_df = checks.CheckRun(tables, suite).failing_rows()
    counts_by_check = dict(failing_df.groupBy("check_type").count().collect())
    assert counts_by_check == {"relationships": 1_680, "not_null": 5_600}
    partition_sizes = failing_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_sizes) <= 1_000


@pytest.mark.parametrize(
    ("copy", "expected"),
    [
        ([(2, 2), (1, None), (2, 2)], (3, 0)),
        ([(2, 2), (None, 1), (2, 2)], (3, 2)),
        ([(2, 2), (1, None)], (2, 1)),
        ([], (0, 3)),
    ],
)
def test_compare_tables_detects_shifted_nulls_and_missing_duplicates(
    spark, copy, expected
):
    original = create_dataframe(spark, [(1, None), (2, 2), (2, 2)], "a int, b int")
    assert (
        compare_tables(original, create_dataframe(spark, copy, "a int, b int"))
        == expected
    )
