"""Helpers to inspect physical plans and force large-table strategies on small test data."""

from __future__ import annotations

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import joins, skew

_UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")
_LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def physical_plan(rows: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDFs."""
    assert not _UNSCALABLE_OPERATORS.findall(physical_plan(rows))


@contextmanager
def only_scalable_writes(spark: SparkSession):
    """Apply `assert_scalable` to every table and intermediate result that is written."""
    dataframe_class = type(spark.range(0))
    get_writer = dataframe_class.write.fget

    def check_plan_and_get_writer(rows: DataFrame):
        assert_scalable(rows)
        return get_writer(rows)

    with patch.object(dataframe_class, "write", property(check_plan_and_get_writer)):
        yield


@contextmanager
def written_plans(spark: SparkSession):
    """Yield a list capturing the physical plan of every table and intermediate result written."""
    dataframe_class = type(spark.range(0))
    get_writer, plans = dataframe_class.write.fget, []

    def record_plan_and_get_writer(rows: DataFrame):
        plans.append(physical_plan(rows))
        return get_writer(rows)

    with patch.object(dataframe_class, "write", property(record_plan_and_get_writer)):
        yield plans


def count_shuffles(column: str, plans: list[str]) -> int:
    """Count the shuffle exchanges in `plans` whose input includes `column`."""
    exchanges = re.findall(r"\) Exchange\nInput .*", "\n".join(plans))
    return sum(bool(re.search(rf"\b{column}#", exchange)) for exchange in exchanges)


@contextmanager
def taken_for_large(spark: SparkSession):
    """Force large-table strategies: shuffle joins, uncoalesced partitions and hot key splitting."""
    for name, value in _LARGE_TABLE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        with (
            patch.object(joins, "ALWAYS_SMALL_BYTES", -1),
            patch.multiple(skew, SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=2),
        ):
            yield
    finally:
        for name in _LARGE_TABLE_SETTINGS:
            spark.conf.unset(name)
