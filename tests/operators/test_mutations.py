"""Test that row and column mutations follow SQL semantics."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators import mutations
from starmart.sources.frames import create_dataframe
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    return create_dataframe(spark, [(1, 5), (2, 7), (None, 9)], "a int, b int")


def test_update_uses_original_values_and_rounds_for_integer_columns(rows):
    assignments = {"a": F.col("b") * Decimal("0.5"), "b": F.col("a")}
    updated_df = mutations.update_where(rows, F.col("a") == 1, assignments)
    assert updated_df.dtypes == rows.dtypes
    assert_same_rows(updated_df, [(3, 1), (2, 7), (None, 9)])


def test_delete_keeps_rows_where_condition_is_null(rows):
    assert_same_rows(mutations.delete_where(rows, F.col("a") > 0), [(None, 9)])


def test_defaults_apply_only_to_missing_columns(rows):
    target_schema = StructType.fromDDL("a int, b int, c bigint, d string")
    filled_df = mutations.with_defaults(
        rows.where("a IS NULL"), target_schema, {"a": 0, "c": 4}
    )
    assert_same_rows(filled_df, [(None, 9, 4, None)])


def test_add_and_rename_reject_invalid_column_names(rows):
    with pytest.raises(ValueError, match="already exists"):
        mutations.add_column(rows, "a", 0)
    with pytest.raises(ValueError, match="Cannot rename"):
        mutations.rename_column(rows, "missing", "c")
