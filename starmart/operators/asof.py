"""As-of join: match each row to the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column
from starmart.operators.windows import with_running_aggregates


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_time: ColumnOrName,
    right_time: str,
    *,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, with no lookback limit.

    Among right rows with the same time, the greatest `tie_break` wins. Null times and join keys
    never match; `how` is "inner" to drop unmatched rows or "left" to keep them.

    An inequality join would compare every pair. Instead, both sides are unioned and the match is
    computed as a running maximum over time. This also works without join keys and with hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"An as-of join is inner or left, not {how!r}")
    right_cols = [name for name in right.columns if name not in by]
    if duplicate_cols := sorted(set(right_cols) & set(left.columns)):
        raise ValueError(f"Both sides have the columns {duplicate_cols}")

    sort_cols = dict.fromkeys([right_time, *tie_break, *right_cols])
    right_rows = right.dropna(subset=[*by, right_time]).select(
        *by, F.col(right_time).alias("_time"), F.struct(*sort_cols).alias("_offer")
    )
    left_rows = left.withColumn("_time", as_column(left_time))
    if how == "inner":
        left_rows = left_rows.dropna(subset=[*by, "_time"])
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)
    matched = with_running_aggregates(
        combined, ["_time"], by=by, maxima={"_match": "_offer"}
    )

    match = F.when(F.col("_time").isNotNull(), F.col("_match"))
    matched = matched.where(F.col("_offer").isNull())
    if how == "inner":
        matched = matched.where(match.isNotNull())
    return matched.select(
        *left.columns, *(match[name].alias(name) for name in right_cols)
    )
