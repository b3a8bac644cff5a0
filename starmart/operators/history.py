"""SCD Type 2 history: one row per period in which an entity's tracked columns were unchanged.

Periods are half-open, [`valid_from`, `valid_to`), with a null `valid_to` for the current one.
Rows are deduplicated before any window function runs, so each entity's window partition holds
at most one row per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_validity_periods(
    observations_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Collapse consecutive observations with equal `tracked_cols`, using null-safe equality.

    Returns the key, `valid_from`, `valid_to`, `last_seen_at` and the tracked columns.
    """
    time_window = Window.partitionBy(key).orderBy(timestamp_col)
    state = F.struct(*tracked_cols)
    return (
        observations_df.select(key, timestamp_col, *tracked_cols)
        .distinct()
        .withColumns(
            {
                "_changed": ~F.lag(state).over(time_window).eqNullSafe(state),
                "_seen_before": F.lag(timestamp_col).over(time_window),
                "_seen_last": F.max(timestamp_col).over(Window.partitionBy(key)),
            }
        )
        .where("_changed")
        .select(
            key,
            F.col(timestamp_col).alias("valid_from"),
            F.lead(timestamp_col).over(time_window).alias("valid_to"),
            F.coalesce(F.lead("_seen_before").over(time_window), "_seen_last").alias(
                "last_seen_at"
            ),
            *tracked_cols,
        )
    )


def merge_snapshots(
    history_df: DataFrame,
    snapshots_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Merge any number of snapshots into a history. None may predate those already merged.

    A change closes the entity's current period and opens a new one. Entities missing from a
    snapshot keep their open period. Closed periods pass through without a shuffle.
    """
    columns = [key, "valid_from", "valid_to", *tracked_cols]
    is_current = F.col("valid_to").isNull()
    observations_df = (
        history_df.where(is_current)
        .select(key, F.col("valid_from").alias(timestamp_col), *tracked_cols)
        .unionByName(snapshots_df.select(key, timestamp_col, *tracked_cols))
    )
    updated_df = build_validity_periods(
        observations_df, key, tracked_cols, timestamp_col
    ).select(*columns)
    return history_df.where(~is_current).select(*columns).unionByName(updated_df)
