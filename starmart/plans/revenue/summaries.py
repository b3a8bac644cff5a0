"""Shared order pre-aggregation, applied before reports join or regroup the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName


def aggregate_orders(orders: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute additive measures: `orders`, `revenue` and `priced_orders` (for averages)."""
    return orders.groupBy(*group_cols).agg(
        F.count("*").alias("orders"),
        F.count("total_due").alias("priced_orders"),
        F.sum("total_due").alias("revenue"),
    )
