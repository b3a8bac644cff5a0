"""Exchange rate time series: latest rates, moving averages and order currency conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.dates import from_epoch_seconds, to_epoch_seconds
from starmart.operators.asof import asof_join
from starmart.operators.windows import with_running_aggregates, with_sliding_window
from starmart.runtime.scratch import materialize, materialize_with_metrics
from starmart.sources.csv_text import read_records
from starmart.sources.tables import Source, read_table

# A record's source file and line number, used to break timestamp ties.
_LINEAGE_COLUMNS = ("file_name", "line_no")


def latest_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rates quoted at the latest timestamp across the files."""
    rates, metrics = materialize_with_metrics(
        read_records(spark, source, "rates"), latest=F.max("timestamp")
    )
    return rates.where(F.col("timestamp") == metrics["latest"]).select(
        *_LINEAGE_COLUMNS,
        from_epoch_seconds("timestamp").alias("quoted_at"),
        "currency_code",
        "exchange_rate",
    )


def rate_moving_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each currency's moving average over a trailing window of seven quotes."""
    quotes = materialize(
        read_records(spark, source, "rates")
        .dropna(subset=["currency_code", "timestamp"])
        .select(*_LINEAGE_COLUMNS, "currency_code", "timestamp", "exchange_rate")
        .withColumnRenamed("timestamp", "epoch_seconds")
    )

    def compute_moving_average(window: WindowSpec) -> dict[str, Column]:
        return {"moving_avg_7": F.avg("exchange_rate").over(window.rowsBetween(-6, 0))}

    partition_cols = ["currency_code"]
    ranked_df = with_running_aggregates(
        quotes, ["epoch_seconds", *_LINEAGE_COLUMNS], by=partition_cols, rank="quote_no"
    )
    return with_sliding_window(
        ranked_df, "quote_no", compute_moving_average, by=partition_cols, preceding=6
    ).drop("quote_no")


def orders_asof_rate(
    spark: SparkSession, source: Source, currency: str = "VRK"
) -> DataFrame:
    """Convert each order total to `currency` using the latest rate at or before the order time."""
    quotes = materialize(
        read_records(spark, source, "rates")
        .where(F.col("currency_code") == currency)
        .select("timestamp", *_LINEAGE_COLUMNS, "exchange_rate")
    )
    orders = read_table(spark, source, "raw_order_header")
    orders_with_rates = asof_join(
        orders.select("sales_order_id", "order_date", "total_due"),
        quotes,
        F.floor(to_epoch_seconds("order_date")).cast("bigint"),
        "timestamp",
        tie_break=_LINEAGE_COLUMNS,
    )
    return orders_with_rates.select(
        "sales_order_id",
        "order_date",
        from_epoch_seconds("timestamp").alias("quoted_at"),
        "exchange_rate",
        (F.col("total_due") * F.col("exchange_rate")).alias("converted_total"),
    )
