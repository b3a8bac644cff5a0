"""Statistics for histograms, box plots and trend lines, computed over the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import zero_if_null, integer_divide
from starmart.operators.joins import broadcast_if_small, join_null_safe
from starmart.operators.quantiles import exact_quantiles
from starmart.runtime.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def histogram(
    df: DataFrame, value_col: str, bins: int, width: int, start: int = 0
) -> DataFrame:
    """Count the values in each of `bins` equal-width bins (start inclusive, end exclusive)."""
    in_range_df = df.where(
        (F.col(value_col) >= start) & (F.col(value_col) < start + bins * width)
    )
    bin_number = integer_divide(F.floor(value_col) - start, width) + 1
    counts_df = in_range_df.groupBy(bin_number.cast("int").alias("bin")).count()
    all_bins_df = df.sparkSession.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin")
    )
    return all_bins_df.join(counts_df, "bin", "left").select(
        "bin",
        (start + (F.col("bin") - 1) * width).alias("bin_start"),
        (start + F.col("bin") * width).alias("bin_end"),
        zero_if_null("count").alias("count"),
    )


def box_stats(df: DataFrame, by: str, value_col: str) -> DataFrame:
    """Compute `count`, exact quartiles, whiskers and `outlier_count` per group, ignoring nulls.

    Outliers are more than 1.5 * IQR below Q1 or above Q3. The whiskers are the minimum and
    maximum of the remaining values.
    """
    values_df = df.select(by, value_col).where(F.col(value_col).isNotNull())
    iqr_margin = (F.col("q3") - F.col("q1")) * F.expr("1.5")
    bounds_df = materialize(
        exact_quantiles(values_df, value_col, QUARTILES, [by]).withColumns(
            {"_low": F.col("q1") - iqr_margin, "_high": F.col("q3") + iqr_margin}
        )
    )
    is_inlier = F.col(value_col).between(F.col("_low"), F.col("_high"))
    return (
        join_null_safe(values_df, broadcast_if_small(bounds_df), [by], "inner")
        .groupBy(by)
        .agg(
            F.count("*").alias("count"),
            *(F.first(F.col(name).cast("double")).alias(name) for name in QUARTILES),
            F.min(F.when(is_inlier, F.col(value_col))).alias("lower_whisker"),
            F.max(F.when(is_inlier, F.col(value_col))).alias("upper_whisker"),
            F.count_if(~is_inlier).alias("outlier_count"),
        )
    )


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a least-squares regression of y on x.

    Returns one row with `count`, `slope`, `intercept` and `r_squared`; the last three are null
    unless x varies. Constant columns are detected by comparing min and max, since the
    floating-point variance of identical values may not be exactly 0.
    """
    x_varies, y_varies = (F.min(name) < F.max(name) for name in (x, y))

    def handle_zero_variance(estimate, constant_y_fallback):
        return F.when(x_varies & y_varies, estimate).when(x_varies, constant_y_fallback)

    return df.dropna(subset=[x, y]).agg(
        F.count("*").alias("count"),
        handle_zero_variance(F.regr_slope(y, x), 0.0).alias("slope"),
        handle_zero_variance(F.regr_intercept(y, x), F.min(y).cast("double")).alias(
            "intercept"
        ),
        handle_zero_variance(F.regr_r2(y, x), 1.0).alias("r_squared"),
    )
