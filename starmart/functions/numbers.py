"""Decimal arithmetic for money. Rounding is always half away from zero, on the exact value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.functions import ColumnOrName, as_column

# Spark never reduces a decimal result's scale below six, so arithmetic preserves this scale.
EXACT_DECIMAL = DecimalType(38, 6)
MONEY_TOTAL_TYPE = DecimalType(38, 4)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum an amount with four decimal places, returning a maximum-precision decimal."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in names]


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def zero_fill_columns(*names: str) -> list[Column]:
    """Replace nulls with 0 in each column, keeping the original names."""
    return [zero_if_null(name).alias(name) for name in names]


def round_decimal(value: ColumnOrName, scale: int = 2) -> Column:
    """Cast a decimal or integer to decimal(38, scale). Spark's cast rounds half away from zero."""
    return as_column(value).cast(DecimalType(38, scale))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Return the exact quotient rounded once, or null if the denominator is 0.

    Spark rounds a high-precision decimal quotient to six places, so double rounding would turn
    0.0049999 into 0.01. If the quotient appears to have exactly `scale + 1` decimal places, it is
    recomputed with a slower, truncating division.
    """
    if not 0 <= scale < EXACT_DECIMAL.scale:
        raise ValueError(
            f"places must be from 0 to {EXACT_DECIMAL.scale - 1}, not {scale}"
        )
    dividend = as_column(numerator).cast(EXACT_DECIMAL)
    divisor = as_column(denominator).cast(EXACT_DECIMAL)
    quotient = F.try_divide(dividend, divisor)

    def fits_scale(digits: int) -> Column:
        # Without the cast back, Spark would compare at the smaller scale.
        return quotient == round_decimal(quotient, digits).cast(EXACT_DECIMAL)

    factor = 10 ** (scale + 1)
    scaled = dividend * factor
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor) / factor
    may_double_round = fits_scale(scale + 1) & ~fits_scale(scale)
    return round_decimal(F.when(may_double_round, truncated).otherwise(quotient), scale)


def rounded_mean(value: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate the non-null values to their exact mean, rounded once."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def rounded_percent(part: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return rounded_ratio(as_column(part).cast(EXACT_DECIMAL) * 100, total, scale)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def mean(value: ColumnOrName) -> Column:
    """Aggregate to the mean as a double, using an exact sum so it is independent of row order."""
    return ratio(F.sum(value), F.count(value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def bucketize(
    value: ColumnOrName, lower_bounds: Mapping[str, float], default: Column | str
) -> Column:
    """Return the label of the highest lower bound <= `value`; `default` for no match or null."""
    label = F.lit(default)
    for name, lower_bound in sorted(lower_bounds.items(), key=lambda item: item[1]):
        label = F.when(as_column(value) >= lower_bound, name).otherwise(label)
    return label
