"""Allocate group-level amounts to rows pro rata, so that the shares sum exactly to each amount."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.functions.numbers import rounded_ratio
from starmart.operators.skew import hot_key_filter


def allocate(
    rows: DataFrame, amounts: DataFrame, key: str, weight: str, sequence: str
) -> DataFrame:
    """Allocate each decimal column of `amounts`, which has one row per `key`, across `rows`.

    Rows whose `key` is not in `amounts` are dropped. Shares are proportional to `weight`, with null
    and negative weights treated as 0; a group with zero total weight is split evenly. Shares are
    rounded to the amount's scale, and the rounding remainder goes to the row with the greatest
    `sequence`, which must be unique within its group.

    Totals for regular keys use windows that reuse the join's shuffle. A window would send all rows
    of a hot key to one task, so those few keys get their amounts and totals from broadcast joins
    without shuffling their rows.
    """
    types = {
        field.name: field.dataType for field in amounts.schema if field.name != key
    }
    prorate = partial(
        _allocate_shares, types=types, key=key, weight=weight, sequence=sequence
    )
    is_hot = hot_key_filter(rows, [key])
    if is_hot is None:
        return prorate(rows.join(amounts, key), _totals_by_window)
    regular_rows = rows.where(~is_hot).join(amounts, key)
    hot_rows = rows.where(is_hot).join(F.broadcast(amounts.where(is_hot)), key)
    return prorate(regular_rows, _totals_by_window).unionByName(
        prorate(hot_rows, _totals_by_broadcast)
    )


def _allocate_shares(
    rows: DataFrame,
    add_totals: Callable[[DataFrame, str, Mapping[str, Column]], DataFrame],
    types: Mapping[str, DecimalType],
    key: str,
    weight: str,
    sequence: str,
) -> DataFrame:
    """Replace the group-level amount columns named in `types` with each row's share."""
    row_weight = F.greatest(weight, F.lit(0))
    totals = {
        "_weights": F.sum(row_weight),
        "_rows": F.count("*"),
        "_last": F.max(sequence),
    }
    has_weight = F.col("_weights") > 0
    numerator = F.when(has_weight, row_weight).otherwise(1)
    denominator = F.when(has_weight, F.col("_weights")).otherwise(F.col("_rows"))

    def compute_share(name: str) -> Column:
        # Convert the amount to minor units so the product keeps the weight's full precision.
        scale_factor = 10 ** types[name].scale
        minor_units = (F.col(name) * scale_factor).cast(
            DecimalType(types[name].precision, 0)
        )
        return (
            rounded_ratio(minor_units * numerator, denominator, 0) / scale_factor
        ).cast(types[name])

    def assign_remainder(name: str) -> Column:
        share = F.col(f"_share_{name}")
        remainder = F.col(name) - F.col(f"_shared_{name}")
        is_last = F.col(sequence) == F.col("_last")
        return F.when(is_last, share + remainder).otherwise(share).cast(types[name])

    shares = {f"_share_{name}": compute_share(name) for name in types}
    share_totals = {f"_shared_{name}": F.sum(f"_share_{name}") for name in types}
    with_shares = add_totals(
        add_totals(rows, key, totals).withColumns(shares), key, share_totals
    )
    return with_shares.withColumns(
        {name: assign_remainder(name) for name in types}
    ).select(rows.columns)


def _totals_by_window(
    rows: DataFrame, key: str, totals: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(key)
    return rows.withColumns(
        {name: total.over(window) for name, total in totals.items()}
    )


def _totals_by_broadcast(
    rows: DataFrame, key: str, totals: Mapping[str, Column]
) -> DataFrame:
    group_totals = rows.groupBy(key).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return rows.join(F.broadcast(group_totals), key)
