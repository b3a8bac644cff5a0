"""Find the item pairs that co-occur most often in baskets, without enumerating every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.runtime.scratch import materialize

ITEMS_PER_SLICE = 500
# Strengths are sums of doubles; this margin stops rounding error from pruning a valid pair.
_ROUNDING_MARGIN = 1 - 1e-6


def top_pairs(
    lines: DataFrame, basket_col: str, item_col: str, count: int, threshold: int = 0
) -> DataFrame:
    """Return the exact top `count` item pairs that co-occur more than `threshold` times.

    Returns `item_1`, `item_2` (the greater) and `together`, which counts pairs of lines: a basket
    with two lines of one item and three of another contributes six.

    An item's strength is its squared L2 norm: the sum of its squared line counts per basket. By
    the Cauchy-Schwarz inequality, a pair's count cannot exceed the geometric mean of its two
    strengths. Pairs among the highest-strength items are counted first to get a minimum support
    for the result. Pairs whose upper bound is below that support are then pruned before counting.
    """
    num_slices = F.ceil(
        F.count("*").over(Window.partitionBy("basket")) / ITEMS_PER_SLICE
    )
    basket_items = materialize(
        lines.dropna(subset=[basket_col, item_col])
        .groupBy(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
        .agg(F.count("*").alias("lines"))
        .withColumn("slices", num_slices)
    )
    strength = F.sum(F.pow("lines", 2)).alias("strength")
    item_strengths = materialize(basket_items.groupBy("item").agg(strength))
    top_items = item_strengths.orderBy(F.desc("strength"), "item").limit(count + 1)
    max_strength = max((row.strength for row in top_items.collect()), default=1.0)

    def find_top_pairs(items: DataFrame, min_support: int) -> DataFrame:
        pairs = _count_candidate_pairs(min_support, basket_items, items, max_strength)
        frequent_pairs = pairs.where(F.col("together") >= min_support)
        return frequent_pairs.orderBy(F.desc("together"), "item_1", "item_2").limit(
            count
        )

    seed_pairs = find_top_pairs(top_items, threshold + 1).collect()
    return find_top_pairs(
        item_strengths,
        seed_pairs[-1].together if len(seed_pairs) == count > 0 else threshold + 1,
    )


def _count_candidate_pairs(
    min_support: int, basket_items: DataFrame, items: DataFrame, max_strength: float
) -> DataFrame:
    """Count the pairs of `items` whose product of strengths is at least `min_support` squared.

    The higher-strength item of such a pair, its anchor, has a strength of at least `min_support`.
    Large baskets are salted into slices, and anchors are replicated to every slice to spread the
    self-join across tasks.
    """
    min_product = (min_support * _ROUNDING_MARGIN) ** 2
    candidate_items = items.where(F.col("strength") * max_strength >= min_product)
    entries = lookup(basket_items, candidate_items, "item", "inner").select(
        "basket", "slices", F.struct("strength", "item", "lines").alias("entry")
    )
    anchors = entries.where(F.pow("entry.strength", 2) >= min_product).select(
        "basket",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.col("entry").alias("anchor"),
    )
    partners = entries.select(
        "basket",
        F.pmod(F.xxhash64("entry.item"), "slices").alias("slice"),
        F.col("entry").alias("partner"),
    )
    return (
        anchors.join(partners, ["basket", "slice"])
        .where(F.col("anchor") > F.col("partner"))
        .where(F.col("anchor.strength") * F.col("partner.strength") >= min_product)
        .groupBy(
            F.least("anchor.item", "partner.item").alias("item_1"),
            F.greatest("anchor.item", "partner.item").alias("item_2"),
        )
        .agg(F.sum(F.col("anchor.lines") * F.col("partner.lines")).alias("together"))
    )
