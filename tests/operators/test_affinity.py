"""Tests that the pruned frequent-pair search matches a brute-force count of all pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starmart.operators import affinity
from starmart.sources.frames import create_dataframe


def brute_force(line_items, k, threshold):
    baskets = defaultdict(list)
    for basket, item in line_items:
        if None not in (basket, item):
            baskets[basket].append(item)
    pair_counts = Counter(
        (a, b)
        for items in baskets.values()
        for a, b in combinations(sorted(items), 2)
        if a != b
    )
    ranked = sorted(pair_counts.items(), key=lambda entry: (-entry[1], entry[0]))
    return [(a, b, count) for (a, b), count in ranked if count > threshold][:k]


def random_lines(seed):
    rng = random.Random(seed)
    baskets = [0] * 50 + [None, *range(1, 100)]
    return [
        (rng.choice(baskets), int(rng.paretovariate(0.6)) % 70 or None)
        for _ in range(900)
    ]


CASES = {
    "one basket holds a third of the lines": (random_lines(1), 15, 3),
    "fewer pairs pass than are asked for": (random_lines(2), 200, 150),
    "all pairs tie": ([(0, item) for item in range(30)], 5, 0),
    "the strongest items never meet": (
        [(item, item) for item in range(8) for _ in range(20)]
        + [(50, 98), (50, 99)] * 2,
        2,
        0,
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_top_pairs_match_brute_force(spark, monkeypatch, case):
    monkeypatch.setattr(affinity, "ITEMS_PER_SLICE", 4)
    line_items, k, threshold = CASES[case]
    df = create_dataframe(spark, line_items, "basket int, item int")
    actual = affinity.top_pairs(df, "basket", "item", k, threshold)
    assert [tuple(row) for row in actual.collect()] == brute_force(
        line_items, k, threshold
    )
