"""Tests for parent-child hierarchy traversal."""

from starmart.operators.hierarchy import walk_hierarchy
from starmart.sources.frames import create_dataframe
from tests.comparing import assert_same_rows


def test_traverses_deep_hierarchy_and_excludes_cycles_and_orphans(spark):
    chain = [(node, node - 1 if node else None) for node in range(150)]
    unreachable = [
        (200, 200),
        (201, 202),
        (202, 203),
        (203, 201),
        (204, 201),
        (205, 999),
    ]
    nodes = create_dataframe(
        spark, [*chain, *unreachable, (300, None)], "id int, parent int"
    )
    expected = [(node, parent, node + 1, 0) for node, parent in chain] + [
        (300, None, 1, 300)
    ]
    assert_same_rows(walk_hierarchy(nodes, "id", "parent"), expected)
