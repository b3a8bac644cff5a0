"""Find all 64-bit fingerprints within a Hamming distance using a tree index in Gray code order.

In Gray code order, neighbours share their leading bits and consecutive prefixes differ by a
single bit. Each tree node summarizes a contiguous range with a mask and a pattern: the bits
common to all its fingerprints. Masks only gain bits towards the leaves, so the distance between
two nodes is a lower bound for their descendants. Once it exceeds the threshold, the pair of
subtrees is pruned.

The lower levels are pages, which Spark sorts, stores and searches. The upper levels are built
from one node per page and determine which pages must be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import EDGE_SCHEMA, build_star_edges
from starmart.llm.tasks import Batches, map_batches, probe_shards
from starmart.runtime.scratch import materialize

# Caps the broadcast directory (24 bytes per page). Beyond this many pages, the page size grows.
MAX_FULL_PAGES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 15

_PROBE_SCHEMA = pa.schema({"shard": pa.int64(), "members": pa.list_(pa.int64())})
_PAGE_SCHEMA = pa.schema(
    [*_PROBE_SCHEMA, ("mask", pa.int64()), ("pattern", pa.int64())]
)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Return edges (`left, right`) between similar values of the long column `fingerprint`.

    The edges form the same connected components as all pairs within `max_distance` bits, but
    each task reduces its matches to a spanning forest.
    """
    page_size = max(page_size, fingerprints.count() // MAX_FULL_PAGES + 1)
    ranked = (
        fingerprints.select("fingerprint").distinct().withColumn("rank", gray_rank())
    )
    ordered = (
        ranked.repartitionByRange("rank").sortWithinPartitions("rank").drop("rank")
    )
    pages = materialize(
        map_batches(ordered, partial(_split_into_pages, page_size), _PAGE_SCHEMA)
    )

    nodes = (
        pages.select("shard", "mask", "pattern").orderBy(gray_rank("shard")).toArrow()
    )
    directory = pages.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in nodes.columns]
    )
    probes = map_batches(
        pages, partial(_route_probes, directory, max_distance), _PROBE_SCHEMA
    )
    return probe_shards(
        pages.select(*_PROBE_SCHEMA.names),
        probes,
        partial(_find_page_edges, max_distance),
        EDGE_SCHEMA,
    )


def gray_rank(col_name: str = "fingerprint") -> Column:
    """Return a long's rank in the reflected Gray code by XORing each bit with all higher bits."""
    rank = F.col(col_name)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank


class GrayIndex:
    """Binary tree over leaves in Gray code order, stored as (masks, patterns) per level."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = np.full_like(patterns, -1) if masks is None else masks
        self.levels = [(masks, patterns)]
        while len(masks) > 1:
            left = np.arange(0, len(masks), 2)
            right = np.minimum(left + 1, len(masks) - 1)
            masks = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            patterns = patterns[left] & masks
            self.levels.append((masks, patterns))

    def near_pairs(
        self, other: GrayIndex, max_distance: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of leaf positions (in self, in other) for pairs within `max_distance`."""
        root = np.zeros(1, np.intp)
        stack = [(len(self.levels) - 1, len(other.levels) - 1, root, root)]
        while stack:
            level, other_level, nodes, other_nodes = stack.pop()
            masks, patterns = self.levels[level]
            other_masks, other_patterns = other.levels[other_level]
            shared_mask = masks[nodes] & other_masks[other_nodes]
            is_near = (
                _bit_count(
                    (patterns[nodes] ^ other_patterns[other_nodes]) & shared_mask
                )
                <= max_distance
            )
            nodes = nodes[is_near]
            other_nodes = other_nodes[is_near]
            if level == other_level == 0:
                yield nodes, other_nodes
                continue
            if level >= other_level:
                level -= 1
                nodes, other_nodes = self._children(level, nodes, other_nodes)
            else:
                other_level -= 1
                other_nodes, nodes = other._children(other_level, other_nodes, nodes)
            for start in range(0, len(nodes), _PAIR_BATCH_SIZE):
                chunk = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((level, other_level, nodes[chunk], other_nodes[chunk]))

    def _children(self, level: int, parents: np.ndarray, paired_nodes: np.ndarray):
        has_right_child = 2 * parents + 1 < len(self.levels[level][0])
        children = np.concatenate([2 * parents, 2 * parents[has_right_child] + 1])
        return children, np.concatenate([paired_nodes, paired_nodes[has_right_child]])


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _split_into_pages(page_size: int, batches: Batches) -> Batches:
    """Split a sorted partition into pages, each keyed by its first fingerprint."""

    def build_page(members: np.ndarray) -> pa.RecordBatch:
        root = GrayIndex(members).levels[-1]
        return pa.record_batch([members[:1], [members], *root], schema=_PAGE_SCHEMA)

    buffer = np.empty(0, np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, batch["fingerprint"]])
        while len(buffer) >= page_size:
            yield build_page(buffer[:page_size])
            buffer = buffer[page_size:]
    if len(buffer):
        yield build_page(buffer)


def _route_probes(directory: Broadcast, max_distance: int, batches: Batches) -> Batches:
    """Route each page's fingerprints to the pages whose root nodes are within `max_distance`.

    For each pair of pages, the one with fewer mask bits sends the probes. Dense clusters
    therefore stay in place, and their more selective masks filter out most incoming probes.
    """
    page_ids, masks, patterns = directory.value
    directory_index = GrayIndex(patterns, masks)
    mask_bits = _bit_count(masks)
    for batch in batches:
        for row in range(len(batch)):
            page_id = batch["shard"][row].as_py()
            members = batch["members"][row].values.to_numpy()
            mask, pattern = (
                batch[name][row : row + 1].to_numpy() for name in ("mask", "pattern")
            )
            for _, targets in GrayIndex(pattern, mask).near_pairs(
                directory_index, max_distance
            ):
                for target in targets:
                    if (mask_bits[target], page_ids[target]) < (
                        _bit_count(mask)[0],
                        page_id,
                    ):
                        continue
                    is_near = (
                        _bit_count((members ^ patterns[target]) & masks[target])
                        <= max_distance
                    )
                    if is_near.any():
                        yield pa.record_batch(
                            [[page_ids[target]], [members[is_near]]],
                            schema=_PROBE_SCHEMA,
                        )


def _find_page_edges(max_distance: int, page: pa.Table, probes: Batches) -> Batches:
    members = page["members"][0].values.to_numpy()
    index = GrayIndex(members)
    edges = np.empty((2, 0), np.int64)
    for queries in (
        row.values.to_numpy() for batch in probes for row in batch["members"]
    ):
        for member_indices, query_indices in index.near_pairs(
            GrayIndex(queries), max_distance
        ):
            matches = np.stack([members[member_indices], queries[query_indices]])
            matches = matches[:, matches[0] != matches[1]]
            if matches.size:
                edges = build_star_edges(np.hstack([edges, matches]))
        if edges.shape[1] > len(members):
            yield pa.record_batch(list(edges), schema=EDGE_SCHEMA)
            edges = edges[:, :0]
    yield pa.record_batch(list(edges), schema=EDGE_SCHEMA)
