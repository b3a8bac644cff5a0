"""Exact top-k inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are
sorted by distance and split into annuli. The triangle inequality gives a lower bound on a query's
distance to any vector in an annulus, and hence an upper bound on the score. Each query first
searches around its nearest pivot, and the k-th best score becomes its pruning threshold (the
`floor` column). It then scans only the pivots and annuli whose upper bound meets that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.rows import MAX_LONG, bounded_sample
from starmart.llm.tasks import Batches, map_batches, probe_shards
from starmart.llm.words import mix64
from starmart.runtime.scratch import materialize

_NO_LOWER_BOUND = -MAX_LONG
_QUERY_BATCH_SIZE = 512
_KMEANS_ITERATIONS = 5
# Relative slack added to score bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9

_VECTOR_SCHEMA = pa.schema({"id": pa.int64(), "vector": pa.list_(pa.int64())})
_KEYED_VECTOR_SCHEMA = pa.schema(
    [
        *_VECTOR_SCHEMA,
        ("pivot", pa.int64()),
        ("distance", pa.float64()),
        ("norm", pa.float64()),
    ]
)
_PROBE_SCHEMA = pa.schema(
    [*_VECTOR_SCHEMA, ("shard", pa.int64()), ("floor", pa.int64())]
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or not finite."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    max_pivots: int = 1_024,
    sample_size: int = 20_000,
    shard_size: int = 32_768,
    annulus_size: int = 256,
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for each query's exact top `k` inner products.

    Both inputs have `vec_id` and `vector`, an array of integers. Ties go to the smaller id, and a
    query never matches its own id. Rows with a null id, vector or component are dropped, and short
    vectors are zero-padded. Duplicate vector rows are separate candidates, while queries with the
    same id share a ranking. Scores are clamped to the range of a long.

    At most `max_pivots` pivots are fitted to at most `sample_size` vectors; they affect only
    performance. To limit skew from hot pivots or heavily duplicated vectors, each pivot's vectors
    are hash-partitioned into shards of about `shard_size`. A task holds one shard at a time.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).distinct()
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return _rank_top_k(
            vectors.sparkSession.createDataFrame([], from_arrow_schema(_MATCH_SCHEMA)),
            k,
        )

    sample = bounded_sample(vectors, sample_size, "id", "vector").toArrow()["vector"]
    pivots = _fit_pivots(
        _to_matrix(sample, width or 1), min(math.isqrt(count) // 4 + 1, max_pivots)
    )
    keyed_vectors = materialize(
        map_batches(vectors, partial(_key_by_pivot, pivots), _KEYED_VECTOR_SCHEMA)
    )
    directory = _PivotDirectory.of(keyed_vectors, pivots, shard_size)
    index = keyed_vectors.select(
        "id", "vector", directory.shard_column().alias("shard")
    )

    search = _TopKSearch(directory, k, annulus_size)
    initial_probes = map_batches(queries, search.address_home, _PROBE_SCHEMA)
    routed_probes = probe_shards(
        index, initial_probes, search.find_floors_and_route, _PROBE_SCHEMA
    )
    return _rank_top_k(
        probe_shards(index, routed_probes, search.find_matches, _MATCH_SCHEMA), k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    return vectors.where(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows of `width`. Truncated components would only be multiplied by zero."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmax(points @ pivots.T - (pivots**2).sum(axis=1) / 2, axis=1)


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Run k-means seeded with a shuffled sample's first rows; return the origin if it is empty."""
    pivots = (
        sample[:count].astype(float) if len(sample) else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _find_nearest_pivots(chunk, pivots)
                for chunk in np.array_split(sample, 16)
            ]
        )
        for pivot in np.unique(assignments):
            pivots[pivot] = sample[assignments == pivot].mean(axis=0)
    return pivots


def _key_by_pivot(pivots: np.ndarray, batches: Batches) -> Batches:
    for batch, points in _iter_blocks(batches, pivots.shape[1]):
        assignments = _find_nearest_pivots(points, pivots)
        norms = (
            np.linalg.norm(x, axis=1) for x in (points - pivots[assignments], points)
        )
        yield pa.record_batch(
            [batch["id"], batch["vector"], assignments, *norms],
            schema=_KEYED_VECTOR_SCHEMA,
        )


def _iter_blocks(
    batches: Batches, width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            block = batch.slice(start, _QUERY_BATCH_SIZE)
            yield block, _to_matrix(block["vector"], width)


class _Annuli(NamedTuple):
    """The inner radius, outer radius and maximum vector norm of each annulus around a pivot."""

    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def score_bounds(self, queries: np.ndarray, pivot: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        pivot_dist = np.linalg.norm(queries - pivot, axis=1)[:, None]
        query_norm = np.linalg.norm(queries, axis=1)[:, None]
        min_dist = np.maximum(
            np.maximum(pivot_dist - self.outer, self.inner - pivot_dist), 0
        )
        triangle_bound = (query_norm**2 + self.norm**2 - min_dist**2) / 2
        radius_bound = (queries @ pivot)[:, None] + query_norm * self.outer
        slack = _TOLERANCE * (query_norm + self.norm + np.linalg.norm(pivot)) ** 2
        return np.maximum(
            np.minimum(triangle_bound, radius_bound) + slack, _NO_LOWER_BOUND
        )


@dataclass(frozen=True)
class _PivotDirectory:
    """Index metadata for each pivot: the annulus bounding all its vectors and its shard count."""

    pivots: np.ndarray
    extents: dict[int, _Annuli]
    shard_counts: np.ndarray

    @classmethod
    def of(
        cls, keyed_vectors: DataFrame, pivots: np.ndarray, shard_size: int
    ) -> _PivotDirectory:
        pivot_stats = keyed_vectors.groupBy("pivot").agg(
            F.count("*"), F.min("distance"), F.max("distance"), F.max("norm")
        )
        extents = {}
        shard_counts = np.ones(len(pivots), np.int64)
        for pivot, num_vectors, *extent in pivot_stats.collect():
            extents[pivot] = _Annuli(*np.array(extent)[:, None])
            shard_counts[pivot] = math.ceil(num_vectors / shard_size)
        return cls(pivots, extents, shard_counts)

    def shard_column(self) -> Column:
        """Return each vector's shard id, which modulo the number of pivots gives its pivot."""
        num_shards = F.get(
            F.lit(self.shard_counts.tolist()), F.col("pivot").cast("int")
        )
        return F.pmod(F.xxhash64("id", "vector"), num_shards) * len(
            self.pivots
        ) + F.col("pivot")


@dataclass(frozen=True)
class _TopKSearch:
    directory: _PivotDirectory
    k: int
    annulus_size: int

    def address_home(self, queries: Batches) -> Batches:
        """Route each query to one shard of its nearest non-empty pivot."""
        pivots = self.directory.pivots
        non_empty_ids = np.array(sorted(self.directory.extents))
        for block, points in _iter_blocks(queries, pivots.shape[1]):
            pivot_ids = non_empty_ids[
                _find_nearest_pivots(points, pivots[non_empty_ids])
            ]
            id_hashes = mix64(block["id"].to_numpy().view(np.uint64)).view(np.int64)
            shards = (
                id_hashes % self.directory.shard_counts[pivot_ids] * len(pivots)
                + pivot_ids
            )
            yield _build_probes(block, shards, np.full(len(block), _NO_LOWER_BOUND))

    def find_floors_and_route(self, shard_table: pa.Table, queries: Batches) -> Batches:
        """Find each query's threshold in its initial shard; route it to shards that may meet it."""
        pivots = self.directory.pivots
        shard = _Shard(shard_table, self)
        for block, points in _iter_blocks(queries, pivots.shape[1]):
            _, thresholds = shard.search(block, points)
            for pivot, extent in self.directory.extents.items():
                may_match = (
                    extent.score_bounds(points, pivots[pivot])[:, 0] >= thresholds
                )
                routed_queries = block.filter(may_match)
                for bucket in range(
                    self.directory.shard_counts[pivot] if may_match.any() else 0
                ):
                    shards = np.full(len(routed_queries), bucket * len(pivots) + pivot)
                    yield _build_probes(routed_queries, shards, thresholds[may_match])

    def find_matches(self, shard_table: pa.Table, queries: Batches) -> Batches:
        """Yield each query's top matches in one shard that meet its score threshold."""
        shard = _Shard(shard_table, self)
        for block, points in _iter_blocks(queries, self.directory.pivots.shape[1]):
            (query_idx, ids, scores), _ = shard.search(block, points)
            yield pa.record_batch(
                [block["id"].take(query_idx), ids, scores], schema=_MATCH_SCHEMA
            )


def _build_probes(
    queries: pa.RecordBatch, shards: np.ndarray, thresholds: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [queries["id"], queries["vector"], shards, thresholds], schema=_PROBE_SCHEMA
    )


class _Shard:
    """Vectors of one pivot, sorted by distance to the pivot and split into annuli."""

    def __init__(self, shard_table: pa.Table, search: _TopKSearch):
        pivots = search.directory.pivots
        self.k = search.k
        self.annulus_size = search.annulus_size
        self.pivot = pivots[shard_table["shard"][0].as_py() % len(pivots)]
        points = _to_matrix(shard_table["vector"], pivots.shape[1])
        distances = np.linalg.norm(points - self.pivot, axis=1)
        order = np.argsort(distances)
        self.points = points[order]
        self.ids = shard_table["id"].to_numpy()[order]
        starts = np.arange(0, len(order), self.annulus_size)
        self.annuli = _Annuli(
            distances[order][starts],
            np.maximum.reduceat(distances[order], starts),
            np.maximum.reduceat(np.linalg.norm(self.points, axis=1), starts),
        )

    def search(
        self, block: pa.RecordBatch, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return top-k matches as rows of query indices, ids and scores, and updated thresholds."""
        query_ids = block["id"].to_numpy()
        thresholds = block["floor"].to_numpy().copy()
        bounds = self.annuli.score_bounds(queries, self.pivot)
        top_k = np.empty((3, 0), np.int64)
        for annulus in np.argsort(-bounds.mean(axis=0)):
            active = np.flatnonzero(bounds[:, annulus] >= thresholds)
            if not len(active):
                continue
            span = slice(annulus * self.annulus_size, (annulus + 1) * self.annulus_size)
            scores = _inner_products(queries[active], self.points[span])
            ids = self.ids[span]
            is_candidate = (scores >= thresholds[active, None]) & (
                ids != query_ids[active, None]
            )
            rows, columns = np.nonzero(is_candidate)
            top_k = np.hstack(
                [top_k, [active[rows], ids[columns], scores[rows, columns]]]
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            kth_matches = top_k[:, ranks == self.k - 1]
            thresholds[kth_matches[0]] = kth_matches[2]
            top_k = top_k[:, ranks < self.k]
        return top_k, thresholds


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute inner products. The float64 fast path is exact for partial sums below 2**53."""
    left = queries.astype(float)
    right = points.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    exact_scores = queries.astype(object) @ points.astype(object).T
    return exact_scores.clip(-MAX_LONG, MAX_LONG).astype(np.int64)
