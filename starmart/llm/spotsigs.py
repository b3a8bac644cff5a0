"""Fingerprint documents with spot signatures and match them by Jaccard similarity with pruning.

Stop words are frequent in prose and rare in menus and adverts. A spot signature is a stop word
(the anchor) plus the chain of content words that follows it, and a document's fingerprint is
the set of its signatures (Theobald, Siddharth and Paepcke, SIGIR 2008).
"""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, with_component
from starmart.llm.tasks import (
    limit_arrow_batch_size,
    map_texts,
    sizes_to_offsets,
    run_starts,
)
from starmart.llm.words import Words, hash_words, mix64, split_words
from starmart.operators.joins import lookup
from starmart.runtime.scratch import materialize

# Articles, auxiliaries and other common stop words in English, German, French and Spanish.
ANCHORS = frozenset("""
    a an the is are was were be been has have had do does did can will
    and of to in that for with it this
    der die das den dem ein eine ist sind war hat wird und zu von mit für nicht im
    le la les un une des du est sont et de en que qui dans pour pas
    el los las una es del y por con para se no
    """.split())
THRESHOLD = 0.8

_SHINGLE_WORDS = 5
# Shorter runs without an anchor are usually normal prose or a few adjacent menu entries.
_LONG_RUN_WORDS = 8
# Prevents floating-point error from pruning a pair that lies exactly on the threshold.
_TOLERANCE = 1e-9


def spot_signatures(
    text: Column,
    anchors: Collection[str] = ANCHORS,
    chain_length: int = 2,
    spacing: int = 1,
) -> Column:
    """Return a text's fingerprint: the sorted, distinct 64-bit hashes of its signatures.

    A chain takes every `spacing`-th content word after the anchor, up to `chain_length` words.
    Runs of eight or more words without an anchor also contribute their five-word shingles, since
    chains miss most of such a run. A text with no chains is shingled regardless of its length, so
    only null texts and texts without words have an empty fingerprint.

    A fingerprint can be as large as its text, so this calls `limit_arrow_batch_size` on the
    active session.
    """
    limit_arrow_batch_size(SparkSession.active())
    anchor_hashes = hash_words(word.lower().encode() for word in sorted(anchors))
    compute_signatures = partial(
        _compute_signatures, anchor_hashes, chain_length, spacing
    )
    return map_texts(compute_signatures, "array<long>", text)


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    The ratio of their lengths is an upper bound on the similarity. If that bound is below
    `min_similarity`, the set comparison is skipped and the result is 0.
    """
    min_size, max_size = (
        func(F.size(left), F.size(right)) for func in (F.least, F.greatest)
    )
    union_size = F.size(F.array_union(left, right))
    return (
        F.when(max_size == 0, 1.0)
        .when(
            (min_size == 0) | (min_size < (min_similarity - _TOLERANCE) * max_size), 0.0
        )
        .otherwise((min_size + max_size - union_size) / union_size)
    )


def length_partition(length: Column, threshold: float = THRESHOLD) -> Column:
    """Return a length partition index that differs by at most 1 between matching sets."""
    return F.floor(
        F.log(F.greatest(length, F.lit(1))) / -math.log(threshold - _TOLERANCE)
    )


def group_similar_documents(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id, component_id` for every row.

    `component_id` is the smallest id in the document's connected component. Two documents match
    if their `jaccard_similarity` meets the threshold, with no false negatives. Identical
    fingerprints (exact copies, duplicate rows, empty texts) are deduplicated before comparison.

    Candidates are bucketed by signature and length partition, since matching sets must share one
    of their rarest signatures. Each set is first compared only with its bucket's representative,
    which links large clusters of near duplicates at linear cost. Sets still in different
    components are then paired, but only if enough signatures follow the shared one (positional
    filtering). Documents that merely share a passage therefore produce no candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    fingerprints = materialize(
        documents.select(
            "doc_id", spot_signatures(F.col("text")).alias("signatures")
        ).withColumn("set_id", F.xxhash64("signatures"))
    )
    signature_sets = materialize(fingerprints.drop("doc_id").dropDuplicates(["set_id"]))
    postings = materialize(_build_postings(signature_sets, threshold))

    edges = _verify_candidates(
        _pair_with_representatives(postings), signature_sets, threshold
    )
    labelled = lookup(postings, connected_components(edges), "node")
    members = materialize(labelled.withColumn("label", F.coalesce("label", "node")))
    edges = edges.union(
        _verify_candidates(_pair_across_groups(members), signature_sets, threshold)
    )
    grouped = with_component(fingerprints.drop("signatures"), "set_id", edges)
    return grouped.select("doc_id", "component_id")


def _build_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index over each set's rarest signatures (prefix filtering).

    The prefix is long enough that any two matching sets share a `bucket`. Their overlap is limited
    to their rarest shared signature and those after it. `reach` is the maximum length of a set
    that can still match given that overlap.
    """
    entries = signature_sets.select(
        F.col("set_id").alias("node"),
        F.size("signatures").alias("length"),
        F.explode("signatures").alias("signature"),
    )
    with_counts = lookup(
        entries, entries.groupBy("signature").count(), "signature", "inner"
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("node").orderBy("count", "signature")
    )
    max_missing = F.floor(F.col("length") * (1 - threshold + _TOLERANCE))
    max_overlap = F.col("length") - F.col("rarity") + 1
    max_length = (
        F.floor(max_overlap / (threshold - _TOLERANCE)) + max_overlap - F.col("length")
    )
    partition = length_partition(F.col("length"), threshold)
    buckets = F.array(
        *(F.xxhash64("signature", partition + offset) for offset in (0, 1))
    )
    return (
        with_counts.withColumn("rarity", rarity_rank)
        .where((F.col("rarity") <= max_missing + 1) & (F.col("count") > 1))
        .select(
            "node",
            "length",
            max_length.alias("reach"),
            F.explode(buckets).alias("bucket"),
        )
    )


def _posting_struct() -> Column:
    """Pack a posting into a struct that sorts by set length."""
    return F.struct("length", "node", "reach")


def _passes_length_filter(other: Column) -> Column:
    return (F.col("length") <= other["reach"]) & (other["length"] <= F.col("reach"))


def _pair_with_representatives(postings: DataFrame) -> DataFrame:
    """Pair each posting with the set in its bucket with the lowest fraction of rarer signatures."""
    rank_key = F.struct(F.col("reach") / F.col("length"), "node")
    representatives = postings.groupBy("bucket").agg(
        F.max_by(_posting_struct(), rank_key).alias("partner")
    )
    return lookup(postings, materialize(representatives), "bucket", "inner")


def _pair_across_groups(members: DataFrame) -> DataFrame:
    """Pair each set with shorter sets in other components, pruning whole components by length.

    The shorter set of a match must have `reach >= length`, which few postings satisfy.
    """
    shorter = members.where(F.col("reach") >= F.col("length")).withColumnRenamed(
        "label", "other"
    )
    bounds = F.struct(F.min("length").alias("length"), F.max("reach").alias("reach"))
    group_bounds = shorter.groupBy("bucket", "other").agg(bounds.alias("extremes"))
    return (
        members.join(materialize(group_bounds), "bucket")
        .where(
            (F.col("label") != F.col("other"))
            & _passes_length_filter(F.col("extremes"))
        )
        .join(
            shorter.select("bucket", "other", _posting_struct().alias("partner")),
            ["bucket", "other"],
        )
        .where(F.col("partner") < _posting_struct())
    )


def _verify_candidates(
    candidates: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return `left, right` edges for the candidate pairs that meet the similarity threshold."""
    pairs = (
        candidates.where(_passes_length_filter(F.col("partner")))
        .select(F.col("node").alias("left"), F.col("partner.node").alias("right"))
        .where(F.col("left") != F.col("right"))
        .distinct()
    )
    for side in ("left", "right"):
        side_sets = signature_sets.withColumnsRenamed(
            {"set_id": side, "signatures": f"{side}_set"}
        )
        pairs = lookup(materialize(pairs), side_sets, side, "inner")
    is_match = (
        jaccard_similarity(F.col("left_set"), F.col("right_set"), threshold)
        >= threshold
    )
    return materialize(pairs.where(is_match).select("left", "right"))


def _compute_signatures(
    anchors: np.ndarray, chain_length: int, spacing: int, texts: pa.Array
) -> pa.Array:
    words = split_words(texts)
    is_anchor = pc.is_in(words.hashes, pa.array(anchors)).to_numpy(zero_copy_only=False)
    chains, is_chain = _hash_chains(words, is_anchor, ~is_anchor, chain_length, spacing)
    signatures = Words(chains.hashes[is_chain], chains.rows[is_chain])

    needs_fallback = (np.bincount(signatures.rows, minlength=len(texts)) == 0)[
        words.rows
    ]
    start_mask = needs_fallback | _shingle_starts_in_long_runs(words, is_anchor)
    shingles, _ = _hash_chains(
        words, start_mask, np.ones_like(start_mask), _SHINGLE_WORDS - 1, 1
    )

    hashes = np.concatenate([signatures.hashes, shingles.hashes]).view(np.int64)
    rows = np.concatenate([signatures.rows, shingles.rows])
    order = np.lexsort((hashes, rows))
    unique_indices = order[run_starts(rows[order], hashes[order])]
    sizes = np.bincount(rows[unique_indices], minlength=len(texts))
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), hashes[unique_indices])


def _shingle_starts_in_long_runs(words: Words, is_anchor: np.ndarray) -> np.ndarray:
    """Return a mask of the words that start a full shingle inside a long anchor-free run."""
    starts = run_starts(words.rows, is_anchor)
    lengths = np.diff(starts, append=len(is_anchor))
    is_long = ~is_anchor[starts] & (lengths >= _LONG_RUN_WORDS)
    remaining_in_run = np.repeat(starts + lengths, lengths) - np.arange(len(is_anchor))
    return np.repeat(is_long, lengths) & (remaining_in_run >= _SHINGLE_WORDS)


def _hash_chains(
    words: Words,
    start_mask: np.ndarray,
    follow_mask: np.ndarray,
    length: int,
    spacing: int,
) -> tuple[Words, np.ndarray]:
    """Hash each start word with the chain of words that follows it in the same text.

    Also returns a mask of the start words whose chain is non-empty.
    """
    hashes = words.hashes[start_mask]
    rows = words.rows[start_mask]
    next_hashes = words.hashes[follow_mask]
    next_rows = np.append(words.rows[follow_mask], -1)
    offsets = np.cumsum(follow_mask)[start_mask]
    has_chain = np.zeros(len(hashes), bool)
    for step in range(1, length + 1):
        indices = np.minimum(offsets + step * spacing - 1, len(next_hashes))
        in_same_text = next_rows[indices] == rows
        hashes[in_same_text] = (
            mix64(hashes[in_same_text]) + next_hashes[indices[in_same_text]]
        )
        has_chain |= in_same_text
    return Words(hashes, rows), has_chain
