"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from starmart.llm.components import with_component
from starmart.llm.gray_index import find_hamming_edges
from starmart.llm.rows import id_nulls_last, wrap_with_identity
from starmart.llm.tasks import map_texts
from starmart.runtime.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
PAGE_SIZE = 1 << 16

_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased; every occurrence of a shingle counts.
    Text shorter than a shingle is treated as one shingle. Null text or text without words gives 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words), "long", text.cast("binary")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for every row, including duplicate rows.

    Fingerprints that differ in at most `max_distance` bits share an edge. `component_id` is the
    lowest id in the connected component, and is null only if all its ids are null. The search is
    exact and runs on distinct fingerprints. Null and empty texts have fingerprint 0, and long texts
    are not truncated. `page_size` is the number of fingerprints that a task indexes at a time.
    """
    groups = _assign_components(documents, shingle_words, max_distance, page_size)
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the lowest id is kept, with null ids ordered last. Duplicate rows are kept once.
    """
    groups = _assign_components(documents, shingle_words, max_distance, PAGE_SIZE)
    doc_key = F.struct(id_nulls_last().alias("id"), "text_hash")
    canonical_keys = (
        groups.groupBy("label").agg(F.min(doc_key).alias("first")).select("first.*")
    )
    deduplicated = wrap_with_identity(documents).dropDuplicates(canonical_keys.columns)
    return deduplicated.join(canonical_keys, canonical_keys.columns, "semi").select(
        "row.*"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    fingerprints = materialize(
        documents.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("text_hash"),
            simhash(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    return with_component(
        fingerprints,
        "fingerprint",
        find_hamming_edges(fingerprints, max_distance, page_size),
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_fingerprint(t or b"", shingle_words) for t in texts.to_pylist()],
        pa.int64(),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = 2 * bit_counts > len(words) - shingle_size + 1
    return int.from_bytes(np.packbits(majority_bits).tobytes(), "big", signed=True)
