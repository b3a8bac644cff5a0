"""Score documents with a Stupid Backoff language model trained on the corpus itself.

Documents are exploded into n-grams, which are aggregated into hash-partitioned count tables. The
counts are joined back to the n-grams, and the log scores are summed per document (Brants et al.,
EMNLP 2007).

One row per n-gram would shuffle ten times the corpus size. Instead, documents are grouped into
blocks, and each block is pre-aggregated into a list of distinct n-grams and their counts. Each row
holds the compressed slice of a count list that belongs to one hash partition, so an n-gram that
appears in every document costs only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.tasks import run_slices, run_starts, ship_library
from starmart.llm.words import Words, mix64, split_words

BLOCK_BYTES = 6 << 20
# Maximum slices per count list. Larger block counts use a tree aggregation of this degree.
MAX_FAN_OUT = 1_024
# Extra key bits on top of the bit length of the corpus size in bytes; the total is clamped to
# 48-63. About one n-gram in ten million collides up to 2 TB, and one in 300,000 at 100 TB.
SPARE_KEY_BITS = 22

# Key of the empty n-gram, the context of every unigram. Its count is the total word count.
_EMPTY_GRAM = 0

# A count list holds the n-grams of one block `group` in one hash partition (`part`), sorted by key.
_LIST_ID = ["group", "part"]
_KeysAndCounts = tuple[np.ndarray, np.ndarray]
_COUNT_LIST_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "part": pa.int64(),
        "key_gaps": pa.binary(),
        "counts": pa.binary(),
    }
)
_SLICE_SCHEMA = pa.schema(
    [*_COUNT_LIST_SCHEMA, ("from_group", pa.int64()), ("from_part", pa.int64())]
)
_LOOKUP_RESULT_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "part": pa.int64(),
        "slice": pa.int64(),
        "elsewhere": pa.binary(),
    }
)
_SCORE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "log_score": pa.float64()}
)


def compute_backoff_scores(
    documents: DataFrame, order: int = 3, penalty: float = 0.4
) -> DataFrame:
    """Return `doc_id, n_words, log_score, perplexity` per row. Fluent text has low perplexity.

    A word's score is its relative frequency given the longest context it was seen with (up to
    `order - 1` words), multiplied by `penalty` for each backoff step. An out-of-vocabulary word
    gets a count of one and one extra penalty. `log_score` is the sum of the scores' natural logs.
    Counts are leave-one-out: a row never contributes to its own score, but duplicate texts and
    rows do contribute to each other's.

    Texts are not truncated. A null text or one with no words gets a log score of 0 and a null
    perplexity. IDs, including nulls, are passed through.
    """
    spark = documents.sparkSession
    ship_library(spark)
    # Add 16 bytes of overhead per row so that empty texts also count towards the block size.
    size = (
        documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[
            0
        ]
        or 1
    )
    block_count = math.ceil(size / BLOCK_BYTES)
    key_bits = min(max(size.bit_length() + SPARE_KEY_BITS, 48), 63)

    blocks = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(block_count)).alias("group"),
        F.lit(0).alias("part"),
        F.col("doc_id").cast("long"),
        "text",
    ).groupBy("group")
    lookup_results = _count_in_other_groups(
        blocks,
        lambda block: _count_ngrams(block, order, key_bits),
        block_count,
        2**key_bits,
    )
    scores = blocks.cogroup(lookup_results.groupBy("group")).applyInArrow(
        lambda block, block_lookups: _score(
            block, block_lookups, order, penalty, key_bits
        ),
        from_arrow_schema(_SCORE_SCHEMA),
    )
    return scores.withColumn(
        "perplexity", F.exp(F.try_divide(-F.col("log_score"), "n_words"))
    )


def _count_in_other_groups(
    groups: GroupedData,
    count_fn: Callable[[pa.Table], _KeysAndCounts],
    group_count: int,
    key_span: int,
) -> DataFrame:
    """For each n-gram in each group's count list, count its occurrences in all other groups.

    A count table merges one slice from each of `fan_out` lists, so it is no larger than one list.
    If multiple groups remain, their merged counts become the lists for the next recursion level.
    """
    fan_out = min(group_count, MAX_FAN_OUT)
    slice_span = -(-key_span // fan_out)
    slices = groups.applyInArrow(
        lambda rows: _split_count_list(rows, *count_fn(rows), fan_out, slice_span),
        from_arrow_schema(_SLICE_SCHEMA),
    ).groupBy(*_LIST_ID)

    if fan_out == group_count:
        count_tables = slices.applyInArrow(
            _build_count_table, from_arrow_schema(_COUNT_LIST_SCHEMA)
        )
    else:
        parent_lookups = _count_in_other_groups(
            slices, _sum_counts_by_key, -(-group_count // fan_out), slice_span
        )
        count_tables = slices.cogroup(parent_lookups.groupBy(*_LIST_ID)).applyInArrow(
            _build_global_count_table, from_arrow_schema(_COUNT_LIST_SCHEMA)
        )
    cogrouped = slices.cogroup(count_tables.groupBy(*_LIST_ID))
    return cogrouped.applyInArrow(
        _merge_join_counts, from_arrow_schema(_LOOKUP_RESULT_SCHEMA)
    )


def _pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    header = (len(values) << 4 | width).to_bytes(5)
    return header + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: pa.Scalar) -> np.ndarray:
    buffer = packed.as_buffer()
    count, width = divmod(int.from_bytes(buffer[:5]), 16)
    planes = np.frombuffer(pa.decompress(buffer[5:], count * width, "zstd"), np.uint8)
    values = np.zeros((count, 8), np.uint8)
    for byte_idx, plane in enumerate(planes.reshape(width, count)):
        values[:, byte_idx] = plane
    return values.view("<i8")[:, 0]


def _pack_count_list(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    return {"key_gaps": _pack(np.diff(keys, prepend=0)), "counts": _pack(counts)}


def _unpack_count_lists(rows: pa.Table) -> Iterator[_KeysAndCounts]:
    for key_deltas, counts in zip(rows["key_gaps"], rows["counts"]):
        yield np.cumsum(_unpack(key_deltas)), _unpack(counts)


def _concat_lookup_results(answers: pa.Table) -> np.ndarray:
    return np.concatenate(
        [_unpack(packed) for packed in answers.sort_by("slice")["elsewhere"]]
    )


def _ngrams(
    words: Words, order: int, key_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams' last-word indices and hash keys for each n from 1 to `order`."""
    hashes = words.hashes
    for context_len in range(order):
        ends = np.flatnonzero(words.rows[context_len:] == words.rows[: len(hashes)])
        keys = (mix64(hashes[ends]) >> 64 - key_bits).view(np.int64)
        yield (ends + context_len).astype(np.int32), np.maximum(keys, _EMPTY_GRAM + 1)
        hashes = mix64(hashes[:-1]) + words.hashes[context_len + 1 :]


def _count_ngrams(block: pa.Table, order: int, key_bits: int) -> _KeysAndCounts:
    words = split_words(block["text"].combine_chunks())
    all_keys = np.concatenate([keys for _, keys in _ngrams(words, order, key_bits)])
    keys, counts = np.unique(all_keys, return_counts=True)
    return np.append(_EMPTY_GRAM, keys), np.append(len(words.rows), counts)


def _split_count_list(
    source_rows: pa.Table,
    keys: np.ndarray,
    counts: np.ndarray,
    fan_out: int,
    slice_span: int,
) -> pa.Table:
    group, part = (source_rows[name][0].as_py() for name in _LIST_ID)
    routing = {"group": group // fan_out, "from_group": group, "from_part": part}
    part_ids = keys.view(np.uint64) // slice_span
    slices = [
        {
            **routing,
            "part": int(part_ids[run.start]),
            **_pack_count_list(keys[run], counts[run]),
        }
        for run in run_slices(part_ids)
    ]
    return pa.Table.from_pylist(slices, _SLICE_SCHEMA)


def _sum_counts_by_key(slices: pa.Table, min_slices: int = 1) -> _KeysAndCounts:
    keys, counts = map(np.concatenate, zip(*_unpack_count_lists(slices)))
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    starts = run_starts(keys)
    keep_mask = np.diff(starts, append=len(keys)) >= min_slices
    return keys[starts[keep_mask]], np.add.reduceat(counts[sort_idx], starts)[keep_mask]


def _build_count_table(slices: pa.Table) -> pa.Table:
    """Sum counts across slices, omitting n-grams in only one slice as its source has the total."""
    return _build_count_table_row(slices, *_sum_counts_by_key(slices, min_slices=2))


def _build_global_count_table(slices: pa.Table, answers: pa.Table) -> pa.Table:
    keys, counts = _sum_counts_by_key(slices)
    return _build_count_table_row(
        slices, keys, counts + _concat_lookup_results(answers)
    )


def _build_count_table_row(
    slices: pa.Table, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    list_id = {column: slices[column][0].as_py() for column in _LIST_ID}
    return pa.Table.from_pylist(
        [{**list_id, **_pack_count_list(keys, counts)}], _COUNT_LIST_SCHEMA
    )


def _merge_join_counts(slices: pa.Table, table: pa.Table) -> pa.Table:
    """Merge-join each slice with the partition's count table, keying the results by source list."""
    table_keys, totals = next(_unpack_count_lists(table))
    lookup_results = []
    for keys, counts in _unpack_count_lists(slices):
        positions = np.searchsorted(table_keys, keys)
        matched = np.flatnonzero(positions < len(table_keys))
        matched = matched[table_keys[positions[matched]] == keys[matched]]
        other_counts = np.zeros_like(counts)
        other_counts[matched] = totals[positions[matched]] - counts[matched]
        lookup_results.append(_pack(other_counts))
    routing_cols = slices.select(["from_group", "from_part", "part"]).columns
    return pa.table([*routing_cols, lookup_results], schema=_LOOKUP_RESULT_SCHEMA)


def _score(
    block: pa.Table, answers: pa.Table, order: int, penalty: float, key_bits: int
) -> pa.Table:
    words = split_words(block["text"].combine_chunks())
    ngrams = list(_ngrams(words, order, key_bits))
    other_counts = _concat_lookup_results(answers)
    block_keys = np.sort(np.concatenate([[_EMPTY_GRAM], *(keys for _, keys in ngrams)]))
    block_keys = block_keys[run_starts(block_keys)]

    n_words = np.bincount(words.rows, minlength=len(block))
    context_counts = np.maximum(other_counts[0] + len(words.rows) - n_words, 1)[
        words.rows
    ]
    scores = 1 / context_counts
    for ends, keys in ngrams:
        counts = _count_in_other_rows(keys, words.rows[ends], block_keys, other_counts)
        frequencies = counts / np.maximum(context_counts[ends], np.maximum(counts, 1))
        scores[ends] = np.where(counts > 0, frequencies, penalty * scores[ends])
        context_counts = np.zeros(len(scores) + 1, np.int64)
        context_counts[ends + 1] = counts
    log_scores = np.bincount(words.rows, np.log(scores), minlength=len(block))
    return pa.table([block["doc_id"], n_words, log_scores], schema=_SCORE_SCHEMA)


def _count_in_other_rows(
    keys: np.ndarray, rows: np.ndarray, block_keys: np.ndarray, elsewhere: np.ndarray
) -> np.ndarray:
    """Return each occurrence's leave-one-out count: other blocks + this block - its own row."""
    sort_idx = np.argsort(keys, kind="stable")
    keys = keys[sort_idx]
    starts = run_starts(keys)
    block_counts = np.diff(starts, append=len(keys))
    totals = elsewhere[np.searchsorted(block_keys, keys[starts])] + block_counts
    row_counts = np.diff(run_starts(keys, rows[sort_idx]), append=len(keys))
    counts = np.empty_like(keys)
    counts[sort_idx] = np.repeat(totals, block_counts) - np.repeat(
        row_counts, row_counts
    )
    return counts
