"""Pack tokenized documents into fixed-capacity sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the packing is planned for the whole corpus at once
from the length histogram, which has at most `capacity` rows. Each piece is then joined to its slot
on its length and its rank among the pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.rows import text_or_empty
from starmart.llm.tasks import Batches, map_batches, sizes_to_offsets, text_slices
from starmart.llm.tokenizing import TOKEN_IDS_TYPE, encoder_for
from starmart.operators.joins import is_small
from starmart.runtime.scratch import materialize

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": TOKEN_IDS_TYPE,
        "task": pa.int32(),
        "rank_in_task": pa.int64(),
    }
)
_SLOT_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, per_sequence long, first_sequence long,"
    " first_offset long"
)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_token: int
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns `doc_id, piece, start, length, token_ids, sequence_id, offset` for every piece.

    Each document is encoded as its token ids followed by `end_token`; null or empty text yields
    only that token. Only documents longer than `capacity` are split: the first piece holds the
    remainder and all others are full. `start` is the piece's token offset in its document, and
    `offset` is its token offset in its sequence. Rows with null or duplicate ids are also packed.

    Sequences are numbered from 0 by their piece lengths, so shuffle them before training. Pieces
    of equal length are assigned to slots in input order.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    tokenize_batches = partial(_tokenize_and_split, definition, capacity, end_token)
    pieces = materialize(map_batches(texts, tokenize_batches, _PIECE_SCHEMA))

    length_window = Window.partitionBy("length").orderBy("task")
    task_counts = materialize(
        pieces.groupBy("length", "task")
        .agg(F.count("*").alias("pieces"))
        .withColumn(
            "ranked_before", F.sum("pieces").over(length_window) - F.col("pieces")
        )
    )
    histogram = dict(task_counts.groupBy("length").agg(F.sum("pieces")).collect())
    slots = spark.createDataFrame(
        list(_generate_slots(histogram, capacity)), _SLOT_SCHEMA
    )

    ranked = pieces.join(
        F.broadcast(task_counts) if is_small(task_counts) else task_counts,
        ["length", "task"],
    )
    rank = F.col("ranked_before") + F.col("rank_in_task")
    slot_condition = (F.col("length") == F.col("slot_length")) & (
        rank >= F.col("first_rank")
    )
    return (
        ranked.join(F.broadcast(slots), slot_condition & (rank < F.col("end_rank")))
        .withColumn("place", rank - F.col("first_rank"))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "token_ids",
            F.expr("first_sequence + place div per_sequence").alias("sequence_id"),
            F.expr("first_offset + place % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into `sequence_id, token_ids, offsets`, with a start offset per piece."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return pieces.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces.token_ids).alias("token_ids"),
        sorted_pieces.offset.alias("offsets"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Try several `best_two_fit` plans and return the one with the fewest sequences.

    A swap may consume short pieces needed to fill later bins, so each plan uses a different minimum
    length for swapped-in pieces. Friesen and Langston's analysis uses 1/6 of the bin capacity.
    """
    min_swap_lengths = (capacity // 6, capacity // 12, capacity // 24, 1)
    plans = (
        list(best_two_fit(histogram, capacity, min_length))
        for min_length in min_swap_lengths
    )
    return min(plans, key=lambda plan: sum(num_bins for _, num_bins in plan))


def best_two_fit(
    histogram: Mapping[int, int], capacity: int, min_swap_length: int = 1
) -> Iterator[tuple[list[int], int]]:
    """Yield each bin pattern as its piece lengths and the number of bins that use it.

    Each bin is filled greedily with the longest piece that fits. If it holds several pieces, the
    shortest is swapped for the best-fitting pair of unpacked pieces, each at least
    `min_swap_length` long, provided this leaves less free space. The pattern is repeated while
    enough pieces remain.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        available = remaining.copy()
        lengths = []
        free_space = capacity
        while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
            lengths.append(int(candidate_lengths[-1]))
            available[lengths[-1]] -= 1
            free_space -= lengths[-1]
        if free_space and len(lengths) > 1:
            available[:min_swap_length] = 0
            pair = _find_best_fit_pair(available, free_space + lengths[-1])
            if sum(pair) > lengths[-1]:
                lengths[-1:] = pair
        counts_per_bin = np.bincount(lengths, minlength=capacity + 1)
        num_bins = int((remaining[lengths] // counts_per_bin[lengths]).min())
        remaining -= num_bins * counts_per_bin
        yield lengths, num_bins


def _find_best_fit_pair(length_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two lengths that best fill `free_space`; ties go to the most balanced pair."""
    lengths = np.repeat(
        np.arange(free_space), np.minimum(length_counts[:free_space], 2)
    )
    longer_idx = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    shorter_idx = np.flatnonzero(longer_idx > np.arange(len(lengths)))[::-1]
    if not len(shorter_idx):
        return []
    best_idx = shorter_idx[
        np.argmax(lengths[shorter_idx] + lengths[longer_idx[shorter_idx]])
    ]
    return [int(lengths[longer_idx[best_idx]]), int(lengths[best_idx])]


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOT_SCHEMA` rows that map each length's rank ranges to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for lengths, num_bins in plan_sequences(histogram, capacity):
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * num_bins
            yield length, first_rank, assigned_counts[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += num_bins


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_token: int, batches: Batches
) -> Batches:
    encoder = encoder_for(definition.value)
    partition_id = TaskContext.get().partitionId()
    length_counts = Counter()
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        encoded = encoder.encode(chunk["text"])
        offsets = encoded.offsets.to_numpy()
        tokens = np.insert(encoded.values.to_numpy(), offsets[1:], end_token)
        num_full_pieces, remainders = np.divmod(np.diff(offsets), capacity)

        row_idx = np.repeat(np.arange(len(chunk)), num_full_pieces + 1)
        piece_idx = (
            np.arange(len(row_idx)) - sizes_to_offsets(num_full_pieces + 1)[row_idx]
        )
        ends = remainders[row_idx] + 1 + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        ranks = []
        for length in lengths.tolist():
            ranks.append(length_counts[length])
            length_counts[length] += 1
        token_ids = pa.ListArray.from_arrays(sizes_to_offsets(lengths), tokens)
        columns = [
            chunk["doc_id"].take(row_idx),
            piece_idx,
            ends - lengths,
            lengths,
            token_ids,
        ]
        yield pa.record_batch(
            [*columns, np.full(len(row_idx), partition_id), ranks], schema=_PIECE_SCHEMA
        )
