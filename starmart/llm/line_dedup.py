"""Deduplicate lines shared across documents, such as menus, notices and licence text.

Lines are identified by a 128-bit hash and are never joined. The distinct hashes of repeated lines
are partitioned into shards. In each shard, a minimal perfect hash indexes three arrays: a
fingerprint for membership checks, the number of documents containing the line, and their minimum
id. Documents probe these arrays.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from starmart.llm.perfect_hash import PerfectHash
from starmart.llm.rows import wrap_with_identity, materialize_and_count, unwrap_rows
from starmart.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    sizes_to_offsets,
    probe_shards,
    text_slices,
)
from starmart.operators.joins import broadcast_if_small
from starmart.runtime.scratch import materialize

LINES_PER_SHARD = 250_000
HITS_PER_TASK = 5_000_000
# The index uses under 21 bytes per line, so the broadcast is at most 42 MB.
MAX_BROADCAST_LINES = 2_000_000

_ARRAY_TYPES = {
    "level_bits": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "owners": "<i8",
}
_SHARD_SCHEMA = pa.schema(
    {"shard": pa.int64(), **dict.fromkeys(_ARRAY_TYPES, pa.binary())}
)
_POSITION_SCHEMA = pa.schema(
    {"id": pa.int64(), "text_hash": pa.int64(), "position": pa.int64()}
)
_LINE_SCHEMA = pa.schema([*_POSITION_SCHEMA, ("high", pa.int64()), ("low", pa.int64())])
_CLEANED_SCHEMA = "struct<text: binary, n_lines: long, n_dropped: long>"


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Return every row with deduplicated `text`, its original `n_lines` and `n_dropped`.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing
    A-Z. A line of at least `min_length` code points that appears in at least `min_documents`
    documents is kept only in the one with the smallest id, which retains all its occurrences.

    Null or empty text counts as one empty line and is unchanged. Long text is not truncated. Rows
    that share an id count as one document, as do all rows with a null id, which sort last.

    An index of up to `MAX_BROADCAST_LINES` lines is broadcast to avoid shuffling the documents.
    For a larger index, the probes are shuffled to its shards instead.
    """
    if min_documents < 2:
        raise ValueError(
            "A line must be in at least two documents to count as repeated"
        )
    rows = wrap_with_identity(documents)
    text_bytes = F.col("row.text").cast("binary")
    texts = rows.select("id", "text_hash", text_bytes.alias("text"))
    lines = map_batches(texts, partial(_emit_line_hashes, min_length), _LINE_SCHEMA)
    index = _build_index(lines)

    if index.line_count <= MAX_BROADCAST_LINES:
        shards_by_id = {row["shard"]: row for row in index.shards.toArrow().to_pylist()}
        shards_bc = documents.sparkSession.sparkContext.broadcast(shards_by_id)
        clean = partial(
            _probe_and_drop, shards_bc, index.shard_count, min_length, min_documents
        )
        cleaned = map_texts(clean, _CLEANED_SCHEMA, text_bytes, F.col("id"))
    else:
        hits = probe_shards(
            *_replicate_hot_shards(index, lines),
            partial(_probe_shard, min_documents),
            _POSITION_SCHEMA,
        )
        drop_positions = hits.groupBy("id", "text_hash").agg(
            F.collect_set("position").alias("positions")
        )
        rows = rows.join(drop_positions, ["id", "text_hash"], "left")
        cleaned = map_texts(
            _drop_lines, _CLEANED_SCHEMA, text_bytes, F.col("positions")
        )

    return unwrap_rows(
        rows.withColumn("cleaned", cleaned),
        text=F.col("cleaned.text").cast("string"),
        n_lines=F.col("cleaned.n_lines"),
        n_dropped=F.col("cleaned.n_dropped"),
    )


class _Index(NamedTuple):
    entries: DataFrame
    shards: DataFrame
    shard_count: int
    line_count: int


def _build_index(lines: DataFrame) -> _Index:
    """Index repeated lines. Single-document lines are omitted and fail the fingerprint check."""
    repeated, line_count = materialize_and_count(
        lines.groupBy("high", "low")
        .agg(F.count_distinct("id").alias("documents"), F.min("id").alias("owner"))
        .where(F.col("documents") > 1)
    )
    shard_count = line_count // LINES_PER_SHARD + 1
    entries = repeated.withColumn("shard", _shard_id(shard_count))
    shards = entries.groupBy("shard").applyInArrow(
        _build_shard, from_arrow_schema(_SHARD_SCHEMA)
    )
    return _Index(entries, shards, shard_count, line_count)


def _replicate_hot_shards(
    index: _Index, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return shards and probes, replicating hot shards and salting their keys to reduce skew."""
    required_copies = F.ceil(F.sum("documents") / HITS_PER_TASK).alias("copies")
    shard_loads = index.entries.groupBy("shard").agg(required_copies)
    hot_shards = broadcast_if_small(materialize(shard_loads.where(F.col("copies") > 1)))
    copies = F.coalesce("copies", F.lit(1))

    def salt_shard_key(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(hot_shards, "shard", "left").withColumn("copy", salt)
        salted_key = F.col("shard") + F.col("copy") * index.shard_count
        return salted.withColumn("shard", salted_key).drop("copy", "copies")

    probes = lines.withColumn("shard", _shard_id(index.shard_count))
    return (
        salt_shard_key(index.shards, F.explode(F.sequence(F.lit(0), copies - 1))),
        salt_shard_key(probes, F.pmod(F.xxhash64("id"), copies)),
    )


def _shard_id(shard_count: int) -> Column:
    return F.pmod("high", F.lit(shard_count))


def _extract_keys(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([lines["high"], lines["low"]]).view(np.uint64)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "level_bits": perfect_hash.level_bits,
        "words": perfect_hash.words,
        "fingerprints": keys[slot_order, 1],
        "counts": lines["documents"].to_numpy()[slot_order].clip(max=2**32 - 1),
        "owners": lines["owner"].to_numpy()[slot_order],
    }
    serialized = {
        name: arrays[name].astype(dtype).tobytes()
        for name, dtype in _ARRAY_TYPES.items()
    }
    return pa.Table.from_pylist(
        [{"shard": lines["shard"][0].as_py(), **serialized}], _SHARD_SCHEMA
    )


@dataclass(frozen=True)
class _Shard:
    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def load(cls, stored: Mapping[str, bytes]) -> _Shard:
        arrays = {
            name: np.frombuffer(stored[name], dtype)
            for name, dtype in _ARRAY_TYPES.items()
        }
        return cls(PerfectHash(arrays.pop("level_bits"), arrays.pop("words")), **arrays)

    def must_go(
        self, keys: np.ndarray, ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines in documents `ids` that are duplicates owned by another."""
        slots = self.function.slots(keys)
        in_index = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            in_index
            & (self.counts[slots] >= min_documents)
            & (self.owners[slots] != ids)
        )


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, position and two-part hash of each line that meets `min_length`."""
    rows, positions, digests = [], [], []
    for row, text in enumerate(texts.to_pylist()):
        for position, line in enumerate((text or b"").lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                rows.append(row)
                positions.append(position)
                digests.append(xxh3_128_digest(key))
    keys = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return np.array(rows, np.int64), np.array(positions, np.int64), keys


def _emit_line_hashes(min_length: int, batches: Batches) -> Batches:
    for chunk in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        rows, positions, keys = _hash_lines(chunk["text"], min_length)
        position_cols = [
            chunk["id"].take(rows),
            chunk["text_hash"].take(rows),
            positions,
        ]
        yield pa.record_batch(
            [*position_cols, *keys.view(np.int64).T], schema=_LINE_SCHEMA
        )


def _probe_shard(min_documents: int, stored: pa.Table, probes: Batches) -> Batches:
    shard = _Shard.load(stored.to_pylist()[0])
    for batch in probes:
        drop_mask = shard.must_go(
            _extract_keys(batch), batch["id"].to_numpy(), min_documents
        )
        yield batch.select(_POSITION_SCHEMA.names).filter(drop_mask)


def _probe_and_drop(
    shards: Broadcast,
    shard_count: int,
    min_length: int,
    min_documents: int,
    texts: pa.Array,
    ids: pa.Array,
) -> pa.Array:
    rows, positions, keys = _hash_lines(texts, min_length)
    doc_ids = ids.to_numpy()[rows]
    shard_ids = keys[:, 0].view(np.int64) % shard_count
    drop_mask = np.zeros(len(rows), bool)
    for shard_id, stored in shards.value.items():
        in_shard = shard_ids == shard_id
        drop_mask[in_shard] = _Shard.load(stored).must_go(
            keys[in_shard], doc_ids[in_shard], min_documents
        )
    offsets = sizes_to_offsets(np.bincount(rows[drop_mask], minlength=len(texts)))
    return _drop_lines(texts, pa.ListArray.from_arrays(offsets, positions[drop_mask]))


def _drop_lines(texts: pa.Array, positions: pa.Array) -> pa.Array:
    cleaned_texts, n_lines, n_dropped = [], [], []
    for text, drop_positions in zip(texts.to_pylist(), positions.to_pylist()):
        lines, drop_positions = (text or b"").split(b"\n"), set(drop_positions or ())
        if drop_positions:
            text = b"\n".join(
                line for i, line in enumerate(lines) if i not in drop_positions
            )
        cleaned_texts.append(text)
        n_lines.append(len(lines))
        n_dropped.append(len(drop_positions))
    columns = [pa.array(cleaned_texts, pa.binary()), n_lines, n_dropped]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])
