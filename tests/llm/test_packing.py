import math
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from starmart.llm import tokenizing
from starmart.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    plan_sequences,
)
from starmart.llm.queries import packed_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, edge_case_texts, prose


def reference_chunks(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, token_ids[start:end]


def assert_contiguous(chunks, capacity):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_packs_every_token_exactly_once(spark, tokenizer_file, as_if_large):
    boundary_rows = [(size, "a" + " a" * (size - 2)) for size in (63, 64, 65, 128, 129)]
    rows = [*((n, prose(n, n)) for n in range(60)), *boundary_rows, *edge_case_texts()]
    packed = pack_documents(
        make_documents(spark, rows), tokenizer_file, 64, end_token=2
    )
    chunks = packed.collect()
    assert_same_rows(
        [row[:5] for row in chunks], list(reference_chunks(rows, tokenizer_file, 64))
    )
    assert_contiguous(chunks, 64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.offsets
        assert sequence.token_ids[chunk.offset :][: chunk.length] == chunk.token_ids


def test_packing_efficiency_on_sample_documents(spark, sample_source, tokenizer_file):
    documents = spark.read.parquet(f"{sample_source}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [
        (*metadata, zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)))
        for *metadata, token_ids in reference_chunks(
            documents.collect(), tokenizer_file, 1024
        )
    ]
    chunks = packed_pieces(spark, sample_source).collect()
    assert_same_rows([row[:5] for row in chunks], expected)
    sequence_lengths = assert_contiguous(chunks, 1024)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 1024)


def test_empty_input_returns_no_rows(no_documents, tokenizer_file):
    assert pack_documents(no_documents, tokenizer_file, 64, end_token=2).collect() == []


def test_swapping_shortest_chunk_saves_a_bin():
    # Greedy packing alone would need three bins: 5 + 4, 4 + 3 + 2 and 2.
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


@settings(deadline=None, database=None)
@given(
    strategies.dictionaries(strategies.integers(1, 50), strategies.integers(1, 10**12))
)
def test_plan_covers_all_chunks_with_bounded_pattern_count(histogram):
    plan = plan_sequences(histogram, 50)
    packed_counts = Counter()
    for lengths, repeats in plan:
        assert sum(lengths) <= 50
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == histogram
    assert len(plan) <= 3 * len(histogram)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(tokenizer_file, vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_MEMO_BYTES", 5_000)
    tokenizer_json = (
        Path(tokenizer_file).with_name(vocabulary).read_text(encoding="utf-8")
    )
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"    \n\n\t\r.,.,'sta1Z!éàñ×\x1c\x85\xa0\u2003\u3000\u0301日😀",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["", *texts])[1:]).to_pylist() == expected
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]
