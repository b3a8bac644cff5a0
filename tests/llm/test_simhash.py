import random
import re

import pytest
from xxhash import xxh64_intdigest

from starmart.llm import components
from starmart.llm.components import connected_components, with_component
from starmart.llm.gray_index import find_hamming_edges
from starmart.llm.queries import near_copy_components
from starmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from starmart.sources.frames import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    reference_connected_components,
    edge_case_texts,
    prose,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, fingerprint, component_id) tuples."""
    variants = [f"{prose(i % 5, 900)} extra{i // 10}" for i in range(40)]
    rows = [
        *enumerate(variants),
        (50, variants[0].upper().replace("É", "é")),
        *edge_case_texts(),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    labels = reference_connected_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        (*row, fingerprint, label)
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]


def test_fingerprints_and_groups_match_brute_force(spark, corpus):
    documents = make_documents(spark, [row[:2] for row in corpus])
    expected = [
        (doc_id, f"{fingerprint:016x}", label)
        for doc_id, _, fingerprint, label in corpus
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_same_rows(near_copy_components(spark, {"documents": documents}), expected)


def test_deduplication_keeps_one_original_row_per_group(spark, corpus):
    documents = make_documents(spark, [row[:2] for row in corpus])
    deduplicated = drop_near_duplicates(documents).collect()
    # Two unrelated texts share doc_id 909, so it appears twice.
    assert_same_rows(
        [row[:1] for row in deduplicated], [*{row[3:] for row in corpus}, (909,)]
    )
    assert set(deduplicated) <= set(documents.collect())


@pytest.mark.parametrize("max_distance", [2, 5])
def test_connectivity_is_preserved_across_index_pages(spark, as_if_large, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(650):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_distance + 1))
        )
        fingerprints.append(
            rng.choice([rng.choice(fingerprints), fingerprints[5]]) ^ flip_mask
        )
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in enumerate(fingerprints)
    ]
    df = create_dataframe(spark, signed_rows, "doc_id long, fingerprint long")
    actual = with_component(
        df, "fingerprint", find_hamming_edges(df, max_distance, page_size=13)
    )
    ids = list(range(len(fingerprints)))
    labels = reference_connected_components(
        ids,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    assert_same_rows(actual.select("doc_id", "component_id"), list(zip(ids, labels)))


def test_contracts_graph_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    chain = [(n, n + 1) for n in range(200)]
    star = [(1_000, 1_001 + n) for n in range(200)]
    edges = create_dataframe(
        spark, [*chain, *star, (-1, -2), (-5, -5)], "left long, right long"
    )
    groups = {}
    for node, label in connected_components(edges).collect():
        groups.setdefault(label, []).append(node)
    expected = [[-2, -1], list(range(201)), list(range(1_000, 1_201))]
    assert sorted(map(sorted, groups.values())) == expected
    assert all(label in nodes for label, nodes in groups.items())


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
