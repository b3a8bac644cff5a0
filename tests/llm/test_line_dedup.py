import math
import random
import re

import numpy as np
import pytest

from starmart.llm import line_dedup
from starmart.llm.line_dedup import drop_repeated_lines
from starmart.llm.perfect_hash import PerfectHash
from starmart.llm.queries import line_dedup_report
from starmart.specs import load_spec_sql
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import make_documents, edge_case_texts, prose


def brute_force(rows, min_documents):
    def normalize_line(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\x0b\x0c\r")
        )

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(normalize_line(line), set()).add(
                math.inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize_line(line)) < 10
            or len(doc_ids_by_line[normalize_line(line)]) < min_documents
            or min(doc_ids_by_line[normalize_line(line)]) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture(params=["index broadcast", "probes shuffled"])
def either_route(request, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 20)
    if request.param == "probes shuffled":
        monkeypatch.setattr(line_dedup, "MAX_BROADCAST_LINES", -1)
        monkeypatch.setattr(line_dedup, "HITS_PER_TASK", 100)


@pytest.mark.parametrize("min_documents", [2, 4])
def test_matches_brute_force(spark, either_route, min_documents):
    rng = random.Random(1)
    shared_lines = [prose(seed, 5) for seed in range(150)]
    edge_case_lines = [
        "",
        "123456789",
        "ééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        " All Rights Kept\r",
    ]
    texts = [
        "\n".join(
            [
                *rng.choices(shared_lines, k=5),
                *rng.choices(edge_case_lines, k=3),
                "all rights kept",
            ]
        )
        for _ in range(80)
    ]
    rows = [
        *enumerate(texts),
        (None, texts[3]),
        (500, "\n".join(shared_lines * 200)),
        *edge_case_texts(),
    ]
    documents_df = make_documents(spark, rows)
    deduplicated_df = drop_repeated_lines(documents_df, min_documents=min_documents)
    assert deduplicated_df.columns == [*documents_df.columns, "n_lines", "n_dropped"]
    actual_df = deduplicated_df.select(
        "doc_id", "text", "n_lines", "n_dropped", "positions"
    )
    assert_same_rows(
        actual_df, [(*row, "positions") for row in brute_force(rows, min_documents)]
    )


def test_probes_for_skewed_line_are_distributed_across_shards(spark, monkeypatch):
    probe_counts = []
    original_probe_shards = line_dedup.probe_shards

    def record_probe_counts(index, probes_df, *args):
        probe_counts.extend(
            count for _, count in probes_df.groupBy("shard").count().collect()
        )
        return original_probe_shards(index, probes_df, *args)

    monkeypatch.setattr(line_dedup, "probe_shards", record_probe_counts)
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_LINES", -1)
    monkeypatch.setattr(line_dedup, "HITS_PER_TASK", 100)
    deduplicated_df = drop_repeated_lines(
        make_documents(spark, [(n, "the same line") for n in range(1_000)])
    )
    assert deduplicated_df.where("n_dropped = 1").count() == 999
    assert max(probe_counts) < 150


def test_empty_corpus_returns_no_rows(no_documents, either_route):
    assert drop_repeated_lines(no_documents).collect() == []


@pytest.mark.parametrize("count", [1, 64, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[::2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes < 4 * count + 512


def test_report_on_sample_documents_matches_sql_spec(spark, sample_source):
    report_df = line_dedup_report(spark, sample_source)
    assert_matches_sql(report_df, load_spec_sql("line_dedup_report"), sample_source)
