import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import queries
from starmart.runtime.scratch import materialize
from starmart.sources.frames import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, edge_case_texts, prose
from tests.test_recovery import drop_first_shuffle_outputs

BOILERPLATE_NOTICE = "This made-up notice stands under every text."


def write_corpus(output_dir, documents_df, labels):
    documents_df.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = create_dataframe(
        documents_df.sparkSession, labels, "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input and each stage's output for a corpus with injected quality issues."""
    clean_rows = [(n, f"{prose(n, 50)}\n{BOILERPLATE_NOTICE}") for n in range(100)]
    # Deliberately corrupt the text to simulate low-quality documents.
    low_quality_rows = [
        (n, prose(n, 50).upper().replace(" ", "!!! ")) for n in range(100, 140)
    ]
    near_duplicates = [(200 + n, f"{prose(200, 4_000)} ending{n}") for n in range(3)]
    documents_df = make_documents(
        spark,
        [
            *clean_rows,
            *low_quality_rows,
            *near_duplicates,
            (300, clean_rows[7][1]),
            *edge_case_texts(),
        ],
    )
    documents_df = documents_df.withColumns(
        {name: F.lit(name) for name in ("score", "n_lines", "copy")}
    )
    labels = [(n, int(n < 100)) for n in range(0, 140, 2)] + [
        (n, 1) for n in range(901, 910)
    ]
    source = write_corpus(tmp_path_factory.mktemp("corpus"), documents_df, labels)
    stage_dfs = {"input": spark.read.parquet(f"{source}/documents.parquet")}
    current_df = stage_dfs["input"]
    for name, stage in corpus_pipeline.STAGES:
        current_df = stage_dfs[name] = materialize(stage(spark, current_df, source))
    return {name: (df.dtypes, df.collect()) for name, df in stage_dfs.items()}


def ids(stage_output, below=900):
    return sorted(row.doc_id for row in stage_output[1] if row.doc_id in range(below))


def test_all_stages_except_last_preserve_columns(outputs):
    for dtypes, rows in list(outputs.values())[:-1]:
        assert dtypes == outputs["input"][0]
        assert {row[5:] for row in rows} == {outputs["input"][1][0][5:]}


def test_classifier_rejects_only_low_quality_documents(outputs):
    assert ids(outputs["quality_classifier"]) == [*range(100), 200, 201, 202, 300]


def test_line_dedup_keeps_duplicate_lines_only_in_first_document(outputs):
    rows = outputs["line_dedup"][1]
    assert len(rows) == len(outputs["quality_classifier"][1])
    assert [row.doc_id for row in rows if BOILERPLATE_NOTICE in (row.text or "")] == [0]
    assert [row.text for row in rows if row.doc_id == 300] == [""]
    assert all((row.n_chars or 0) == len(row.text or "") for row in rows)


def test_simhash_dedup_keeps_one_document_per_near_duplicate_cluster(outputs):
    assert ids(outputs["simhash_near_dedup"], below=300) == [*range(100), 200]
    assert (
        sum(not (row.text or "").strip() for row in outputs["simhash_near_dedup"][1])
        == 1
    )


def test_packing_includes_all_mixed_rows_and_upsampled_copies(outputs, tokenizer_file):
    mixed_rows = outputs["source_mixing"][1]
    packed_rows = outputs["best_fit_packing"][1]
    assert set(mixed_rows) < set(outputs["simhash_near_dedup"][1]) and len(
        set(mixed_rows)
    ) < len(mixed_rows)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected_tokens = [
        (row.doc_id, n)
        for row in mixed_rows
        for n in (*tokenizer.encode(row.text or "").ids, 2)
    ]
    assert_same_rows(
        [(row.doc_id, n) for row in packed_rows for n in row.token_ids], expected_tokens
    )


def test_empty_corpus_returns_no_rows(spark, no_documents, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, no_documents, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "query", [queries.fluency_scores, queries.mixed_documents, queries.packed_pieces]
)
def test_recomputing_lost_shuffle_output_is_deterministic(spark, as_if_large, query):
    documents_df = make_documents(spark, [(n, prose(n, n)) for n in range(200)])
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    result_df = query(spark, {"documents": documents_df})
    expected_rows = result_df.collect()
    assert drop_first_shuffle_outputs(spark, first_shuffle_id) > 0
    assert_same_rows(result_df.collect(), expected_rows)
    assert spark._jsc.getPersistentRDDs().isEmpty()
