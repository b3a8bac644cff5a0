import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import spotsigs
from starmart.llm.spotsigs import (
    ANCHORS,
    jaccard_similarity,
    group_similar_documents,
    spot_signatures,
)
from starmart.runtime.scratch import materialize
from starmart.sources.frames import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    reference_connected_components,
    edge_case_texts,
    reference_tokenize,
    prose,
)


def reference_signatures(text, chain_length=2, spacing=1):
    words = reference_tokenize(text)
    signatures = set()
    for i, word in enumerate(words):
        content_words = [token for token in words[i : i + 50] if token not in ANCHORS]
        if word in ANCHORS and (
            chain := content_words[spacing - 1 :: spacing][:chain_length]
        ):
            signatures.add((word, *chain))
    if not signatures:
        return {tuple(words[i : i + 5]) for i in range(len(words))}
    for is_anchor, group in groupby(words, ANCHORS.__contains__):
        if not is_anchor and len(run := tuple(group)) >= 8:
            signatures.update(run[i : i + 5] for i in range(len(run) - 4))
    return signatures


def jaccard(left, right):
    return (
        len(left & right) / (len(left) + len(right) - len(left & right))
        if left or right
        else 1.0
    )


def perturb_text(text, fraction, seed):
    rng = random.Random(seed)
    return " ".join(
        f"new{seed}" if rng.random() < fraction else word for word in text.split()
    )


@pytest.mark.parametrize("shape", [(2, 1), (3, 2)])
def test_signature_similarity_matches_reference_jaccard(spark, shape):
    texts = [
        prose(1, 200),
        "no1 anchor2 stands3 among4 these5 seven6 words7",
        "The the. OF",
    ]
    texts += [text for _, text in edge_case_texts()]
    pairs = [
        *((text, perturb_text(text or "", 0.2, 1)) for text in texts),
        *zip(texts, texts[1:]),
    ]
    left, right = (spot_signatures(F.col(name), ANCHORS, *shape) for name in "ab")
    actual = create_dataframe(spark, pairs, "a string, b string").select(
        "*",
        F.size(left),
        jaccard_similarity(left, right),
        jaccard_similarity(left, right, 0.4) >= 0.4,
    )
    for a, b, *metrics in actual.collect():
        expected = jaccard(
            reference_signatures(a, *shape), reference_signatures(b, *shape)
        )
        assert metrics == [
            len(reference_signatures(a, *shape)),
            expected,
            expected >= 0.4,
        ]


def test_navigation_menus_do_not_change_article_signatures(spark):
    article = prose(2, 100) + " last words"
    texts = [
        (article,),
        (f"Home | News | Sport\n{article.upper()}\nImprint | Contact",),
    ]
    signatures = create_dataframe(spark, texts, "text string").select(
        spot_signatures(F.col("text"))
    )
    assert signatures.distinct().count() == 1


def make_anchorless_text(prefix, num_words):
    """Generate synthetic text that contains no anchor words."""
    return " ".join(f"{prefix}{i}" for i in range(num_words))


def test_shared_footer_does_not_group_unrelated_texts_with_few_anchors(spark):
    footer = "\nSubscribe to our newsletter"
    text_a = make_anchorless_text("bolt", 60)
    text_b = make_anchorless_text("seed", 60)
    rows = [
        (1, text_a + footer),
        (2, text_b + footer),
        (3, text_a),
        (4, f"{footer} {text_b}"),
    ]
    groups = group_similar_documents(make_documents(spark, rows))
    assert_same_rows(groups, [(1, 1), (2, 2), (3, 1), (4, 2)])


def test_anchorless_runs_do_not_cross_document_boundaries(spark):
    texts = [
        f"{make_anchorless_text('a', length)} the {make_anchorless_text('b', 7)}"
        for length in range(12)
    ]
    df = create_dataframe(spark, [(text,) for text in texts], "text string").coalesce(1)
    sizes = df.select("text", F.size(spot_signatures(F.col("text"))))
    assert_same_rows(sizes, list(zip(texts, [1] * 8 + [5, 6, 7, 8])))


def test_groups_match_brute_force(spark):
    base_texts = [
        prose(seed, length) for seed, length in enumerate([12, 20, 40, 80, 80, 300])
    ]
    texts = [
        perturb_text(base_texts[seed % 6], seed % 11 / 100, seed) for seed in range(150)
    ]
    texts += [base_texts[5][:length] for length in range(300, 1_800, 150)]
    rows = [*enumerate(texts), *edge_case_texts()]
    signatures = [reference_signatures(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    labels = reference_connected_components(
        ids, lambda a, b: jaccard(signatures[a], signatures[b]) >= 0.8
    )
    assert 20 < len(set(labels)) < 120
    assert_same_rows(
        group_similar_documents(make_documents(spark, rows)), list(zip(ids, labels))
    )


def spots(names):
    """Build a text that produces one spot signature per name."""
    return " ".join(f"the {name} word" for name in names)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruning_keeps_matches_at_or_near_threshold(spark, threshold):
    rng = random.Random(5)
    signatures = [
        {f"f{cluster}s{i}" for i in rng.sample(range(12), rng.randint(4, 11))}
        for cluster in range(60)
        for _ in range(6)
    ]
    ids = list(range(len(signatures)))
    labels = reference_connected_components(
        ids, lambda a, b: jaccard(signatures[a], signatures[b]) >= threshold
    )
    documents = make_documents(spark, list(enumerate(map(spots, signatures))))
    assert_same_rows(
        group_similar_documents(documents, threshold), list(zip(ids, labels))
    )


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    passage, pair_counts = spots(range(84)), []
    unique_counts = [1, 16, 19] * 100
    rows = [
        (doc_id, f"{passage} {spots(f'd{doc_id}s{i}' for i in range(num_unique))}")
        for doc_id, num_unique in enumerate(unique_counts)
    ]

    def materialize_spy(df):
        materialized = materialize(df)
        if materialized.columns == ["left", "right"]:
            pair_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(spotsigs, "materialize", materialize_spy)
    dissimilar_rows = [
        row for row, num_unique in zip(rows, unique_counts) if num_unique > 1
    ]
    groups = group_similar_documents(make_documents(spark, dissimilar_rows))
    assert_same_rows(groups, [(doc_id, doc_id) for doc_id, _ in dissimilar_rows])
    groups = group_similar_documents(make_documents(spark, rows))
    assert_same_rows(groups, [(doc_id, 0) for doc_id, _ in rows])
    assert 0 < max(pair_counts) < len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_empty_texts(spark, rows):
    groups = group_similar_documents(make_documents(spark, rows))
    assert_same_rows(groups, [(doc_id, 1) for doc_id, _ in rows])


@pytest.mark.parametrize(("own_bound", "bound"), [(None, 8 << 20), ("1m", 1 << 20)])
def test_arrow_batch_size_is_bounded_for_long_texts(spark, own_bound, bound):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(conf_key)
    if own_bound:
        spark.conf.set(conf_key, own_bound)

    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int64())

    text = F.repeat(F.rpad(F.col("id").cast("string"), 100, " "), 1_000)
    texts = spark.range(0, 200, 1, 1).select(text.alias("text"))
    signatures = spot_signatures(F.col("text"))
    try:
        actual = texts.select(
            F.size(signatures), F.arrow_udf(count_batch_rows, "long")("text")
        ).collect()
    finally:
        spark.conf.unset(conf_key)
    assert len(actual) == 200 and all(size for size, _ in actual)
    assert max(batch_size for _, batch_size in actual) == bound // 100_000 + 1
