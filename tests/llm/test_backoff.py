import math
import random
from collections import Counter

import pytest

from starmart.llm import backoff
from starmart.llm.backoff import compute_backoff_scores
from starmart.llm.queries import fluency_scores
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, edge_case_texts, reference_tokenize, prose


def brute_force(rows, order):
    def count_ngrams(words):
        spans = [
            (end - size, end)
            for end in range(len(words) + 1)
            for size in range(1, order + 1)
        ]
        ngrams = [words[start:end] for start, end in spans if start >= 0]
        return Counter(ngrams + [()] * len(words))

    tokenized_docs = [tuple(reference_tokenize(text)) for _, text in rows]
    counts_per_doc = list(map(count_ngrams, tokenized_docs))
    corpus_counts = Counter()
    for doc_counts in counts_per_doc:
        corpus_counts.update(doc_counts)

    def score_ngram(ngram, doc_counts):
        context_count = corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
        if not ngram:
            return 1 / max(context_count, 1)
        ngram_count = corpus_counts[ngram] - doc_counts[ngram]
        return (
            ngram_count / context_count
            if ngram_count
            else 0.4 * score_ngram(ngram[1:], doc_counts)
        )

    for (doc_id, _), words, doc_counts in zip(rows, tokenized_docs, counts_per_doc):
        ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
        log_score = math.fsum(
            math.log(score_ngram(ngram, doc_counts)) for ngram in ngrams
        )
        yield doc_id, len(words), log_score, (
            math.exp(-log_score / len(words)) if words else None
        )


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [(3, 10**9, 1_024), (3, 40_000, 1_024), (5, 25_000, 3)],
)
def test_matches_brute_force_regardless_of_count_partitioning(
    spark, monkeypatch, order, block_bytes, fan_out
):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(backoff, "MAX_FAN_OUT", fan_out)
    rows = [
        *((n, prose(n % 90, 2 * n, vocabulary=30)) for n in range(100)),
        *edge_case_texts(),
    ]
    scores_df = compute_backoff_scores(make_documents(spark, rows), order)
    assert_same_rows(scores_df, list(brute_force(rows, order)))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, "all alone, all alone")]]
)
def test_handles_empty_blank_and_single_document_corpora(spark, rows):
    assert_same_rows(
        compute_backoff_scores(make_documents(spark, rows)), list(brute_force(rows, 3))
    )


def test_shuffled_words_have_higher_perplexity(spark):
    rng = random.Random(0)
    phrases = [prose(seed, 6) for seed in range(30)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(60)]
    texts.append(" ".join(rng.sample(texts[0].split(), 60)))
    scores_df = fluency_scores(
        spark, {"documents": make_documents(spark, list(enumerate(texts)))}
    )
    *fluent_perplexities, shuffled_perplexity = (
        row.perplexity for row in sorted(scores_df.collect())
    )
    assert shuffled_perplexity > 10 * max(fluent_perplexities)
