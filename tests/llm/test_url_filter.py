"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import url_filter
from starmart.llm.queries import URL_RULES, url_verdicts
from starmart.llm.url_filter import ALLOW, BLOCK, classify_urls, train_url_model
from starmart.sources.frames import create_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.plans import written_plans

# Each case is (url, host, path, matching rule, rule verdict).
RULE_CASES = [
    (
        "http://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", BLOCK),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("x://org/", "org", "/", "org/", ALLOW),
    ("http://É.com/de/\n😀", "É.com", "/de/\n😀", "com/de/", BLOCK),
    (
        "http://a.com/fr/" + "x" * 200_000,
        "a.com",
        "/fr/" + "x" * 200_000,
        "com/fr/",
        ALLOW,
    ),
    *[("http://a.com/fr/", "a.com", "/fr/", "com/fr/", ALLOW)] * 2,
    ("https://example.org?to=/es/", "example.org", "", None, None),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("http://a.net/go://b.org/", "a.net", "/go://b.org/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    words = {
        ALLOW: ["library", "science", "museum", "garden"],
        BLOCK: ["casino", "pills", "bets"],
    }
    for verdict in rng.choices([ALLOW, BLOCK], [3, 1], k=count):
        name = "-".join(rng.choices(words[verdict], k=2))
        yield f"https://{name}{rng.randrange(999)}.test/{rng.randrange(9_999)}", verdict


def test_uses_longest_matching_rule_and_falls_back_to_model(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(RULE_CASES)]
    pages = with_conflicting_columns(
        create_dataframe(spark, rows, "page_id long, url string")
    )
    pages = pages.withColumns(
        {name: F.lit(1) for name in ("host", "rule", "verdict", "ratio")}
    )
    actual = sorted(url_verdicts(spark, {"pages": pages}).collect())
    for row, (_, host, path, rule, verdict) in zip(actual, RULE_CASES, strict=True):
        model_verdict = BLOCK if row.block_probability > 0.5 else ALLOW
        assert row[1:5] == (host, path, rule, verdict or model_verdict)


@pytest.mark.parametrize("max_grams", [300, 200_000])
def test_model_generalizes_to_unseen_urls(spark, max_grams):
    train_df = create_dataframe(
        spark, list(generate_labelled_urls(1, 600)), "url string, verdict string"
    )
    test_df = create_dataframe(
        spark, list(generate_labelled_urls(2, 300)), "url string, truth string"
    )
    predictions = classify_urls(
        test_df, [], train_url_model(train_df, max_grams=max_grams)
    ).collect()
    assert sum(row.verdict == row.truth for row in predictions) >= 297
    num_blocked = sum(row.truth == BLOCK for row in predictions)
    assert sum(row.block_probability for row in predictions) == pytest.approx(
        num_blocked, rel=0.15
    )


def test_join_based_model_matches_broadcast_model(spark):
    rows = [*generate_labelled_urls(1, 200), ("http://😀é.test/", BLOCK)]
    train_df = create_dataframe(spark, rows, "url string, verdict string")
    urls = [url for url, *_ in [*generate_labelled_urls(2, 50), *RULE_CASES, rows[-1]]]
    pages = create_dataframe(spark, list(enumerate(urls)), "page_id long, url string")
    pages = with_conflicting_columns(pages).withColumn("ratio", F.lit(1))
    broadcast_rows, joined_rows = (
        sorted(
            classify_urls(
                pages, [], train_url_model(train_df, max_grams=limit)
            ).collect()
        )
        for limit in (200_000, 300)
    )
    for broadcast_row, joined_row in zip(broadcast_rows, joined_rows, strict=True):
        assert joined_row.asDict() == pytest.approx(broadcast_row.asDict())


def test_join_based_model_does_not_explode_ngram_suffixes(spark):
    df = create_dataframe(
        spark, list(generate_labelled_urls(1, 30)), "url string, verdict string"
    )
    model = train_url_model(df, order=3, max_grams=0)
    with written_plans(spark) as plans:
        model.with_ratio(df)
    [scoring_plan] = [plan for plan in plans if "context#" in plan]
    assert "Generate" not in scoring_plan and "collect_list" not in scoring_plan


def test_log_likelihood_ratios_match_reference_witten_bell_models(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "CALIBRATION_SHARE", 0)
    rows = [*generate_labelled_urls(3, 30), ("http://😀é.test/", BLOCK)]
    counts = {ALLOW: {}, BLOCK: {}}

    def extract_trigrams(url):
        padded = f"\x02\x02{url}\x03"
        return [(padded[end - 2 : end], padded[end]) for end in range(2, len(padded))]

    def probability(model, context, char):
        backoff_prob = probability(model, context[1:], char) if context else 1 / 256
        if not (freqs := model.get(context)):
            return backoff_prob
        return (freqs[char] + len(freqs) * backoff_prob) / (freqs.total() + len(freqs))

    for url, verdict in rows:
        for context, char in extract_trigrams(url):
            for start in range(3):
                counts[verdict].setdefault(context[start:], Counter())[char] += 1
    df = create_dataframe(spark, rows, "url string, verdict string")
    for row in classify_urls(df, [], train_url_model(df, order=3)).collect():
        log_ratios = [
            math.log(
                probability(counts[BLOCK], *trigram)
                / probability(counts[ALLOW], *trigram)
            )
            for trigram in extract_trigrams(row.url)
        ]
        assert row.ratio == pytest.approx(sum(log_ratios) / len(log_ratios))


@pytest.mark.parametrize("urls", [[], [("http://a.net/",)]])
def test_defaults_to_allow_without_training_data(spark, urls):
    actual = classify_urls(
        create_dataframe(spark, urls, "url string"), URL_RULES
    ).collect()
    assert [(row.verdict, row.block_probability) for row in actual] == [
        (ALLOW, 0.5)
    ] * len(urls)
