"""Classify URLs with rules, falling back to the likelihood ratio of character language models.

One variable-order Markov model is trained on the URLs that the rules allow and one on those they
block. A URL's ratio is its per-character log-likelihood under the blocked model minus that under
the allowed model. Platt scaling, fitted on held-out URLs, converts the ratio to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.rows import materialize_and_count, text_or_empty, uniform_hash
from starmart.llm.tasks import map_texts
from starmart.operators.joins import lookup
from starmart.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"
CALIBRATION_SHARE = 0.2

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_RATIO_DECIMALS = 3
_CLASSES = {"allowed": False, "blocked": True}
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A verdict for the URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MarkovModel:
    """A character n-gram model with Witten-Bell interpolation over all observed contexts.

    `direct` maps an n-gram to the discounted probability of its last character given its context.
    `escape` maps a context to its backoff weight, the mass reserved for the next shorter context.
    """

    direct: dict[str, float]
    escape: dict[str, float]

    def probability(self, ngram: str) -> float:
        """Return the probability of the last character given the preceding ones."""
        probability = _UNSEEN_CHAR_PROBABILITY
        for start in reversed(range(len(ngram))):
            escape = self.escape.get(ngram[start:-1], 1.0)
            probability = self.direct.get(ngram[start:], 0.0) + escape * probability
        return probability


@dataclass(frozen=True)
class UrlModel:
    """Both language models, with a linear calibration from their ratio to log-odds of blocking.

    `languages` holds the allowed and blocked models, or a materialized table of their contexts.
    """

    order: int
    languages: tuple[MarkovModel, MarkovModel] | DataFrame
    slope: float = 1.0
    intercept: float = 0.0

    def with_ratio(self, rows: DataFrame) -> DataFrame:
        """Add `ratio`, the length-normalised log-likelihood ratio of the `url` column."""
        if isinstance(self.languages, DataFrame):
            return _with_joined_ratio(rows, self.languages, self.order)
        ratio = map_texts(
            partial(_compute_ratios, self), "double", _padded_url(self.order)
        )
        return rows.withColumn("ratio", ratio)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel | None = None
) -> DataFrame:
    """Add `host, path, rule, verdict, ratio, block_probability` to every row.

    The longest matching rule sets the verdict. If none matches, the URL is blocked when its
    predicted probability exceeds 0.5. By default the model is trained on the URLs in `pages` that
    match a rule. Null URLs are treated as empty, long URLs are not truncated, and duplicate URLs
    get the same result.
    """
    with_rules = apply_rules(pages, rules)
    model = model or train_url_model(with_rules)
    log_odds = model.slope * F.col("ratio") + model.intercept
    verdict = F.coalesce("verdict", F.when(log_odds > 0, BLOCK).otherwise(ALLOW))
    return model.with_ratio(with_rules).withColumns(
        {"verdict": verdict, "block_probability": 1 / (1 + F.exp(-log_odds))}
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` and its `verdict` (null if none matches).

    The host follows the first `://` and has A-Z lower-cased. Without that separator, host and path
    are empty. Ties between rules of equal length go to the first one.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in sorted_rules))
    matching_rules = F.filter(
        rule_array.cast("array<struct<verdict: string, host: string, path: string>>"),
        lambda rule: F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule.host)
        )
        & F.col("path").startswith(rule.path),
    )
    best_rule = F.col("rule")
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", F.get(matching_rules, 0))
        .withColumns(
            {
                "rule": F.concat(best_rule.host, best_rule.path),
                "verdict": best_rule.verdict,
            }
        )
    )


def train_url_model(
    examples: DataFrame, order: int = 6, max_grams: int = 200_000
) -> UrlModel:
    """Train a model on the `url, verdict` rows that have a verdict.

    Each character is predicted from up to `order - 1` preceding ones, and no n-grams are pruned.
    Models with up to `max_grams` n-grams are sent to the tasks. Larger models stay in scratch
    storage and are joined to the URLs, with the same result. `CALIBRATION_SHARE` of the URLs are
    held out for calibration. Without examples, every URL gets probability 0.5.
    """
    with_verdict = examples.where(F.col("verdict").isin(ALLOW, BLOCK))
    labelled = with_verdict.select("url", (F.col("verdict") == BLOCK).alias("blocked"))
    is_holdout = uniform_hash("url") < CALIBRATION_SHARE

    ngrams, count = materialize_and_count(
        _count_ngrams(labelled.where(~is_holdout), order)
    )
    model = UrlModel(
        order,
        (
            _collect_markov_models(ngrams)
            if count <= max_grams
            else _build_context_table(ngrams)
        ),
    )

    scored = model.with_ratio(labelled.where(is_holdout))
    histogram = (
        scored.groupBy(F.round("ratio", _RATIO_DECIMALS), "blocked").count().collect()
    )
    slope, intercept = _fit_logistic(
        *np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept)


def _padded_url(order: int) -> Column:
    return F.concat(
        F.lit(_START * (order - 1)), F.lower(text_or_empty("url")), F.lit(_END)
    )


def _extract_longest_ngrams(padded_url: Column, order: int) -> Column:
    return F.regexp_extract_all(padded_url, F.lit(f"(?s)(?=(.{{{order}}}))."), 1)


def _suffixes(order: int) -> Column:
    return F.array(
        *(F.substring("gram", start, order) for start in range(1, order + 1))
    )


def _ngram_context(name: str) -> Column:
    return F.left(name, F.length(name) - 1)


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams per class and return their discounted probabilities as `direct`.

    Only the highest-order n-grams are exploded; lower orders are rolled up from their counts.
    """
    longest_ngrams = _extract_longest_ngrams(_padded_url(order), order)
    counts = (
        labelled.select("blocked", F.explode(longest_ngrams).alias("gram"))
        .groupBy("blocked", "gram")
        .count()
        .withColumn("gram", F.explode(_suffixes(order)))
        .groupBy("blocked", "gram")
        .agg(F.sum("count").alias("count"))
    )
    context_window = Window.partitionBy("blocked", _ngram_context("gram"))
    direct = F.col("count") / F.sum(F.col("count") + 1).over(context_window)
    return counts.select("blocked", "gram", direct.alias("direct"))


def _collect_markov_models(ngrams: DataFrame) -> tuple[MarkovModel, MarkovModel]:
    allowed = MarkovModel({}, {})
    blocked = MarkovModel({}, {})
    for row in sorted(ngrams.collect()):
        model = blocked if row.blocked else allowed
        context = row.gram[:-1]
        model.direct[row.gram] = row.direct
        model.escape[context] = model.escape.get(context, 1.0) - row.direct
    return allowed, blocked


def _build_context_table(ngrams: DataFrame) -> DataFrame:
    """Build one row per `context`, with each class's `direct` map by character and `escape`."""

    def aggregate_class(blocked: bool) -> Column:
        in_class = F.col("blocked") == blocked
        entries = F.collect_list(
            F.when(in_class, F.struct(F.substring("gram", -1, 1), "direct"))
        )
        escape = 1 - F.sum(F.when(in_class, F.col("direct")))
        return F.struct(
            F.map_from_entries(entries).alias("direct"), escape.alias("escape")
        )

    aggregates = (
        aggregate_class(blocked).alias(name) for name, blocked in _CLASSES.items()
    )
    return materialize(
        ngrams.groupBy(_ngram_context("gram").alias("context")).agg(*aggregates)
    )


def _with_joined_ratio(rows: DataFrame, contexts: DataFrame, order: int) -> DataFrame:
    """Add `ratio` by joining the context table, scoring each distinct URL and n-gram once."""
    keyed = rows.drop("ratio").withColumn("_padded_url", _padded_url(order))
    distinct_urls = keyed.select("_padded_url").distinct()
    urls = materialize(
        distinct_urls.withColumn("url_id", F.monotonically_increasing_id())
    )
    longest_ngrams = _extract_longest_ngrams(F.col("_padded_url"), order)
    ngrams = urls.select("url_id", F.explode(longest_ngrams).alias("gram"))
    ngram_ratios = _compute_log_likelihood_ratios(
        materialize(ngrams.select("gram").distinct()), contexts, order
    )
    url_ratios = (
        lookup(ngrams, materialize(ngram_ratios), "gram")
        .groupBy("url_id")
        .agg(F.avg("difference").alias("ratio"))
    )
    scored_urls = materialize(urls.join(url_ratios, "url_id").drop("url_id"))
    return lookup(keyed, scored_urls, "_padded_url").drop("_padded_url")


def _compute_log_likelihood_ratios(
    ngrams: DataFrame, contexts: DataFrame, order: int
) -> DataFrame:
    """Return `gram, difference`: the last character's log-likelihood, blocked minus allowed."""
    log_ratio = F.log(F.col("if_blocked") / F.col("if_allowed"))
    return _compute_ngram_probabilities(ngrams, contexts, order).select(
        "gram", log_ratio.alias("difference")
    )


def _compute_ngram_probabilities(
    ngrams: DataFrame, contexts: DataFrame, length: int
) -> DataFrame:
    """Return `gram, if_allowed, if_blocked` for distinct n-grams of the given length.

    Each n-gram is interpolated with its suffix, and each distinct suffix is scored once. N-grams
    that share a suffix or a context differ in only one character, so neither join has a hot key.
    """
    if length == 1:
        with_backoff = ngrams.withColumns(
            {f"if_{name}": F.lit(_UNSEEN_CHAR_PROBABILITY) for name in _CLASSES}
        )
    else:
        suffix = F.substring("gram", 2, length)
        suffixes = ngrams.select(suffix.alias("gram")).distinct()
        lower_order = _compute_ngram_probabilities(
            suffixes, contexts, length - 1
        ).withColumnRenamed("gram", "suffix")
        with_backoff = ngrams.withColumn("suffix", suffix).join(
            lower_order, "suffix", "left"
        )

    def interpolate(name: str) -> Column:
        direct = F.try_element_at(F.col(name)["direct"], F.substring("gram", -1, 1))
        escape = F.coalesce(F.col(name)["escape"], F.lit(1.0))
        return (F.coalesce(direct, F.lit(0.0)) + escape * F.col(f"if_{name}")).alias(
            f"if_{name}"
        )

    return (
        with_backoff.withColumn("context", _ngram_context("gram"))
        .join(contexts.where(F.length("context") == length - 1), "context", "left")
        .select("gram", *map(interpolate, _CLASSES))
    )


def _fit_logistic(
    ratios: np.ndarray, blocked: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit the slope and intercept by Newton's method. Platt's label smoothing keeps them finite."""
    positives = counts @ blocked
    negatives = counts @ (1 - blocked)
    targets = np.where(blocked, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features, coefs = np.column_stack([ratios, np.ones_like(ratios)]), np.zeros(2)

    def log_loss(coefs: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    for _ in range(50):
        predicted = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (predicted - targets)))
        coefs = min(
            (coefs - step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return coefs.tolist()


def _compute_ratios(model: UrlModel, urls: pa.Array) -> pa.Array:
    allowed, blocked = model.languages

    @lru_cache(maxsize=1 << 18)
    def score_ngram(ngram: str) -> float:
        return math.log(blocked.probability(ngram) / allowed.probability(ngram))

    def score_url(url: str) -> float:
        starts = range(len(url) - model.order + 1)
        return sum(
            score_ngram(url[start : start + model.order]) for start in starts
        ) / len(starts)

    return pa.array(map(score_url, urls.to_pylist()), pa.float64())
