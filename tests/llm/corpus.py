"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.frames import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON_WORDS = ["the", "of", "and", "is", "a", "to"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row id text_hash label node group part shard fingerprint signatures set_id cleaned positions"
    " length task piece rank identity source_key size weight count draw gram blocked left"
).split()


def prose(seed: int, words: int, vocabulary: int = 2_000) -> str:
    """Generate random sentences in which about a third of the words are stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(COMMON_WORDS)
        word_rng = random.Random(rng.randrange(vocabulary))
        return "".join(word_rng.choices("aeiouébdfgklmnprst", k=word_rng.randint(4, 9)))

    return " ".join(
        generate_word() + ("." if rng.random() < 0.1 else "") for _ in range(words)
    )


def reference_tokenize(text: str | None) -> list[str]:
    """Lowercase the text and split it on whitespace and ASCII punctuation."""
    return re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower()).split()


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long text, unusual characters and duplicates."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (904, "one"),
        (905, "Two WORDS"),
        (
            906,
            "É\u00a0é 😀 İstanbul\u2028next\x00nul \x1c <|endoftext|> it's   far,\n\n 日本語 。",
        ),
        (907, prose(907, 70_000)),
        (908, prose(908, 40)),
        (908, prose(908, 40)),
        (909, prose(909, 40)),
        (909, prose(910, 40)),
        (None, prose(911, 40)),
        (None, None),
        (-(2**63), "x" * 3_000),
    ]


def make_documents(
    spark: SparkSession, texts: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition documents DataFrame with some null sources and conflicting columns."""
    rows = [
        (
            doc_id,
            text,
            None,
            (None, "web", "web", "books")[i % 4],
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(texts)
    ]
    return with_conflicting_columns(
        create_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3, "text")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in `CONFLICTING_COLUMN_NAMES`, and one with a dot in its name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")}
    )


def reference_connected_components(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the minimum non-null ID in each index's connected component under `has_edge(i, j)`."""
    components = [{i} for i in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
