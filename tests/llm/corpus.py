"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "É É İ K 日本語 😀 a\x00b",
    "long Text " * 30_000,
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words, including short ones that repeat frequently."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "sa", "tu", "ve", "dor", "in", "est"]
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]


def tokenize_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def make_documents_df(spark: SparkSession, documents: list) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame from pairs, or from texts numbered from 0."""
    rows = [
        doc if isinstance(doc, tuple) else (doc_id, doc)
        for doc_id, doc in enumerate(documents)
    ]
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output or internal columns."""
    conflicting_names = ("id", "row", "hash", "n", "count", "_key", "a.b", *extra_names)
    return df.selectExpr("*", *(f"'clutter' AS `{name}`" for name in conflicting_names))
