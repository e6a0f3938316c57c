"""Score texts with a byte-level language model trained on the corpus itself.

Byte n-grams are counted across all documents, ``context_tree`` converts the counts to log
probabilities, and these are summed per text. The mixture is fixed after training and is not
updated during scoring.

A word unigram model with add-one (Laplace) smoothing is also scored as a baseline.

Both models read a text's words, with ASCII letters lower-cased, followed by an end-of-text marker.
A null or empty text consists of the marker alone. Duplicate rows are counted each time.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10

from lakeprep.llm.context_tree import compute_context_weights
from lakeprep.llm.key_tables import HEAD_KEYS, KeyTable, count_keys, sum_over_keys
from lakeprep.llm.text import hash_words
from lakeprep.sources.scratch import materialize

# Words never contain a newline, so it serves as both the end-of-text marker and start padding.
END = b"\n"


def score_texts(
    docs: DataFrame,
    is_training: Column,
    keep: list[str],
    depth: int = 5,
    text_col: str = "text",
    head_keys: int = HEAD_KEYS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Returns the ``keep`` columns plus ``score`` (log10 probability under context-tree weighting),
    ``bits_per_byte`` (code length per byte), ``base_score`` (unigram baseline score), ``n_tokens``
    (tokens in the text), ``n_known`` (those seen in training) and ``train_tokens`` (tokens in the
    training corpus).

    Texts are never truncated. Empty input returns an empty DataFrame.
    """
    if not 0 <= depth <= 6:
        raise ValueError(f"the depth must lie from 0 to 6, not {depth}")
    word_counts = count_keys(docs, _extract_word_keys, is_training, text_col)
    train_tokens, vocab_size = word_counts.agg(
        F.sum("trained"), count_if(col("trained") > 0)
    ).first()
    unigram_log_prob = log10(
        (col("trained") + 1) / ((train_tokens or 0) + vocab_size + 1)
    )

    extract_ngrams = partial(_extract_ngram_keys, depth=depth)
    ngram_model = compute_context_weights(
        count_keys(docs, extract_ngrams, is_training, text_col), depth
    )
    tables = {
        "_words": KeyTable(
            _extract_word_keys, word_counts.withColumn("value", unigram_log_prob)
        ),
        "_grams": KeyTable(extract_ngrams, materialize(ngram_model, "model")),
    }
    scored = sum_over_keys(docs, tables, text_col, keep, head_keys).withColumns(
        {
            "n_tokens": col("_words.keys"),
            "n_known": col("_words.known"),
            "train_tokens": lit(train_tokens or 0).cast("long"),
            "base_score": col("_words.sum"),
            "score": col("_grams.sum"),
            "bits_per_byte": -col("_grams.sum") * math.log2(10) / col("_grams.keys"),
        }
    )
    return scored.drop(*tables)


def _extract_word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes = [hash_words([*text.lower().split(), END]) for text in texts]
    return np.concatenate(hashes).view(np.int64), np.array(
        [*map(len, hashes)], np.int64
    )


def _extract_ngram_keys(
    texts: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    streams = [b" ".join(text.lower().split()) + END for text in texts]
    keys = []
    for stream in streams:
        # A sliding big-endian int64 window packs each byte together with its preceding context.
        windows = np.ndarray(len(stream), ">i8", END * 7 + stream, strides=1)
        keys.append(windows & ((1 << 8 * (depth + 1)) - 1))
    return np.concatenate(keys), np.array([*map(len, streams)], np.int64)
