"""A k-nearest-neighbours quality classifier in a latent semantic space.

A text's terms are its words plus three kinds of structural features: character-class trigrams,
word lengths and word repeat distances. Weighted term counts are projected onto the top singular
vectors of a bounded labelled sample. The sample is broadcast and multiplied with each block of
documents, and the nearest neighbours' labels are averaged, weighted by cosine similarity.
Scoring takes a single pass over the full texts and needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeprep.functions.columns import column
from lakeprep.llm.batches import (
    BatchFunction,
    computed,
    to_utf8_bytes,
    with_computed_columns,
)
from lakeprep.llm.labelled import sample_labelled_docs
from lakeprep.llm.text import hash_words

# Feature sizes: hashed words, hashed character-class trigrams, word-length bigrams, repeat distances.
_WORDS = 509
_SHAPES = 383
_LENGTHS = 12 * 12
_DISTANCES = 24
NUM_TERMS = _WORDS + _SHAPES + _LENGTHS + _DISTANCES

# Each punctuation character has its own class. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASS_MEMBERS = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    *(
        chars.encode()
        for chars in (string.ascii_uppercase, string.digits, " \t", "\r\n")
    ),
    *(char.encode() for char in string.punctuation),
]
_CLASS_BY_BYTE = {
    byte: class_id
    for class_id, members in enumerate(_BYTE_CLASS_MEMBERS, 1)
    for byte in members
}
_BYTE_CLASS_TABLE = np.array(
    [_CLASS_BY_BYTE.get(byte, 0) for byte in range(256)], np.uint16
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASS_MEMBERS) + 1
_SHAPE_TERMS = np.arange(_NUM_BYTE_CLASSES**3) * 2654435761 % (1 << 32) % _SHAPES

_BLOCK_SIZE = 256


@dataclass(frozen=True)
class QualityModel:
    """The term-to-latent-space projection, with the training sample's unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def count_terms(text: bytes) -> np.ndarray:
    """Return the text's term counts as a vector of length ``NUM_TERMS``."""
    words = text.lower().split()
    hashes = (hash_words(words) >> np.uint64(1)).view(np.int64)
    class_ids = _BYTE_CLASS_TABLE[np.frombuffer(text, np.uint8)]
    shapes = _SHAPE_TERMS[
        (class_ids[:-2] * _NUM_BYTE_CLASSES + class_ids[1:-1]) * _NUM_BYTE_CLASSES
        + class_ids[2:]
    ]
    lengths = np.minimum(np.fromiter(map(len, words), np.int64, len(words)), 12) - 1

    # Distance 0 marks a first occurrence. Word bigrams capture repeated phrases and lines.
    distances = []
    for offset, keys in enumerate((hashes, hashes[:-1] * 31 + hashes[1:])):
        order = np.argsort(keys, kind="stable")
        gaps = np.where(np.diff(keys[order]) == 0, np.diff(order), 0)
        distances.append(np.minimum(np.frexp(gaps)[1], 11) + 12 * offset)

    return np.concatenate(
        [
            np.bincount(hashes % _WORDS, minlength=_WORDS),
            np.bincount(shapes, minlength=_SHAPES),
            np.bincount(lengths[:-1] * 12 + lengths[1:], minlength=_LENGTHS),
            np.bincount(np.concatenate(distances), minlength=_DISTANCES),
        ]
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_size: int = 8192,
    dimensions: int = 48,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model on at most ``sample_size`` labelled documents, which bounds the model's size."""

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [row.tobytes() for row in _compute_term_weights(texts)], pa.binary()
            )
        ]

    sample = sample_labelled_docs(
        docs, labels, label_col, sample_size, id_col, text_col
    )
    table = with_computed_columns(
        sample,
        to_utf8_bytes("text"),
        "terms binary",
        lambda: featurize_batch,
        ["id", "label"],
    )
    table = table.toArrow().sort_by("id")
    tf = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float32).reshape(
        -1, NUM_TERMS
    )

    idf = np.log((1 + len(tf)) / (1 + (tf > 0).sum(axis=0))).astype(np.float32) + 1
    tfidf = _l2_normalize(tf * idf)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = (idf[:, None] * eigenvectors[:, -dimensions:]).astype(np.float32)
    return QualityModel(
        projection, _l2_normalize(tf @ projection), table["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) and a quality ``score`` from 0 to 1 for every row.

    Labelled documents tied with the k-th neighbour also vote. A text that is null, empty or not
    similar to any labelled document gets the mean label, or 0.5 if there are no labels. Texts are
    never truncated, duplicate rows get the same score, and empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.projection, model.vectors, model.labels))

    def make_scorer() -> BatchFunction:
        projection, vectors, labels = broadcast_model.value
        prior = labels.mean() if len(labels) else 0.5
        k = min(neighbours, len(labels))

        def score_block(block: np.ndarray) -> np.ndarray:
            similarities = block @ vectors.T
            cutoff = np.partition(similarities, -k, axis=1)[:, [-k]] if k else 0
            row_idx, neighbour_idx = np.nonzero(
                similarities >= np.maximum(cutoff, 1e-6)
            )
            weights = similarities[row_idx, neighbour_idx].astype(np.float64)
            total_weight = np.bincount(row_idx, weights, len(block))
            weighted_sum = np.bincount(
                row_idx, weights * labels[neighbour_idx], len(block)
            )
            return np.divide(
                weighted_sum,
                total_weight,
                out=np.full(len(block), prior),
                where=total_weight > 0,
            )

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            latent = _l2_normalize(_compute_term_weights(texts) @ projection)
            scores = [
                score_block(latent[start : start + _BLOCK_SIZE])
                for start in range(0, len(latent), _BLOCK_SIZE)
            ]
            return [pa.array(np.clip(np.concatenate(scores), 0, 1))]

        return score_batch

    col_names = docs.columns if keep is None else keep
    keep_cols = (column(name) for name in col_names if name.lower() != "score")
    return docs.select(
        *keep_cols,
        computed(to_utf8_bytes(text_col), "double", make_scorer).alias("score")
    )


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return square-rooted term counts, to compare proportions and dampen frequent terms."""
    return np.sqrt(
        np.array([count_terms(text) for text in texts.to_pylist()], np.float32)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-20)
