"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

``clause_grammar`` weights each abusive word by its context: higher if it targets someone, lower if
it is negated or in reported speech. The lexicon is seeded with English insults and threats.
Training on a bounded labelled sample adds words and stems in any language that predict toxicity,
and fits all term weights. Scoring is a single pass over full texts with no shuffle.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, sqrt

from lakeprep.llm import clause_grammar as grammar
from lakeprep.llm.batches import (
    BatchFunction,
    BoundedCache,
    to_utf8_bytes,
    with_computed_columns,
)
from lakeprep.llm.labelled import sample_labelled_docs
from lakeprep.sources.scratch import materialized

_TOKEN_PATTERN = re.compile(r"[^\W_]+(?:'[^\W_]+)*|[.,!?;\n\"“”]")
_STEM_LENGTHS = range(3, 9)

# A term is a whole word or a stem followed by "-". This special term flags any clause that targets
# someone using the grammar's built-in lexicon. It counts once, regardless of text length.
DIRECT_TERM = "<direct>"
_ABUSIVE_CLASSES = (grammar.INSULT, grammar.THING, grammar.HARM, grammar.SUFFER)
SEED_WEIGHTS = {
    word: 4.0
    for word, word_class in grammar.CLASSES.items()
    if word_class in _ABUSIVE_CLASSES
}
SEED_WEIGHTS[DIRECT_TERM], SEED_BIAS = 9.0, -5.0
# Length normalization scale: clauses count fully in short texts and by density in longer ones.
_SHORT_TEXT_TOKENS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: logit = ``bias`` + sum of term weight * grammar-weighted term density."""

    weights: dict[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    bias: float = SEED_BIAS


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_size: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Learn terms and weights from at most ``sample_size`` labelled documents.

    Every term associated with the sample's toxic texts is a candidate, and L1 regularization
    selects among them. Returns the default model if there are no labelled documents.
    """
    sample = sample_labelled_docs(
        docs, labels, label_col, sample_size, id_col, text_col
    )
    with materialized(sample, "sample") as train_docs:
        train_docs = train_docs.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "id"
        )
        terms = list(
            dict.fromkeys([*SEED_WEIGHTS, *_select_candidate_terms(train_docs)])
        )
        term_to_index = {term: i for i, term in enumerate(terms)}

        def make_batch_fn() -> BatchFunction:
            matcher = _ClauseMatcher(term_to_index)

            def process_batch(texts: pa.Array) -> list[pa.Array]:
                doc_densities = [matcher.densities(text) for text in texts.to_pylist()]
                return [
                    pa.array(
                        [
                            list(map(term_to_index.get, densities))
                            for densities in doc_densities
                        ],
                        pa.list_(pa.int32()),
                    ),
                    pa.array(
                        [list(densities.values()) for densities in doc_densities],
                        pa.list_(pa.float32()),
                    ),
                ]

            return process_batch

        schema = "terms array<int>, densities array<float>"
        features = with_computed_columns(
            train_docs, to_utf8_bytes("text"), schema, make_batch_fn, ["id", "label"]
        ).toArrow()
    if not len(features):
        return ToxicityModel()
    weights, bias = _fit_logistic_regression(
        features.sort_by("id").combine_chunks(), len(terms)
    )
    term_weights = zip(terms, weights.tolist())
    return ToxicityModel(
        {term: w for term, w in term_weights if w or term in SEED_WEIGHTS}, bias
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Return each row's ``keep`` columns (default: all) with a toxicity ``score`` from 0 to 1.

    ``n_clauses`` counts the matched clauses, and ``worst_clause`` holds the tokens of the
    highest-weighted one, with ties going to the last. Texts with no matches, including null or
    empty texts, get the model's minimum score. Texts are never truncated, duplicate rows get the
    same score, and empty input produces empty output.
    """

    def make_batch_fn() -> BatchFunction:
        matcher = _ClauseMatcher(model.weights)

        def score_clause(hits: list[tuple[str, float]]) -> float:
            return sum(
                weight * model.weights[t]
                for word, weight in hits
                for t in matcher.terms[word]
            )

        def score_text(text: bytes) -> tuple[float, int, str | None]:
            tokens, clauses = matcher.clauses(text)
            scored_clauses = [
                (score_clause(hits), start, end) for start, end, hits in clauses
            ]
            logit = model.bias + sum(
                weight for weight, _, _ in scored_clauses
            ) * _length_norm(tokens)
            logit += model.weights.get(DIRECT_TERM, 0.0) * _has_direct_abuse(clauses)
            _, start, end = max(scored_clauses, default=(0, 0, 0))
            return (
                float(_sigmoid(logit)),
                len(clauses),
                " ".join(tokens[start:end]) or None,
            )

        def process_batch(texts: pa.Array) -> list[pa.Array]:
            output_types = (pa.float64(), pa.int64(), pa.string())
            return list(
                map(pa.array, zip(*map(score_text, texts.to_pylist())), output_types)
            )

        return process_batch

    schema = "score double, n_clauses long, worst_clause string"
    return with_computed_columns(
        docs, to_utf8_bytes(text_col), schema, make_batch_fn, keep
    )


class _ClauseMatcher:
    """Matches clauses using the grammar and a lexicon, caching word lookups per task."""

    def __init__(self, lexicon: dict):
        self.terms = BoundedCache(
            lambda word: [term for term in _extract_terms(word) if term in lexicon]
        )
        self.symbols = BoundedCache(self._symbol)
        self._lexicon = lexicon.keys()

    def clauses(self, text: bytes) -> tuple[list[str], list[tuple]]:
        tokens = _tokenize(text)
        symbols = bytes(map(self.symbols.__getitem__, tokens))
        may_match = any(symbol in symbols for symbol in _ABUSIVE_CLASSES)
        return tokens, (
            list(grammar.find_abusive_clauses(tokens, symbols)) if may_match else []
        )

    def densities(self, text: bytes) -> Counter:
        tokens, clauses = self.clauses(text)
        term_densities = Counter(
            {DIRECT_TERM: 1.0} if _has_direct_abuse(clauses) else {}
        )
        for word, weight in (hit for _, _, hits in clauses for hit in hits):
            for term in self.terms[word]:
                term_densities[term] += weight * _length_norm(tokens)
        return term_densities

    def _symbol(self, word: str) -> int:
        if word in grammar.CLASSES:
            return grammar.CLASSES[word]
        return (
            grammar.OTHER
            if self._lexicon.isdisjoint(_extract_terms(word))
            else grammar.INSULT
        )


def _tokenize(text: bytes) -> list[str]:
    return _TOKEN_PATTERN.findall(
        text.decode(errors="replace").lower().replace("’", "'") + "\n"
    )


def _extract_terms(word: str) -> list[str]:
    return [
        word,
        *[word[:length] + "-" for length in _STEM_LENGTHS if length <= len(word)],
    ]


def _length_norm(tokens: list[str]) -> float:
    return _SHORT_TEXT_TOKENS / (_SHORT_TEXT_TOKENS + len(tokens))


def _has_direct_abuse(clauses: list[tuple]) -> bool:
    hits = (hit for _, _, clause_hits in clauses for hit in clause_hits)
    return any(
        weight >= grammar.AIMED and word in grammar.CLASSES for word, weight in hits
    )


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _select_candidate_terms(sample: DataFrame) -> list[str]:
    """Return terms whose toxicity rate is significantly above the base rate, ranked by z-score."""

    def process_batch(texts: pa.Array) -> list[pa.Array]:
        word_sets = (
            set(_tokenize(text)).difference(grammar.CLASSES)
            for text in texts.to_pylist()
        )
        terms = [
            list({term for word in words for term in _extract_terms(word)})
            for words in word_sets
        ]
        return [pa.array(terms, pa.list_(pa.string()))]

    base_rate = sample.agg(avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return []
    doc_terms = with_computed_columns(
        sample,
        to_utf8_bytes("text"),
        "terms array<string>",
        lambda: process_batch,
        ["label"],
    )
    counts = doc_terms.select(explode("terms").alias("term"), "label").groupBy("term")
    counts = counts.agg(F.sum("label").alias("toxic"), count("*").alias("docs"))
    stddev = sqrt(base_rate * (1 - base_rate) * (col("docs") + 2))
    z_score = (col("toxic") - base_rate * col("docs")) / stddev
    significant_terms = counts.withColumn("excess", z_score).filter(
        "toxic >= 3 AND excess >= 2"
    )
    return [
        row.term for row in significant_terms.orderBy(desc("excess"), "term").collect()
    ]


def _fit_logistic_regression(
    features: pa.Table, num_terms: int
) -> tuple[np.ndarray, float]:
    """Fit a bias and non-negative weights by coordinate descent, with an L1 penalty for sparsity.

    Seed terms are exempt from the L1 penalty and regularized toward their default weights, so they
    are retained even if absent from the labelled data.
    """
    labels = features["label"].to_numpy()
    prior_weights = np.pad(
        list(SEED_WEIGHTS.values()), (0, num_terms - len(SEED_WEIGHTS))
    )
    l1_penalties = np.where(prior_weights > 0, 0.0, 0.3)
    terms, all_rows, all_values = _entries_by_term(features)
    term_offsets = np.searchsorted(terms, np.arange(num_terms + 1))
    weights = prior_weights.copy()
    bias = SEED_BIAS
    l2_penalty = 0.002
    logits = bias + np.bincount(all_rows, weights[terms] * all_values, len(labels))

    for _ in range(60):
        probs = _sigmoid(logits)
        gradient = (probs - labels).sum() + 0.1 * (bias - SEED_BIAS)
        step = np.clip(-gradient / ((probs * (1 - probs)).sum() + 0.1), -1, 1)
        bias, logits = bias + step, logits + step
        # Update only the active set: most weights are zero and can't overcome their L1 penalty.
        neg_gradients = np.bincount(
            terms, (labels - _sigmoid(logits))[all_rows] * all_values, num_terms
        )
        for term in np.flatnonzero((weights > 0) | (neg_gradients > l1_penalties)):
            rows, values = (
                arr[term_offsets[term] : term_offsets[term + 1]]
                for arr in (all_rows, all_values)
            )
            probs = _sigmoid(logits[rows])
            gradient = (probs - labels[rows]) @ values + l1_penalties[term]
            gradient += l2_penalty * (weights[term] - prior_weights[term])
            hessian = (probs * (1 - probs)) @ values**2 + l2_penalty
            step = max(min(-gradient / hessian, 1), -1, -weights[term])
            weights[term] += step
            logits[rows] += step * values
    return weights, float(bias)


def _entries_by_term(features: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term index, row index and density of each sparse entry, sorted by term."""
    rows = pc.list_parent_indices(features["terms"]).to_numpy()
    terms, values = (
        pc.list_flatten(features[name]).to_numpy() for name in ("terms", "densities")
    )
    order = np.argsort(terms, kind="stable")
    return terms[order], rows[order], values[order].astype(np.float64)
