import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from lakeprep.llm.language_model import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import rows_of

DEPTH = 5


def decisions(text: str | None) -> Counter:
    """Count each bit by its context (most recent byte first) and the preceding bits of its byte."""
    stream = b"\n" * DEPTH + " ".join(tokenize_words(text)).encode() + b"\n"
    ngram_counts = Counter(
        stream[offset - DEPTH : offset + 1] for offset in range(DEPTH, len(stream))
    )
    bit_counts = Counter()
    for ngram, count in ngram_counts.items():
        bits = f"{ngram[-1]:08b}"
        for bit_index in range(8):
            bit_counts[ngram[-2::-1], bits[:bit_index], int(bits[bit_index])] += count
    return bit_counts


def reference_weighted_log_prob(counts: dict, order: int = 0) -> float:
    """Apply the standard context tree weighting recursion to one tree's (context, bit) counts."""
    zeros, ones = (
        sum(n for (_, observed_bit), n in counts.items() if observed_bit == bit)
        for bit in (0, 1)
    )
    kt_log_prob = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
    )
    kt_log_prob -= math.log(math.pi)
    if order == DEPTH:
        return kt_log_prob
    children = defaultdict(dict)
    for (context, bit), count in counts.items():
        children[context[order]][context, bit] = count
    split_log_prob = sum(
        reference_weighted_log_prob(child, order + 1) for child in children.values()
    )
    return (
        max(kt_log_prob, split_log_prob)
        + math.log1p(math.exp(-abs(kt_log_prob - split_log_prob)))
        - math.log(2)
    )


def test_scores_match_reference_probability_ratios_for_any_head_key_count(spark):
    texts = [
        *(" ".join(generate_words(seed, 12)) for seed in range(8)),
        *EDGE_CASE_TEXTS[:5],
        "Long text " * 2000,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id zzz")]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    trees = defaultdict(Counter)
    for (context, prefix, bit), count in sum(
        map(decisions, training_texts), Counter()
    ).items():
        trees[prefix][context, bit] += count
    word_counts = Counter(
        word for text in training_texts for word in [*tokenize_words(text), None]
    )

    @cache
    def conditional_log_prob(context: bytes, prefix: str, bit: int) -> float:
        return reference_weighted_log_prob(
            trees[prefix] + Counter([(context, bit)])
        ) - reference_weighted_log_prob(trees[prefix])

    def compute_expected_metrics(text: str | None) -> tuple:
        log_prob = sum(
            count * conditional_log_prob(*decision)
            for decision, count in decisions(text).items()
        )
        tokens = [*tokenize_words(text), None]
        unigram_log_prob = sum(
            math.log10(
                (word_counts[t] + 1) / (word_counts.total() + len(word_counts) + 1)
            )
            for t in tokens
        )
        num_in_vocab = sum(token in word_counts for token in tokens)
        return (
            len(tokens),
            num_in_vocab,
            word_counts.total(),
            unigram_log_prob,
            log_prob / math.log(10),
        )

    docs = with_conflicting_columns(make_documents_df(spark, rows), "score", "key")
    is_training = col("doc_id") % 3 > 0
    for head_keys in (20, 100_000):
        actual = rows_of(
            score_texts(docs, is_training, ["text", "n"], DEPTH, head_keys=head_keys)
        )
        assert Counter(row[0] for row in actual) == Counter(text for _, text in rows)
        for text, passthrough_value, *metrics, _ in actual:
            assert passthrough_value == "clutter"
            assert metrics == pytest.approx(
                compute_expected_metrics(text), rel=1e-6, abs=1e-4
            )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = score_texts(
        make_documents_df(spark, ["ab", None]), lit(False), ["doc_id"], depth=1
    )
    assert [row.bits_per_byte for row in scored.collect()] == pytest.approx([8, 8])


def test_empty_input_returns_no_rows(spark):
    assert score_texts(
        make_documents_df(spark, []), lit(True), ["doc_id"], depth=1
    ).isEmpty()
