"""Tests for the predefined jobs, run against the sample tables."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tiktoken

from lakeprep.llm import bpe, queries
from tests.llm.corpus import tokenize_words
from tests.support import assert_matches_sql, assert_same_rows, data_dir

SAMPLE_DATA_DIR = data_dir("sf0.01")


def records(table_name: str) -> list[dict]:
    return pq.read_table(f"{SAMPLE_DATA_DIR}/{table_name}.parquet").to_pylist()


def test_exact_duplicates_match_reference_sql(spark):
    assert_matches_sql(
        queries.report_exact_copies(spark, SAMPLE_DATA_DIR),
        queries.EXACT_COPIES_SQL,
        SAMPLE_DATA_DIR,
    )


def test_top_neighbours_match_reference_sql(spark):
    result = queries.find_top_neighbours(spark, SAMPLE_DATA_DIR)
    assert_matches_sql(result, queries.TOP_NEIGHBOURS_SQL, SAMPLE_DATA_DIR)


def test_source_mix_sizes_match_reference_sql(spark):
    sizes = queries.plan_source_mix(spark, SAMPLE_DATA_DIR).select(
        "doc_id", "size", "source_size"
    )
    assert_matches_sql(sizes, queries.SOURCE_SIZES_SQL, SAMPLE_DATA_DIR)


def test_tokenization_round_trip_is_lossless(spark):
    expected = [
        (doc["doc_id"], hashlib.sha256(doc["text"].encode()).hexdigest())
        for doc in records("documents")
    ]
    result = queries.tokenize_documents(spark, SAMPLE_DATA_DIR).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(result, expected)


def test_reports_positions_of_exact_license_phrases(spark):
    phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    expected = []
    for doc in records("documents"):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", doc["text"].encode().lower())
        matches = [
            (start, label)
            for label, phrase in phrases.items()
            for phrase_words in [phrase.encode().split()]
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc["doc_id"], len(words), len(matches), *start_bounds, labels)
        )
    assert_same_rows(
        queries.report_licenses(spark, SAMPLE_DATA_DIR).drop("labels", "score"),
        expected,
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.classify_quality, "quality"), (queries.classify_toxicity, "toxic")],
)
def test_classifiers_meet_accuracy_threshold_on_held_out_labels(spark, job, label):
    predictions = {row.doc_id: row for row in job(spark, SAMPLE_DATA_DIR).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        example
        for example in records("labels")
        if predictions[example["doc_id"]].held_out
    ]
    correct = [
        predictions[example["doc_id"]].predicted == example[label]
        for example in held_out
    ]
    assert sum(correct) >= 0.93 * len(correct)


def test_token_counts_and_digests_match_tiktoken(spark):
    vocab = bpe.read_vocabulary(queries.VOCABULARY_FILE)
    expected = []
    options = {
        "pat_str": vocab.pattern,
        "mergeable_ranks": vocab.ranks,
        "special_tokens": {},
    }
    encoding = tiktoken.Encoding("own", **options)
    for doc in records("documents"):
        token_ids = encoding.encode_ordinary(doc["text"])
        digest = hashlib.sha256(",".join(map(str, token_ids)).encode()).hexdigest()
        expected.append((doc["doc_id"], len(token_ids), digest))
    assert_same_rows(
        queries.tokenize_documents(spark, SAMPLE_DATA_DIR).drop("decoded_sha256"),
        expected,
    )


def test_language_model_counts_and_unigram_scores_match_reference(spark):
    tokens_by_doc = {
        doc["doc_id"]: [*tokenize_words(doc["text"]), None]
        for doc in records("documents")
    }
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in tokens_by_doc}
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not held_out[doc_id]
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (doc_id, held_out[doc_id], len(tokens), n_known, total, base_score)
        )
    columns = "doc_id held_out n_tokens n_known train_tokens base_score".split()
    assert_same_rows(
        queries.score_with_language_model(spark, SAMPLE_DATA_DIR).select(columns),
        expected,
    )
