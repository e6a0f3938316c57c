import itertools
import random

import numpy as np
import pytest

from lakeprep.llm import near_dedup, queries, setsketch
from lakeprep.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, connect_duckdb, data_dir, rows_of


def shingles(text: str | None, width: int) -> set:
    words = tokenize_words(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_dedup(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(shingle_sets, 2):
        is_comparable = left_id is not None and right_id is not None and left and right
        if is_comparable and 100 * len(left & right) >= threshold_pct * len(
            left | right
        ):
            min_id, max_id = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                node: min_id if group_id == max_id else group_id
                for node, group_id in group_ids.items()
            }
    return [
        (doc_id, len(ngrams), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, ngrams in shingle_sets
    ]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return words


def make_adversarial_corpus() -> list[tuple]:
    """Build rows with near-threshold clusters, a long edit chain, a shared passage and edge cases."""
    rng, word_lists = random.Random(1), []
    for seed in range(4):
        word_lists += [
            apply_random_edits(generate_words(seed, 150), rng.randint(0, 6), rng)
            for _ in range(30)
        ]
    chain = generate_words(9, 200)
    for _ in range(25):
        word_lists.append(chain := apply_random_edits(chain, 3, rng))
    word_lists += [
        generate_words(20, 120) + generate_words(30 + n, rng.randint(5, 30))
        for n in range(40)
    ]
    rng.shuffle(word_lists)
    edge_cases = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "ÉA", "éa"]
    rows = list(enumerate([*map(" ".join, word_lists), *edge_cases]))
    return [*rows, rows[3], (None, rows[4][1])]


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 256), (5, 80, 4)])
def test_groups_match_brute_force(spark, width, percent, block):
    rows = make_adversarial_corpus()
    result = find_near_duplicate_groups(
        make_documents_df(spark, rows),
        SimilarityConfig(width, percent / 100, block=block),
    )
    assert_same_rows(result, brute_force_near_dedup(rows, width, percent))


def test_similarity_threshold_is_exact_and_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                make_text("a", 100),
                make_text("a", 80),
                make_text("b", 100),
                make_text("b", 79),
            ],
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row[0] for row in rows_of(deduped_df)) == [0, 2, 3]


def test_id_with_two_texts_merges_both_groups(spark):
    text_a = " ".join(generate_words(1, 99))
    text_b = " ".join(generate_words(2, 99))
    docs = make_documents_df(
        spark, [(1, text_a + " x"), (2, text_b + " y"), (3, text_a), (3, text_b)]
    )
    assert {row[2] for row in rows_of(find_near_duplicate_groups(docs))} == {1}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [1, 7, 300, 20_000])
def test_union_sketch_equals_elementwise_max_of_sketches(size):
    elements = np.random.default_rng(size).integers(0, 2**64, 2 * size, np.uint64)
    merged = np.maximum(
        setsketch.sketch(elements[:size]), setsketch.sketch(elements[size:])
    )
    assert (setsketch.sketch(elements) == merged).all()


@pytest.mark.parametrize(("common", "verified"), [(850, True), (500, False)])
def test_similarity_estimate_is_accurate_with_no_false_negatives(common, verified):
    rng = np.random.default_rng(0)
    num_exclusive = (1000 - common) // 2
    unions = rng.integers(0, 2**64, (300, 1000), np.uint64)
    left, right = (
        np.array([setsketch.sketch(elements) for elements in side])
        for side in (unions[:, num_exclusive:], unions[:, :-num_exclusive])
    )
    sizes = np.full(300, 1000 - num_exclusive)
    estimate, evidence = setsketch.estimate_similarity(
        left, right, (sizes, sizes), 0.85
    )
    assert abs(estimate.mean() - common / 1000) < 0.01 and estimate.std() < 0.04
    assert ((evidence <= SimilarityConfig().evidence) == verified).all()


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    template = [f"shared{n}" for n in range(160)]
    pages = [template + [f"own{page}-{n}" for n in range(30)] for page in range(400)]
    # These two pages match only each other, despite sharing buckets with the other pages.
    pages += [template + [f"{prefix}{n}" for n in range(15)] for prefix in "ab"]
    rows = list(enumerate(map(" ".join, pages)))
    replication_factors = []
    original_remainder_tiles = near_dedup._remainder_tiles

    def spy_remainder_tiles(members, config):
        tiles = original_remainder_tiles(members, config)
        replication_factors.append(tiles.filter("id < 400").count() / members.count())
        return tiles

    monkeypatch.setattr(near_dedup, "_remainder_tiles", spy_remainder_tiles)
    result = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(block=8)
    )
    assert_same_rows(result, brute_force_near_dedup(rows, 5, 80))
    # A bucket that isn't oversized has at most two blocks. Comparing all pairs would need up to 50.
    assert replication_factors[0] <= 2


def test_job_matches_brute_force_on_sample_documents(spark):
    input_dir = data_dir("sf0.001")
    rows = (
        connect_duckdb(input_dir)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert_same_rows(
        queries.group_near_duplicates(spark, input_dir),
        brute_force_near_dedup(rows, 3, 85),
    )
