import math
import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, when

from lakeprep.llm.mixing import (
    cycled_weights,
    mix_sources,
    named_weights,
    plan_mix,
    compute_sampling_rates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, tokenize_words
from tests.support import assert_same_rows, make_df, get_physical_plan, rows_of

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [("B", 10), ("a", 110), ("é", 880), (None, 0)]
    sizes = make_df(spark, "source string, size long", rows)
    # Initially only B exceeds its cap; redistributing its excess pushes "a" over its cap too.
    assert_same_rows(
        compute_sampling_rates(sizes, cycled_weights([5, 2, 1])),
        [
            ("B", 10, 30.0, 3.0),
            ("a", 110, 330.0, 3.0),
            ("é", 880, 640.0, 640 / 880),
            (None, 0, 0.0, 0.0),
        ],
    )


def test_weights_cycle_in_code_point_order_across_partitions(spark):
    names = [*(f"s{n}" for n in range(500)), "￿", "😀", None]
    weighted_df = cycled_weights([5, 2, 1])(
        make_df(spark, "source string", names).repartition(5)
    )
    sorted_names = [*sorted(names[:-1]), None]
    assert_same_rows(weighted_df, list(zip(sorted_names, cycle([5.0, 2.0, 1.0]))))


def test_mix_meets_targets_regardless_of_partitioning(spark):
    docs = spark.range(9000).select(
        col("id").alias("doc_id"),
        repeat(lit("word "), (col("id") % 7 + 1).cast("int")).alias("text"),
        when(col("id") % 3 > 0, "web").otherwise("books").alias("source"),
    )
    weights = named_weights({"web": 1, "books": 3})
    plan = plan_mix(docs, weights)
    sampled_sizes = plan.groupBy("source", "target").agg(
        F.sum(col("size") * col("copies"))
    )
    for _, target, word_count in sampled_sizes.collect():
        assert word_count == pytest.approx(target, rel=0.05)
    assert {
        row[0] for row in rows_of(plan.filter("source = 'books'").select("copies"))
    } == {2, 3}

    mixed_df = mix_sources(docs.repartition(3), weights)
    expected_copies = {
        doc_id: n for doc_id, n in rows_of(plan.select("doc_id", "copies")) if n
    }
    assert Counter(row[0] for row in rows_of(mixed_df)) == expected_copies
    assert "Python" not in get_physical_plan(mixed_df)


def test_small_sources_with_skewed_document_sizes_approximate_targets(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "id % 20 AS source")
    plan = plan_mix(
        docs, cycled_weights([5, 2, 1]), size=10 + F.pow(col("doc_id") % 37, 2)
    )
    sampled_sizes = plan.groupBy("source", "target").agg(
        F.sum(col("size") * col("copies"))
    )
    assert all(
        size == pytest.approx(target, rel=0.08)
        for _, target, size in sampled_sizes.collect()
    )


def test_computes_sizes_and_preserves_columns_for_edge_case_rows(spark):
    rows = [
        (n or None, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "size", "copies", "rate", "weight"
    )
    total = sum(len(tokenize_words(text)) for _, text, _ in rows)
    assert_same_rows(
        plan_mix(docs, cycled_weights([2])).select(
            "doc_id", "size", "target", "copies", "rate"
        ),
        [
            (doc_id, len(tokenize_words(text)), float(total), 1, "clutter")
            for doc_id, text, _ in rows
        ],
    )
    assert_same_rows(mix_sources(docs, cycled_weights([2])), docs)


@pytest.mark.parametrize("rows", [[], [(1, "", "a")], [(1, "not wanted", "b")]])
def test_mix_is_empty_without_eligible_documents(spark, rows):
    assert mix_sources(make_df(spark, SCHEMA, rows), named_weights({"a": 1})).isEmpty()


def test_targets_and_copies_match_reference_on_skewed_sources(spark):
    rng, names = random.Random(0), [*"abcdefgh", None]
    sources = rng.choices(names, [2**n for n in range(9)], k=3000)
    rows = [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    weights = dict(zip((name for name in names if name in sizes), cycle([5, 2, 1])))
    targets = {}
    while weights:
        size_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if weights[name] * size_per_weight > 3 * sizes[name]
        ]
        for name in over_cap or list(weights):
            targets[name] = min(weights.pop(name) * size_per_weight, 3 * sizes[name])

    for row in plan_mix(
        make_df(spark, SCHEMA, rows), cycled_weights([5, 2, 1])
    ).collect():
        rate = targets[row.source] / sizes[row.source]
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies in (math.floor(rate), math.ceil(rate))


def test_single_trial_sampling_is_stable_when_documents_are_added(spark):
    def count_copies(num_docs: int) -> Counter:
        docs = make_df(
            spark, SCHEMA, [(n, "word " * (n % 7 + 1), "web") for n in range(num_docs)]
        )
        mixed_df = mix_sources(docs, named_weights({"web": 1}), share=1.5, trials=1)
        return Counter(
            doc_id for (doc_id,) in rows_of(mixed_df.select("doc_id")) if doc_id < 1000
        )

    baseline = count_copies(1000)
    assert set(baseline.values()) == {1, 2} and baseline.total() == pytest.approx(
        1500, abs=60
    )
    assert count_copies(1500) == baseline


def test_plan_mix_rejects_zero_trials(spark):
    with pytest.raises(ValueError, match="at least 1"):
        plan_mix(make_df(spark, SCHEMA, []), named_weights({}), trials=0)
