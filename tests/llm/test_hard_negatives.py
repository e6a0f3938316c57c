import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lakeprep.llm import hard_negatives, queries
from lakeprep.llm.hard_negatives import IndexConfig, mine_hard_negatives
from lakeprep.session import SPARK_ERRORS
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, data_dir, make_df

LABELLED_VECTORS_SCHEMA = "vec_id long, label int, vector array<double>"
SMALL_SHAPE = IndexConfig(
    sample_size=100, shard_rows=60, degree=4, leaf_rows=8, block_anchors=16
)


def brute_force_triplets(
    rows: list[tuple], anchors: list[tuple], k: int, percent_range: tuple
) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_label, anchor_vector in anchors:
        scored = sorted(
            (
                -sum(int(a) * int(b) for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        for negated_positive_score, positive_id, _ in [row for row in scored if row[2]][
            :k
        ]:
            candidates = [
                (negative_id, -negated_positive_score, -negated_score)
                for negated_score, negative_id, is_same_label in scored
                if not is_same_label
                and -percent_range[0] * negated_positive_score
                <= -100 * negated_score
                <= -percent_range[1] * negated_positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, *row)
                for rank, row in enumerate(candidates[:k], 1)
            ]
    return triplets


def generate_clustered_vectors(num_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[rng.integers(40, size=num_vectors)] + rng.normal(
        scale=0.03, size=(num_vectors, 16)
    )
    return np.floor(1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


@pytest.mark.parametrize(
    ("percent", "outliers"),
    [((80, 100), []), ((95, 120), [[2.0**40, 1.0], [2.0**40 - 1, 3.0]])],
)
def test_triplets_match_brute_force_across_cells_shards_blocks_and_ties(
    spark, percent, outliers
):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-3, 4, (500, 4)) * rng.integers(1, 30, (500, 1))).tolist()
    vectors += [*[[50, 50, 0, 0]] * 250, [], [7], [0] * 4, [9] * 6, *outliers]
    rows = [
        (vec_id, int(rng.integers(4)), vector) for vec_id, vector in enumerate(vectors)
    ]
    rows += [(800, 8, [5, 1]), (801, 8, [-5, -1]), (802, 9, [5, 1])]
    anchors = rows[:750:15] + rows[750:754] + rows[-3:]
    invalid_rows = [
        (None, 1, [1]),
        (900, None, [1]),
        (901, 1, None),
        (902, 1, [1, None]),
    ]
    invalid_rows += [(903, 1, [float("nan")]), (904, 1, [float("-inf")])]

    corpus_df = with_conflicting_columns(
        make_df(spark, LABELLED_VECTORS_SCHEMA, rows + rows[:40] + invalid_rows),
        "cell",
        "score",
    )
    anchors_df = make_df(
        spark, LABELLED_VECTORS_SCHEMA, anchors + anchors[:2] + invalid_rows
    )
    result = mine_hard_negatives(
        corpus_df, anchors_df, 3, 3, percent, shape=SMALL_SHAPE
    )
    assert_same_rows(result, brute_force_triplets(rows, anchors, 3, percent))


def test_range_search_prunes_branches_above_and_below_score_window():
    vectors = generate_clustered_vectors(4000)
    ids = np.arange(4000)
    shard = pa.table({"id": ids, "label": ["x"] * 4000, "vector": list(vectors)})
    scores = vectors[:20] @ vectors.T
    for low, high in [(800_000, 1_000_000), (-1_000_000, -500_000)]:
        windows = [[{"slot": 0, "low": low, "high": high}]] * 20
        probes = {
            "id": -1 - ids[:20],
            "version": ids[:20],
            "label": ["y"] * 20,
            "windows": windows,
        }
        probes = pa.table(probes | {"vector": list(vectors[:20])})
        config = IndexConfig(leaf_rows=32)
        hits, num_dot_products = hard_negatives.search_shard(
            shard, probes, 4000, False, config
        )
        assert len(hits) == ((scores >= low) & (scores <= high)).sum() > 0
        assert num_dot_products < 0.5 * scores.size


def test_probes_skip_most_shards_of_clustered_vectors(spark):
    rows = [
        (vec_id, "x", vector)
        for vec_id, vector in enumerate(generate_clustered_vectors(4000).tolist())
    ]
    rows = make_df(spark, "id long, label string, vector array<double>", rows)
    index = hard_negatives.build_index(
        rows, IndexConfig(sample_size=2000, shard_rows=128)
    )
    shard_sizes = index.rows.groupBy("cell", "part").count()
    assert shard_sizes.agg(F.max("count")).first()[0] < 1.5 * 128

    window = expr("array(named_struct('slot', 0L, 'low', 800000L, 'high', 1000000L))")
    probes = index.rows.filter("id < 50").withColumns(
        {"version": col("id"), "windows": window}
    )
    assert hard_negatives.route(index, probes).count() < 0.1 * 50 * shard_sizes.count()


def test_empty_input_returns_no_triplets(spark):
    non_empty_df = make_df(
        spark, LABELLED_VECTORS_SCHEMA, [(0, 1, [2.0]), (1, 1, [3.0])]
    )
    empty_df = make_df(spark, LABELLED_VECTORS_SCHEMA, [])
    assert mine_hard_negatives(empty_df, non_empty_df).isEmpty()
    assert mine_hard_negatives(non_empty_df, empty_df).isEmpty()


def test_long_overflow_raises_only_for_returned_scores(spark):
    vectors_df = make_df(
        spark,
        LABELLED_VECTORS_SCHEMA,
        [(0, 1, [2.0]), (1, 1, [5.0]), (2, 2, [4.0]), (3, 2, [1e30])],
    )
    assert_same_rows(
        mine_hard_negatives(vectors_df, vectors_df.filter("vec_id = 0")),
        [(0, 1, 1, 2, 10, 8)],
    )
    overflow_df = make_df(
        spark, LABELLED_VECTORS_SCHEMA, [(0, 1, [1e30]), (1, 1, [1e30]), (2, 2, [1e30])]
    )
    with pytest.raises(SPARK_ERRORS, match="exceeds 64 bits"):
        mine_hard_negatives(overflow_df, overflow_df).collect()


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    triplets = queries.mine_training_triplets(spark, input_dir)
    assert_matches_sql(triplets, queries.TRAINING_TRIPLETS_SQL, input_dir)
