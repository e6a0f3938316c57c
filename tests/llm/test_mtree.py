import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lakeprep.llm import mtree
from lakeprep.llm.vectors import quantize
from lakeprep.session import SPARK_ERRORS
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


def test_top_k_matches_brute_force_across_shards_blocks_and_ties(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-3, 4, (500, 4)) * rng.integers(1, 30, (500, 1))).tolist()
    rows = list(
        enumerate(
            [*vectors, *[[90, 90, 0, 0]] * 200, [], [7], [0] * 4, [1] * 6, [2**29]]
        )
    )
    rows += [*[rows[3]] * 9, (902, [2**33])]
    queries = rows[:700:20] + rows[700:705]
    invalid_rows = [(None, [1]), (900, None), (901, [1, None])]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows + invalid_rows), "shard", "square"
    )
    index = mtree.build_index(vectors_df, shard_rows=300, page_size=4)
    queries_df = make_df(spark, VECTORS_SCHEMA, queries + queries[:2] + invalid_rows)
    assert_same_rows(
        mtree.top_k(index, queries_df, 7, block_rows=16),
        brute_force_knn(rows, queries, 7),
    )


def test_bounds_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[rng.integers(40, size=4000)] + rng.normal(
        scale=0.03, size=(4000, 16)
    )
    vectors = (1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    pages = pa.Table.from_pylist(mtree.bulk_load(np.arange(4000), vectors, 16))
    _, scores, num_dot_products = mtree.search(pages, np.full(20, -1), vectors[:20], 5)
    assert (scores == -np.sort(-vectors[:20] @ vectors.T)[:, :5]).all()
    assert num_dot_products < 0.2 * 20 * 4000


def test_top_k_handles_fewer_than_k_rows_and_empty_inputs(spark):
    small_df = make_df(spark, VECTORS_SCHEMA, [(0, [2]), (1, [-3])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert_same_rows(
        mtree.top_k(mtree.build_index(small_df), small_df),
        [(0, 1, 1, -6), (1, 1, 0, -6)],
    )
    assert mtree.top_k(mtree.build_index(empty_df), small_df).isEmpty()
    assert mtree.top_k(mtree.build_index(small_df), empty_df).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = make_df(
        spark, "v array<float>", [[0.5, -0.0001, float("nan"), float("inf"), 2.0**99]]
    )
    assert df.select(quantize(col("v"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        2**109,
    ]


def test_large_vectors_raise_only_when_returned_score_overflows(spark):
    rows = [
        (0, [1024, 0]),
        (1, [512, 0]),
        (2, [2**31 + 1, 0]),
        (100, [2**31 - 1, 2**31]),
    ]
    rows.append((3, [-(2**52), 0]))
    index = mtree.build_index(make_df(spark, VECTORS_SCHEMA, rows), page_size=2)
    queries_df = make_df(spark, VECTORS_SCHEMA, rows[:4])
    assert_same_rows(
        mtree.top_k(index, queries_df, 3), brute_force_knn(rows, rows[:4], 3)
    )
    with pytest.raises(SPARK_ERRORS, match="exceeds 64 bits"):
        mtree.top_k(index, queries_df, 4).collect()


def test_queries_skip_most_shards_of_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[rng.integers(40, size=4000)] + rng.normal(
        scale=0.03, size=(4000, 16)
    )
    vectors = (1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    rows = list(enumerate(vectors.tolist()))
    routed_dfs = []
    original_route = mtree.route
    monkeypatch.setattr(
        mtree,
        "route",
        lambda *args: routed_dfs.append(original_route(*args)) or routed_dfs[0],
    )

    index = mtree.build_index(make_df(spark, VECTORS_SCHEMA, rows), shard_rows=400)
    result = mtree.top_k(index, make_df(spark, VECTORS_SCHEMA, rows[:50]), 5)
    assert_same_rows(result, brute_force_knn(rows, rows[:50], 5))
    assert routed_dfs[0].count() < 0.05 * 50 * index.pages.filter("page = 0").count()
