"""Skew-safe operators match their standard equivalents and split hot keys."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag, when, xxhash64

from lakeprep.operators import skew
from lakeprep.session import settings
from tests.support import assert_same_rows, make_df, get_physical_plan, rows_of


def make_ordered_df(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, "", f"k{position}"]),
            position,
            rng.choice([None, 1, 2]),
        )
        for position in rng.sample(range(600), 300)
    ]
    return make_df(spark, "key string, at int, value int", rows)


def test_with_previous_matches_window_lag(spark):
    df = make_ordered_df(spark)
    order_col = col("at")
    for order in (order_col, order_col.desc()):
        expected_df = df.withColumn(
            "previous", lag("value").over(Window.partitionBy("key").orderBy(order))
        )
        actual_df = skew.with_previous(
            df, ["key"], [order], floor(order_col / 7), col("value"), "previous"
        )
        assert_same_rows(actual_df, expected_df)


def test_with_running_total_matches_window_sum(spark):
    df = make_ordered_df(spark).fillna(0)
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*", F.sum("value").over(window), F.sum("value").over(window.orderBy("at"))
    )
    assert_same_rows(
        skew.with_running_total(df, ["key"], "at", floor(col("at") / 7), "value"),
        expected_df,
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "spread": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(200)],
        "close": [1000 + rng.randrange(9) / 1e6 for _ in range(100)],
        "pair": [-1.0, 2.0],
        None: [0.0],
    }
    values_df = make_df(
        spark,
        "key string, value double",
        [(k, v) for k, vs in groups.items() for v in vs],
    )
    ranked_df = skew.with_value_ranks(
        values_df.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    actual_df = ranked_df.groupBy("key").agg(
        skew.median_of_ranks("value"), skew.percentile_of_ranks("value", 95)
    )
    expected = [
        (k, statistics.median(vs), sorted(vs)[math.ceil(len(vs) * 95 / 100) - 1])
        for k, vs in groups.items()
    ]
    assert set(rows_of(actual_df)) == set(expected)


def test_latest_per_key_returns_entire_latest_row(spark):
    df = make_df(
        spark,
        "note string, key string, at int, no int",
        [("x", None, 1, 9), ("y", None, 2, 1), (None, None, 2, 2)],
    )
    assert rows_of(skew.latest_per_key(df, ["key"], ["at", "no"])) == [
        (None, None, 2, 2)
    ]


def test_join_lookup_is_null_safe(spark):
    df = make_df(spark, "a string, b int", [(None, 1), ("x", None), ("x", 2)])
    lookup_df = make_df(
        spark, "a string, b int, found int", [(None, 1, 10), ("x", None, 20)]
    )
    assert_same_rows(
        skew.join_lookup(df, lookup_df, ["a", "b"], "left"),
        [(None, 1, 10), ("x", None, 20), ("x", 2, None)],
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    id_col = col("id")
    df = spark.range(0, 100_000, numPartitions=8).select(
        when(id_col % 10 > 0, 0).otherwise(id_col).alias("key"),
        xxhash64(id_col).alias("value"),
    )
    min_values_df = df.groupBy("key").agg(F.min("value").alias("least"))
    with settings(spark, skew_settings):
        result_df = (
            skew.join_lookup(df, min_values_df, ["key"])
            .groupBy("key")
            .agg(count_if(col("value") > col("least")))
        )
        assert len(result_df.collect()) == 10_000
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("limit", "join"), [("10m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")]
)
def test_prefilter_returns_only_batch_keys_regardless_of_history_size(
    spark, limit, join
):
    batch_df = make_df(spark, "key long", [3, 3, None, -1])
    for size in (1_000, 10_000):
        stored_df = spark.range(size).selectExpr("nullif(id, 0) AS key", "id AS value")
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
            filtered_df = skew.prefilter_by_keys(stored_df, batch_df, ["key"])
            assert_same_rows(filtered_df, [(None, 0), (3, 3)])
            assert join in get_physical_plan(filtered_df)
