"""Tests that distinct counts merged from bitmaps match a full recomputation."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc

from lakeprep.operators.curation import summarize
from lakeprep.plans.distinct_counts import CountState, add_load, roll_up
from lakeprep.sources.zones import read_zone
from tests.interruptions import iter_crash_recoveries
from tests.support import assert_same_rows, day, make_df, list_parquet_files

ONE, TWO = day("2025-01-01"), day("2025-01-02")
EVENTS_SCHEMA = "event_id string, source string, dt date"


def test_counts_are_exact_for_overlapping_loads_across_many_buckets(spark, lake):
    events_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(nullif(id % 120007, 5))) AS event_id",
        "string(nullif(id % 4, 0)) AS source",
        "DATE '2025-01-30' + int(nullif(id DIV 50000, 2)) AS dt",
        "id DIV 110000 AS load",
    )
    state = CountState(lake.folder("counts"))
    for load in (2, 0, 0, 1):
        latest_partition_files = {
            file for file in list_parquet_files(lake.curated) if "02-04" in file
        }
        add_load(
            events_df.filter(col("load") == load), state, f"load-{load}", lake.curated
        )
        assert latest_partition_files <= list_parquet_files(lake.curated)

    expected_df = summarize(events_df)
    assert_same_rows(
        read_zone(spark, lake.curated).select(expected_df.columns), expected_df
    )
    for group_cols in ([trunc("dt", "month").alias("month")], ["source"], []):
        exact_counts_df = events_df.groupBy(group_cols).agg(
            count("*"), count_distinct("event_id")
        )
        assert_same_rows(roll_up(spark, state, group_cols), exact_counts_df)
    codes_df = spark.read.parquet(state.codes)
    distinct_id_count = exact_counts_df.first()[1]
    assert set(
        codes_df.agg(count("*"), count_distinct("_code"), F.max("_code")).first()
    ) == {distinct_id_count}


def test_load_recovers_from_crash_at_any_point(spark, tmp_path, monkeypatch):
    first_df = make_df(spark, EVENTS_SCHEMA, [("a", "api", ONE), (None, None, ONE)])
    second_df = make_df(
        spark, EVENTS_SCHEMA, [("a", "api", ONE), ("b", "api", ONE), ("b", "api", TWO)]
    )

    def make_load_job(df, load_id):
        return lambda root: add_load(
            df, CountState(f"{root}/counts"), load_id, f"{root}/curated"
        )

    jobs = make_load_job(first_df, "first"), make_load_job(second_df, "second")
    for root in iter_crash_recoveries(monkeypatch, tmp_path, *jobs):
        expected = [("api", 3, 2, ONE), (None, 1, 0, ONE), ("api", 1, 1, TWO)]
        assert_same_rows(read_zone(spark, f"{root}/curated"), expected)
