"""Per-task data size and shuffle volume stay small as tables grow."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    current_date,
    get,
    grouping_id,
    lit,
    spark_partition_id,
)

from lakeprep.operators import skew
from lakeprep.operators.quality import profile_fields
from lakeprep.operators.volumes import rollup_volumes
from lakeprep.plans import increments, maintenance
from lakeprep.session import settings, small_tasks
from lakeprep.sources import loads, zones
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    get_physical_plan,
    rows_of,
)

SINGLE_SCAN_TASK_SETTINGS = {"spark.sql.files.minPartitionNum": "1"}


@pytest.fixture
def large_files(spark, tmp_path) -> DataFrame:
    """Write four 10 MB single-row files and return each row's scan partition ID as ``task``."""
    df = spark.range(0, 4, numPartitions=4).selectExpr(
        "repeat(string(id), 10000000) AS filler"
    )
    df.write.parquet(str(tmp_path / "large"), compression="none")
    task_col = spark_partition_id().cast("string").alias("task")
    return spark.read.parquet(str(tmp_path / "large")).select(task_col)


def test_zone_write_uses_small_scan_partitions(spark, lake, large_files):
    with settings(spark, SINGLE_SCAN_TASK_SETTINGS):
        original_conf = spark.conf.getAll
        zones.append_rows(large_files.withColumn("dt", current_date()), lake.staging)
        assert spark.conf.getAll == original_conf
    assert len(set(rows_of(zones.read_zone(spark, lake.staging).select("task")))) == 4


def test_compaction_writes_partition_to_one_file_without_sorting(
    spark, lake, monkeypatch
):
    df = spark.range(50).selectExpr("id", "DATE '2025-01-01' AS dt")
    for _ in range(2):
        zones.append_rows(df, lake.staging)
    original_overwrite = zones.overwrite_parts
    writer_limits = []

    def overwrite_spy(*args):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_overwrite(*args)

    monkeypatch.setattr(zones, "overwrite_parts", overwrite_spy)
    maintenance.compact_zone(spark, lake.staging)
    # Spark sorts a task's rows unless the concurrent writer limit exceeds its output file count.
    assert min(writer_limits) > len(list_parquet_files(lake.staging)) == 1
    assert_same_rows(zones.read_zone(spark, lake.staging), df.union(df))


def versions(spark, start: int, end: int, version: int) -> DataFrame:
    return spark.range(start, end).selectExpr(
        "concat('e', id) AS event_id",
        f"{version} AS version",
        "DATE '2025-01-01' AS dt",
    )


def test_upsert_shuffles_by_key_only_for_conflicting_rows(spark, lake, monkeypatch):
    dedup_input_counts = []

    def latest_per_key_spy(df, *args):
        dedup_input_counts.append(df.count())
        return skew.latest_per_key(df, *args)

    monkeypatch.setattr(increments, "latest_per_key", latest_per_key_spy)
    first_df = versions(spark, 0, 1000, 2).union(versions(spark, 0, 5, 1))
    second_df = versions(spark, 995, 2000, 3).union(versions(spark, 10, 15, 1))
    for load_id, batch_df in (("first", first_df), ("second", second_df)):
        increments.upsert_latest(
            batch_df,
            lake.staging,
            lake.folder("aside"),
            load_id,
            order=["version"],
            buckets=2,
        )
    assert dedup_input_counts == [10, 10]
    stored_df = zones.read_zone(spark, lake.staging).select(first_df.columns)
    assert_same_rows(
        stored_df, versions(spark, 0, 995, 2).union(versions(spark, 995, 2000, 3))
    )


def test_undersized_key_filter_has_no_false_negatives_or_row_loss(spark, monkeypatch):
    monkeypatch.setattr(skew, "_FILTER_WORDS", 4)
    df = versions(spark, 0, 1000, 1)
    keys_df = versions(spark, 0, 100, 1)
    candidate_rows, unmatched_rows = map(
        rows_of, skew.split_by_keys(df, keys_df, ["event_id"])
    )
    assert unmatched_rows and set(rows_of(keys_df)) < set(candidate_rows)
    assert_same_rows(candidate_rows + unmatched_rows, df)


@pytest.mark.parametrize(("limit", "shuffles"), [(5, 0), (4, 1)])
def test_bucketed_delete_avoids_shuffle_within_broadcast_limit(
    spark, lake, monkeypatch, limit, shuffles
):
    zones.cluster_by(spark, lake.staging, "event_id", buckets=2)
    zones.append_rows(versions(spark, 0, 100, 1), lake.staging)
    original_spread, calls = zones.spread_by_part, []
    monkeypatch.setattr(
        zones, "spread_by_part", lambda *args: calls.append(1) or original_spread(*args)
    )
    monkeypatch.setattr(loads, "_BROADCAST_KEYS", limit)
    loads.remove_rows(versions(spark, 0, 5, 1), lake.staging, "event_id")
    assert len(calls) == shuffles
    assert_same_rows(zones.read_zone(spark, lake.staging), versions(spark, 5, 100, 1))


def test_rollup_counts_distinct_ids_exactly_without_expanding_them_per_level(spark):
    df = spark.range(3000).selectExpr(
        "nullif(string(pmod(hash(id, 1), 900)), '0') AS event_id",
        "nullif(string(pmod(hash(id, 2), 4)), '0') AS source",
        "make_date(2025, nullif(pmod(hash(id, 3), 4), 0), 1) AS dt",
    )
    levels = array(*map(lit, ("month_source", "month", "source", "total")))
    expected_df = df.cube("dt", "source").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        count("*").alias("rows"),
        count_distinct("event_id").alias("ids"),
    )
    rollup_df = rollup_volumes(df)
    [expand_args] = re.findall(
        r"\) Expand.*\n.*\nArguments: (.*)", get_physical_plan(rollup_df)
    )
    assert "event_id" not in expand_args
    assert_same_rows(
        rollup_df, expected_df.select("level", "dt", "source", "rows", "ids")
    )


def test_profile_scales_shuffle_partitions_with_input_size(spark, large_files):
    with settings(
        spark, SINGLE_SCAN_TASK_SETTINGS | {"spark.sql.shuffle.partitions": "2"}
    ):
        original_conf = spark.conf.getAll
        profile_df = profile_fields(large_files, ["task"])
        assert rows_of(profile_df.select("row_count", "distinct_count")) == [(4, 4)]
        with small_tasks(large_files):
            assert "hashpartitioning(task, 8)" in re.sub(
                r"#\d+", "", get_physical_plan(large_files.groupBy("task").count())
            )
        assert spark.conf.getAll == original_conf
