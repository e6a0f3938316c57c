"""Lookups return exact matches and skip most data in a zone clustered by the lookup key."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from lakeprep.operators.lookup import filter_by_key_ranges, filter_by_keys
from lakeprep.plans import maintenance
from lakeprep.plans.lookups import look_up
from lakeprep.sources import loads, zones
from tests.support import assert_same_rows, day, make_df, list_parquet_files


def events(spark, start: int, end: int) -> DataFrame:
    """Generate events with IDs uncorrelated with dates, so every file spans the full ID range."""
    return spark.range(start, end).selectExpr(
        "md5(string(id)) AS event_id",
        "id AS n",
        "DATE '2025-01-01' + int(id % 20) AS dt",
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows output by its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_selective_lookup_skips_most_rows_after_append_and_compaction(spark, lake):
    zones.cluster_by(spark, lake.staging, "event_id")
    zones.write_zone(events(spark, 0, 100_000), lake.staging)
    loads.append_load(events(spark, 100_000, 200_000), lake.staging, "later")
    keys_df = events(spark, 99_999, 100_001)

    def measure_scan_fraction() -> float:
        candidates_df = filter_by_key_ranges(
            zones.read_zone(spark, lake.staging), keys_df, "event_id"
        )
        assert_same_rows(candidates_df.select("n"), [(99_999,), (100_000,)])
        return count_scanned_rows(candidates_df) / 200_000

    assert measure_scan_fraction() <= 3 / 40
    assert len(maintenance.compact_zone(spark, lake.staging)) == 20
    assert measure_scan_fraction() <= 3 / 20
    for file in list_parquet_files(lake.staging):
        ids = pq.ParquetFile(f"{lake.staging}/{file}").read(["event_id"])[0].to_pylist()
        assert ids == sorted(ids)


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_filter_by_keys_matches_full_scan_for_any_key_count(spark, lake, count):
    zones.cluster_by(spark, lake.staging, "event_id")
    zones.write_zone(events(spark, 0, 5000), lake.staging)
    stored_df = zones.read_zone(spark, lake.staging)
    keys_df = events(spark, 4000, 4000 + count)
    matched_df = filter_by_keys(stored_df, keys_df.union(keys_df), "event_id").select(
        "n"
    )
    assert_same_rows(matched_df, [(n,) for n in range(4000, min(4000 + count, 5000))])


def test_lookup_uses_exact_string_match_for_each_request(spark, lake):
    date = day("2025-01-01")
    rows = [
        (7, "a", date),
        (7, "a", date),
        (7, "b", None),
        (8, "c", date),
        (None, "d", date),
    ]
    zones.write_zone(
        make_df(spark, "id long, note string, dt date", rows), lake.staging
    )
    files_before = list_parquet_files(lake.staging)
    requests_df = make_df(
        spark, "n int, id string", list(enumerate(["7", "7", "08", " 8", "", None]))
    )
    result_df = look_up(requests_df, lake.staging, "id").select("n", "row.note")
    expected = [(n, note) for n in (0, 1) for note in "aab"] + [
        (n, None) for n in range(2, 6)
    ]
    assert_same_rows(result_df, expected)
    assert list_parquet_files(lake.staging) == files_before
