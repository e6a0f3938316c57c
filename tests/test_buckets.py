"""Tests for bucketing date partitions by key, which limits the data rewritten to replace a row."""

from pathlib import Path

import pytest

from lakeprep.operators.staging import stage_lines
from lakeprep.plans import increments, maintenance, refresh
from lakeprep.sources import loads, zones
from lakeprep.sources.clustering import BUCKET
from tests.interruptions import iter_crash_recoveries
from tests.support import assert_same_rows, day, make_df, lines

ONE, TWO = day("2025-01-01"), day("2025-01-02")
EVENTS_SCHEMA = "event_id string, version int, dt date"
ROWS = [
    *((f"e{n}", 1, ONE) for n in range(40)),
    ("alone", 1, TWO),
    ("undated", 1, None),
]


def upsert(spark, folder, rows: list, load_id: str, buckets: int = 4) -> str:
    path = f"{folder}/events"
    batch_df = make_df(spark, EVENTS_SCHEMA, rows)
    options = {"order": ["version"], "buckets": buckets}
    increments.upsert_latest(batch_df, path, f"{folder}/aside", load_id, **options)
    return path


def stored(spark, path: str):
    return zones.read_zone(spark, path).drop("_load_id")


def list_data_files(path: str) -> set[Path]:
    return set(Path(path).glob(f"dt=*/{BUCKET}=*/*.parquet"))


def test_upsert_rewrites_only_buckets_with_replaced_rows(spark, tmp_path):
    path = upsert(spark, tmp_path, ROWS, "first")
    files_before = list_data_files(path)
    assert len(files_before) == 6
    updates = [("e0", 2, None), ("alone", 2, ONE)]
    upsert(spark, tmp_path, [*updates, ("e1", 0, TWO)], "second")
    assert_same_rows(stored(spark, path), [*ROWS[1:40], ROWS[-1], *updates])
    affected_partitions = sorted(
        file.parent.parent.name for file in files_before - list_data_files(path)
    )
    assert affected_partitions == ["dt=2025-01-01", "dt=2025-01-02"]
    assert zones.list_stored_dates(spark, path) == ["2025-01-01", None]


def test_interrupted_bucketed_upsert_can_be_retried(spark, tmp_path, monkeypatch):
    updates = [("e0", 2, ONE), ("alone", 2, ONE)]
    for folder in iter_crash_recoveries(
        monkeypatch,
        tmp_path,
        lambda folder: upsert(spark, folder, ROWS, "first"),
        lambda folder: upsert(spark, folder, updates, "second"),
        torn=True,
    ):
        assert_same_rows(
            stored(spark, f"{folder}/events"), [*ROWS[1:40], ROWS[-1], *updates]
        )


def test_refresh_compaction_and_erasure_preserve_bucketing(spark, lake, database):
    zones.cluster_by(spark, lake.staging, "event_id", buckets=4)
    zones.write_zone(make_df(spark, EVENTS_SCHEMA, ROWS), lake.staging)
    zones.append_rows(make_df(spark, EVENTS_SCHEMA, ROWS[:40]), lake.staging)
    assert maintenance.compact_zone(spark, lake.staging) == ["2025-01-01"]
    assert maintenance.compact_zone(spark, lake.staging) == []
    files_before = list_data_files(lake.staging)
    assert len(files_before) == 6

    refresh.curate(spark, lake.staging, lake.curated)
    requests_df = make_df(spark, "event_id string", ["e0", "alone", "unknown"])
    maintenance.erase_events(requests_df, lake.staging, lake.curated)
    assert len(files_before - list_data_files(lake.staging)) == 2
    refresh.register(spark, lake, database)
    assert_same_rows(spark.table(f"{database}.staging"), [*ROWS[1:40] * 2, ROWS[-1]])
    assert_same_rows(spark.table(f"{database}.curated"), [(78, 39, ONE), (1, 1, None)])


def test_delete_by_non_key_column_clears_emptied_buckets(spark, lake):
    zones.cluster_by(spark, lake.staging, "event_id", buckets=4)
    zones.append_rows(
        make_df(spark, EVENTS_SCHEMA, [*ROWS, (None, 2, ONE)]), lake.staging
    )
    loads.remove_rows(
        make_df(spark, "version int, dt date", [(1, ONE)]), lake.staging, "version"
    )
    assert_same_rows(stored(spark, lake.staging), [*ROWS[40:], (None, 2, ONE)])


def test_bucket_assignment_is_stable_when_key_type_widens(spark, lake):
    zones.cluster_by(spark, lake.staging, "id", buckets=4)
    batches = [
        [{"other": 1}],
        [{"id": n} for n in range(12)],
        [{"id": "3"}, {"id": "x"}],
    ]
    for index, records in enumerate(batches):
        loads.append_load(
            stage_lines(lines(spark, *records)), lake.staging, f"load-{index}"
        )
    delete_keys_df = make_df(
        spark, "id string, dt date", [("3", None), (None, None), ("x", ONE)]
    )
    loads.remove_rows(delete_keys_df.filter("dt IS NULL"), lake.staging, "id")
    loads.remove_rows(delete_keys_df.filter("dt IS NOT NULL"), lake.staging, "id")
    expected = [(str(n),) for n in [*range(12), "x"] if n != 3]
    assert_same_rows(stored(spark, lake.staging).select("id"), expected)


def test_rejects_invalid_bucket_config_and_incompatible_writes(spark, lake):
    events_df = make_df(spark, EVENTS_SCHEMA, ROWS[:1])
    zones.write_zone(events_df, lake.curated)
    with pytest.raises(ValueError, match="already has rows"):
        zones.cluster_by(spark, lake.curated, "event_id", buckets=4)
    with pytest.raises(ValueError, match="1 to 1024"):
        zones.cluster_by(spark, lake.staging, "event_id", buckets=0)

    zones.cluster_by(spark, lake.staging, "event_id", buckets=4)
    with pytest.raises(ValueError, match="numbers or text"):
        zones.append_rows(events_df.selectExpr("now() AS event_id", "dt"), lake.staging)
    with pytest.raises(ValueError, match="a field named"):
        zones.append_rows(events_df.withColumnRenamed("version", BUCKET), lake.staging)
    with pytest.raises(ValueError, match="rewrite_dates"):
        zones.overwrite_date_partitions(events_df, lake.staging)
    zones.append_rows(events_df, lake.staging)
    with pytest.raises(ValueError, match="already has rows"):
        zones.cluster_by(spark, lake.staging, "version")
