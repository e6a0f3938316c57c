"""End-to-end tests for the full refresh. Malformed input lines are synthetic."""

import gzip
import os
from pathlib import Path

import pytest

from lakeprep.plans import refresh
from lakeprep.plans.feeds import read_feed_summaries, refresh_feeds
from lakeprep.plans.lake import Lake
from lakeprep.plans.maintenance import expire_dates
from lakeprep.plans.validation import reconcile, release_lines, stage_with_quarantine
from lakeprep.session import settings
from lakeprep.sources import raw
from lakeprep.sources.zones import read_zone, list_stored_dates, write_zone
from tests.interruptions import iter_crash_recoveries
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    utc_datetime,
    lines,
    list_parquet_files,
    get_physical_plan,
    rows_of,
    write_json_lines,
)

JANUARY = day("2025-01-01")
FEBRUARY = day("2025-02-01")


def make_event(number: int, date=JANUARY, source="api") -> dict:
    return {
        "event_id": f"e{number}",
        "timestamp": f"{date}T10:00:00Z",
        "source": source,
    }


def curated_rows(spark, lake) -> list[tuple]:
    return rows_of(
        read_zone(spark, lake.curated).select("dt", "row_count", "distinct_event_id")
    )


def test_staging_reads_recursively_and_preserves_all_records_and_fields(spark, lake):
    write_json_lines(f"{lake.raw}/top.jsonl", make_event(1), "", "cut off")
    write_json_lines(
        f"{lake.raw}/a/b=c/deep.jsonl", make_event(1) | {"rare": {"x": [1]}}
    )
    refresh.stage(spark, lake.raw, lake.staging)
    staged_df = read_zone(spark, lake.staging)
    assert staged_df.columns == [
        "event_id",
        "rare",
        "source",
        "event_ts",
        "_corrupt_record",
        "dt",
    ]
    expected = [(None, None, JANUARY), ([1], None, JANUARY), (None, "cut off", None)]
    assert_same_rows(staged_df.select("rare.x", "_corrupt_record", "dt"), expected)
    assert spark.read.parquet(lake.staging).count() == 3


def test_refresh_overwrites_entire_zones_even_in_dynamic_overwrite_mode(spark, lake):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        refresh.refresh_lake(
            spark, lake, lines(spark, make_event(1), make_event(2, FEBRUARY))
        )
        refresh.refresh_lake(
            spark, lake, lines(spark, make_event(2, FEBRUARY), make_event(2, FEBRUARY))
        )
    assert (
        list_stored_dates(spark, lake.staging)
        == list_stored_dates(spark, lake.curated)
        == ["2025-02-01"]
    )
    assert curated_rows(spark, lake) == [(FEBRUARY, 2, 1)]


@pytest.mark.parametrize(
    "content", [None, (), ("", " \t")], ids=["missing", "empty", "blank"]
)
def test_empty_raw_leaves_staging_untouched(spark, lake, content):
    write_zone(make_df(spark, "n int, dt date", [(1, JANUARY)]), lake.staging)
    files_before = list_parquet_files(lake.staging)
    if content is not None:
        write_json_lines(f"{lake.raw}/events.jsonl", *content)
    with pytest.raises(raw.NoInputError):
        refresh.stage(spark, lake.raw, lake.staging)
    assert list_parquet_files(lake.staging) == files_before


def test_blank_input_does_not_overwrite_raw_data(spark, lake):
    write_json_lines(f"{lake.raw_key('events')}/old.jsonl", make_event(1))
    with pytest.raises(refresh.RefreshFailed, match="'land'"):
        refresh.refresh_lake(spark, lake, lines(spark, " "))
    assert raw.read_lines(spark, lake.raw).count() == 1


def test_rejects_overlapping_input_and_output_paths(spark, lake):
    for output_path in (lake.raw, lake.root, f"file:{lake.raw}/inside/"):
        with pytest.raises(ValueError, match="overlaps"):
            refresh.stage(spark, lake.raw, output_path)


@pytest.mark.parametrize("key", ["", "..", "a/../..", "/a", "_hidden"])
def test_raw_key_rejects_unsafe_paths(lake, key):
    with pytest.raises(ValueError):
        lake.raw_key(key)


def test_curates_externally_written_zone_with_only_null_dates(spark, lake):
    make_df(spark, "id int, dt date", [(1, None), (1, None)]).write.partitionBy(
        "dt"
    ).parquet(lake.staging)
    refresh.curate(spark, lake.staging, lake.curated)
    curated_df = read_zone(spark, lake.curated)
    assert dict(curated_df.dtypes)["dt"] == "date"
    assert rows_of(curated_df) == [(2, 1, None)]


def test_empty_zone_can_be_read_and_curated(spark, lake):
    write_zone(make_df(spark, "source string, dt date", []), lake.staging)
    refresh.curate(spark, lake.staging, lake.curated)
    assert read_zone(spark, lake.curated).columns == ["source", "row_count", "dt"]
    assert read_zone(spark, lake.curated).isEmpty()


def test_write_raw_overwrites_only_target_key_and_is_lossless(spark, lake):
    df = make_df(
        spark,
        "text string, void int, at timestamp",
        [(' "a"\r\n\\ 📦', None, utc_datetime("2025-01-01 00:00:00.000001"))],
    )
    raw.write_raw(df, lake.raw_key("other"))
    for _ in range(2):
        raw.write_raw(df, lake.raw_key("rows"))
    assert "void" in raw.read_raw(spark, lake.raw).columns
    assert_same_rows(
        raw.read_raw(spark, lake.raw, df.schema).select(df.columns), df.union(df)
    )


def test_write_raw_compresses_output_and_replaces_uncompressed_files(spark, lake):
    path = lake.raw_key("rows")
    write_json_lines(f"{path}/plain.jsonl", {"id": -1})
    df = spark.range(5000).selectExpr(
        "id", "named_struct('region', 'eu-west-1') AS payload"
    )
    raw.write_raw(df, path)
    uncompressed_bytes = sum(
        len(line) + 1 for (line,) in rows_of(raw.read_lines(spark, path))
    )
    assert (
        5 * sum(file.stat().st_size for file in Path(path).iterdir())
        < uncompressed_bytes
    )
    assert_same_rows(raw.read_raw(spark, path, df.schema).select(df.columns), df)


def test_land_step_compresses_output_and_limits_records_per_file(spark, lake):
    source_df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "to_json(struct(id)) AS line"
    )
    refresh.refresh_lake(spark, lake, source_df, steps=["land"])
    compressed = [file.read_bytes() for file in sorted(Path(lake.raw).glob("*/part-*"))]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert [text.count(b"\n") for text in decompressed] == [50_000, 10_000]
    assert b"".join(decompressed).decode() == "".join(
        f'{{"id":{n}}}\n' for n in range(60_000)
    )
    assert 3 * sum(map(len, compressed)) < sum(map(len, decompressed))


def test_reupload_overwrites_only_its_key_even_when_empty(spark, lake):
    lines_df = make_df(
        spark, "upload_id long, line string", [(n, f"line {n}") for n in range(141)]
    )
    schema = "object_key string, upload_id long"
    initial_uploads_df = make_df(spark, schema, [(f"k{n}", n) for n in range(140)])
    refresh.land_uploads(lines_df, initial_uploads_df, lake.raw)
    files_before = set(Path(lake.raw).glob("*/part-*"))
    refresh.land_uploads(
        lines_df, make_df(spark, schema, [("k0", 140), ("k1", 999)]), lake.raw
    )
    replaced_files = files_before - set(Path(lake.raw).glob("*/part-*"))
    assert {file.parent.name for file in replaced_files} == {"key=k0", "key=k1"}
    landed_df = raw.read_lines(spark, lake.raw).filter("line != ''")
    assert_same_rows(landed_df, [(f"line {n}",) for n in range(2, 141)])


def test_only_existing_keys_use_commit_protocol(spark, tmp_path):
    raw_dir = tmp_path / "raw zone%20"
    lines_df = make_df(
        spark, "upload_id long, line string", [(n, f"é {n}") for n in range(5)]
    )
    schema = "object_key string, upload_id long"
    refresh.land_uploads(
        lines_df, make_df(spark, schema, [("a", 0), ("b/c", 1)]), str(raw_dir)
    )
    assert [file.name[:5] for file in raw_dir.rglob("*") if file.is_file()] == [
        "part-"
    ] * 2

    new_uploads_df = make_df(spark, schema, [("a", 2), ("d", 3), (None, 4), ("e", 999)])
    for _ in range(2):
        refresh.land_uploads(lines_df, new_uploads_df, str(raw_dir))
        landed_df = raw.read_lines(spark, str(raw_dir)).filter("line != ''")
        assert_same_rows(landed_df, [(f"é {n}",) for n in range(1, 5)])


def test_small_raw_files_are_packed_into_one_partition_and_cached(
    spark, lake, monkeypatch
):
    for number in range(200):
        write_json_lines(f"{lake.raw}/{number}.jsonl", make_event(number))
    scan_stats = []

    def spy_write_zone(df, path, *args):
        write_zone(df, path, *args)
        if path == lake.staging:
            lines_df = raw.read_lines(spark, lake.raw)
            is_cached = "InMemoryTableScan" in get_physical_plan(lines_df)
            scan_stats.append((lines_df.rdd.getNumPartitions(), is_cached))

    monkeypatch.setattr(refresh, "write_zone", spy_write_zone)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        refresh.refresh_lake(spark, lake)
        write_json_lines(f"{lake.raw}/0.jsonl", make_event(0), make_event(200))
        refresh.refresh_lake(spark, lake)
    assert scan_stats == [(1, True)] * 2
    assert curated_rows(spark, lake) == [(JANUARY, 201, 201)]


@pytest.mark.parametrize(
    ("items", "declared", "dates"),
    [
        ([{"year": 1984}, {"year": 1990.5}], None, [day("1984-01-01"), None]),
        ([{"event_ts": {}, "year": "1984"}], None, [None]),
        ([{"event_id": "e"}], "timestamp string", [None]),
        ([{"event_id": "e"}], None, [JANUARY]),
    ],
)
def test_time_field_is_selected_by_presence_and_parsed_from_raw_value(
    spark, lake, items, declared, dates
):
    write_json_lines(f"{lake.raw}/a.jsonl", *items)
    refresh.stage(spark, lake.raw, lake.staging, JANUARY, declared=declared)
    assert_same_rows(
        read_zone(spark, lake.staging).select("dt"), [(date,) for date in dates]
    )


def test_lake_can_be_refreshed_after_expiring_partitions(spark, tmp_path, database):
    lake = Lake(str(tmp_path), managed_staging=True)
    source_df = lines(spark, make_event(1), make_event(2) | {"timestamp": "2025-02-01"})
    refresh.refresh_lake(spark, lake, source_df, database=database)
    assert expire_dates(spark, f"{database}.staging", 10, FEBRUARY) == ["2025-01-01"]
    assert list_stored_dates(spark, lake.staging) == ["2025-02-01"]
    assert [
        spark.table(f"{database}.{name}").count() for name in ("staging", "curated")
    ] == [1, 2]

    refresh.refresh_lake(spark, lake, lines(spark, make_event(3)), database=database)
    assert rows_of(spark.table(f"{database}.staging").select("event_id")) == [("e3",)]
    assert spark.table(f"{database}.curated").count() == 1


def test_steps_are_optional(spark, lake):
    assert refresh.refresh_lake(
        spark, lake, lines(spark, make_event(1)), steps=["land"]
    ) == ["land"]
    assert not os.path.exists(lake.staging)
    assert refresh.refresh_lake(spark, lake) == ["stage", "curate"]
    with pytest.raises(ValueError, match="unknown steps"):
        refresh.refresh_lake(spark, lake, steps=["polish"])


def test_refresh_reports_failed_step_and_resumes_from_it(spark, lake, monkeypatch):
    refresh.refresh_lake(spark, lake, lines(spark, make_event(1)))

    def raise_storage_error(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(
        refresh.RefreshFailed
    ) as exc_info:
        patch.setattr(refresh, "curate", raise_storage_error)
        refresh.refresh_lake(
            spark, lake, lines(spark, make_event(1), make_event(2)), database="resumed"
        )
    failure = exc_info.value
    assert (failure.completed, failure.remaining) == (
        ["land", "stage"],
        ["curate", "register"],
    )
    assert not spark.catalog.databaseExists("resumed")
    assert rows_of(reconcile(spark, lake)) == [
        (JANUARY, "api", 2, 2, 1, "curated_behind")
    ]

    refresh.refresh_lake(spark, lake, database="resumed", steps=failure.remaining)
    assert rows_of(spark.table("resumed.curated")) == [("api", 2, 2, JANUARY)]


def test_refresh_feeds_writes_separate_zones_and_restores_spark_conf(spark, lake):
    rows = [("a", '{"year": 1984}'), ("b/c", '{"n": 1}'), ("b/c", "broken")]
    conf_before = spark.conf.getAll
    feeds = refresh_feeds(
        make_df(spark, "feed string, line string", rows), lake, JANUARY
    )
    assert spark.conf.getAll == conf_before
    actual = {
        f.feed: (f.time_rule, rows_of(read_zone(spark, f.curated))) for f in feeds
    }
    assert actual == {
        "a": ("year", [(1, day("1984-01-01"))]),
        "b/c": ("run_date", [(2, JANUARY)]),
    }
    assert all(Path(feed.staging).parent == Path(lake.staging) for feed in feeds)
    summaries_df = read_feed_summaries(spark, lake)
    assert_same_rows(summaries_df.select("feed", "row_count"), [("a", 1), ("b/c", 2)])
    assert "Union" not in get_physical_plan(summaries_df)


def test_every_record_is_staged_or_quarantined(spark, lake):
    cases = [
        (make_event(1) | {"payload": {"amount": "12.50"}, "unknown": 1}, None),
        (make_event(2) | {"payload": "not an object"}, None),
        (make_event(3) | {"payload": {"amount": None}}, None),
        (make_event(4) | {"payload": {"amount": "1e3"}}, "bad_amount"),
        (make_event(5) | {"timestamp": 2025}, "bad_time"),
        ({"event_id": "", "timestamp": "junk"}, "missing_id"),
        ('{"event_id": "e', "malformed"),
    ]
    source_df = lines(spark, "", *(record for record, _ in cases))
    rejected_df = stage_with_quarantine(
        source_df, lake.staging, lake.folder("quarantine")
    )
    assert_same_rows(
        rejected_df.select("reason"), [(reason,) for _, reason in cases if reason]
    )
    assert_same_rows(
        read_zone(spark, lake.staging).select("event_id"), [("e1",), ("e2",), ("e3",)]
    )


def test_quarantine_release_recovers_from_crash_at_any_point(
    spark, tmp_path, monkeypatch
):
    event_without_id = {"timestamp": "2025-02-01", "extra": 1}
    source_df = lines(
        spark,
        make_event(1),
        event_without_id,
        event_without_id,
        {"timestamp": "junk"},
        "[]",
    )

    def prepare(path):
        stage_with_quarantine(source_df, f"{path}/staging", f"{path}/quarantine")

    def release(path):
        release_lines(spark, f"{path}/quarantine", f"{path}/staging", ["bad_time"])

    for path in iter_crash_recoveries(monkeypatch, tmp_path, prepare, release):
        staged_df = read_zone(spark, f"{path}/staging").select(
            "event_id", "extra", "dt"
        )
        assert_same_rows(staged_df, [("e1", None, JANUARY), *[(None, 1, FEBRUARY)] * 2])
        quarantined_df = read_zone(spark, f"{path}/quarantine").select("line", "reason")
        assert_same_rows(
            quarantined_df, [('{"timestamp": "junk"}', "bad_time"), ("[]", "malformed")]
        )
