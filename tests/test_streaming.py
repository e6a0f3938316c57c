"""Streaming jobs produce the same tables regardless of batch boundaries or mid-batch failures."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from lakeprep.plans.refresh import stage
from lakeprep.sources.zones import read_zone
from lakeprep.streaming import arrivals, monitors, tables
from lakeprep.streaming.batch_log import BatchLog
from lakeprep.streaming.replay import deliveries, await_termination
from lakeprep.streaming.runner import read_parquet_stream
from tests.interruptions import interrupted_after
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    utc_datetime,
    rows_of,
    write_json_lines,
)

EVENTS_SCHEMA = """ingest_no long, arrived_at timestamp, event_id string, event_ts string, source string,
    message string, payload struct<region: string, sku: string, amount: double>"""
FEED_LINES_SCHEMA = "line_id long, feed string, landed_at timestamp, line string"
JANUARY = day("2025-01-01")


def make_event(
    ingest_no, event_ts, message="heartbeat", event_id="e", amount=1.0, arrived=None
):
    payload = {"region": None, "sku": "s", "amount": amount}
    return (
        ingest_no,
        utc_datetime(arrived or "2025-03-01"),
        event_id,
        event_ts,
        "api",
        message,
        payload,
    )


@pytest.fixture
def deliver(spark, lake, monkeypatch):
    """Run a streaming job on a batch. With ``fail_after``, fail after that many writes and retry."""

    def deliver_batch(
        start_query: Callable, schema: str, rows: list, fail_after: int | None = None
    ) -> None:
        batch_df: DataFrame = make_df(spark, schema, rows)
        batch_df.write.mode("append").parquet(lake.folder("inbox"))

        def run_stream():
            await_termination(
                start_query(
                    read_parquet_stream(spark, lake.folder("inbox"), schema),
                    lake.folder("checkpoint"),
                )
            )

        if fail_after:
            with interrupted_after(monkeypatch, fail_after), pytest.raises(
                StreamingQueryException
            ):
                run_stream()
        run_stream()

    return deliver_batch


def test_stage_arrivals_matches_full_refresh(spark, lake, monkeypatch):
    def run_stream():
        await_termination(
            arrivals.stage_arrivals(
                spark,
                lake.raw,
                lake.staging,
                lake.folder("checkpoint"),
                files_per_batch=1,
            )
        )

    write_json_lines(
        f"{lake.raw}/a.jsonl", {"timestamp": "2025-03-01", "n": 1.5}, "cut off"
    )
    write_json_lines(f"{lake.raw}/deep/er/b.jsonl", {"new_key": True})
    write_json_lines(f"{lake.root}/raw_old/c.jsonl", {"n": 9})
    run_stream()
    run_stream()
    write_json_lines(
        f"{lake.raw}/restored.jsonl", *[{"timestamp": "2025-01-01", "n": 2.5}] * 2
    )
    os.utime(f"{lake.raw}/restored.jsonl", (10**9, 10**9))
    with interrupted_after(monkeypatch, 3), pytest.raises(StreamingQueryException):
        run_stream()
    assert read_zone(spark, lake.staging).count() == 5
    run_stream()

    stage(spark, lake.raw, lake.folder("at_once"))
    refreshed_df = read_zone(spark, lake.folder("at_once"))
    assert_same_rows(
        read_zone(spark, lake.staging).select(refreshed_df.columns), refreshed_df
    )
    assert not Path(lake.curated).exists()


def test_batches_from_new_checkpoint_are_not_treated_as_replays(spark, lake):
    for name in ("a", "b"):
        write_json_lines(f"{lake.raw_key(name)}/file.jsonl", {"name": name})
        await_termination(
            arrivals.stage_arrivals(
                spark, lake.raw_key(name), lake.staging, lake.folder(name)
            )
        )
    assert_same_rows(read_zone(spark, lake.staging).select("name"), [("a",), ("b",)])


def test_running_stream_picks_up_new_files(spark, lake):
    write_json_lines(f"{lake.raw}/a.jsonl", {"n": 1})
    query = arrivals.stage_arrivals(
        spark,
        lake.raw,
        lake.staging,
        lake.folder("checkpoint"),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_json_lines(f"{lake.root}/b.jsonl", {"n": 2, "later": "x"})
        Path(lake.root, "b.jsonl").rename(Path(lake.raw, "b.jsonl"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        read_zone(spark, lake.staging).select("n", "later"), [(1, None), (2, "x")]
    )


def make_upload_lines_df(spark):
    rows = [
        (upload_id, f'{{"timestamp": "{date}"}}')
        for upload_id, date in (
            (1, "2001-01-01"),
            (2, "2025-01-01"),
            (2, "junk"),
            (3, "2025-01-01"),
            (4, "2002-01-01"),
        )
    ]
    return make_df(spark, "upload_id long, line string", rows)


@pytest.mark.parametrize("fail_after", [2, 8])
def test_reupload_replaces_rows_and_stale_upload_is_ignored(
    spark, lake, deliver, fail_after
):
    def start_query(uploads_df, checkpoint):
        return arrivals.restage_reuploads(
            uploads_df, make_upload_lines_df(spark), lake.staging, checkpoint
        )

    schema = "upload_id long, object_key string, uploaded_at timestamp"
    older_ts = utc_datetime("2025-01-01")
    newer_ts = utc_datetime("2025-01-02")
    deliver(start_query, schema, [(1, "a", older_ts), (3, "emptied", older_ts)])
    deliver(
        start_query, schema, [(2, "a", newer_ts), (5, "emptied", older_ts)], fail_after
    )
    deliver(
        start_query,
        schema,
        [(4, "a", older_ts), (2, "a", newer_ts), (3, "emptied", older_ts)],
    )
    assert_same_rows(
        read_zone(spark, lake.staging).select("object_key", "upload_id", "dt"),
        [("a", 2, JANUARY), ("a", 2, None)],
    )


def test_upload_is_loaded_once_despite_duplicate_notifications(spark, lake, deliver):
    def start_query(notifications_df, checkpoint):
        return arrivals.stage_notified_uploads(
            notifications_df,
            make_upload_lines_df(spark),
            "lake",
            lake.staging,
            checkpoint,
        )

    def make_notification(
        upload_id, detail_type="Object Created", bucket="lake", key="raw/x"
    ):
        return (detail_type, bucket, key, upload_id)

    schema = "detail_type string, bucket string, object_key string, upload_id long"
    deliver(
        start_query,
        schema,
        [
            make_notification(1, detail_type="Object Deleted"),
            make_notification(4, bucket="mirror"),
            make_notification(None),
        ],
    )
    deliver(
        start_query,
        schema,
        [
            make_notification(2),
            make_notification(2),
            make_notification(99),
            make_notification(1, key="raw_old/x"),
        ],
        fail_after=3,
    )
    deliver(start_query, schema, [make_notification(2), make_notification(3)])
    assert_same_rows(
        read_zone(spark, lake.staging).select("upload_id"), [(2,), (2,), (3,)]
    )


def test_curated_counts_distinct_ids_across_batches(spark, lake, deliver):
    def start_query(events_df, checkpoint):
        return tables.start_curated_updates(
            events_df, lake.staging, lake.curated, checkpoint
        )

    deliver(start_query, EVENTS_SCHEMA, [make_event(1, "2025-01-01")])
    deliver(
        start_query,
        EVENTS_SCHEMA,
        [make_event(2, "2025-01-01"), make_event(3, "junk")],
        fail_after=5,
    )
    assert_same_rows(
        read_zone(spark, lake.curated), [("api", 2, 1, JANUARY), ("api", 1, 1, None)]
    )


def test_deduplication_drops_retries_and_keeps_corrections(spark, lake, deliver):
    def start_query(events_df, checkpoint):
        return tables.deduplicate_events(
            events_df, lake.staging, lake.folder("aside"), checkpoint
        )

    def add_region_and_blob(*rows):
        return [
            (*row[:-1], row[-1] | {"region": "eu"}, f"blob {row[0]}") for row in rows
        ]

    schema = f"{EVENTS_SCHEMA}, raw_blob string"
    first_batch = [
        make_event(1, None, amount=None),
        make_event(2, None, amount=None, arrived="2025-02-01"),
    ]
    deliver(start_query, schema, add_region_and_blob(*first_batch))
    second_batch = [
        make_event(3, None, amount=None),
        make_event(4, None, amount=2.0),
        make_event(5, None, event_id=None),
    ]
    deliver(start_query, schema, add_region_and_blob(*second_batch), fail_after=3)
    stored_df = read_zone(spark, lake.staging).select(
        "payload.amount", "payload.region", "raw_blob"
    )
    assert_same_rows(stored_df, [(None, "eu", "blob 2"), (2.0, "eu", "blob 4")])
    assert rows_of(spark.read.parquet(lake.folder("aside")).select("ingest_no")) == [
        (5,)
    ]


def test_late_warning_merges_bursts_across_month_boundary(spark, lake, deliver):
    def start_query(events_df, checkpoint):
        return tables.track_bursts(events_df, lake.curated, checkpoint)

    def make_warnings(*timestamps):
        return [make_event(1, event_ts, "rate_limit_near") for event_ts in timestamps]

    deliver(
        start_query,
        EVENTS_SCHEMA,
        make_warnings(
            "2025-01-31 23:55:00", "2025-02-01 00:05:00", "2025-03-01 00:00:00"
        ),
    )
    assert read_zone(spark, lake.curated).count() == 3
    deliver(
        start_query,
        EVENTS_SCHEMA,
        make_warnings("2025-02-01 00:00:00", "2025-03-01 00:05:00.001"),
        fail_after=2,
    )
    bursts_df = read_zone(spark, lake.curated).select(
        unix_seconds("burst_end") - unix_seconds("burst_start"), "row_count"
    )
    assert_same_rows(bursts_df, [(600, 3), (0, 1), (0, 1)])


def test_late_order_updates_payment_match_across_midnight(spark, lake, deliver):
    def start_query(events_df, checkpoint):
        return tables.match_payments(events_df, lake.staging, lake.curated, checkpoint)

    def read_matches():
        matches_df = tables.read_current_matches(spark, lake.curated)
        return rows_of(
            matches_df.select("ingest_no", "order_ingest_no", "wait_seconds")
        )

    deliver(
        start_query,
        EVENTS_SCHEMA,
        [
            make_event(1, "2025-01-02 00:10:00", "payment_failed"),
            make_event(2, "2025-01-01 23:09:59", "order_created"),
        ],
    )
    assert read_matches() == [(1, None, None)]
    deliver(
        start_query,
        EVENTS_SCHEMA,
        [make_event(3, "2025-01-01 23:10:00", "order_created")],
        fail_after=4,
    )
    assert read_matches() == [(1, 3, 3600)]


def test_windows_count_rows_at_lateness_limit_and_quarantine_invalid_timestamps(
    spark, lake, deliver
):
    def start_query(events_df, checkpoint):
        return monitors.count_message_windows(
            events_df, lake.curated, lake.folder("aside"), checkpoint
        )

    arrived_at = "2025-01-02 00:29:59"
    first_batch = [
        make_event(1, "2025-01-02 01:29:59", arrived=arrived_at),
        make_event(2, "2036-01-01", arrived=arrived_at),
        make_event(3, "2025-01-01 00:29:59", arrived=arrived_at),
    ]
    deliver(start_query, EVENTS_SCHEMA, first_batch)
    deliver(start_query, EVENTS_SCHEMA, [make_event(4, None, arrived=arrived_at)])
    deliver(
        start_query,
        EVENTS_SCHEMA,
        [make_event(5, "2025-01-01 00:29:59", arrived=arrived_at)],
        fail_after=2,
    )
    counts = [
        (str(window_start), row_count)
        for window_start, row_count in rows_of(
            read_zone(spark, lake.curated).select("window_start", "row_count")
        )
    ]
    assert sorted(counts) == [
        ("2024-12-31 23:30:00", 2),
        ("2025-01-01 00:00:00", 2),
        ("2025-01-02 00:30:00", 1),
        ("2025-01-02 01:00:00", 1),
    ]
    assert_same_rows(
        spark.read.parquet(lake.folder("aside")).select("ingest_no"), [(2,), (4,)]
    )


@pytest.mark.parametrize("fail_after", [None, 1, 2, 4, 5])
def test_key_registry_updates_first_occurrence_from_late_arriving_line(
    spark, lake, deliver, fail_after
):
    def start_query(lines_df, checkpoint):
        return tables.register_feed_keys(lines_df, lake.curated, checkpoint)

    deliver(
        start_query,
        FEED_LINES_SCHEMA,
        [(1, "f", utc_datetime("2025-01-02"), '{"\\u00e4": "1"}')],
    )
    deliver(
        start_query,
        FEED_LINES_SCHEMA,
        [
            (2, "f", utc_datetime("2025-01-01"), '{"ä": "x", "n": null}'),
            (3, "f", utc_datetime("2025-01-01"), "[]"),
        ],
        fail_after,
    )
    registry_df = spark.read.parquet(lake.curated).select(
        "json_key", "kind", "line_count", "first_line_id"
    )
    assert_same_rows(registry_df, [("ä", "string", 2, 2), ("n", "null", 1, 2)])


def test_key_registry_does_not_rewrite_unaffected_partitions(spark, lake, deliver):
    def start_query(lines_df, checkpoint):
        return tables.register_feed_keys(lines_df, lake.curated, checkpoint)

    def make_line(line_id, *keys):
        members = ", ".join(f'"{key}": 1' for key in keys)
        return (line_id, "f", utc_datetime(f"2025-01-0{line_id}"), f"{{{members}}}")

    deliver(
        start_query,
        FEED_LINES_SCHEMA,
        [(0, "f", utc_datetime("2025-01-01"), "cut off")],
    )
    assert read_zone(spark, lake.curated).isEmpty()
    deliver(
        start_query,
        FEED_LINES_SCHEMA,
        [make_line(1, "id", "user1"), make_line(2, "id", "user2")],
    )
    unaffected_partition = Path(lake.curated, "dt=2025-01-02")
    files_before = set(unaffected_partition.iterdir())
    deliver(start_query, FEED_LINES_SCHEMA, [make_line(3, "id", "user3")])
    assert set(unaffected_partition.iterdir()) == files_before
    assert_same_rows(
        read_zone(spark, lake.curated).select(
            "json_key", "line_count", "first_line_id"
        ),
        [("id", 3, 1), ("user1", 1, 1), ("user2", 1, 2), ("user3", 1, 3)],
    )


@pytest.mark.parametrize(
    "values", [[], [5], [5, 5], [-(2**63), 0, 1, 2**63 - 1], list(range(10))]
)
def test_replay_batches_contain_every_row_once_in_order(spark, values):
    batches = deliveries(make_df(spark, "n long", values), col("n"))
    assert [n for batch_df in batches for (n,) in sorted(rows_of(batch_df))] == values


def test_batch_log_compacts_without_data_loss_and_is_idempotent(spark, tmp_path):
    log = BatchLog(str(tmp_path), spark.range(0).schema)
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        assert_same_rows(
            log.before(spark, f"q-{batch_id}"), [(n,) for n in range(batch_id)]
        )
        log.add(spark.range(batch_id, batch_id + 1), f"q-{batch_id}")
    assert len(list(tmp_path.iterdir())) == 3
