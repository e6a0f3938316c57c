"""Tables derived from a stream that must stay exact however late a row arrives.

Unbounded lateness requires the full history, which is too large for a state store. These jobs keep
their state in the lake's date-partitioned tables instead. Each batch filters the scan down to the
relevant stored rows, so shuffle size scales with the batch rather than the history. Results do not
depend on row order or batch boundaries.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_sub,
    exists,
    explode,
    expr,
    lit,
    make_dt_interval,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakeprep.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    month_start,
    to_utc_date,
)
from lakeprep.operators.bursts import (
    BURST_KEYS,
    MAX_PAUSE_SECONDS,
    build_partial_bursts,
    merge_bursts,
    filter_rate_limit_warnings,
)
from lakeprep.operators.discovery import REGISTRY_KEYS, key_register, merge_key_entries
from lakeprep.operators.orders import (
    ARRIVAL_ORDER,
    match_failures,
    select_payment_events,
)
from lakeprep.operators.skew import join_lookup, latest_per_key, prefilter_by_keys
from lakeprep.operators.staging import to_staging
from lakeprep.plans.increments import add_increment
from lakeprep.sources import loads, zones
from lakeprep.sources.scratch import materialized
from lakeprep.streaming.runner import start_batch_loads
from lakeprep.vocabulary import DATE, EVENT_TIME, LOAD_ID

EVENT_DEDUP_KEYS = (
    "event_id",
    EVENT_TIME,
    "source",
    "message",
    "payload.sku",
    "payload.amount",
)


def start_curated_updates(
    events: DataFrame,
    staging_path: str,
    curated_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each batch to staging and update the curated aggregates for its dates."""

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        add_increment(batch, staging_path, curated_path, load_id)

    return start_batch_loads(
        to_staging(events), checkpoint, merge_batch, trigger_interval
    )


def deduplicate_events(
    events: DataFrame,
    staging_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct event to staging once; corrections count as distinct and are kept.

    Events are compared on ``EVENT_DEDUP_KEYS``, and the full row of the first arrival is stored.
    Duplicates share a timestamp string and hence a date, so a batch is checked only against its
    own date partitions. Rows without an event id go to ``quarantine_path``.
    """
    dedup_key = struct(*EVENT_DEDUP_KEYS).alias("identity")

    def load_batch(batch: DataFrame, load_id: str) -> None:
        spark = batch.sparkSession
        if not loads.begin_load(spark, staging_path, load_id):
            return
        is_missing_id = col("event_id").isNull()
        loads.write_side_output(batch.filter(is_missing_id), quarantine_path, load_id)
        valid_events = batch.filter(~is_missing_id)
        stored = zones.read_dates(
            spark,
            staging_path,
            zones.get_distinct_dates(valid_events),
            if_missing=valid_events.schema,
        )
        existing_keys = prefilter_by_keys(stored, valid_events, ["event_id"]).select(
            dedup_key
        )
        first_arrival = min_by(struct("*"), struct(*ARRIVAL_ORDER)).alias("row")
        new_events = join_lookup(
            valid_events.groupBy(dedup_key).agg(first_arrival),
            existing_keys,
            ["identity"],
            "left_anti",
        )
        loads.append_load(new_events.select("row.*"), staging_path, load_id)

    return start_batch_loads(
        to_staging(events), checkpoint, load_batch, trigger_interval
    )


def track_bursts(
    events: DataFrame,
    bursts_path: str,
    checkpoint: str,
    max_gap_seconds: int = MAX_PAUSE_SECONDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the table of rate-limit bursts. A late row can merge two bursts.

    The table has at most one row per key every ``max_gap_seconds``, so it is partitioned by burst
    start month. A batch is merged only with bursts that share its keys and come within the gap of
    its dates, and only the months of changed bursts are rewritten.
    """
    start_month = month_start(to_utc_date(col("burst_start")))
    end_month = month_start(to_utc_date(col("burst_end")))
    max_gap = make_dt_interval(secs=lit(max_gap_seconds))
    join_keys = [*BURST_KEYS, "burst_start"]
    padded_start_date = to_utc_date(col("burst_start") - max_gap)
    padded_end_date = to_utc_date(col("burst_end") + max_gap)

    def merge_batch(warnings: DataFrame, load_id: str) -> None:
        spark = warnings.sparkSession
        if not loads.begin_load(spark, bursts_path, load_id):
            return
        partial_bursts = build_partial_bursts(warnings, max_gap_seconds).withColumn(
            DATE, start_month
        )
        stored = zones.read_zone(
            spark, bursts_path, if_missing=partial_bursts.schema
        ).select(partial_bursts.columns)
        batch_dates = lit(
            zones.get_distinct_dates(warnings, to_utc_date(col("time")))
        ).cast("array<date>")
        overlaps_batch = exists(
            batch_dates, lambda day: day.between(padded_start_date, padded_end_date)
        )
        candidates = prefilter_by_keys(
            stored.filter(overlaps_batch), warnings, BURST_KEYS
        )
        combined = partial_bursts.withColumn("new", lit(1)).unionByName(
            candidates.withColumn("new", lit(0))
        )
        with materialized(
            merge_bursts(combined.drop(DATE), max_gap_seconds), "bursts"
        ) as merged:
            spanned_months = explode(
                sequence(start_month, end_month, expr("INTERVAL 1 MONTH"))
            )
            affected_months = zones.get_distinct_dates(
                merged.filter("new > 0"), spanned_months
            )
            unchanged = join_lookup(
                stored, candidates.select(*join_keys), join_keys, "left_anti"
            )
            all_bursts = (
                merged.drop("new").withColumn(DATE, start_month).unionByName(unchanged)
            )
            loads.rewrite_dates(
                all_bursts.filter(zones.is_in_dates(affected_months)),
                bursts_path,
                affected_months,
                load_id,
            )

    return start_batch_loads(
        filter_rate_limit_warnings(events), checkpoint, merge_batch, trigger_interval
    )


def match_payments(
    events: DataFrame,
    payments_path: str,
    matches_path: str,
    checkpoint: str,
    lookback_seconds: int = SECONDS_PER_HOUR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Match each failed payment to its most likely order, regardless of which arrives first.

    Orders and failures accumulate in ``payments_path``. After each batch, its (SKU, amount) pairs
    are rematched from that table on the dates it can affect. New and changed matches are appended
    to ``matches_path``; use ``read_current_matches`` to read the latest versions.
    """
    lookback_days = math.ceil(lookback_seconds / SECONDS_PER_DAY)
    # A failure affects only its own match; an order can match those ``lookback_seconds`` ahead.
    last_affected_time = unix_seconds("time") + when(col("failed"), 0).otherwise(
        lookback_seconds
    )
    last_affected_date = to_utc_date(timestamp_seconds(last_affected_time))

    def load_batch(batch: DataFrame, load_id: str) -> None:
        spark = batch.sparkSession
        if not loads.begin_load(spark, matches_path, load_id):
            return
        loads.append_load(batch, payments_path, load_id)
        affected_dates = zones.get_distinct_dates(
            batch, explode(sequence(DATE, last_affected_date))
        )
        scan_dates = zones.get_distinct_dates(
            batch, explode(sequence(date_sub(DATE, lookback_days), last_affected_date))
        )
        stored_payments = prefilter_by_keys(
            zones.read_dates(spark, payments_path, scan_dates), batch, ["sku", "amount"]
        )
        matches = match_failures(stored_payments, lookback_seconds).filter(
            zones.is_in_dates(affected_dates)
        )
        with materialized(matches, "matches") as matches:
            stored_matches = zones.read_dates(
                spark, matches_path, affected_dates, if_missing=matches.schema
            )
            prior_versions = prefilter_by_keys(
                stored_matches.select(matches.columns), matches, ["ingest_no"]
            )
            loads.append_load(
                join_lookup(matches, prior_versions, matches.columns, "anti"),
                matches_path,
                load_id,
            )

    return start_batch_loads(
        select_payment_events(events), checkpoint, load_batch, trigger_interval
    )


def read_current_matches(spark: SparkSession, matches_path: str) -> DataFrame:
    """Return the latest match for each failed payment. Only a later order supersedes a match."""
    versions = zones.read_zone(spark, matches_path).drop(LOAD_ID)
    return latest_per_key(
        versions, ["ingest_no", "event_id"], ["order_time", "order_ingest_no"]
    )


def register_feed_keys(
    lines: DataFrame,
    registry_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a registry of each feed's top-level keys, their types and when they appeared.

    A feed with dynamic keys grows the registry without bound, so it is partitioned by first-seen
    date. A batch rewrites only its own date partitions and those that contain one of its keys.
    """
    first_seen_date = to_utc_date(col("first_landed_at"))

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        spark = batch.sparkSession
        if not loads.begin_load(spark, registry_path, load_id):
            return
        with materialized(
            key_register(batch).withColumn(DATE, first_seen_date), "keys"
        ) as batch_keys:
            stored = zones.read_zone(spark, registry_path, if_missing=batch_keys.schema)
            affected_dates = zones.get_distinct_dates(
                batch_keys.unionByName(
                    prefilter_by_keys(stored, batch_keys, REGISTRY_KEYS)
                )
            )
            entries = batch_keys.unionByName(
                stored.filter(zones.is_in_dates(affected_dates))
            )
            merged = merge_key_entries(entries).withColumn(DATE, first_seen_date)
            loads.rewrite_dates(merged, registry_path, affected_dates, load_id)

    return start_batch_loads(lines, checkpoint, merge_batch, trigger_interval)
