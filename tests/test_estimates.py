"""Tests that sketches stay within error bounds and models beat naive baselines on holdout data."""

import datetime
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, date_add, floor, lit, struct, when

from lakeprep.operators import sketches
from lakeprep.operators.forecasting import forecast_volumes
from lakeprep.operators.free_text import mine_patterns
from lakeprep.operators.imputation import train_message_model
from lakeprep.queries import analytics, monitoring, quality, sql
from lakeprep.vocabulary import MESSAGES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    data_dir,
    day,
    make_df,
    rows_of,
)

EVENTS_SCHEMA = """raw_blob string, source string, message string,
    payload struct<region: string, nested: struct<note: string>>"""


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def run_duckdb_query(folder: str, query: str) -> list[tuple]:
    return connect_duckdb(folder).execute(query).fetchall()


def test_distinct_estimates_are_within_five_percent(spark, folder):
    expected = run_duckdb_query(
        folder,
        f"""SELECT period, CAST(date_trunc(period, dt) AS DATE), source, count(*),
               count(DISTINCT event_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM {sql.EVENTS})
        WHERE dt IS NOT NULL GROUP BY 1, 2, 3""",
    )
    actual = rows_of(analytics.approx_distinct_rollup(spark, folder))
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    exact_counts = {row[:3]: row[4] for row in expected}
    for *key, _, estimate in actual:
        exact_count = exact_counts[tuple(key)]
        assert abs(estimate - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_sketch_size_is_bounded_and_rollup_deduplicates_ids_across_days(spark):
    staged_df = spark.range(600_000).select(
        date_add(lit(day("2025-01-06")), (col("id") % 3).cast("int")).alias("dt"),
        lit("api").alias("source"),
        floor(col("id") / 3).cast("string").alias("event_id"),
    )
    daily_df = sketches.build_daily_sketches(staged_df)
    assert all(len(row.sketch) < 20_000 for row in daily_df.collect())
    weekly_row = sketches.rollup_sketches(daily_df).filter("period = 'week'").first()
    assert (weekly_row.row_count, weekly_row.approx_distinct_event_id) == (
        600_000,
        pytest.approx(200_000, rel=0.03),
    )


def test_percentile_rank_error_is_within_one_percent(spark, folder):
    groups = run_duckdb_query(
        folder,
        f"""SELECT CAST(date_trunc('month', dt) AS DATE), payload.region, list(amount)
        FROM {sql.EVENTS} WHERE amount IS NOT NULL GROUP BY 1, 2""",
    )
    amounts = {(month, region): values for month, region, values in groups}
    actual = rows_of(analytics.approx_amount_percentiles(spark, folder))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(values)) for key, values in amounts.items()],
    )
    for month, region, size, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                sum(x <= estimate for x in amounts[month, region])
                >= (quantile - 0.01) * size
            )
            assert (
                sum(x < estimate for x in amounts[month, region])
                <= (quantile + 0.01) * size
            )


def assert_frequency_estimates(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {sku for sku, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for sku, estimate, row_count in actual:
        assert row_count == total
        assert exact_counts[sku] >= 0.003 * total
        assert abs(estimate - exact_counts[sku]) <= 0.002 * total


def test_finds_frequent_skus(spark, folder):
    exact_counts = Counter(
        sku
        for (sku,) in run_duckdb_query(folder, "SELECT payload.sku FROM app_events")
        if sku is not None
    )
    assert_frequency_estimates(
        rows_of(analytics.approx_frequent_skus(spark, folder)), exact_counts
    )


def test_finds_frequent_skus_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    sku = (
        when(row_id < 100_000, floor(row_id / 1000))
        .when(row_id < 110_000, 100 + row_id % 20)
        .otherwise(row_id)
    )
    events_df = spark.range(0, 200_000, numPartitions=3).select(
        struct(sku.cast("string").alias("sku")).alias("payload")
    )
    assert_frequency_estimates(
        rows_of(sketches.find_frequent_skus(events_df)),
        Counter(s for (s,) in rows_of(events_df.select("payload.sku"))),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    folder = data_dir(scale)
    counts = Counter(
        run_duckdb_query(
            folder,
            f"SELECT source, dt FROM {sql.EVENTS} WHERE source IS NOT NULL AND dt IS NOT NULL",
        )
    )
    train_end = day("2025-02-14")
    active_days = Counter(
        source for source, date in counts if day("2024-12-01") <= date <= train_end
    )
    forecast_dates = [
        train_end + datetime.timedelta(days=offset) for offset in range(1, 15)
    ]
    forecasts = rows_of(monitoring.forecast_daily_volumes(spark, folder))
    expected = [
        (source, date, counts[source, date])
        for source, n in active_days.items()
        if n >= 14
        for date in forecast_dates
    ]
    assert_same_rows([row[:3] for row in forecasts], expected)

    def predict_baseline(source, date):
        return counts[
            source, train_end - datetime.timedelta(days=(train_end - date).days % 7)
        ]

    assert all(0 <= forecast < float("inf") for *_, forecast in forecasts)
    total_abs_error = sum(
        abs(forecast - actual) for _, _, actual, forecast in forecasts
    )
    assert total_abs_error < sum(
        abs(predict_baseline(source, date) - actual)
        for source, date, actual, _ in forecasts
    )


def test_forecast_fits_seasonality_and_trend_and_ignores_outliers_and_future_data(
    spark,
):
    start_date = day("2025-01-06")

    def get_expected_volume(offset):
        return (400 if offset % 7 < 5 else 100) * (1 + 0.03 * (offset // 7))

    volumes = {offset: round(get_expected_volume(offset)) for offset in range(56)} | {
        30: 5000,
        50: 0,
        60: 9000,
    }
    rows = [
        ("api", start_date + datetime.timedelta(offset), n)
        for offset, n in volumes.items()
        if n
    ]
    counts_df = make_df(spark, "source string, dt date, row_count long", rows)
    forecasts = rows_of(
        forecast_volumes(counts_df, start_date + datetime.timedelta(55))
    )
    assert len(forecasts) == 14
    for _, date, forecast in forecasts:
        assert forecast == pytest.approx(
            get_expected_volume((date - start_date).days), rel=0.02
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_message_model_beats_majority_class_baseline(spark, scale):
    folder = data_dir(scale)
    actual = rows_of(analytics.predict_missing_message(spark, folder))
    expected = run_duckdb_query(
        folder,
        f"""SELECT DISTINCT ingest_no, message FROM app_events
        WHERE arrived_at >= {sql.CUTOFF} OR message IS NULL""",
    )
    assert_same_rows([row[:2] for row in actual], expected)
    assert {row[2] for row in actual} <= set(MESSAGES)
    labelled = [
        (message, predicted) for _, message, predicted in actual if message in MESSAGES
    ]
    majority_count = max(Counter(message for message, _ in labelled).values())
    correct_count = sum(message == predicted for message, predicted in labelled)
    assert correct_count >= majority_count + 0.3 * len(labelled)


def test_message_model_handles_long_text_nulls_and_missing_labels(spark):
    padding = "filler " * 3000
    examples = [
        (padding + "declined 4", "api", "payment_failed", None),
        (padding + "shelf 9", None, "inventory_sync", None),
    ]
    model = train_message_model(
        make_df(spark, EVENTS_SCHEMA, [*examples, ("declined", "api", "other", None)])
    )
    test_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [
            (padding + "declined 77", *[None] * 3),
            ("shelf", "new", None, None),
            (None,) * 4,
        ],
    )
    predicted = [row.predicted_message for row in model.predict(test_df).collect()]
    assert (
        predicted[:2] == ["payment_failed", "inventory_sync"]
        and predicted[2] in model.labels
    )

    for insufficient_examples in ([], examples[:1]):
        predictions_df = (
            train_message_model(make_df(spark, EVENTS_SCHEMA, insufficient_examples))
            .predict(test_df)
            .select("predicted_message")
        )
        assert (
            len(set(rows_of(predictions_df))) == 1
            and predictions_df.first()[0] in MESSAGES
        )


def test_mine_patterns_recovers_known_templates(spark):
    names = ["ann", "bo", "cy", "dee", "eli", "flo"]
    blobs = [
        *(
            ("api", f"user {name} logged in after {n}.5 s")
            for n in range(3)
            for name in names
        ),
        *(("api", f"  job {'x' * n} wrote {'y' * n}\tdelta=-{n}") for n in range(2, 9)),
        *(
            ("batch", f"disk {state} node-{n}\r\n\n  at frame:{n}")
            for n in range(4)
            for state in ("full", "ok")
        ),
        ("batch", None),
        (None, " "),
    ]
    patterns_df = mine_patterns(make_df(spark, "source string, raw_blob string", blobs))
    assert_same_rows(
        patterns_df.select("source", "pattern", "line_count", "share"),
        [
            ("api", "user <*> logged in after <num> s", 18, 18 / 25),
            ("api", "job <*> wrote <*> delta=<num>", 7, 7 / 25),
            ("batch", "disk full node-<num>", 4, 0.25),
            ("batch", "disk ok node-<num>", 4, 0.25),
            ("batch", "at frame:<num>", 8, 0.5),
        ],
    )


def test_mine_patterns_does_not_truncate_long_lines(spark):
    words = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    blobs = [("api", " ".join([*words, "-" * 50_000, "end"])), ("api", "end end")]
    patterns_df = mine_patterns(make_df(spark, "source string, raw_blob string", blobs))
    long_pattern = " ".join(
        [*(w if w == "end" else "<*>" for w in words), "-" * 50_000, "end"]
    )
    assert_same_rows(patterns_df.select("pattern"), [(long_pattern,), ("end end",)])


def test_every_line_of_free_text_is_counted_under_one_pattern(spark, folder):
    expected = run_duckdb_query(
        folder,
        r"""SELECT source, count(*) FROM (
            SELECT source, unnest(regexp_split_to_array(raw_blob, '[\r\n]')) AS line FROM app_events
        ) WHERE regexp_matches(line, '[^\s\v]') GROUP BY source""",
    )
    patterns_df = quality.mine_blob_patterns(spark, folder)
    assert_same_rows(patterns_df.groupBy("source").sum("line_count"), expected)
    assert patterns_df.select("pattern").distinct().count() < 50
