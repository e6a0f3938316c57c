"""Business metrics for order and payment events in staging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    last,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from lakeprep.functions.columns import finite_or_null
from lakeprep.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    month_start,
    seconds_between,
    to_time_bucket,
    to_utc_date,
    week_start,
)
from lakeprep.operators.skew import join_lookup, latest_per_key
from lakeprep.operators.staging import with_event_time
from lakeprep.vocabulary import DATE, EVENT_TIME

ORDER = "order_created"
FAILURE = "payment_failed"
ARRIVAL_ORDER = ("arrived_at", "ingest_no")


def daily_order_amounts(staged: DataFrame) -> DataFrame:
    """Aggregate order counts and amounts by date and region, using each order's latest arrival."""
    versions = _filter_orders(staged).filter(col("event_id").isNotNull())
    versions = versions.select(
        "event_id",
        *ARRIVAL_ORDER,
        DATE,
        "payload.region",
        finite_or_null(col("payload.amount")).alias("amount"),
    )
    return (
        latest_per_key(versions, ["event_id"], ARRIVAL_ORDER)
        .groupBy(DATE, "region")
        .agg(
            count("*").alias("order_count"),
            count("amount").alias("priced_count"),
            F.sum("amount").alias("amount_sum"),
            F.max("amount").alias("amount_max"),
        )
    )


def payment_failure_rates(staged: DataFrame) -> DataFrame:
    """Compute the ratio of distinct failed payments to distinct orders by week, source and region.

    ``previous_rate`` is the previous calendar week's rate, or null if that week has no rate.
    """
    keys = ["week_start", "source", "region"]
    message = col("message")
    events = (
        staged.filter(message.isin(ORDER, FAILURE) & col(DATE).isNotNull())
        .select(
            week_start(col(DATE)).alias("week_start"),
            "source",
            "payload.region",
            "event_id",
            (message == FAILURE).alias("failed"),
        )
        .distinct()
    )
    counts = events.groupBy(*keys).agg(
        count(when(~col("failed"), col("event_id"))).alias("order_count"),
        count(when(col("failed"), col("event_id"))).alias("failure_count"),
    )
    window = Window.partitionBy("source", "region").orderBy(unix_date("week_start"))
    rates = counts.withColumn(
        "failure_rate", try_divide("failure_count", "order_count")
    )
    return rates.withColumn(
        "previous_rate", F.max("failure_rate").over(window.rangeBetween(-7, -7))
    )


def top_skus(staged: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top SKUs by distinct order count for each month and region.

    Spark keeps each task's top ``limit`` rows before the shuffle, so no task ranks a whole month.
    """
    orders = _filter_orders(staged).select(
        month_start(col(DATE)).alias("month"),
        "payload.region",
        "payload.sku",
        "event_id",
    )
    counts = (
        orders.dropna(subset=["month", "sku", "event_id"])
        .groupBy("month", "region", "sku")
        .agg(count_distinct("event_id").alias("order_count"))
    )
    window = Window.partitionBy("month", "region").orderBy(desc("order_count"), "sku")
    return counts.select(
        "month",
        "region",
        row_number().over(window).alias("sku_rank"),
        "sku",
        "order_count",
    ).filter(col("sku_rank") <= limit)


def compare_stock_to_orders(events: DataFrame, stock: DataFrame) -> DataFrame:
    """Return order count, shelf count and units on hand for each SKU and region in either input."""
    keys = ["sku", "region"]
    order_counts = (
        _filter_orders(events)
        .groupBy("payload.sku", "payload.region")
        .agg(count_distinct("event_id").alias("order_count"))
    )
    shelves = stock.select(*keys, lit(1).alias("shelf"), "on_hand")
    return (
        order_counts.unionByName(shelves, allowMissingColumns=True)
        .filter(col("sku").isNotNull())
        .groupBy(*keys)
        .agg(
            coalesce(F.sum("order_count"), lit(0)).alias("order_count"),
            count("shelf").alias("shelf_count"),
            F.sum("on_hand").alias("on_hand"),
        )
    )


def select_payment_events(events: DataFrame) -> DataFrame:
    """Select the columns needed for matching from orders and failures with a valid timestamp."""
    message = col("message")
    payments = events.filter(message.isin(ORDER, FAILURE)).select(
        "ingest_no",
        when(message == FAILURE, col("event_id")).alias("event_id"),
        (message == FAILURE).alias("failed"),
        "payload.sku",
        finite_or_null(col("payload.amount")).alias("amount"),
        EVENT_TIME,
    )
    timestamped = with_event_time(payments).drop(EVENT_TIME).dropna(subset="time")
    return timestamped.withColumn(DATE, to_utc_date(col("time")))


def match_failures(
    payments: DataFrame, lookback_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """As-of join each failed payment to the latest order with the same SKU and amount.

    Only orders up to ``lookback_seconds`` before the failure match. A window over both orders and
    failures avoids generating candidate pairs. Each window partition spans two time buckets of one
    SKU and amount, and rows with equal timestamps are aggregated first.
    """
    keys = ["sku", "amount"]
    failed, time = col("failed"), col("time")
    bucket = to_time_bucket(time, lookback_seconds)
    bucketed = (
        payments.dropna(subset=keys)
        .withColumn("slot", explode(sequence(bucket, bucket + (~failed).cast("long"))))
        .groupBy(*keys, "slot", "time")
        .agg(
            F.max(when(~failed, col("ingest_no"))).alias("order"),
            F.max(failed).alias("failed"),
        )
    )
    window = Window.partitionBy(*keys, "slot").orderBy("time")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    order = when(col("order").isNotNull(), struct("order", "time"))
    matched_orders = (
        bucketed.withColumn("last", last(order, ignorenulls=True).over(window))
        .filter(
            failed
            & (
                micros_between(col("last.time"), time)
                <= lookback_seconds * MICROS_PER_SECOND
            )
        )
        .select(
            *keys,
            "time",
            col("last.order").alias("order_ingest_no"),
            col("last.time").alias("order_time"),
            seconds_between(col("last.time"), time).alias("wait_seconds"),
        )
    )
    failures = (
        payments.filter(failed)
        .select("ingest_no", "event_id", *keys, "time", DATE)
        .distinct()
    )
    return join_lookup(failures, matched_orders, [*keys, "time"], "left").select(
        "ingest_no", "event_id", "order_ingest_no", "order_time", "wait_seconds", DATE
    )


def _filter_orders(events: DataFrame) -> DataFrame:
    return events.filter(col("message") == ORDER)
