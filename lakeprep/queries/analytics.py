"""Analytics queries over events, orders and records that extend the daily summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeprep.operators import orders, records, sketches, volumes
from lakeprep.operators.curation import summarize
from lakeprep.operators.imputation import train_message_model
from lakeprep.operators.outliers import clip_amounts
from lakeprep.operators.spellings import find_standard_spellings, standardize
from lakeprep.queries import sql
from lakeprep.queries.inputs import is_before_cutoff, create_scratch_lake, staged, table
from lakeprep.sources.scratch import materialize
from lakeprep.sources.zones import read_zone, write_zone


def rollup_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and exact distinct events by month and source, by month, by source and overall."""
    return volumes.rollup_volumes(staged(spark, data_dir))


ROLLUP_VOLUMES_SQL = f"""
SELECT ['month_source', 'month', 'source', 'total'][grouping(month, source) + 1] AS level,
       month, source, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_id
FROM (SELECT CAST(date_trunc('month', dt) AS DATE) AS month, source, event_id FROM {sql.EVENTS})
GROUP BY CUBE (month, source)
"""


def rolling_source_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume per source with rolling 7-day volume and exact distinct event counts."""
    return volumes.rolling_volumes(staged(spark, data_dir))


ROLLING_SOURCE_VOLUMES_SQL = f"""
SELECT dt + age AS dt, source, count(*) FILTER (age = 0) AS row_count, count(*) AS rows_7d,
       count(DISTINCT event_id) AS distinct_event_id_7d
FROM (SELECT dt, source, event_id, unnest([0, 1, 2, 3, 4, 5, 6]) AS age FROM {sql.EVENTS})
WHERE dt IS NOT NULL GROUP BY 1, 2 HAVING row_count > 0
"""


def pivot_daily_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily volumes per source by message type and write the result as a curated table."""
    return _round_trip_curated(volumes.pivot_messages(staged(spark, data_dir)))


PIVOT_DAILY_MESSAGES_SQL = f"""
SELECT dt, source, count(*) FILTER (message = 'heartbeat') AS heartbeat,
       count(*) FILTER (message = 'order_created') AS order_created,
       count(*) FILTER (message = 'payment_failed') AS payment_failed,
       count(*) FILTER (message = 'inventory_sync') AS inventory_sync,
       count(*) FILTER (message = 'rate_limit_near') AS rate_limit_near,
       count(*) FILTER (message = 'unknown_payload_shape') AS unknown_payload_shape,
       count(message) - heartbeat - order_created - payment_failed - inventory_sync
           - rate_limit_near - unknown_payload_shape AS other_message,
       count(*) - count(message) AS no_message, count(*) AS row_count
FROM {sql.EVENTS} GROUP BY dt, source
"""


def curate_standard_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary after standardizing case and whitespace variants of each source."""
    events = staged(spark, data_dir).select("dt", "source", "event_id")
    spellings = materialize(find_standard_spellings(events, "source"), "spellings")
    return _round_trip_curated(summarize(standardize(events, "source", spellings)))


CURATE_STANDARD_SOURCES_SQL = sql.curated(f"""(
    SELECT dt, event_id, spelling AS source FROM {sql.EVENTS} LEFT JOIN (
        SELECT trim(source, ' ') AS spelling FROM app_events GROUP BY spelling
        QUALIFY row_number()
            OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1
    ) ON lower(trim(source, ' ')) = lower(spelling)
)""")


def tag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event count, share of the message's events and mean amount per message and tag."""
    return volumes.tag_breakdown(table(spark, data_dir, "app_events"))


TAG_BREAKDOWN_SQL = f"""
WITH events AS (
    SELECT message, amount, list_distinct(payload.tags) AS tags,
           count(*) OVER (PARTITION BY message) AS message_rows
    FROM {sql.EVENTS}
)
SELECT message, tag, count(*) AS row_count, count(*) / any_value(message_rows) AS share,
       avg(amount) AS mean_amount
FROM (SELECT *, unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END) AS tag FROM events)
GROUP BY message, tag
"""


def daily_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order counts and amounts per date and region, using each order's latest version."""
    return _round_trip_curated(orders.daily_order_amounts(staged(spark, data_dir)))


DAILY_ORDER_AMOUNTS_SQL = f"""
SELECT dt, payload.region, count(*) AS order_count, count(amount) AS priced_count,
       sum(amount) AS amount_sum, max(amount) AS amount_max
FROM (
    SELECT * FROM {sql.EVENTS} WHERE message = 'order_created' AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC, ingest_no DESC) = 1
)
GROUP BY dt, payload.region
"""


def payment_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed payments per order by week, source and region, with the prior week's rate."""
    return orders.payment_failure_rates(staged(spark, data_dir))


PAYMENT_FAILURE_RATES_SQL = f"""
WITH weeks AS (
    SELECT CAST(date_trunc('week', dt) AS DATE) AS week_start, source, payload.region,
           count(DISTINCT event_id) FILTER (message = 'order_created') AS order_count,
           count(DISTINCT event_id) FILTER (message = 'payment_failed') AS failure_count,
           failure_count / nullif(order_count, 0) AS failure_rate
    FROM {sql.EVENTS} WHERE message IN ('order_created', 'payment_failed') AND dt IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT w.*, p.failure_rate AS previous_rate
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7
     AND p.source IS NOT DISTINCT FROM w.source AND p.region IS NOT DISTINCT FROM w.region
"""


def top_skus_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by order count for each month and region."""
    return orders.top_skus(staged(spark, data_dir))


TOP_SKUS_BY_REGION_SQL = f"""
SELECT month, region,
       CAST(row_number() OVER (PARTITION BY month, region ORDER BY order_count DESC, sku)
            AS INTEGER) AS sku_rank, sku, order_count
FROM (
    SELECT CAST(date_trunc('month', dt) AS DATE) AS month, payload.region, payload.sku,
           count(DISTINCT event_id) AS order_count
    FROM {sql.EVENTS}
    WHERE message = 'order_created' AND dt IS NOT NULL AND event_id IS NOT NULL
      AND payload.sku IS NOT NULL
    GROUP BY 1, 2, 3
)
QUALIFY sku_rank <= 10
"""


def match_stock_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join stock and order totals on SKU and region to show gaps on either side."""
    stock = table(spark, data_dir, "stock_counts")
    return orders.compare_stock_to_orders(table(spark, data_dir, "app_events"), stock)


MATCH_STOCK_TO_ORDERS_SQL = """
WITH ordered AS (
    SELECT payload.sku, payload.region, count(DISTINCT event_id) AS n FROM app_events
    WHERE message = 'order_created' AND payload.sku IS NOT NULL GROUP BY 1, 2
),
shelves AS (
    SELECT sku, region, count(*) AS n, CAST(sum(on_hand) AS BIGINT) AS on_hand FROM stock_counts
    WHERE sku IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(o.sku, s.sku) AS sku, coalesce(o.region, s.region) AS region,
       coalesce(o.n, 0) AS order_count, coalesce(s.n, 0) AS shelf_count, s.on_hand
FROM ordered o FULL JOIN shelves s ON o.sku = s.sku AND o.region IS NOT DISTINCT FROM s.region
"""


def summarize_records_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and median mass of the latest records per decade and ``fall`` value."""
    return records.summarize_by_decade(staged(spark, data_dir, "yearly_records"))


SUMMARIZE_RECORDS_BY_DECADE_SQL = rf"""
SELECT CAST(year(dt) // 10 * 10 AS INTEGER) AS decade, fall, count(*) AS record_count,
       count(grams) AS weighed_count, median(grams) AS median_mass
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(mass, '\d+(\.\d+)?') THEN CAST(mass AS DOUBLE) END AS grams
    FROM {sql.RECORDS} WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, ingest_no DESC) = 1
)
GROUP BY 1, 2
"""


def link_yearly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ingested record to its entity across name and ID changes."""
    return records.link_records(table(spark, data_dir, "yearly_records"))


def clip_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's amount range after iteratively removing outliers until none remain."""
    return clip_amounts(table(spark, data_dir, "app_events"))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event counts per day, week and month from stored daily sketches."""
    return sketches.rollup_sketches(
        _round_trip_curated(sketches.build_daily_sketches(staged(spark, data_dir)))
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per month and region."""
    return sketches.estimate_amount_percentiles(staged(spark, data_dir))


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent SKUs with their approximate event counts."""
    return sketches.find_frequent_skus(table(spark, data_dir, "app_events"))


def predict_missing_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the message for events where it is null and for the post-cutoff holdout set."""
    events = table(spark, data_dir, "app_events")
    model = train_message_model(events.filter(is_before_cutoff()))
    predictions = model.predict(
        events.filter(~is_before_cutoff() | col("message").isNull())
    )
    return predictions.select("ingest_no", "message", "predicted_message").distinct()


def _round_trip_curated(df: DataFrame) -> DataFrame:
    """Write a DataFrame with a ``dt`` column to a scratch curated table and read it back."""
    spark = df.sparkSession
    path = create_scratch_lake(spark).curated
    write_zone(df, path)
    return read_zone(spark, path).select(df.columns)
