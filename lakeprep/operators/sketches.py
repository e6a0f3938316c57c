"""Approximate aggregations that use bounded-size sketches to avoid another full shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from lakeprep.functions.columns import finite_or_null
from lakeprep.functions.dates import month_start, week_start
from lakeprep.vocabulary import DATE

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KB.
HLL_LOG_BUCKETS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# With this many counters, the frequency error is below 0.05% of the total row count.
FREQUENT_ITEM_COUNTERS = 4096
_SKETCH_GROUPS = 64


def build_daily_sketches(staged: DataFrame) -> DataFrame:
    """Compute an exact ``row_count`` and a mergeable event id ``sketch`` per date and source."""
    # Hash the ids because the HLL sketch ignores empty strings.
    event_id_hash = when(col("event_id").isNotNull(), xxhash64("event_id"))
    return (
        staged.filter(col(DATE).isNotNull())
        .groupBy(DATE, "source")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(event_id_hash, HLL_LOG_BUCKETS).alias("sketch"),
        )
    )


def rollup_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to row and approximate distinct counts per day, week and month."""
    day = col(DATE)
    period_starts = create_map(
        lit("day"), day, lit("week"), week_start(day), lit("month"), month_start(day)
    )
    return (
        sketches.select("*", explode(period_starts).alias("period", "period_start"))
        .groupBy("period", "period_start", "source")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                "approx_distinct_event_id"
            ),
        )
    )


def estimate_amount_percentiles(staged: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per month and region."""
    percentiles = (50, 90, 99)
    amounts = staged.select(
        month_start(col(DATE)).alias("month"),
        "payload.region",
        finite_or_null(col("payload.amount")).alias("amount"),
    ).dropna(subset="amount")
    estimates = percentile_approx(
        "amount", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return amounts.groupBy("month", "region").agg(
        count("*").alias("amount_count"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_skus(events: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the SKUs estimated to make up at least ``min_share`` of the rows with a SKU.

    Each task builds a frequent-items sketch. The sketches are merged in two stages so that no
    single task has to merge them all.
    """
    top_k = math.ceil(1 / min_share)
    num_counters = lit(max(FREQUENT_ITEM_COUNTERS, 16 * top_k))
    skus = events.select("payload.sku").dropna()
    partial_sketches = skus.groupBy(
        (spark_partition_id() % _SKETCH_GROUPS).alias("group")
    ).agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", col("sku"), num_counters).alias(
            "sketch"
        ),
    )
    merged = partial_sketches.groupBy(lit(True).alias("all")).agg(
        F.sum("rows").alias("total_rows"),
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        merged.select("total_rows", inline(top_items))
        .filter(col("count") >= col("total_rows") * min_share)
        .select(
            col("item").alias("sku"), col("count").alias("approx_count"), "total_rows"
        )
    )
