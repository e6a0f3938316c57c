"""Skew-resistant ordering, ranking and joins within groups.

A plain window sends each group to a single task. These functions first split each group into
*blocks*, process the blocks in parallel, and send only one or two rows per block to the
group-level task. A block expression must be non-decreasing in the sort order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    floor,
    lag,
    lead,
    lit,
    log2,
    max_by,
    pmod,
    row_number,
    signum,
    struct,
    when,
    xxhash64,
)

from lakeprep.functions.columns import column, quote

# Log-scale blocks per power of two, so each spans about 0.1% of its value.
_BLOCKS_PER_DOUBLING = 1024
# Bloom filter size in 64-bit words. The false positive rate is about 3% at two million keys.
_FILTER_WORDS = 1 << 18


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order``, aggregating map-side first."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*map(column, value_cols)), struct(*order)).alias("_latest")
    deduplicated = df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
    return deduplicated.select(*map(column, df.columns))


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a possibly skewed DataFrame to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if it is small enough and otherwise splits skewed partitions. Skew
    join optimization only applies if the join's shuffles aren't shared with an upstream or
    downstream aggregation. Packing the join keys into a struct guarantees that.
    """
    join_key = struct(*keys)
    right = lookup.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(right, "_key", how).drop("_key")


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose ``keys`` occur in ``batch``, plus any hash collisions.

    Matching is null-safe. Downstream joins, aggregations and rewrites then scale with the batch
    rather than the full history. The semi join uses only the batch's distinct key hashes, which
    Spark broadcasts if they are small enough.
    """
    key_hash = xxhash64(*keys).alias("_digest")
    batch_hashes = batch.select(key_hash).distinct()
    return (
        stored.select("*", key_hash)
        .join(batch_hashes, "_digest", "semi")
        .drop("_digest")
    )


def split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``lookup`` and the rest.

    The lookup keys are broadcast as a bounded-size Bloom filter. More keys mean more false
    positives in the first DataFrame, but rows with the same key always stay together.
    """
    hash_sql = f"xxhash64({', '.join(map(quote, keys))})"
    word_index = pmod(expr(f"shiftright({hash_sql}, 18)"), lit(_FILTER_WORDS)).alias(
        "_word"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = lookup.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    return candidates, unmatched


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the lag of ``value`` in each group. ``order`` must have no ties."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    lagged = df.withColumn("_block", block).withColumns(
        {
            name: lag(value).over(block_window),
            "_first": row_number().over(block_window) == 1,
            "_last": lead(lit(True)).over(block_window).isNull(),
        }
    )
    group_window = Window.partitionBy(*keys).orderBy(*order)
    boundaries = lagged.filter("_first OR _last").withColumn(
        name, lag(value).over(group_window)
    )
    combined = lagged.filter("NOT _first").unionByName(boundaries.filter("_first"))
    return combined.drop("_block", "_first", "_last")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, weight: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight`` per group, and ``group_total``."""
    with_blocks = df.withColumn("_block", block)
    group_window = Window.partitionBy(*keys)
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    offsets = (
        with_blocks.groupBy(*keys, "_block")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            struct(*keys, "_block").alias("_key"),
            (
                F.sum("_weight").over(group_window.orderBy("_block")) - col("_weight")
            ).alias("_before"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    block_window = (
        Window.partitionBy("_key").orderBy(order).rowsBetween(*cumulative_frame)
    )
    return (
        with_blocks.withColumn("_key", struct(*keys, "_block"))
        .join(offsets, "_key")
        .withColumn("running_total", col("_before") + F.sum(weight).over(block_window))
        .drop("_key", "_block", "_before")
    )


def with_value_ranks(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add cumulative counts to a per-group frequency table for computing exact quantiles."""
    number = col(value).cast("double")
    block = signum(number) * floor(log2(1 + F.abs(number)) * _BLOCKS_PER_DOUBLING)
    return with_running_total(counts, keys, value, block.cast("long"), weight)


def percentile_of_ranks(value: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative share reaches ``percent``."""
    meets_percentile = col("running_total") * 100 >= col("group_total") * percent
    return F.min(when(meets_percentile, col(value)))


def median_of_ranks(value: str) -> Column:
    """Return an aggregate for the exact median, averaging the middle two values if needed."""
    upper_median = F.min(
        when(col("running_total") * 2 > col("group_total"), col(value))
    )
    return percentile_of_ranks(value, 50) / 2 + upper_median / 2
