"""Sigma clipping to find the normal range of each SKU's amounts."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, greatest, least, lit, sqrt, when

from lakeprep.functions.columns import finite_or_null
from lakeprep.operators.skew import join_lookup
from lakeprep.sources.scratch import materialize


def clip_amounts(events: DataFrame, sigmas: float = 3.5) -> DataFrame:
    """Iteratively drop amounts more than ``sigmas`` standard deviations from their SKU's mean.

    Returns summary statistics per SKU. The events are scanned once into a frequency table of SKU
    and amount. A SKU's retained amounts always form an interval, so an iteration needs only its
    bounds. A SKU has converged once all its retained amounts are within the new bounds, and is
    excluded from later iterations.
    """
    if sigmas < 1:
        raise ValueError("a limit under one deviation could discard every amount")
    sku_amounts = events.select(
        "payload.sku", finite_or_null(col("payload.amount")).alias("amount")
    ).dropna()
    amount_counts = materialize(
        sku_amounts.groupBy("sku", "amount").agg(F.count("*").alias("rows")), "amounts"
    )

    active_counts = amount_counts.withColumn("kept_rows", col("rows"))
    converged_stats = []
    for iteration in count():
        stats = materialize(_compute_amount_stats(active_counts, sigmas), "ranges")
        converged = (col("low") <= col("min_amount")) & (
            col("high") >= col("max_amount")
        )
        converged_stats.append(
            stats.filter(converged).withColumn("round_count", lit(iteration))
        )
        active_bounds = stats.filter(~converged).select(
            "sku",
            greatest("low", "min_amount").alias("low"),
            least("high", "max_amount").alias("high"),
        )
        if active_bounds.isEmpty():
            break
        in_bounds = col("amount").between(col("low"), col("high"))
        active_counts = join_lookup(amount_counts, active_bounds, ["sku"]).withColumn(
            "kept_rows", when(in_bounds, col("rows"))
        )
    return reduce(DataFrame.union, converged_stats).select(
        "sku",
        "kept_count",
        "dropped_count",
        "round_count",
        "mean_amount",
        "min_amount",
        "max_amount",
    )


def _compute_amount_stats(amount_counts: DataFrame, sigmas: float) -> DataFrame:
    """Compute statistics and the bounds ``low`` and ``high`` from each SKU's retained amounts."""
    amount = col("amount")
    weight = col("kept_rows")
    retained_amount = when(weight.isNotNull(), amount)
    means = amount_counts.groupBy("sku").agg(
        (F.sum(amount * weight) / F.sum(weight)).alias("mean")
    )
    # Use two-pass variance: squaring the raw amounts instead of their deviations would lose
    # precision when the spread is small relative to the amounts.
    mean = any_value("mean")
    variance = F.sum(F.pow(amount - col("mean"), 2) * weight) / F.sum(weight)
    min_amount = F.min(retained_amount)
    max_amount = F.max(retained_amount)
    threshold = when(min_amount < max_amount, sigmas * sqrt(variance)).otherwise(
        float("inf")
    )
    return (
        join_lookup(amount_counts, means, ["sku"])
        .groupBy("sku")
        .agg(
            F.sum(weight).alias("kept_count"),
            (F.sum("rows") - F.sum(weight)).alias("dropped_count"),
            mean.alias("mean_amount"),
            min_amount.alias("min_amount"),
            max_amount.alias("max_amount"),
            (mean - threshold).alias("low"),
            (mean + threshold).alias("high"),
        )
    )
