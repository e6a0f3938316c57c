"""Forecast each source's daily volume from its weekly seasonality and trend."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from lakeprep.operators.monitoring import daily_counts
from lakeprep.sources.scratch import materialize
from lakeprep.vocabulary import DATE

# Weight of each week relative to the next, so the forecast gradually adapts to level shifts.
WEEKLY_DECAY = 0.85
# A day is an outlier if it deviates from its weekday's median by this fraction plus Poisson noise.
INCIDENT_SHARE = 0.3
INCIDENT_SIGMAS = 3


def forecast_volumes(
    counts: DataFrame,
    train_end: datetime.date,
    days_ahead: int = 14,
    min_active_days: int = 14,
) -> DataFrame:
    """Fit each source's daily ``row_count`` through ``train_end`` and forecast the following days.

    Each weekday has its own level, and all share the source's weekly growth rate. Spikes and
    outages are excluded from the fit, and growth that is weak relative to Poisson noise is shrunk
    towards zero. Each source has one row per day, so the date range bounds each window partition.
    """
    history = _daily_history(
        counts.filter(col(DATE) <= train_end), train_end, min_active_days
    )
    rows = col("rows")
    week = col("week")
    weight = col("weight")
    weekday_window = Window.partitionBy("source", "weekday")
    source_window = Window.partitionBy("source")

    median = percentile_approx(rows, 0.5).over(weekday_window)
    tolerance = INCIDENT_SHARE * median + INCIDENT_SIGMAS * sqrt(median + 1)
    is_inlier = F.abs(rows - median) <= tolerance
    weighted = history.withColumn(
        "weight", when(is_inlier, F.pow(lit(WEEKLY_DECAY), -week))
    )

    def mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    levels = weighted.groupBy("source", "weekday").agg(
        mean(rows).alias("level"),
        mean(week).alias("centre"),
        (F.sum(weight) * (mean(rows * week) - mean(rows) * mean(week))).alias("rise"),
        (F.sum(weight) * mean(rows) * (mean(week * week) - mean(week) ** 2)).alias(
            "evidence"
        ),
    )
    precision = F.sum("evidence").over(source_window)
    slope = try_divide(F.sum("rise").over(source_window), precision)
    signal_to_noise = slope * slope * precision
    growth = when(
        precision > 1, slope * signal_to_noise / (signal_to_noise + 1)
    ).otherwise(0.0)

    horizon = col("ahead")
    trend = 1 + col("growth") * (ceil(horizon / 7) - col("centre"))
    # Round away floating-point differences caused by nondeterministic aggregation order.
    forecast = F.round(greatest(col("level") * trend, lit(0.0)), 3)
    return (
        levels.withColumn("growth", growth)
        .withColumn("ahead", explode(sequence(lit(1), lit(days_ahead))))
        .withColumn(DATE, date_add(lit(train_end), horizon))
        .filter(weekday(DATE) == col("weekday"))
        .select("source", DATE, forecast.alias("forecast"))
    )


def backtest_forecast(
    staged: DataFrame,
    train_start: datetime.date,
    train_end: datetime.date,
    days_ahead: int = 14,
) -> DataFrame:
    """Fit a forecast on the training period and join it to the ``actual`` volumes that follow."""
    test_end = train_end + datetime.timedelta(days=days_ahead)
    counts = materialize(daily_counts(staged, train_start, test_end), "daily-counts")
    return (
        forecast_volumes(counts, train_end, days_ahead)
        .join(counts, ["source", DATE], "left")
        .select(
            "source", DATE, coalesce("row_count", lit(0)).alias("actual"), "forecast"
        )
    )


def _daily_history(
    counts: DataFrame, train_end: datetime.date, min_active_days: int
) -> DataFrame:
    """Build a zero-filled daily series per source through ``train_end``.

    The final week is numbered 0 and earlier weeks are negative.
    """
    series = counts.groupBy("source").agg(
        map_from_entries(collect_list(struct(DATE, "row_count"))).alias("counts"),
        least(F.min(DATE), date_sub(lit(train_end), 6)).alias("since"),
    )
    date_spine = series.filter(size("counts") >= min_active_days).withColumn(
        DATE, explode(sequence("since", lit(train_end)))
    )
    return date_spine.select(
        "source",
        weekday(DATE).alias("weekday"),
        ceil(datediff(DATE, lit(train_end)) / 7).alias("week"),
        coalesce(try_element_at("counts", col(DATE)), lit(0)).alias("rows"),
    )
