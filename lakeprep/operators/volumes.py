"""Aggregate staged event volumes by periods and dimensions not covered by the daily summary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    explode_outer,
    get,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from lakeprep.functions.columns import finite_or_null
from lakeprep.functions.dates import month_start
from lakeprep.operators.skew import join_lookup
from lakeprep.vocabulary import DATE, MESSAGES


def rollup_volumes(staged: DataFrame) -> DataFrame:
    """Count rows and exact distinct events by month and source, by month, by source and overall.

    ``level`` identifies the grouping set, which distinguishes subtotal nulls from null values.

    Each id's first occurrence is flagged per month, per source and overall. Summing the flags gives
    the distinct counts, so tasks don't need a copy of their ids for each grouping set.
    """
    events = staged.select(month_start(col(DATE)).alias("month"), "source", "event_id")
    id_counts = events.groupBy("month", "source", "event_id").agg(
        count("*").alias("rows")
    )
    id_window = Window.partitionBy("event_id")

    def is_first_in(col_name: str) -> Column:
        # Wrap in a struct to distinguish a null value from a missing previous row.
        value = struct(col_name)
        return ~lag(value).over(id_window.orderBy(col_name)).eqNullSafe(value)

    first_seen_flags = {
        "month_source": lit(True),
        "month": is_first_in("month"),
        "source": is_first_in("source"),
        "total": row_number().over(id_window.orderBy("month")) == 1,
    }
    has_id = col("event_id").isNotNull()
    flagged = id_counts.withColumns(
        {f"in_{name}": has_id & flag for name, flag in first_seen_flags.items()}
    )
    grouping_id = F.grouping_id().cast("int")
    cube = flagged.cube("month", "source").agg(
        get(array(*map(lit, first_seen_flags)), grouping_id).alias("level"),
        F.sum("rows").alias("row_count"),
        get(
            array(*(count_if(f"in_{name}") for name in first_seen_flags)), grouping_id
        ).alias("distinct_event_id"),
    )
    # A cube over empty input has no grand total row, so always union in a zero total.
    count_cols = ("row_count", "distinct_event_id")
    zero_total = staged.sparkSession.range(1).select(
        lit("total").alias("level"), *(lit(0).alias(name) for name in count_cols)
    )
    return (
        cube.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "month", "source")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def rolling_volumes(staged: DataFrame, days: int = 7) -> DataFrame:
    """Return daily volume per source, with rolling row and exact distinct counts over ``days``.

    Each occurrence of an id counts until it leaves the window or the id occurs again, whichever is
    first. These intervals never overlap, so they can be summed without exploding every row per day.
    """
    daily_id_counts = (
        staged.groupBy("source", "event_id", DATE)
        .agg(count("*").alias("rows"))
        .withColumn(
            "next",
            lead(DATE).over(Window.partitionBy("source", "event_id").orderBy(DATE)),
        )
    )
    interval_days = least(datediff("next", DATE), lit(days))
    intervals = daily_id_counts.groupBy(
        "source", DATE, interval_days.alias("stretch")
    ).agg(F.sum("rows").alias("rows"), count("event_id").alias("ids"))
    day_offset = col("age")
    return (
        intervals.filter(col(DATE).isNotNull())
        .withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(DATE, day_offset).alias(DATE), "source")
        .agg(
            F.sum(when(day_offset == 0, col("rows"))).alias("row_count"),
            F.sum("rows").alias(f"rows_{days}d"),
            F.sum(when(day_offset < col("stretch"), col("ids")).otherwise(0)).alias(
                f"distinct_event_id_{days}d"
            ),
        )
        .filter(col("row_count").isNotNull())
    )


def pivot_messages(staged: DataFrame) -> DataFrame:
    """Pivot message types into count columns, with one row per date and source."""
    message = col("message")
    return staged.groupBy(DATE, "source").agg(
        *(
            count_if(message == message_type).alias(message_type)
            for message_type in MESSAGES
        ),
        count_if(~message.isin(*MESSAGES)).alias("other_message"),
        count_if(message.isNull()).alias("no_message"),
        count("*").alias("row_count"),
    )


def tag_breakdown(events: DataFrame) -> DataFrame:
    """Return the row count, share of the message's rows and mean amount per message and tag.

    Each row is counted once per distinct tag. Untagged rows are grouped under a null tag.
    """
    tags = array_distinct(array_compact("payload.tags"))
    amount = finite_or_null(col("payload.amount"))
    cleaned = events.select("message", amount.alias("amount"), tags.alias("tags"))
    exploded = cleaned.select("message", "amount", explode_outer("tags").alias("tag"))
    tag_stats = exploded.groupBy("message", "tag").agg(
        count("*").alias("row_count"), avg("amount").alias("mean_amount")
    )
    message_totals = events.groupBy("message").agg(count("*").alias("message_rows"))
    share = col("row_count") / col("message_rows")
    return join_lookup(tag_stats, message_totals, ["message"]).select(
        "message", "tag", "row_count", share.alias("share"), "mean_amount"
    )
