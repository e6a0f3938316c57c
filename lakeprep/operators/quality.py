"""Data quality checks and profiling for incoming data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    length,
    lit,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from lakeprep import vocabulary as V
from lakeprep.functions.columns import DECIMAL_PATTERN, prevent_filter_pushdown, matches
from lakeprep.functions.dates import parse_iso_date, to_utc_date
from lakeprep.functions.json_text import (
    allow_duplicate_keys,
    is_blank,
    json_kind,
    parse_json_strict,
)
from lakeprep.operators.skew import join_lookup
from lakeprep.session import small_tasks
from lakeprep.sources.scratch import materialize

EVENT_TEXT_FIELDS = (
    "event_id",
    "event_ts",
    "source",
    "message",
    "raw_blob",
    "payload.region",
    "payload.sku",
    "payload.nested.note",
)
# Rules that reject a JSON object from staging, in evaluation order.
LINE_RULES = ("missing_id", "bad_time", "bad_amount")
_CHECKED_KEYS = StructType(
    [
        StructField(key, VariantType())
        for key in ("event_id", V.EVENT_TIME_ALIAS, "payload")
    ]
)


def event_rules() -> dict[str, Column]:
    """Return the conditions that a valid event must satisfy, keyed by rule name."""
    message = col("message")
    region = col("payload.region")
    tags = col("payload.tags")
    known_tags = array_intersect(tags, array(*map(lit, V.TAGS)))
    return {
        "event_id": matches(col("event_id"), V.EVENT_ID_PATTERN),
        "event_ts": parse_iso_date(col(V.EVENT_TIME)).isNotNull(),
        "source": col("source").isin(*V.SOURCES),
        "message": message.isNull() | message.isin(*V.MESSAGES),
        "region": region.isNull() | region.isin(*V.REGIONS),
        "sku": matches(col("payload.sku"), V.SKU_PATTERN),
        "amount": col("payload.amount").between(*V.AMOUNT_RANGE),
        "tags": (array_size(tags) <= V.MAX_TAGS)
        & (array_size(known_tags) == array_size(tags)),
    }


def check_rules(
    events: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count checked and failed rows per arrival date and rule in one pass. Null results fail."""
    rules = event_rules() if rules is None else rules
    failure_counts = [
        count_if(~condition.eqNullSafe(True)).alias(name)
        for name, condition in rules.items()
    ]
    return (
        events.groupBy(to_utc_date(col("arrived_at")).alias("arrival_date"))
        .agg(F.count("*").alias("checked"), *failure_counts)
        .unpivot(["arrival_date", "checked"], list(rules), "rule", "failed")
        .select("arrival_date", "rule", "checked", "failed")
    )


def with_rejection_reason(
    lines: DataFrame, rules: Sequence[str] = LINE_RULES
) -> DataFrame:
    """Drop blank lines and add ``reason``: the first rule a line fails, or null if it is valid.

    A line that isn't a JSON object is ``malformed``, regardless of which ``rules`` are enabled.
    """
    if unknown := set(rules) - set(LINE_RULES):
        raise ValueError(f"unknown rules {sorted(unknown)}; choose from {LINE_RULES}")
    allow_duplicate_keys(lines.sparkSession)
    event = col("_event")
    event_id = event["event_id"].try_cast("string")
    time = event[V.EVENT_TIME_ALIAS]
    time_str = when(json_kind(time) == "string", time.try_cast("string"))
    amount = try_variant_get(event["payload"], "$.amount", "variant")
    amount_type = coalesce(json_kind(amount), lit("null"))
    is_quoted_decimal = (amount_type == "string") & matches(
        amount.try_cast("string"), DECIMAL_PATTERN
    )
    violations = {
        "missing_id": event_id.isNull() | (event_id == ""),
        "bad_time": parse_iso_date(time_str).isNull(),
        "bad_amount": ~(amount_type.isin("null", "number") | is_quoted_decimal),
    }
    reason = when(event.isNull(), "malformed")
    for rule in sorted(rules, key=LINE_RULES.index):
        reason = reason.when(violations[rule], rule)
    line = col("line")
    parsed = lines.filter(~is_blank(line)).withColumn(
        "_event", parse_json_strict(line, _CHECKED_KEYS)
    )
    return parsed.withColumn("reason", prevent_filter_pushdown(reason)).drop("_event")


def profile_fields(
    df: DataFrame, fields: Sequence[str] = EVENT_TEXT_FIELDS
) -> DataFrame:
    """Profile string fields in one scan: completeness, exact cardinality, max length and mode.

    The profile is materialized eagerly, with a task size that is independent of the input size.
    """
    field_values = create_map(
        *(part for name in fields for part in (lit(name), col(name)))
    )
    counts = (
        df.select(explode(field_values).alias("field", "value"))
        .groupBy("field", "value")
        .count()
    )
    # Ensure every field appears in the profile, even if the input is empty.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(list(fields))).alias("field"), lit(0).alias("count")
    )
    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    profile = (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
        )
    )
    with small_tasks(df):
        return materialize(profile, "profile")


def find_duplicate_event_ids(staged: DataFrame) -> DataFrame:
    """Return duplicate event ids with counts that help diagnose the cause.

    More rows than deliveries indicate redelivery, more deliveries than variants indicate retries,
    and multiple variants indicate corrections. Distinct counts are computed only for duplicate ids.
    """
    events_with_id = staged.filter(col("event_id").isNotNull())
    duplicate_ids = (
        events_with_id.groupBy("event_id")
        .count()
        .filter("count > 1")
        .select("event_id")
    )
    variant = struct(V.EVENT_TIME, "source", "message", "payload.sku", "payload.amount")
    events = events_with_id.select(
        "event_id", "ingest_no", "arrived_at", variant.alias("variant"), V.DATE
    )
    return (
        join_lookup(events, duplicate_ids, ["event_id"], "left_semi")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("ingest_no").alias("delivery_count"),
            count_distinct("variant").alias("variant_count"),
            count_distinct(V.DATE).alias("date_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
