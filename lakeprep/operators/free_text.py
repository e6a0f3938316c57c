"""Extract key-value pairs and log patterns from unstructured event text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from lakeprep.functions.columns import matches
from lakeprep.operators.skew import join_lookup
from lakeprep.sources.scratch import materialize

NUMBER = "<num>"
WILDCARD = "<*>"

_PAIR = r"(?<!\S)[a-z_]++=\S+"
_SMALL_INTEGER = r"-?\d{1,9}"
_NUMBER = r"(?:(?<![\p{L}\d])-)?\d+(?:\.\d+)?|(?<=\\x)\p{XDigit}{2}"
# A token is either a word, which may contain masked numbers, or the separator between two words.
_WORD = rf"(?:{NUMBER}|[\p{{L}}\p{{M}}_])++"
_TOKEN = rf"{_WORD}|(?:(?!{NUMBER})[^\p{{L}}\p{{M}}_])++"


def extract_key_value_pairs(events: DataFrame) -> DataFrame:
    """Aggregate ``key=value`` tokens in ``raw_blob`` and their integer values by message and key."""
    pair = col("pair")
    value = col("value")
    count = col("count")
    pairs = events.select(
        "message", explode(regexp_extract_all("raw_blob", lit(_PAIR), 0)).alias("pair")
    )
    parts = split(pair, "=", 2)
    value_counts = (
        pairs.groupBy("message", pair)
        .count()
        .withColumns({"pair_key": parts[0], "value": parts[1]})
        .withColumn("integer", when(matches(value, _SMALL_INTEGER), value.cast("long")))
    )
    return value_counts.groupBy("message", "pair_key").agg(
        F.sum(count).alias("pair_count"),
        F.count("*").alias("distinct_values"),
        F.sum(when(col("integer").isNotNull(), count).otherwise(0)).alias(
            "integer_count"
        ),
        F.min("integer").alias("min_value"),
        F.max("integer").alias("max_value"),
        F.sum(col("integer") * count).alias("sum_value"),
    )


def mine_patterns(
    events: DataFrame, min_support: int = 3, min_variants: int = 5
) -> DataFrame:
    """Mine log patterns from non-blank ``raw_blob`` lines, with a count and example per source.

    Numbers are masked as ``<num>``. Variable words are then inferred from the data: a word is
    masked as ``<*>`` if it occurs fewer than ``min_support`` times, or if at least ``min_variants``
    distinct words occur at its position in otherwise identical lines. Lines are first deduplicated
    into templates, which are grouped by hash to avoid pairwise comparison.
    """
    lines = events.select(
        "source", explode(split("raw_blob", r"[\r\n]+")).alias("line")
    )
    normalized = trim(regexp_replace("line", r"\s+", " "))
    counts = materialize(
        lines.groupBy(
            "source", regexp_replace(normalized, _NUMBER, NUMBER).alias("shape")
        )
        .agg(F.count("*").alias("lines"), F.min("line").alias("example"))
        .filter(col("shape") != ""),
        "shapes",
    )
    templates = counts.groupBy("shape").agg(F.sum("lines").alias("lines"))
    templates = templates.withColumn(
        "tokens", regexp_extract_all("shape", lit(_TOKEN), 0)
    )
    templates = materialize(
        _mask_words(templates, _find_rare_words(templates, min_support)), "shapes"
    )
    templates = _mask_words(templates, _find_variable_words(templates, min_variants))

    patterns = templates.select("shape", array_join("tokens", "").alias("pattern"))
    pattern_counts = (
        join_lookup(counts, patterns, ["shape"])
        .groupBy("source", "pattern")
        .agg(F.sum("lines").alias("line_count"), F.min("example").alias("example"))
    )
    totals = counts.groupBy("source").agg(F.sum("lines").alias("total"))
    share = col("line_count") / col("total")
    return join_lookup(pattern_counts, totals, ["source"]).select(
        "source", "pattern", "line_count", share.alias("share"), "example"
    )


def _words(templates: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode templates into one row per word, with its token ``position``."""
    tokens = templates.select(
        _digest().alias("digest"), *passthrough_cols, "tokens"
    ).select("*", posexplode("tokens").alias("position", "word"))
    word = col("word")
    return tokens.drop("tokens").filter(matches(word, _WORD) & (word != NUMBER))


def _find_rare_words(templates: DataFrame, min_support: int) -> DataFrame:
    words = _words(templates, "lines")
    support = words.groupBy("word").agg(F.sum("lines").alias("support"))
    rare_words = support.filter(col("support") < min_support).select("word")
    return join_lookup(words, rare_words, ["word"], "left_semi")


def _find_variable_words(templates: DataFrame, min_variants: int) -> DataFrame:
    # A line's hash is the XOR of its token hashes, so any token can be removed in constant time.
    token_hashes = transform(
        "tokens", lambda token, position: xxhash64(position, token)
    )
    line_hash = aggregate(
        token_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    context_hash = col("whole").bitwiseXOR(xxhash64("position", "word"))
    words = _words(templates, line_hash.alias("whole")).withColumn("rest", context_hash)
    positions = words.groupBy("rest", "position").agg(
        count_distinct("word").alias("variants")
    )
    variable_positions = positions.filter(col("variants") >= min_variants).select(
        "rest", "position"
    )
    return join_lookup(words, variable_positions, ["rest", "position"], "left_semi")


def _mask_words(templates: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the given words in each template with the wildcard, in time linear in its length."""
    positions = words.groupBy("digest").agg(
        sort_array(collect_list("position")).alias("places")
    )
    joined = templates.withColumn("digest", _digest()).join(positions, "digest", "left")
    positions = coalesce("places", array())
    # Each segment runs from a masked word (or the sentinel position -1) up to the next masked word.
    segments = zip_with(
        array_prepend(positions, -1),
        array_append(positions, size("tokens")),
        lambda start, end: array_prepend(
            F.slice("tokens", start + 2, end - start - 1), WILDCARD
        ),
    )
    tokens = F.slice(flatten(segments), 2, size("tokens"))
    return joined.withColumn("tokens", tokens).drop("digest", "places")


def _digest() -> Column:
    """Hash the template into a compact join key, to avoid repeating its text on every word row."""
    return unhex(sha2("shape", 256))
