"""Point-in-time filtering of captured pages against a URL blocklist as of each page's fetch time.

The blocklist is a change log with the columns ``pattern``, ``action`` and ``effective_at``. A
pattern is a domain, which also matches its subdomains, optionally followed by whole path segments:
``example.com`` or ``example.com/forum/spam``. A ``block`` or ``allow`` action applies from its
timestamp until the pattern's next change; ``remove`` deletes the pattern from the list.

Changes are converted to validity intervals, and each capture is joined to those active at its fetch
time. An equi-join on pattern and period avoids scanning the full history for each capture and lets
Spark split skewed hosts. The list is never collected to the driver, and everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unix_micros,
)

from lakeprep.functions.columns import column, prevent_filter_pushdown
from lakeprep.llm.text import let, pack_row, unpack_row
from lakeprep.operators.skew import join_lookup, with_previous
from lakeprep.sources.scratch import materialize

# In ascending precedence, to break ties between changes with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_SCHEME_AND_USER_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_HOST_PATTERN = _SCHEME_AND_USER_PATTERN + r"(\[[^\]/]*\]|[^/?#:\s]*)"
_PATH_PATTERN = _SCHEME_AND_USER_PATTERN + r"[^/?#]*([^?#]*)"
_MICROS_PER_DAY = 86_400_000_000
_MAX_MICROS = (1 << 63) - 1


def parse_url_parts(url: Column) -> Column:
    """Parse a URL into lowercase host ``labels`` and path ``segments``.

    Scheme, user, port, query, fragment and empty parts are dropped.
    """
    labels = split(lower(regexp_extract(url, _HOST_PATTERN, 1)), r"\.")
    segments = split(trim(regexp_extract(url, _PATH_PATTERN, 1)), "/")
    return struct(
        array_remove(labels, "").alias("labels"),
        array_remove(segments, "").alias("segments"),
    )


def build_validity_intervals(changes: DataFrame, period_days: int = 30) -> DataFrame:
    """Convert the change log to ``[valid_from, valid_to)`` intervals per pattern and action.

    ``valid_to`` is null for open-ended intervals. Changes without a host, a known action or a
    timestamp are ignored, and repeated changes are deduplicated.
    """
    parsed = changes.select(
        prevent_filter_pushdown(parse_url_parts(col("pattern"))).alias("parts"),
        array_position(lit(list(ACTIONS)), lower("action")).alias("rank"),
        col("effective_at").cast("timestamp").alias("valid_from"),
    )
    parsed = parsed.filter(
        "size(parts.labels) > 0 AND rank > 0 AND valid_from IS NOT NULL"
    )
    deduplicated = parsed.groupBy(
        _build_url_pattern(col("parts.labels"), col("parts.segments")).alias("pattern"),
        "valid_from",
    ).agg(F.max("rank").alias("rank"))
    descending_time = -unix_micros("valid_from")
    period = _to_period_index(descending_time, period_days)
    intervals = with_previous(
        deduplicated,
        ["pattern"],
        [descending_time],
        period,
        col("valid_from"),
        "valid_to",
    )
    action = get(lit(list(ACTIONS)), (col("rank") - 1).cast("int")).alias("action")
    return intervals.filter("rank > 1").select(
        "pattern", action, "valid_from", "valid_to"
    )


def flag_blocked_captures(
    captures: DataFrame,
    changes: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
    period_days: int = 30,
) -> DataFrame:
    """Add a ``blocked`` flag and the matching rule's ``pattern`` and ``listed_at`` to each capture.

    The most specific active rule takes precedence: longest domain, then longest path. Captures
    with no matching rule or no host are not blocked. Captures with a null timestamp are matched
    against the open-ended rules, i.e. the current blocklist. Duplicate captures get the same
    result, and empty input produces empty output.
    """
    intervals = materialize(build_validity_intervals(changes, period_days), "intervals")
    pattern_parts = parse_url_parts(col("pattern"))
    min_time, max_time, max_labels, max_segments = intervals.agg(
        F.min(unix_micros("valid_from")),
        F.max(unix_micros(coalesce("valid_to", "valid_from"))),
        F.max(size(pattern_parts["labels"])),
        F.max(size(pattern_parts["segments"])),
    ).first()
    # Clamp the fetch time: the blocklist is constant before its first change and after its last.
    fetch_time = coalesce(
        unix_micros(column(time_col).cast("timestamp")), lit(_MAX_MICROS)
    )
    fetch_time = greatest(
        least(fetch_time, lit(max_time or 0)), lit((min_time or 0) - 1)
    )

    start = unix_micros("valid_from")
    end = coalesce(unix_micros("valid_to") - 1, lit(max_time or 0))
    periods = sequence(
        _to_period_index(start, period_days), _to_period_index(end, period_days)
    )
    rules = intervals.select("*", end.alias("end"), explode(periods).alias("period"))

    # Drop URL parts deeper than any rule. They can't match, and this bounds patterns per capture.
    address = let(
        parse_url_parts(column(url_col)),
        lambda url: struct(
            F.slice(reverse(url["labels"]), 1, max_labels or 0).alias("labels"),
            F.slice(url["segments"], 1, max_segments or 0).alias("segments"),
        ),
    )
    packed_captures = pack_row(captures, address=address, time=fetch_time)
    lookup_keys = packed_captures.select("address", "time").distinct()
    candidates = lookup_keys.select(
        "*",
        _to_period_index(col("time"), period_days).alias("period"),
        posexplode(_covering_patterns(col("address"))).alias("specificity", "pattern"),
    )
    matches = join_lookup(candidates, rules, ["pattern", "period"])
    active_matches = matches.filter(col("time").between(start, col("end")))
    most_specific_rule = max_by(
        struct("pattern", "action", "valid_from"), "specificity"
    )
    best_matches = active_matches.groupBy("address", "time").agg(
        most_specific_rule.alias("entry")
    )
    return unpack_row(
        join_lookup(packed_captures, best_matches, ["address", "time"], "left"),
        blocked=col("entry.action").eqNullSafe("block"),
        pattern=col("entry.pattern"),
        listed_at=col("entry.valid_from"),
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _covering_patterns(address: Column) -> Column:
    """Return all patterns matching an address with reversed host labels, least specific first."""
    labels = address["labels"]
    segments = address["segments"]

    def build_domain_patterns(_: Column, index: Column) -> Column:
        domain = reverse(F.slice(labels, 1, index + 1))
        depths = sequence(lit(0), size(segments))
        return transform(
            depths,
            lambda depth: _build_url_pattern(domain, F.slice(segments, 1, depth)),
        )

    return flatten(transform(labels, build_domain_patterns))


def _to_period_index(micros: Column, period_days: int) -> Column:
    return floor(micros / (period_days * _MICROS_PER_DAY))
