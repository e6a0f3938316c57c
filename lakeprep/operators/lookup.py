"""Look up rows by key using predicate pushdown and data skipping.

Any number of lookup keys is reduced to a bounded number of ranges, and that filter is pushed down
to the Parquet reader. In a zone clustered by the key (``zones.cluster_by``), min/max statistics
then prune most row groups and pages. A single-key range becomes an equality predicate, which Bloom
filters can check without reading any pages. A semi join on the keys removes false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from lakeprep.functions.columns import column
from lakeprep.operators.skew import join_lookup

KEY_RANGES = 64


def filter_by_key_ranges(
    df: DataFrame, lookup_keys: DataFrame, key: str, num_ranges: int = KEY_RANGES
) -> DataFrame:
    """Return the rows whose ``key`` falls in one of the ranges covering ``lookup_keys``.

    ``num_ranges`` only affects the number of false positives.
    """
    typed_key = column(key).try_cast(df.schema[key].dataType).alias("key")
    keys = (
        lookup_keys.select(typed_key)
        .dropna()
        .distinct()
        .repartitionByRange(num_ranges, "key")
    )
    bounds = (
        keys.groupBy(spark_partition_id()).agg(F.min("key"), F.max("key")).collect()
    )
    return df.filter(_in_ranges(column(key), [bound[1:] for bound in sorted(bounds)]))


def filter_by_keys(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` equals a lookup key, compared as strings. Nulls never match."""
    key_str = column(key).cast("string").alias("_text")
    candidates = filter_by_key_ranges(df, lookup_keys, key).select("*", key_str)
    return join_lookup(
        candidates, lookup_keys.select(key_str).distinct(), ["_text"], "semi"
    ).drop("_text")


def _in_ranges(key: Column, bounds: list[tuple]) -> Column:
    """Build a binary search predicate over sorted ranges to limit comparisons per row."""
    if not bounds:
        return lit(False)
    lower = bounds[0][0]
    upper = bounds[-1][1]
    mid = len(bounds) // 2
    in_bounds = key == lower if lower == upper else key.between(lower, upper)
    if not mid:
        return in_bounds
    return in_bounds & (_in_ranges(key, bounds[:mid]) | _in_ranges(key, bounds[mid:]))
