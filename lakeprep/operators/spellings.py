"""Standardize case and whitespace variants that split one dimension value into several groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, struct, trim

from lakeprep.functions.columns import column
from lakeprep.operators.skew import join_lookup


def find_standard_spellings(df: DataFrame, col_name: str) -> DataFrame:
    """Map each normalized value (``folded``) to its most frequent trimmed spelling (``standard``).

    Ties go to the spelling that sorts first by code point.
    """
    counts = df.groupBy(trim(column(col_name)).alias("spelling")).count()
    most_frequent = F.min(struct((-col("count")).alias("rank"), "spelling"))["spelling"]
    return counts.groupBy(_folded(col("spelling")).alias("folded")).agg(
        most_frequent.alias("standard")
    )


def standardize(df: DataFrame, col_name: str, spellings: DataFrame) -> DataFrame:
    """Replace the column's values with their standard spelling. Unmatched values are unchanged."""
    keyed = df.withColumn("_folded", _folded(column(col_name)))
    lookup = spellings.select(
        col("folded").alias("_folded"), col("standard").alias("_standard")
    )
    joined = join_lookup(keyed, lookup, ["_folded"], "left")
    return joined.withColumn(col_name, coalesce("_standard", column(col_name))).drop(
        "_folded", "_standard"
    )


def _folded(value: Column) -> Column:
    return lower(trim(value))
