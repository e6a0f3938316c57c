"""Build the daily summary for the curated zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from lakeprep.functions.columns import column
from lakeprep.functions.schemas import cast_variants_to_string
from lakeprep.vocabulary import DATE, DIMENSIONS, ID_COLUMNS


def summarize(
    staged: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    id_columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Compute ``row_count`` grouped by date and the ``dimensions`` present in the input.

    Also computes an exact ``distinct_<name>`` for the first of ``id_columns`` that is present.
    Spark shuffles by group and id before counting, so even a skewed group is spread over all tasks.
    Distinct counts are not additive and must not be summed across groups.
    """
    group_cols = [name for name in dimensions if name in staged.columns]
    distinct_cols = [name for name in id_columns if name in staged.columns][:1]
    return (
        cast_variants_to_string(staged)
        .groupBy(DATE, *map(column, group_cols))
        .agg(
            count("*").alias("row_count"),
            *(
                count_distinct(column(name)).alias(f"distinct_{name}")
                for name in distinct_cols
            ),
        )
    )
