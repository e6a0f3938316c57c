"""Deterministic sampling for development datasets."""

from pyspark.sql import DataFrame

from lakeprep.functions.columns import column
from lakeprep.functions.draws import SeededRandom


def sample_by_key(
    df: DataFrame, key: str = "event_id", rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Sample a fraction ``rate`` of the non-null keys and return all their rows, without a shuffle.

    Selection depends only on the key and the seed, so a sample taken after the table grows, or at
    a higher rate, is a superset of the original sample.
    """
    key_col = column(key)
    return df.filter(
        key_col.isNotNull() & SeededRandom(seed, key_col).chance("sample", rate)
    )
