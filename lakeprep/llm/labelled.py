"""Fold assignment and bounded training samples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, crc32, xxhash64

from lakeprep.functions.columns import column
from lakeprep.llm.text import text_or_empty


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    return (crc32(column(id_col).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for up to ``limit`` labelled ids, sampled by hash.

    Null labels and ids are ignored, and multiple labels for one id are averaged. Labels with no
    matching document still count towards the limit, which bounds the size of the broadcast.
    """
    votes_df = labels.select(column(id_col), column(label_col).cast("double")).toDF(
        "id", "vote"
    )
    sampled_df = votes_df.dropna().groupBy("id").agg(avg("vote").alias("label"))
    sampled_df = sampled_df.orderBy(xxhash64("id"), "id").limit(limit)
    texts_df = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    joined_df = texts_df.join(broadcast(sampled_df), "id")
    return joined_df.groupBy("id").agg(
        F.max("text").alias("text"), F.max("label").alias("label")
    )
