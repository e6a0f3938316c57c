"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

Rows with a unique hash need no further comparison. Only the remaining rows are grouped by full
text, so a hash collision can't merge different texts. Groups are partially aggregated before each
shuffle and joined back with a skew-tolerant join, so a text may have any number of duplicates.
All processing runs in the JVM.

Null text is treated as an empty string. Non-null ids take precedence over null ids. Identical rows
also count as duplicates. Texts are never truncated, and empty input produces empty output.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    md5,
    min_by,
    struct,
    to_json,
    unhex,
)

from lakeprep.functions.columns import column
from lakeprep.llm.text import pack_row, text_or_empty, unpack_row
from lakeprep.operators.skew import join_lookup
from lakeprep.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]


def content_hash(text: Column) -> Column:
    """Return the 16-byte MD5 digest of the text."""
    return unhex(md5(text))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Add ``keep_id`` (the canonical id for the text), ``group_size`` and ``kept`` to every row.

    Rows with the same id and text get the same values; ``drop_exact_duplicates`` keeps only one.
    Different texts that share an id are handled separately, even if their hashes collide.
    """
    text = text_or_empty(text_col)
    hashed_df = pack_row(docs, id=column(id_col), text=text, hash=fingerprint(text))
    duplicate_hashes_df = materialize(_find_duplicate_hashes(hashed_df), "repeated")
    unique_df = join_lookup(hashed_df, duplicate_hashes_df, ["hash"], "anti")
    unique_df = unique_df.withColumns({"keep_id": col("id"), "group_size": lit(1)})
    candidates_df = join_lookup(hashed_df, duplicate_hashes_df, ["hash"], "semi")
    groups_df = candidates_df.groupBy("hash", "text").agg(
        _select_canonical(keep, col("id")).alias("keep_id"),
        count("*").alias("group_size"),
    )
    return unpack_row(
        join_lookup(candidates_df, groups_df, ["hash", "text"]).unionByName(unique_df),
        keep_id=col("keep_id"),
        group_size=col("group_size"),
        kept=col("id").eqNullSafe(col("keep_id")),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return one unmodified row per distinct text. Ties on id are broken by the other columns."""
    hashed_df = pack_row(docs, hash=fingerprint(text_or_empty(text_col)))
    duplicate_hashes_df = materialize(_find_duplicate_hashes(hashed_df), "repeated")
    unique_df = join_lookup(hashed_df, duplicate_hashes_df, ["hash"], "anti").select(
        "row"
    )
    candidates_df = join_lookup(hashed_df, duplicate_hashes_df, ["hash"], "semi")
    candidates_df = candidates_df.withColumn("id", col("row")[id_col])
    text = coalesce(col("row")[text_col].cast("string"), lit(""))
    canonical = _select_canonical(keep, col("row"), to_json("row")).alias("row")
    return unpack_row(
        unique_df.union(
            candidates_df.groupBy("hash", text).agg(canonical).select("row")
        )
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return df.groupBy("hash").count().filter("count > 1").select("hash")


def _select_canonical(
    keep: KeepStrategy, value: Column, *tie_breakers: Column
) -> Column:
    if keep == "largest":
        return max_by(value, struct("id", *tie_breakers))
    if keep == "smallest":
        return min_by(value, struct(col("id").isNull(), "id", *tie_breakers))
    raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
