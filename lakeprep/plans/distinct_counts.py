"""Exact, bitmap-based distinct counts that can be merged across loads and groups.

Each id is assigned an integer code in an append-only dictionary. For each group, a load stores
bitmaps of the codes it contains, one per *bucket* of 32,768 codes. The distinct count for any set
of groups and loads is the cardinality of the union of their bitmaps, so neither incremental loads
nor rollups need to rescan staging.

New ids are encoded in order of first-seen date, which keeps each day's bits in few buckets. Work is
partitioned by bucket, so it tolerates skewed groups. Bitmaps are efficient when groups have many
ids; for a dimension whose cardinality is close to the row count, count from staging instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
)

from lakeprep.functions.columns import column
from lakeprep.functions.schemas import cast_variants_to_string
from lakeprep.operators.skew import join_lookup, prefilter_by_keys
from lakeprep.sources import files, loads, zones
from lakeprep.sources.scratch import materialized
from lakeprep.sources.zones import Dates
from lakeprep.vocabulary import DATE

_CODES_SCHEMA = "_id string, _code long"


@dataclass(frozen=True)
class CountState:
    """Location, dimensions and id column of the distinct count state. Supports a single writer."""

    root: str
    dimensions: tuple[str, ...] = ("source",)
    id_column: str = "event_id"

    @property
    def codes(self) -> str:
        """Path of the dictionary that maps each id, as a string, to its code."""
        return files.join(self.root, "codes")

    @property
    def bitmaps(self) -> str:
        """Path of the bitmap zone, which has one row per load, group and bucket."""
        return files.join(self.root, "bitmaps")


def add_load(
    staged: DataFrame, state: CountState, load_id: str, curated: str | None = None
) -> None:
    """Add dated rows to the state once per ``load_id`` and update their partitions in ``curated``.

    Loads may arrive in any order and share ids. Null ids count only towards ``row_count``. An
    interrupted run is safe to retry: codes are immutable and written before the bitmaps using them.
    """
    spark = staged.sparkSession
    group_cols = [DATE, *map(column, state.dimensions)]
    if loads.begin_load(spark, state.bitmaps, load_id):
        id_string = column(state.id_column).cast("string").alias("_id")
        id_counts = (
            cast_variants_to_string(staged)
            .groupBy(*group_cols, id_string)
            .agg(count("*").alias("row_count"))
        )
        with materialized(id_counts, "ids") as id_counts:
            _add_codes(id_counts, state)
            encoded = join_lookup(
                id_counts, _read_matching_codes(id_counts, state), ["_id"], "left"
            )
            # Repartition first, since bitmaps built before the shuffle would be very sparse.
            encoded = encoded.withColumn("bucket", bitmap_bucket_number("_code"))
            bitmaps = encoded.repartition(*group_cols, "bucket").groupBy(
                *group_cols, "bucket"
            )
            bitmaps = bitmaps.agg(
                F.sum("row_count").alias("row_count"),
                bitmap_construct_agg(bitmap_bit_position("_code")).alias("bitmap"),
            )
            loads.append_load(bitmaps, state.bitmaps, load_id)
    if curated is not None and loads.begin_load(spark, curated, load_id):
        dates = zones.get_distinct_dates(staged)
        loads.rewrite_dates(
            roll_up(spark, state, group_cols, dates), curated, dates, load_id
        )


def roll_up(
    spark: SparkSession,
    state: CountState,
    group_cols: Sequence[Column | str],
    dates: Dates | None = None,
) -> DataFrame:
    """Compute ``row_count`` and exact ``distinct_<id>`` for any grouping on ``dt`` and dimensions.

    Reads only the bitmap partitions for ``dates``, or all partitions by default.
    """
    path = state.bitmaps
    bitmaps = (
        zones.read_zone(spark, path)
        if dates is None
        else zones.read_dates(spark, path, dates)
    )
    bucket_counts = bitmaps.groupBy(*group_cols, "bucket").agg(
        F.sum("row_count").alias("row_count"),
        bitmap_count(bitmap_or_agg("bitmap")).alias("ids"),
    )
    return bucket_counts.groupBy(
        *map(column, bucket_counts.columns[: len(group_cols)])
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("ids").alias(f"distinct_{state.id_column}"),
    )


def _read_codes(spark: SparkSession, state: CountState) -> DataFrame:
    if not files.exists(spark, state.codes):
        return zones.create_empty_df(spark, _CODES_SCHEMA)
    return spark.read.schema(_CODES_SCHEMA).parquet(state.codes)


def _read_matching_codes(id_counts: DataFrame, state: CountState) -> DataFrame:
    return prefilter_by_keys(
        _read_codes(id_counts.sparkSession, state), id_counts, ["_id"]
    )


def _add_codes(id_counts: DataFrame, state: CountState) -> None:
    """Assign new ids sequential codes after the current maximum, by file offset and row index."""
    first_seen = (
        id_counts.filter("_id IS NOT NULL").groupBy("_id").agg(F.min(DATE).alias(DATE))
    )
    new_ids = first_seen.join(
        _read_matching_codes(id_counts, state), "_id", "left_anti"
    )
    max_code = (
        _read_codes(id_counts.sparkSession, state).agg(F.max("_code")).first()[0] or 0
    )
    with materialized(
        zones.rebalance_by_date(new_ids).sortWithinPartitions(DATE), "new-ids"
    ) as new_ids:
        indexed_ids = new_ids.select(
            "_id", "_metadata.file_name", "_metadata.row_index"
        )
        # This unpartitioned window processes only one row per file.
        offset = F.sum("count").over(Window.orderBy("file_name")) - col("count")
        offsets = (
            indexed_ids.groupBy("file_name")
            .count()
            .select("file_name", offset.alias("before"))
        )
        code = (col("before") + col("row_index") + max_code + 1).alias("_code")
        new_codes = join_lookup(indexed_ids, offsets, ["file_name"]).select("_id", code)
        zones.append_unpartitioned(new_codes, state.codes)
