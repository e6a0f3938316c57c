"""Readers and writers for zones: plain Parquet tables partitioned by the date column ``dt``.

Each zone stores its schema in ``_schema.json``, which other Parquet readers ignore. This avoids
scanning file footers on every read and keeps an empty zone readable. A field that has changed
type or has mixed JSON types is stored in several columns; see ``functions.versions``.

Date lists hold ISO strings, with ``None`` for the null partition. Their size is bounded by the
number of calendar days. A partition (``part``) is the smallest unit that can be overwritten: a date,
or one bucket of a date in a bucketed zone. It is identified by its path relative to the zone.
"""

import json
import random
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error, when
from pyspark.sql.types import DateType, StructField, StructType

from lakeprep.functions import versions
from lakeprep.functions.columns import column
from lakeprep.functions.conversions import select
from lakeprep.functions.schemas import as_schema, conform_to_schema
from lakeprep.session import settings, get_small_scan_settings
from lakeprep.sources import files
from lakeprep.sources.clustering import BUCKET, Clustering, bloom_filter_options
from lakeprep.vocabulary import DATE

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA_FILE = "_schema.json"
_TRUNCATED_MARKER = "_emptied"

# Opening a file costs more than writing a small one, so avoid coalescing many small date partitions
# into one task. Large writes are unaffected: their tasks are sized by the advisory partition size.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}

Dates = list[str | None]


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that run partition discovery in one wave of tasks, not one task per folder."""
    parallelism = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)
    }


def cluster_by(
    spark: SparkSession, path: str, key: str, buckets: int | None = None
) -> None:
    """Configure future writes to the zone to sort files by ``key`` and add Bloom filters.

    This enables data skipping on the key; see ``operators.lookup``. Existing files are unchanged
    until their date partition is rewritten or compacted.

    ``buckets`` splits each date by the key, which is worthwhile when a date fills at least that
    many files. The bucket count and bucket key can only be changed while the zone is empty.
    """
    current = Clustering.of(spark, path)
    requested = Clustering(key, current.buckets if buckets is None else buckets)
    if requested == current:
        return
    if (current.is_bucketed or requested.is_bucketed) and list_stored_dates(
        spark, path
    ):
        raise ValueError(f"{path} already has rows, so its buckets can't be changed")
    requested.note(spark, path)


def write_zone(rows: DataFrame, path: str, require: Column | None = None) -> None:
    """Overwrite the whole zone with ``rows``, dropping any date partitions not present in them.

    The write fails on the first row that doesn't satisfy the ``require`` condition.
    """
    spark = rows.sparkSession
    rebalanced_df = spread_by_part(rows, path)
    if require is not None:
        validation_error = raise_error(f"a row for {path} doesn't meet its condition")
        rebalanced_df = rebalanced_df.withColumn(
            DATE, when(require, col(DATE)).otherwise(validation_error)
        )
    clustering = Clustering.of(spark, path)
    storage_schema = versions.evolve_schema(None, rows.schema)
    output_df = versions.to_storage_columns(rebalanced_df, storage_schema)
    _write(output_df, path, "overwrite", partitionOverwriteMode="static")
    if clustering.key:
        clustering.note(spark, path)
    overwrite_stored_schema(spark, path, storage_schema)


def overwrite_date_partitions(arranged: DataFrame, path: str) -> None:
    """Overwrite the date partitions present in ``arranged``. The zone must not be bucketed."""
    if Clustering.of(arranged.sparkSession, path).is_bucketed:
        raise ValueError(
            f"{path} has buckets, so its dates must be replaced by rewrite_dates"
        )
    overwrite_parts(arranged, path)


def overwrite_parts(arranged: DataFrame, path: str) -> None:
    """Overwrite the partitions present in ``arranged``, writing one file per task per partition."""
    _write(
        _to_storage_schema(arranged, path),
        path,
        "overwrite",
        partitionOverwriteMode="dynamic",
    )


def truncate_date(spark: SparkSession, path: str, date: str | None) -> None:
    """Truncate one date partition, which ``overwrite_date_partitions`` cannot do."""
    truncate_partition(spark, path, _folder(date))


def truncate_partition(spark: SparkSession, path: str, part: str) -> None:
    """Truncate one partition and mark its date as possibly empty."""
    files.write_marker(
        spark, files.join(path, _TRUNCATED_MARKER, part.partition("/")[0]), ""
    )
    truncate_folder(spark, files.join(path, part))


def truncate_folder(spark: SparkSession, folder: str) -> None:
    """Delete all rows in a folder by overwriting it with an empty DataFrame."""
    empty_df = spark.range(0).withColumn(DATE, lit(None).cast("date"))
    _write(empty_df, folder, "overwrite", partitionOverwriteMode="static")


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows to the zone without rewriting existing files, even if the new types are wider."""
    _write(
        _to_storage_schema(spread_by_part(rows, path), path),
        path,
        "append",
        **_unique_attempt_options(),
    )


def append_unpartitioned(rows: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned Parquet table, such as a dimension table."""
    _write(rows.hint("rebalance"), path, "append", by=(), **_unique_attempt_options())


def rebalance_by_date(rows: DataFrame) -> DataFrame:
    """Rebalance rows so that each date spans few tasks, while letting Spark split skewed dates."""
    return rows.hint("rebalance", DATE)


def spread_by_part(rows: DataFrame, path: str) -> DataFrame:
    """Like ``rebalance_by_date``, but also by bucket if the zone at ``path`` is bucketed."""
    clustering = Clustering.of(rows.sparkSession, path)
    if not clustering.is_bucketed:
        return rebalance_by_date(rows)
    bucketed_df = rows.withColumn(BUCKET, clustering.bucket(rows))
    return bucketed_df.hint("rebalance", DATE, BUCKET).drop(BUCKET)


def read_zone(
    spark: SparkSession,
    path: str,
    if_missing: StructType | str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Read all rows of a zone. ``dt`` has the date type even if all its values are null.

    Fields with mixed JSON types are read as strings. If ``exact`` is set, they are read as variants
    that distinguish 5 from "5", which is required for jobs that write the rows back.

    If the zone doesn't exist, return an empty DataFrame with the ``if_missing`` schema, or raise
    ``FileNotFoundError`` if none is given.
    """
    return _read(spark, path, [path], if_missing, exact)


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a zone with exactly the fields of ``schema``. Values that can't be cast become null."""
    return conform_to_schema(read_zone(spark, path, exact=True), schema)


def read_dates(
    spark: SparkSession,
    path: str,
    dates: Dates,
    if_missing: StructType | str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Like ``read_zone``, but read only ``dates``, without listing files in other partitions."""
    requested_dates = set(dates)
    folders = [
        files.join(path, _folder(date))
        for date in _list_partition_dates(spark, path)
        if date in requested_dates
    ]
    return _read(spark, path, folders, if_missing, exact)


def read_partitions(spark: SparkSession, path: str, parts: list[str]) -> DataFrame:
    """Read the given existing partitions, with mixed-type fields as variants."""
    return _read(
        spark, path, [files.join(path, part) for part in parts], None, exact=True
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_schema(schema)
    ]
    return spark.range(1).filter(lit(False)).select(columns)


def list_stored_dates(spark: SparkSession, path: str) -> Dates:
    """List the dates that have data in the zone."""
    empty_dates = set(list_empty_dates(spark, path))
    return [
        date for date in _list_partition_dates(spark, path) if date not in empty_dates
    ]


def list_empty_dates(spark: SparkSession, path: str) -> Dates:
    """List the dates that were truncated and are still empty. Their folders still exist."""
    truncated_dates = _list_partition_dates(spark, files.join(path, _TRUNCATED_MARKER))
    return [
        date
        for date in truncated_dates
        if not any(_iter_nonempty_partitions(spark, path, _folder(date)))
    ]


def list_stored_partitions(spark: SparkSession, path: str, dates: Dates) -> list[str]:
    """List the non-empty partitions for ``dates``."""
    requested_dates = set(dates)
    folders = [
        _folder(date)
        for date in list_stored_dates(spark, path)
        if date in requested_dates
    ]
    if not Clustering.of(spark, path).is_bucketed:
        return folders
    return [
        part
        for folder in folders
        for part in _iter_nonempty_partitions(spark, path, folder)
    ]


def get_target_partitions(rows: DataFrame, path: str) -> list[str]:
    """Return the partitions that ``rows`` would be written to in the zone at ``path``."""
    clustering = Clustering.of(rows.sparkSession, path)
    if not clustering.is_bucketed:
        return list(map(_folder, get_distinct_dates(rows)))
    partitions_df = rows.select(
        col(DATE).cast("string"), clustering.bucket(rows)
    ).distinct()
    return [
        f"{_folder(date)}/{BUCKET}={bucket}" for date, bucket in partitions_df.collect()
    ]


def get_distinct_dates(rows: DataFrame, date: Column | None = None) -> Dates:
    """Collect the distinct values of the ``date`` expression, which defaults to ``dt``."""
    dates_df = rows.select((col(DATE) if date is None else date).alias(DATE)).distinct()
    return [day for (day,) in dates_df.select(col(DATE).cast("string")).collect()]


def is_in_dates(dates: Iterable[str | None]) -> Column:
    """Return a null-safe predicate that checks whether ``dt`` is in ``dates``."""
    partition_value = coalesce(col(DATE).cast("string"), lit(_NULL_PARTITION))
    return partition_value.isin([date or _NULL_PARTITION for date in dates])


def discover_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the zone's schema by merging the schemas in all its Parquet footers."""
    with settings(spark, listing_settings(spark)):
        rows = spark.read.option("mergeSchema", True).parquet(path)
    merged_schema = (
        rows.drop(BUCKET) if Clustering.of(spark, path).is_bucketed else rows
    ).schema
    if DATE not in merged_schema.names:
        raise ValueError(f"{path} isn't partitioned by {DATE}")
    return _move_date_last(merged_schema)


def zone_schema(
    spark: SparkSession, path: str, exact: bool = False
) -> StructType | None:
    """Return the zone's read schema, or ``None`` if nothing has been written to it."""
    storage_schema = stored_schema(spark, path)
    return (
        None
        if storage_schema is None
        else versions.to_read_schema(storage_schema, exact)
    )


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the storage schema that covers all the zone's files, or ``None`` if there isn't one."""
    schema_json = files.read_marker(spark, files.join(path, _SCHEMA_FILE))
    if schema_json:
        return StructType.fromJson(json.loads(schema_json))
    return discover_schema(spark, path) if list_stored_dates(spark, path) else None


def merge_stored_schema(
    spark: SparkSession, path: str, schema: StructType
) -> StructType:
    """Merge ``schema`` into the zone's storage schema, save any change and return the result."""
    existing_schema = stored_schema(spark, path)
    merged_schema = _move_date_last(versions.evolve_schema(existing_schema, schema))
    if merged_schema != existing_schema:
        overwrite_stored_schema(spark, path, merged_schema)
    return merged_schema


def overwrite_stored_schema(spark: SparkSession, path: str, stored: StructType) -> None:
    """Save ``stored`` as the zone's storage schema, replacing any existing one."""
    files.write_marker(
        spark, files.join(path, _SCHEMA_FILE), _move_date_last(stored).json()
    )


def _iter_nonempty_partitions(
    spark: SparkSession, path: str, folder: str
) -> Iterator[str]:
    """Yield the zone's non-empty partitions at or under ``folder``."""
    names = files.list_child_names(spark, files.join(path, folder))
    bucket_folders = [name for name in names if name.startswith(f"{BUCKET}=")]
    if any(name[0] not in "._" for name in set(names) - set(bucket_folders)):
        yield folder
    for name in bucket_folders:
        yield from _iter_nonempty_partitions(spark, path, f"{folder}/{name}")


def _to_storage_schema(rows: DataFrame, path: str) -> DataFrame:
    storage_schema = merge_stored_schema(rows.sparkSession, path, rows.schema)
    return versions.to_storage_columns(rows, storage_schema)


def _move_date_last(schema: StructType) -> StructType:
    fields = [field for field in schema.toNullable() if field.name != DATE]
    return StructType([*fields, StructField(DATE, DateType())])


def _list_partition_dates(spark: SparkSession, path: str) -> Dates:
    split_names = (name.partition("=") for name in files.list_child_names(spark, path))
    return [
        None if value == _NULL_PARTITION else value
        for key, _, value in split_names
        if key == DATE
    ]


def _folder(date: str | None) -> str:
    return f"{DATE}={date or _NULL_PARTITION}"


def _read(
    spark: SparkSession,
    path: str,
    folders: list[str],
    if_missing: StructType | str | None,
    exact: bool,
) -> DataFrame:
    storage_schema = stored_schema(spark, path)
    if storage_schema is None and if_missing is None:
        raise FileNotFoundError(f"there is no zone at {path}")
    read_schema = (
        if_missing
        if storage_schema is None
        else versions.to_read_schema(storage_schema, exact)
    )
    if storage_schema is None or not folders:
        return create_empty_df(spark, read_schema)
    can_read_directly = not versions.has_versions(
        storage_schema
    ) and read_schema == versions.to_read_schema(storage_schema)
    with settings(spark, listing_settings(spark)):
        reader = spark.read.schema(
            read_schema if can_read_directly else storage_schema
        ).option("basePath", path)
        rows = reader.parquet(*folders)
    if BUCKET not in map(str.lower, storage_schema.names):
        rows = rows.drop(BUCKET)
    return (
        rows
        if can_read_directly
        else select(rows, *versions.build_select_list(storage_schema, exact))
    )


def _unique_attempt_options() -> dict[str, str]:
    """Return options with a random attempt id, so a commit won't publish a killed job's files."""
    return {
        "mapreduce.job.application.attempt.id": str(
            random.SystemRandom().getrandbits(30)
        )
    }


def _write(
    rows: DataFrame, path: str, mode: str, by: tuple[str, ...] = (DATE,), **options: str
) -> None:
    clustering = Clustering.of(rows.sparkSession, path)
    if clustering.is_bucketed:
        rows = rows.withColumn(BUCKET, clustering.bucket(rows))
        by = (*by, BUCKET)
    if clustering.key and (
        key_field := versions.get_latest_column(rows.schema, clustering.key)
    ):
        rows = rows.sortWithinPartitions(*by, column(key_field.name))
        options |= bloom_filter_options(key_field.name)
    # Keep scan tasks small, as Spark can only split a skewed date along map task boundaries.
    with settings(
        rows.sparkSession, WRITE_SETTINGS | get_small_scan_settings(rows.sparkSession)
    ):
        rows.write.options(**options).parquet(
            path, mode=mode, partitionBy=list(by) or None
        )
