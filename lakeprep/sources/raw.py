"""Readers and writers for the raw zone: unmodified JSON text with no declared schema."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from itertools import chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat,
    lit,
    pmod,
    regexp_replace,
    struct,
    substring,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakeprep.functions.columns import column, to_safe_folder_name
from lakeprep.functions.json_text import is_blank, to_json_text
from lakeprep.operators.parsing import parse_lines
from lakeprep.operators.skew import join_lookup
from lakeprep.session import settings, get_small_scan_settings
from lakeprep.sources import files
from lakeprep.sources.scratch import cached, materialized
from lakeprep.sources.zones import WRITE_SETTINGS, listing_settings
from lakeprep.vocabulary import RAW_FILE

# Spark's default open cost of 4 MB per file would pack only a few small uploads into each task.
_READ_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}
# Above this many files per task, reopening the files costs more than caching their lines.
_MANY_FILES_THRESHOLD = 100

LINES_PER_FILE = 50_000

# Gzip is widely supported but not splittable, so cap the number of lines per file.
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": str(LINES_PER_FILE),
}
_NAME_BUCKETS = 1 << 14


class NoInputError(FileNotFoundError):
    """Raised when the input is missing or empty, as continuing would wipe a downstream zone."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at or under ``path`` into a single ``line`` column."""
    return read_text(spark, path).toDF("line")


@contextmanager
def opened_lines(
    spark: SparkSession, path: str, repeatedly: bool
) -> Iterator[DataFrame]:
    """Yield the result of ``read_lines`` under settings that pack small files into fewer tasks.

    If ``repeatedly`` is set and there are many small files, cache the lines to avoid reopening them.
    """
    with settings(spark, get_small_scan_settings(spark) | _READ_SETTINGS):
        lines_df = read_lines(spark, path)
        # Count the files in the JVM, as PySpark would fetch their names one by one.
        should_cache = repeatedly and (
            len(lines_df._jdf.inputFiles())
            > _MANY_FILES_THRESHOLD * lines_df.rdd.getNumPartitions()
        )
        with cached(lines_df) if should_cache else nullcontext():
            yield lines_df


def require_lines(lines_df: DataFrame, source_name: str) -> None:
    """Raise ``NoInputError`` if there are no non-blank lines."""
    if lines_df.filter(~is_blank(F.col("line"))).isEmpty():
        raise NoInputError(f"{source_name} has no lines")


def read_raw(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    declared: StructType | str | None = None,
) -> DataFrame:
    """Parse all JSON Lines files at or under ``path`` into one row per non-blank line.

    If ``schema`` is omitted, it is inferred in an extra full scan, as sampling would miss rare
    fields. The ``declared`` fields, such as a known event time field, are then added to it.
    """
    lines_df = read_lines(spark, path)
    require_lines(lines_df, path)
    return parse_lines(lines_df, schema, declared)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the relative name, ``size`` and ``modified`` time of each non-empty file under ``path``.

    No file is opened.
    """
    _require_path_exists(spark, path)
    with settings(spark, listing_settings(spark)):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    metadata_df = files_df.select(
        _relative_name(spark, path), "length", "modificationTime"
    )
    return metadata_df.toDF(RAW_FILE, "size", "modified")


def read_listed_files(files_df: DataFrame, path: str) -> DataFrame:
    """Read each ``line`` and its file name from a subset of the ``list_files`` result for ``path``.

    Regardless of the file count, the scan filters only on a modification time range and on hash
    buckets of the file names. Pruned files are never opened, and a semi join drops false positives.
    """
    spark = files_df.sparkSession
    relative_name = _relative_name(spark, path)
    modified_at = F.col("_metadata.file_modification_time")

    def hash_bucket(col: Column) -> Column:
        return pmod(xxhash64(col), lit(_NAME_BUCKETS)).cast("int")

    modified_micros = unix_micros("modified")
    min_micros, max_micros, bucket_ids = files_df.agg(
        F.min(modified_micros),
        F.max(modified_micros),
        collect_set(hash_bucket(F.col(RAW_FILE))),
    ).first()
    bucket_mask = bytearray(_NAME_BUCKETS)
    for bucket_id in bucket_ids:
        bucket_mask[bucket_id] = 1
    in_bucket = substring(
        lit(bytes(bucket_mask)), hash_bucket(relative_name) + 1, 1
    ) == lit(b"\x01")
    candidates_df = read_text(spark, path).filter(
        unix_micros(modified_at).between(min_micros, max_micros) & in_bucket
    )
    lines_df = candidates_df.select(relative_name, "value").toDF(RAW_FILE, "line")
    return join_lookup(lines_df, files_df.select(RAW_FILE), [RAW_FILE], "semi")


def to_json_lines(df: DataFrame, keep_nulls: bool = True) -> DataFrame:
    """Serialize each row to JSON in a single ``line`` column.

    Null fields are written by default. Otherwise an all-null column would be missing from the
    inferred schema, even if it is the dataset's event time or grouping column.
    """
    row_struct = struct(*map(column, df.columns))
    return df.select(to_json_text(row_struct, keep_nulls).alias("line"))


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column unchanged to ``path``, overwriting any existing dataset.

    The files are compressed with gzip, as plain JSON is many times larger than the data it encodes.
    """
    lines_df.select("line").write.options(**_GZIP_WRITE_OPTIONS).mode("overwrite").text(
        path
    )


def write_raw(df: DataFrame, path: str, keep_nulls: bool = True) -> None:
    """Write ``df`` to ``path`` as JSON Lines, overwriting any existing dataset."""
    write_lines(to_json_lines(df, keep_nulls), path)


def write_lines_by_key(lines_df: DataFrame, path: str, key: str) -> None:
    """Write lines partitioned by ``key``, overwriting only the partitions present in the input.

    A null line represents an empty file, which still overwrites the key's existing data.
    """
    writer = _repartition_by_key(lines_df, key).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    with settings(lines_df.sparkSession, WRITE_SETTINGS):
        writer.mode("overwrite").partitionBy("key").text(path)


def write_many_keys(
    keys_df: DataFrame, get_lines: Callable[[DataFrame], DataFrame], path: str, key: str
) -> None:
    """Like ``write_lines_by_key``, for many keys. ``get_lines`` maps a subset of keys to its lines.

    On a mounted file system, Spark's writer spawns several processes per key, and the driver then
    commits the partitions serially. That writer is only needed for existing keys, to delete their
    old files. New keys are written directly by the tasks, and each file appears atomically. The
    call is safe to retry after a failure: partially written keys are overwritten.
    """
    spark = keys_df.sparkSession
    root_uri = files.to_uri(spark, path)
    if not root_uri.startswith("file:"):
        write_lines_by_key(get_lines(keys_df), path, key)
        return
    files.make_folder(spark, path)
    with materialized(_flag_new_keys(keys_df, root_uri, key), "keys") as flagged_df:
        new_keys_df = flagged_df.filter("_is_new")
        existing_keys_df = flagged_df.filter("NOT _is_new")
        if not new_keys_df.isEmpty():
            _write_new_keys(get_lines(new_keys_df.drop("_is_new")), root_uri, key)
        if not existing_keys_df.isEmpty():
            write_lines_by_key(get_lines(existing_keys_df.drop("_is_new")), path, key)


def key_folder(path: str, folder_name: str) -> str:
    """Return the path where ``write_lines_by_key`` writes a key, given its ``to_safe_folder_name``."""
    return files.join(path, f"key={folder_name}")


def write_files(lines_df: DataFrame, path: str, order: str) -> None:
    """Write each ``line`` to the file named in its row, overwriting existing files in place.

    This mimics an upload tool. Spark's writers choose their own file names, so tasks write through
    Arrow's file system API instead, with one stream per file, sorted by the ``order`` column.
    Names are relative to ``path``; use ``file_name`` to build safe ones. Nulls become blank lines.
    """
    files.make_folder(lines_df.sparkSession, path)
    root_uri = files.to_uri(lines_df.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(root_uri)
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for name, file_rows in groupby(rows, lambda row: row[0]):
            if any(not segment or segment[0] in "._" for segment in name.split("/")):
                raise ValueError(
                    f"no part of {name!r} may be empty or start with '.' or '_'"
                )
            fs.create_dir(f"{root_path}/{name}".rpartition("/")[0])
            with fs.open_output_stream(
                f"{root_path}/{name}", buffer_size=1 << 16
            ) as file:
                for _, line in file_rows:
                    file.write((line or b"") + b"\n")
        yield from ()

    sorted_df = lines_df.repartition(RAW_FILE).sortWithinPartitions(RAW_FILE, order)
    sink_df = sorted_df.select(RAW_FILE, F.col("line").cast("binary")).mapInArrow(
        write_partition, "none int"
    )
    sink_df.write.format("noop").mode("append").save()


def file_name(key: Column) -> Column:
    """Build a safe relative file name for an object key, in a subfolder named after its prefix."""
    prefix = regexp_replace(key, r"/?[^/]*\z", "")
    return concat(
        to_safe_folder_name(prefix), lit("/"), to_safe_folder_name(key), lit(".json")
    )


def read_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read all files at or under ``path`` with Spark's text source."""
    _require_path_exists(spark, path)
    with settings(spark, listing_settings(spark)):
        return spark.read.options(recursiveFileLookup=True, **options).text(path)


def _repartition_by_key(lines_df: DataFrame, key: str) -> DataFrame:
    """Select ``line`` and its folder name as ``key``, and rebalance by it, splitting skewed keys."""
    keyed_df = lines_df.select(
        to_safe_folder_name(F.col(key)).alias("key"),
        coalesce("line", lit("")).alias("line"),
    )
    return keyed_df.hint("rebalance", "key")


def _flag_new_keys(keys_df: DataFrame, root_uri: str, key: str) -> DataFrame:
    """Add ``_is_new``, true for non-null keys with no folder yet, without listing any directory."""

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            names = batch["_folder"].to_pylist()
            file_infos = fs.get_file_info([f"{root_path}/key={name}" for name in names])
            is_new = [
                bool(name) and info.type == FileType.NotFound
                for name, info in zip(names, file_infos)
            ]
            yield batch.drop_columns("_folder").append_column(
                "_is_new", pa.array(is_new, "bool")
            )

    schema = StructType(list(keys_df.schema)).add("_is_new", "boolean")
    return keys_df.withColumn("_folder", to_safe_folder_name(F.col(key))).mapInArrow(
        flag_batches, schema
    )


def _write_new_keys(lines_df: DataFrame, root_uri: str, key: str) -> None:
    """Write the lines for keys that have no folder yet. A retried task overwrites the same files."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(root_uri)
        task_context = TaskContext.get()
        part_file = f"part-{task_context.partitionId():05}.txt"
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for name, key_rows in groupby(rows, lambda row: row[0]):
            key_path = f"{root_path}/key={name}"
            temp_path = f"{key_path}/.{part_file}.{task_context.taskAttemptId()}"
            fs.create_dir(key_path)
            with fs.open_output_stream(temp_path, buffer_size=1 << 16) as file:
                for _, line in key_rows:
                    file.write(line + b"\n")
            fs.move(temp_path, f"{key_path}/{part_file}")
        yield from ()

    sorted_df = _repartition_by_key(lines_df, key).sortWithinPartitions("key")
    sink_df = sorted_df.select("key", F.col("line").cast("binary")).mapInArrow(
        write_partition, "none int"
    )
    sink_df.write.format("noop").mode("append").save()


def _require_path_exists(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise NoInputError(f"{path} doesn't exist")


def _relative_name(spark: SparkSession, path: str) -> Column:
    """Return the scanned file's URI relative to ``path``, which is stable if the lake is moved."""
    depth = sum(map(bool, files.qualify_path(spark, path).split("/")))
    return regexp_replace("_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", "")
