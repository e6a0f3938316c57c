"""Parallel byte-range reader for files that each contain a single JSON array of any size.

Spark's text source splits a file into ranges at closing braces. Whether a comma in a range
separates two elements depends on the quotes and brackets in all preceding ranges, so the reader
makes two passes:

1. Summarize each range for both cases, starting inside or outside a string: whether it toggles
   that state, its net change in nesting depth, and the number of commas at the minimum comma
   depth. Prefix sums over these summaries give each range its initial string state, depth and
   element position.
2. Replace some of the top-level commas in each range with ``][``. This splits the file into small
   subarrays, which are parsed like any other array. Only elements that span a range boundary are
   shuffled for reassembly.

A non-splittable compressed file is a single range, streamed by one task.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    left,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from lakeprep.functions.columns import matches
from lakeprep.operators.arrays import find_rejected_bodies, split_arrays
from lakeprep.operators.parsing import parse_lines
from lakeprep.operators.skew import join_lookup
from lakeprep.session import settings, register_pickle_by_value
from lakeprep.sources.raw import read_text
from lakeprep.sources.scratch import materialize
from lakeprep.vocabulary import INGEST_ID_PREFIX

register_pickle_by_value(__name__)

RANGE_BYTES = 64 * 1024 * 1024

_SCAN_CASE_TYPE = "struct<change: long, least: long, commas: long>"
_RANGE_SUMMARY_SCHEMA = f"""file string, size long, start long, bytes long, opening string, flips long,
    cases array<{_SCAN_CASE_TYPE}>"""
_FRAGMENT_SCHEMA = (
    "file string, position long, start long, is_whole boolean, text binary"
)

_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(int) - np.isin(
    np.arange(256), list(b"]}")
)


def read_json_array(
    spark: SparkSession, path: str, id_prefix: str = INGEST_ID_PREFIX
) -> DataFrame:
    """Read the JSON array files at or under ``path`` into one typed row per object."""
    return parse_lines(scan_arrays(spark, path, id_prefix)[0].select("line"))


def scan_arrays(
    spark: SparkSession,
    path: str,
    id_prefix: str = INGEST_ID_PREFIX,
    range_bytes: int = RANGE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Scan the files at or under ``path`` and return their objects and the rejected files.

    Each object has a ``file``, an array ``position`` and a ``line``, as from ``split_arrays``. A
    file that isn't one complete array of objects yields none and is rejected with a ``reason``.
    ``range_bytes`` caps how much of a file one task reads and doesn't affect the result.
    """
    # Both passes must see the same ranges, even if executors are added or removed between them.
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(range_bytes),
        "spark.sql.files.openCostInBytes": str(range_bytes // 32),
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
    }
    with settings(spark, split_conf):
        fragments = read_text(spark, path, lineSep="}").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_size AS size",
            "_metadata.file_block_start AS start",
            "CAST(value AS binary) AS text",
        )
        ranges = materialize(
            _with_states(
                fragments.mapInArrow(_summarize_ranges, _RANGE_SUMMARY_SCHEMA)
            ),
            "ranges",
        )
        subarrays = materialize(_assemble_subarrays(fragments, ranges), "arrays")

    is_missing_element = matches(col("body"), r"\s*\[\s*\]\s*") & ~(
        col("is_last") & (col("first") == 0)
    )
    errors = (
        ranges.select("file", "reason")
        .union(find_rejected_bodies(subarrays).select("file", "reason"))
        .union(subarrays.filter(is_missing_element).select("file", lit("malformed")))
    )
    rejected_files = (
        errors.dropna().groupBy("file").agg(F.min("reason").alias("reason"))
    )
    rejected_files = materialize(rejected_files, "rejected")
    valid_subarrays = join_lookup(subarrays, rejected_files, ["file"], "anti")
    objects = split_arrays(valid_subarrays, id_prefix, first_position=col("first"))
    return objects.select("file", "position", "line"), rejected_files


def _with_states(summaries: DataFrame) -> DataFrame:
    """Compute each range's initial parser state, and a ``reason`` if its file can't be one array.

    Each window partition holds only one small row per range of a file.
    """
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    active_case = col("cases")[col("in_string").cast("int")]
    separator_count = when(
        col("depth") + active_case["least"] == 1, active_case["commas"]
    )
    opening = F.min(when(col("opening") != "", struct("start", "opening"))).over(
        file_window
    )
    # Each fragment is counted with a trailing brace, so a valid file ends with one extra brace.
    is_closed = (F.sum("flips").over(file_window) % 2 == 0) & (
        F.sum(active_case["change"]).over(file_window) == -1
    )
    is_closed &= F.sum("bytes").over(file_window) != col("size")
    reason = when(opening.isNull(), "empty").when(
        opening["opening"] == "{", "not_an_array"
    )
    return (
        summaries.withColumn("in_string", sum_preceding(col("flips")) % 2)
        .withColumn("depth", sum_preceding(active_case["change"]))
        .withColumn("position", sum_preceding(separator_count))
        .withColumn(
            "reason", reason.when((opening["opening"] != "[") | ~is_closed, "malformed")
        )
        .select("file", "start", "in_string", "depth", "position", "reason")
    )


def _assemble_subarrays(fragments: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each subarray's ``body``, ``first`` element position and ``is_last`` flag."""
    # Only ranges after a file's first need a state. Collecting them is safe because the driver
    # already tracks a task for each.
    state_rows = ranges.filter("start > 0 AND reason IS NULL").drop("reason").collect()
    broadcast_states = fragments.sparkSession.sparkContext.broadcast(
        {row[:2]: row[2:] for row in state_rows}
    )

    def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, _, start), chunks in _read_ranges(batches):
            if state := (
                broadcast_states.value.get((file, start)) if start else (0, 0, 0)
            ):
                for position, is_whole, text in _split_range(
                    chunks, start == 0, *state
                ):
                    row = {
                        "position": position,
                        "start": start,
                        "is_whole": is_whole,
                        "text": text,
                    }
                    yield pa.RecordBatch.from_pylist([{"file": file} | row])

    segments = materialize(
        fragments.mapInArrow(split_ranges, _FRAGMENT_SCHEMA), "pieces"
    )
    segments = segments.withColumn("text", col("text").cast("string"))
    concatenated_text = array_join(
        sort_array(collect_list(struct("start", "text")))["text"], ""
    )
    reassembled_df = (
        segments.filter("NOT is_whole")
        .groupBy("file", "position")
        .agg(concatenated_text)
    )
    text = col("text")
    is_last = col("text").endswith("}")
    return (
        segments.filter("is_whole")
        .select("file", "position", "text")
        .union(reassembled_df)
        .select(
            "file",
            col("position").alias("first"),
            is_last.alias("is_last"),
            when(is_last, left(text, length(text) - 1)).otherwise(text).alias("body"),
        )
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield ``((file, size, start), byte chunks)`` for each range in a task."""

    def iter_chunks() -> Iterator[tuple[tuple, bytes]]:
        for batch in filter(len, batches):
            key_changes = (
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "start")
            )
            boundaries = [
                0,
                *(pc.indices_nonzero(pc.or_(*key_changes)).to_numpy() + 1).tolist(),
            ]
            for first, end in zip(boundaries, [*boundaries[1:], len(batch)]):
                key = tuple(
                    batch[name][first].as_py() for name in ("file", "size", "start")
                )
                yield key, b"}".join(batch["text"][first:end].to_pylist()) + b"}"

    for key, group in groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield key, (text for _, text in group)


def _scan_chunk(
    chunk: bytes, in_string: int, depth: int
) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Return the offsets and depths of unquoted commas, and the final string state and depth.

    Every chunk ends in a brace, so an escape sequence never spans two chunks.
    """
    data = np.frombuffer(chunk.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
    tokens = data[offsets]
    quoted = (np.cumsum(tokens == ord('"')) + in_string) % 2
    depths = np.cumsum(_DEPTH_DELTA[tokens] * (1 - quoted)) + depth
    is_comma = (tokens == ord(",")) & (quoted == 0)
    return offsets[is_comma], depths[is_comma], int(quoted[-1]), int(depths[-1])


def _summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, size, start), chunks in _read_ranges(batches):
        byte_count, opening, states = 0, b"", [0, 1]
        cases = [{"change": 0, "least": 2**62, "commas": 0} for _ in states]
        for chunk in chunks:
            byte_count = byte_count + len(chunk)
            opening = opening or chunk.lstrip()[:-1][:1]
            for i, case in enumerate(cases):
                _, depths, states[i], depth_change = _scan_chunk(
                    chunk, states[i], case["change"]
                )
                min_depth = int(depths.min(initial=case["least"]))
                comma_count = case["commas"] * (min_depth == case["least"]) + int(
                    (depths == min_depth).sum()
                )
                case |= {
                    "change": depth_change,
                    "least": min_depth,
                    "commas": comma_count,
                }
        cases_type = pa.list_(pa.struct([(name, pa.int64()) for name in cases[0]]))
        values = [
            [file],
            [size],
            [start],
            [byte_count],
            [opening.decode("latin-1")],
            [states[0]],
        ]
        names = ["file", "size", "start", "bytes", "opening", "flips", "cases"]
        yield pa.record_batch([*values, pa.array([cases], cases_type)], names)


def _split_range(
    chunks: Iterator[bytes],
    is_first_range: bool,
    in_string: int,
    depth: int,
    position: int,
) -> Iterator[tuple[int, bool, bytes]]:
    """Split a range into subarrays, yielding ``(first position, is_whole, text)`` for each."""
    pending, is_whole = [], is_first_range
    for chunk in chunks:
        offsets, depths, in_string, depth = _scan_chunk(chunk, in_string, depth)
        separators = offsets[depths == 1].tolist()
        cursor = 0
        prev_count = 0
        for count in sorted({1, len(separators)}) if separators else []:
            split_offset = separators[count - 1]
            yield position, is_whole, b"".join(
                [*pending, chunk[cursor:split_offset], b"]"]
            )
            position = position + count - prev_count
            prev_count = count
            cursor = split_offset + 1
            pending, is_whole = [b"["], True
        pending.append(chunk[cursor:])
    yield position, False, b"".join(pending)
