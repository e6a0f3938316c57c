"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* is its minimizer: the substring
with the smallest hash. Consecutive windows with the same anchor form a *piece*. Equal windows have
equal anchors, so pieces can be partitioned by anchor into collections of bounded size, with all
duplicates of a window in the same collection.

1. A single pass computes each piece's anchor, digest and location. Pieces whose anchor occurs only
   once cannot contain duplicates. The rest are deduplicated and weighted by occurrence count.
2. ``collection_bwt`` builds each collection's suffix array and longest common prefix (LCP) array
   over 8-byte symbols aligned to the anchor. Suffixes of equal windows are then adjacent, and a
   window is a duplicate if their weights sum to more than one.
3. Duplicate spans are joined back to every occurrence of their piece and removed from the texts.

To handle skew, pieces with a hot anchor (e.g. a footer that appears in many contexts) are
reprocessed with whole windows as anchors, which distributes them evenly. Pieces are identified by
128-bit BLAKE2 digests; all other comparisons use raw bytes.
"""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from lakeprep.functions.columns import column, prevent_filter_pushdown
from lakeprep.llm.batches import to_utf8_bytes, with_computed_columns
from lakeprep.llm.collection_bwt import build_suffix_array
from lakeprep.llm.text import pack_row, unpack_row
from lakeprep.operators.skew import join_lookup
from lakeprep.session import settings
from lakeprep.sources.scratch import materialize, materialized

SYMBOL_BYTES = 8
# An offset within a text chunk and a hash are packed into one 32-bit key.
_CHUNK_SIZE = 1 << 16
_PIECE_INT_FIELDS = ("start", "size", "lead", "times")
_PIECES_SCHEMA = f"pieces array<struct<anchor: long, digest: binary, {': int, '.join(_PIECE_INT_FIELDS)}: int>>"
_SPANS_SCHEMA = "digest binary, first long, last long"
# Each step's output is materialized, so later steps don't need its shuffle files.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These do not affect the result.

    Longer anchors prune more pieces but also generate more. An anchor with more than
    ``hot_pieces`` distinct pieces is treated as a hot key and split.
    """

    anchor_bytes: int = 64
    collection_bytes: int = 1 << 20
    hot_pieces: int = 1024


def remove_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return every row with its duplicate ``spans`` and the remaining text in ``kept``.

    A byte of the UTF-8 text is removed if it lies in a ``min_bytes`` substring that also occurs
    elsewhere in the same or another text, including overlapping occurrences. All occurrences are
    removed, so no tie-breaking is needed. Duplicates are detected in the input only, not in the
    remaining text. ``spans`` holds the ``start`` and exclusive ``end`` of each maximal run.
    ``kept`` is binary because a span may split a character; ``kept_text`` replaces such partial
    characters with U+FFFD.

    Null text is treated as empty. Identical rows count as duplicates, and ids may be null or
    non-unique. Texts are never truncated. Empty input produces empty output.
    """
    if not SYMBOL_BYTES <= min_bytes <= _CHUNK_SIZE // 2:
        raise ValueError(f"min_bytes must be from {SYMBOL_BYTES} to {_CHUNK_SIZE // 2}")
    layout = replace(layout, anchor_bytes=min(layout.anchor_bytes, min_bytes // 2))
    text = to_utf8_bytes(text_col)
    doc_key = struct(column(id_col).alias("id"), xxhash64(text).alias("check"))
    texts = docs.select(
        doc_key.alias("owner"), lit(1).alias("weight"), text.alias("text")
    )
    with settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF), ExitStack() as exit_stack:
        duplicate_spans = _find_duplicate_spans(texts, min_bytes, layout, exit_stack)
        spans = materialize(_merged(duplicate_spans), "spans")

    docs_with_spans = join_lookup(
        pack_row(docs, owner=doc_key), spans, ["owner"], "left"
    )
    full_text = coalesce(col("row")[text_col].cast("string"), lit("")).cast("binary")
    starts, ends = (
        coalesce(name, array().cast("array<int>")) for name in ("starts", "ends")
    )
    retained_segments = zip_with(
        array_prepend(ends, 0),
        array_append(starts, length("whole")),
        lambda start, end: substring("whole", start + 1, end - start).cast("string"),
    )
    output_cols = {
        "spans": zip_with(
            starts, ends, lambda s, e: struct(s.alias("start"), e.alias("end"))
        ),
        "kept": array_join(retained_segments, "").cast("binary"),
        "kept_text": array_join(transform(retained_segments, make_valid_utf8), ""),
    }
    deduplicated = docs_with_spans.withColumn(
        "whole", prevent_filter_pushdown(full_text)
    ).withColumns(output_cols)
    return unpack_row(deduplicated, **{name: col(name) for name in output_cols})


def split_into_pieces(
    text: bytes, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's start, end and anchor offset. Every window is in exactly one piece."""
    num_windows = len(text) - min_bytes + 1
    step = _CHUNK_SIZE - min_bytes + 1
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    prev_anchor = -1
    for offset in range(0, num_windows, step):
        chunk = np.frombuffer(text[offset : offset + _CHUNK_SIZE], np.uint8).astype(
            np.uint32
        )
        keys = _rolling_reduce(chunk, anchor_bytes, _combine_hashes) * np.uint32(
            0x9E3779B1
        )
        keys &= ~np.uint32(_CHUNK_SIZE - 1)
        keys |= np.arange(len(keys), dtype=np.uint32)
        min_keys = _rolling_reduce(
            keys, min_bytes - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
        )
        is_new = np.empty(len(min_keys), bool)
        is_new[0] = int(min_keys[0]) % _CHUNK_SIZE + offset != prev_anchor
        np.not_equal(min_keys[1:], min_keys[:-1], out=is_new[1:])
        boundaries = np.flatnonzero(is_new)
        prev_anchor = int(min_keys[-1]) % _CHUNK_SIZE + offset
        starts.append(boundaries + offset)
        anchors.append(min_keys[boundaries].astype(np.int64) % _CHUNK_SIZE + offset)
    starts = np.concatenate(starts)
    return (
        starts,
        np.append(starts, num_windows)[1:] + min_bytes - 1,
        np.concatenate(anchors),
    )


def find_duplicate_runs(
    pieces: list[bytes], left_pads: np.ndarray, weights: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the piece index and first and last window start of each run of duplicate windows.

    Each piece is left-padded by its ``left_pads`` bytes to align its anchor to a symbol boundary.
    A window is therefore the trailing bytes of one symbol followed by a prefix of a sorted suffix.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    # At least one byte of trailing padding prevents runs in adjacent pieces from merging.
    lengths = (left_pads + sizes) // SYMBOL_BYTES + 1
    pad_specs = zip(pieces, left_pads.tolist(), (lengths * SYMBOL_BYTES).tolist())
    padded = b"".join(
        (bytes(pad) + piece).ljust(size, b"\0") for piece, pad, size in pad_specs
    )
    symbols = np.frombuffer(padded, ">u8").astype(np.uint64)
    piece_offsets = np.cumsum(lengths) - lengths
    suffixes = build_suffix_array(symbols, lengths)

    suffix_starts = piece_offsets[suffixes.text] + suffixes.offset
    suffix_lengths = lengths[suffixes.text] - suffixes.offset
    # Extend the LCP of adjacent suffixes by the common leading bytes of the first mismatched symbol.
    current, previous = (
        symbols.take(starts + suffixes.lcp, mode="clip")
        for starts in (suffix_starts, np.roll(suffix_starts, 1))
    )
    unmatched_bytes = np.searchsorted(
        256 ** np.arange(8, dtype=np.uint64), current ^ previous, side="right"
    )
    both_exceed_lcp = (
        np.minimum(suffix_lengths, np.roll(suffix_lengths, 1)) > suffixes.lcp
    )
    lcp_bytes = suffixes.lcp * SYMBOL_BYTES + both_exceed_lcp * (
        SYMBOL_BYTES - unmatched_bytes
    )

    is_duplicate = np.zeros(len(padded), bool)
    position = suffixes.offset * SYMBOL_BYTES - left_pads[suffixes.text]
    remaining_bytes = sizes[suffixes.text] - min_bytes - position
    for shift in range(SYMBOL_BYTES):
        rows = np.flatnonzero((position >= shift) & (remaining_bytes >= -shift))
        interval = np.cumsum(lcp_bytes < min_bytes - shift)[rows]
        prefix = symbols[suffix_starts[rows] - 1] & np.uint64(256**shift - 1)
        order = np.lexsort((prefix, interval))
        rows = rows[order]
        interval = interval[order]
        prefix = prefix[order]
        window_ids = np.cumsum(
            (interval != np.roll(interval, 1)) | (prefix != np.roll(prefix, 1))
        )
        rows = rows[
            np.bincount(window_ids, weights[suffixes.text[rows]])[window_ids] > 1
        ]
        is_duplicate[suffix_starts[rows] * SYMBOL_BYTES - shift] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    piece_idx = (
        np.searchsorted(piece_offsets * SYMBOL_BYTES, run_starts, side="right") - 1
    )
    base_offsets = piece_offsets[piece_idx] * SYMBOL_BYTES + left_pads[piece_idx]
    return piece_idx, run_starts - base_offsets, run_ends - 1 - base_offsets


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, layout: PartitionConfig, exit_stack: ExitStack
) -> DataFrame:
    """Return ``owner``, ``start`` and ``end`` for runs of duplicate windows in weighted texts."""

    def materialize_scoped(df: DataFrame, label: str) -> DataFrame:
        return exit_stack.enter_context(materialized(df, label))

    with materialized(
        _locate_pieces(texts, min_bytes, layout.anchor_bytes), "pieces"
    ) as all_occurrences:
        duplicate_anchors = (
            all_occurrences.groupBy("anchor")
            .agg(F.sum("weight").alias("n"))
            .filter("n > 1")
        )
        # As in ``join_lookup``, a derived join key lets Spark split hot keys. Numbers sort faster.
        join_key = bitwise_not("anchor")
        occurrences = all_occurrences.join(
            duplicate_anchors.select(join_key.alias("key")),
            join_key == col("key"),
            "semi",
        )
        occurrences = materialize_scoped(occurrences, "places")
    pieces = materialize_scoped(_deduplicate_pieces(texts, occurrences), "copies")

    spans = []
    hot_anchors = (
        pieces.groupBy("anchor").count().filter(col("count") > layout.hot_pieces)
    )
    if (
        layout.anchor_bytes < min_bytes
        and not (hot_anchors := materialize_scoped(hot_anchors, "hot")).isEmpty()
    ):
        skewed_pieces = join_lookup(pieces, hot_anchors, ["anchor"], "semi")
        skewed_pieces = skewed_pieces.select(
            col("digest").alias("owner"), "weight", "text"
        )
        skewed_pieces = materialize_scoped(
            skewed_pieces.repartition("owner"), "crowded"
        )
        full_window_layout = replace(layout, anchor_bytes=min_bytes)
        skewed_spans = _find_duplicate_spans(
            skewed_pieces, min_bytes, full_window_layout, exit_stack
        )
        spans.append(skewed_spans.withColumnRenamed("owner", "digest"))
        pieces = join_lookup(pieces, hot_anchors, ["anchor"], "anti")
    regular_spans = _search_pieces(pieces, min_bytes, layout.collection_bytes)
    spans = materialize_scoped(
        regular_spans.unionByName(*spans) if spans else regular_spans, "repeats"
    )

    last_start = col("start") + (col("times") - 1) * (col("size") - min_bytes + 1)
    piece_offsets = occurrences.select(
        "owner", "digest", col("start").alias("first"), last_start.alias("last")
    )
    return join_lookup(piece_offsets, spans, ["digest"]).selectExpr(
        "owner", "CAST(first + start AS int) AS start", "CAST(last + end AS int) AS end"
    )


def _locate_pieces(texts: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Return one metadata row per piece of each text, without the piece's bytes.

    Consecutive identical pieces in periodic text, such as a line of dashes, are run-length encoded
    as one row with the repeat count in ``times``.
    """

    def extract_metadata(text: bytes) -> Iterator:
        starts, ends, anchors = split_into_pieces(text, min_bytes, anchor_bytes)
        pieces = (text[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
        digests, run_lengths = [], []
        for piece, group in groupby(pieces):
            digests.append(hashlib.blake2b(piece, digest_size=16).digest())
            run_lengths.append(sum(1 for _ in group))
        run_starts = np.cumsum([0, *run_lengths])[:-1]
        starts, ends, anchors = (
            starts[run_starts],
            ends[run_starts],
            anchors[run_starts],
        )
        anchor_offsets = anchors.tolist()
        yield b"".join(
            [
                xxhash.xxh3_64_digest(text[pos : pos + anchor_bytes])
                for pos in anchor_offsets
            ]
        )
        yield b"".join(digests)
        yield np.stack(
            [starts, ends - starts, (starts - anchors) % SYMBOL_BYTES, run_lengths]
        )

    def process_batch(batch: pa.Array) -> list[pa.Array]:
        anchors, digests, int_fields = zip(*map(extract_metadata, batch.to_pylist()))
        offsets = np.cumsum(
            [0, *(matrix.shape[1] for matrix in int_fields)], dtype=np.int32
        )
        buffers = [None, pa.py_buffer(b"".join(digests))]
        fields = {
            "anchor": np.frombuffer(b"".join(anchors), np.int64),
            "digest": pa.Array.from_buffers(pa.binary(16), offsets[-1], buffers).cast(
                pa.binary()
            ),
            **dict(zip(_PIECE_INT_FIELDS, np.hstack(int_fields).astype(np.int32))),
        }
        pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return [pa.ListArray.from_arrays(offsets, pieces)]

    with_pieces = with_computed_columns(
        texts, col("text"), _PIECES_SCHEMA, lambda: process_batch, ["owner", "weight"]
    )
    pieces = with_pieces.select("owner", "weight", inline("pieces"))
    return pieces.withColumn("weight", col("weight") * col("times"))


def _deduplicate_pieces(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct piece's total weight and its ``text``, taken from any one occurrence."""
    first_occurrence = F.min(struct("owner", "start", "size", "anchor", "lead")).alias(
        "place"
    )
    distinct_pieces = occurrences.groupBy("digest").agg(
        F.sum("weight").alias("weight"), first_occurrence
    )
    pieces_by_owner = distinct_pieces.groupBy("place.owner").agg(
        collect_list(struct("digest", "weight", "place")).alias("wanted")
    )
    joined = join_lookup(texts.select("owner", "text"), pieces_by_owner, ["owner"])
    piece_text = substring("text", col("place.start") + 1, col("place.size")).alias(
        "text"
    )
    exploded = joined.select("text", inline("wanted"))
    return exploded.select(
        "digest", "weight", "place.anchor", "place.lead", piece_text
    ).distinct()


def _search_pieces(
    pieces: DataFrame, min_bytes: int, collection_bytes: int
) -> DataFrame:
    def search_collection(collection: pa.Table) -> pa.Table:
        left_pads, weights = (
            collection[name].to_numpy() for name in ("lead", "weight")
        )
        piece_idx, *run_bounds = find_duplicate_runs(
            collection["text"].to_pylist(), left_pads, weights, min_bytes
        )
        return pa.table(
            [collection["digest"].take(piece_idx), *run_bounds],
            ["digest", "first", "last"],
        )

    num_collections = (
        pieces.agg(F.sum(length("text"))).first()[0] or 0
    ) // collection_bytes + 1
    bucketed = pieces.withColumn(
        "collection", pmod("anchor", lit(num_collections))
    ).drop("anchor")
    runs = bucketed.groupBy("collection").applyInArrow(search_collection, _SPANS_SCHEMA)
    return runs.select("digest", "first", col("last") + min_bytes).toDF(
        "digest", "start", "end"
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into ``starts`` and ``ends`` arrays per owner.

    Array sizes are bounded by the text length. No window belongs to two spans, so starts and ends
    can be sorted independently.
    """
    starts, ends = col("start"), col("end")

    def has_gap(end: Column, start: Column) -> Column:
        return coalesce(end < start, lit(True))

    sorted_bounds = (
        sort_array(collect_set(name)).alias(name) for name in ("start", "end")
    )
    return (
        spans.groupBy("owner")
        .agg(*sorted_bounds)
        .select(
            "owner",
            F.filter(starts, lambda start, i: has_gap(get(ends, i - 1), start)).alias(
                "starts"
            ),
            F.filter(ends, lambda end, i: has_gap(end, get(starts, i + 1))).alias(
                "ends"
            ),
        )
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining windows of doubling width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width = current_width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray, width: int) -> np.ndarray:
    combined = first * np.uint32(0x2545F491 * (2 * width + 1) % 2**32)
    combined += second
    return combined
