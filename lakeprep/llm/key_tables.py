"""Count keys across a corpus and sum lookup table values over each text's keys.

Keys are words or byte sequences encoded as 64-bit integers. Key tables grow with the corpus, so
only a bounded *head* of the most frequent keys is broadcast, and the remaining *tail* is joined.
The head size doesn't affect the result; it only keeps hot keys out of the shuffle.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from lakeprep.functions.columns import column
from lakeprep.llm.batches import (
    BatchFunction,
    slice_batches,
    to_utf8_bytes,
    with_computed_columns,
)
from lakeprep.llm.text import pack_row, unpack_row
from lakeprep.operators.skew import join_lookup
from lakeprep.sources.scratch import materialize

# Maps texts to their concatenated keys and per-text key counts. Each text has at least one key.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

HEAD_KEYS = 500_000
_PENDING_KEYS = 4_000_000


@dataclass(frozen=True)
class KeyTable:
    """A key extractor and its lookup table of ``key``, ``total``, ``trained`` and ``value``."""

    keys_of: KeyExtractor
    table: DataFrame


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_training: Column, text_col: str
) -> DataFrame:
    """Count occurrences of each ``key`` in all rows (``total``) and training rows (``trained``)."""

    def flush_buffer(buffer: list[np.ndarray], is_train: bool) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        buffer.clear()
        return pa.record_batch(
            [keys, counts, counts * is_train], ["key", "total", "trained"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {True: [], False: []}
        for batch in slice_batches(batches):
            keys, lengths = extract_keys(batch["text"].to_pylist())
            train_mask = np.repeat(
                batch["learns"].to_numpy(zero_copy_only=False), lengths
            )
            for is_train, buffer in buffers.items():
                buffer.append(keys[train_mask == is_train])
                if sum(map(len, buffer)) >= _PENDING_KEYS:
                    yield flush_buffer(buffer, is_train)
        yield from (
            flush_buffer(buffer, is_train)
            for is_train, buffer in buffers.items()
            if buffer
        )

    texts_df = docs.select(
        is_training.eqNullSafe(True).alias("learns"),
        to_utf8_bytes(text_col).alias("text"),
    )
    partial_df = texts_df.mapInArrow(
        count_partition, "key long, total long, trained long"
    )
    sums = (F.sum(name).alias(name) for name in ("total", "trained"))
    return materialize(partial_df.groupBy("key").agg(*sums), "counts")


def sum_over_keys(
    docs: DataFrame,
    tables: Mapping[str, KeyTable],
    text_col: str,
    keep_cols: list[str],
    max_head_keys: int = HEAD_KEYS,
) -> DataFrame:
    """Return ``keep_cols`` for every row, plus one struct column named after each table.

    Each struct holds the text's key count (``keys``), how many were seen in training (``known``),
    and the ``sum`` of their values. The tables must contain every key in the texts.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    heads = [
        (table.keys_of, broadcast(_collect_frequent_keys(table, max_head_keys)))
        for table in tables.values()
    ]

    def make_batch_function() -> BatchFunction:
        aggregators = [
            _make_key_aggregator(extract_keys, *head.value)
            for extract_keys, head in heads
        ]
        return lambda texts: [aggregate(texts.to_pylist()) for aggregate in aggregators]

    struct_type = "struct<keys: long, known: long, sum: double, tail: array<long>>"
    schema = ", ".join(f"{name} {struct_type}" for name in tables)
    df = pack_row(docs, text=to_utf8_bytes(text_col))
    df = df.withColumn(
        "row", struct(*(col("row")[name].alias(name) for name in keep_cols))
    )
    partial_df = with_computed_columns(
        df, col("text"), schema, make_batch_function, ["row"]
    )
    partial_df = materialize(
        partial_df.withColumn("n", monotonically_increasing_id()), "partial"
    )

    result_df, output_cols = partial_df, {}
    for name, key_table in tables.items():
        head_stats = column(name)
        tail_df = partial_df.select("n", explode(head_stats["tail"]).alias("key"))
        agg_exprs = count_if(col("trained") > 0).alias("known"), F.sum("value").alias(
            "sum"
        )
        tail_stats = join_lookup(tail_df, key_table.table, ["key"]).groupBy("n")
        tail_stats = tail_stats.agg(struct(*agg_exprs).alias(f"{name}_rest"))
        result_df = result_df.join(tail_stats, "n", "left")
        totals = (
            (head_stats[field] + coalesce(col(f"{name}_rest")[field], lit(0))).alias(
                field
            )
            for field in ("known", "sum")
        )
        output_cols[name] = struct(head_stats["keys"].alias("keys"), *totals)
    return unpack_row(result_df, **output_cols)


def _collect_frequent_keys(
    key_table: KeyTable, max_keys: int
) -> tuple[np.ndarray, ...]:
    """Collect up to ``max_keys`` of the most frequent keys, in whole log2 frequency buckets."""
    bucket = floor(log2("total")).alias("tier")
    buckets = key_table.table.groupBy(bucket).count().collect()
    cutoffs = [
        b
        for b, _ in buckets
        if sum(count for other, count in buckets if other >= b) <= max_keys
    ]
    head = key_table.table.where(bucket >= min(cutoffs, default=64))
    head = head.select("key", col("trained") > 0, "value").toArrow()
    return tuple(values.to_numpy() for values in head.columns)


def _make_key_aggregator(
    extract_keys: KeyExtractor,
    head: np.ndarray,
    is_known: np.ndarray,
    values: np.ndarray,
) -> Callable:
    get_indices = pd.Index(head).get_indexer
    # Keys missing from the head get index -1, so append a sentinel that contributes nothing.
    is_known, values = np.append(is_known, False), np.append(values, 0.0)

    def aggregate(texts: list[bytes]) -> pa.StructArray:
        keys, lengths = extract_keys(texts)
        indices = get_indices(keys)
        starts = np.cumsum(lengths) - lengths
        tail_positions = np.flatnonzero(indices < 0)
        offsets = np.searchsorted(tail_positions, np.append(starts, len(keys))).astype(
            np.int32
        )
        fields = {
            "keys": lengths,
            "known": np.add.reduceat(is_known[indices], starts, dtype=np.int64),
            "sum": np.add.reduceat(values[indices], starts),
            "tail": pa.ListArray.from_arrays(offsets, keys[tail_positions]),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return aggregate
