"""Apply NumPy functions to a column in size-bounded Arrow batches."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import lakeprep.llm
from lakeprep.functions.columns import column
from lakeprep.llm.text import text_or_empty

# Pickle task code by value, so executors need the dependencies installed but not this library.
cloudpickle.register_pickle_by_value(lakeprep.llm)

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

BatchFunction = Callable[[pa.Array], Sequence[pa.Array]]


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text_col).cast("binary")


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class, which a plain broadcast pickles only by reference."""

    class ByValue:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(ByValue())


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose last column holds about ``SLICE_BYTES``.

    Larger values are never split, so memory use scales with the longest text, not the batch size.
    """
    for batch in batches:
        values = batch.columns[-1]
        is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
        lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
        weights = (
            lengths.fill_null(0).to_numpy().astype(np.int64) + SLICE_BYTES // SLICE_ROWS
        )
        starts = np.flatnonzero(np.diff(np.cumsum(weights) // SLICE_BYTES, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    fields_ddl: str,
    setup: Callable[[], BatchFunction],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus new fields computed from ``source``.

    ``setup`` runs once per task and returns a function that maps a slice of the source to one
    array per field in ``fields_ddl``. Columns that aren't kept never leave the JVM.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    keep_cols = df.columns if keep is None else keep
    passthrough_df = df.select(
        *(column(name) for name in keep_cols if name.lower() not in added_schema.names)
    )
    schema = StructType([*passthrough_df.schema.fields, *added_schema.fields])
    output_cols = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in slice_batches(batches):
            compute = compute or setup()
            *passthrough, values = batch.columns
            yield pa.RecordBatch.from_arrays(
                [*passthrough, *compute(values)], output_cols
            )
        # Workers are reused, and only the cyclic GC frees a ``BoundedCache`` of a bound method.
        del compute
        gc.collect()
        pa.default_memory_pool().release_unused()

    input_df = df.select(*map(column, passthrough_df.columns), source)
    return input_df.toDF(*(f"c{n}" for n in range(len(input_df.columns)))).mapInArrow(
        process_partition, schema
    )


def computed(
    source: Column, data_type: str, setup: Callable[[], BatchFunction]
) -> Column:
    """Compute a single column like ``with_computed_columns``; only ``source`` leaves the JVM."""

    @arrow_udf(data_type)
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = setup()
        for batch in slice_batches(
            pa.record_batch([values], ["source"]) for values in arrays
        ):
            yield from compute(batch["source"])
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    return run.asNondeterministic()(source)


class BoundedCache(dict):
    """A memoization cache for ``compute`` that is cleared whenever it would exceed ``limit``."""

    def __init__(self, compute: Callable, limit: int = 200_000):
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value
