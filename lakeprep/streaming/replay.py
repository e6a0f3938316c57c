"""Backfill a streaming job from a stored table."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeprep.streaming.runner import read_parquet_stream

DEFAULT_BATCH_COUNT = 3

StartedQueries = StreamingQuery | Sequence[StreamingQuery]


def deliveries(
    df: DataFrame, order_col: Column, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive ranges of ``order_col``, a non-null number."""
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return [df]
    boundaries = [
        min_value + (max_value - min_value) * step // num_batches
        for step in range(1, num_batches)
    ]
    batches = []
    for low, high in pairwise([None, *boundaries, None]):
        batch = df if low is None else df.filter(order_col > low)
        batches.append(batch if high is None else batch.filter(order_col <= high))
    return batches


def await_termination(started_queries: StartedQueries) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop the rest and raise."""
    queries = (
        [started_queries]
        if isinstance(started_queries, StreamingQuery)
        else started_queries
    )
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    df: DataFrame,
    order_col: Column,
    input_path: str,
    start_job: Callable[[DataFrame], StartedQueries],
    num_batches: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Append batches of ``df`` to ``input_path`` in ``order_col`` order, running the job on each.

    ``start_job`` receives a stream over ``input_path``. It is called again for each batch, so the
    job resumes from its checkpoint as it would after any restart.
    """
    for batch in deliveries(df, order_col, num_batches):
        batch.write.mode("append").parquet(input_path)
        await_termination(
            start_job(read_parquet_stream(df.sparkSession, input_path, df.schema))
        )
