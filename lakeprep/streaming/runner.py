"""Shared helpers for starting streaming queries.

Every job takes a trigger interval: a processing-time interval such as ``"1 minute"`` keeps it
running, and ``None`` makes it process all available data and stop.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from lakeprep.session import settings
from lakeprep.sources.scratch import cached

# By default Spark ignores files a week older than the newest, which could skip restored files.
_MAX_FILE_AGE = "36500d"


def watch(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up all files in a directory and its subdirectories."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive under ``path`` as a stream."""
    return watch(spark, max_files_per_trigger).schema(schema).parquet(path)


def configure_stream_writer(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Set the writer's checkpoint location and trigger."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger)


def start_batch_loads(
    stream: DataFrame,
    checkpoint: str,
    load_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``load_batch(batch, load_id)`` on each micro-batch, caching it so it is read only once.

    After a failure Spark retries the batch with the same load id. The id includes the checkpoint's
    query id, so batches from a new checkpoint aren't mistaken for completed loads.
    """
    spark_context = stream.sparkSession.sparkContext

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = (
            f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_id:010d}"
        )
        with cached(batch):
            load_batch(batch, load_id)

    return configure_stream_writer(
        stream.writeStream.foreachBatch(process_batch), checkpoint, trigger_interval
    ).start()


def parse_batch_id(load_id: str) -> int:
    """Extract the zero-based batch id from a load id generated by ``start_batch_loads``."""
    return int(load_id.rpartition("-")[2])


def start_aggregate(
    aggregates: DataFrame,
    checkpoint: str,
    write_updates: Callable[[DataFrame], None],
    trigger_interval: str | None,
    state_partitions: int,
) -> StreamingQuery:
    """Start a streaming aggregation that passes each batch's updated groups to ``write_updates``.

    ``write_updates`` must be idempotent and read its input once. The checkpoint permanently fixes
    ``state_partitions``, and each partition writes files in every batch. Size it for the number of
    groups, since the input is partially aggregated before the shuffle.
    """
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(state_partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: write_updates(batch)
    )
    with settings(aggregates.sparkSession, conf_overrides):
        return configure_stream_writer(writer, checkpoint, trigger_interval).start()
