"""Scratch storage for intermediate data, in the shared folder set by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeprep.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that all executors can access. It is deleted when the application exits."""
    return files.create_session_folder(spark, _shared_folder(spark), label)


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Like ``create_scratch_folder``, but the folder is deleted when the context exits."""
    return files.work_folder(spark, _shared_folder(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch folder and return a DataFrame that reads them back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also gives the
    optimizer the actual size, whereas an estimate would grow with each join in an iterative job.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so that streaming jobs don't accumulate files."""
    with temporary_folder(rows.sparkSession, label) as path:
        yield _write_and_read_back(rows, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeprep-"))
    return sc.getCheckpointDir()
