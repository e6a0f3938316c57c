"""Path and marker file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(base: str, *parts: str) -> str:
    """Append path segments to a ``base`` path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they don't exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    return _resolve(spark, path)[1].toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the same path as ``qualify_path``, with special characters percent-encoded."""
    return _resolve(spark, path)[1].toUri().toASCIIString()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if either path contains the other, since writing would destroy input."""
    source_prefix, target_prefix = (
        join(qualify_path(spark, path), "") for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"the output {target} overlaps the input {source}")


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_session_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent, label)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def work_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` and delete it if the block succeeds.

    On failure the folder is kept so that the next run can resume from it.
    """
    fs, hadoop_path = _create_unique_folder(spark, parent, label)
    yield hadoop_path.toString()
    fs.delete(hadoop_path, True)


def _create_unique_folder(spark: SparkSession, parent: str, label: str):
    fs, hadoop_path = _resolve(spark, join(parent, f"{label}-{uuid.uuid4().hex}"))
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make a folder in {parent}")
    return fs, hadoop_path


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)
