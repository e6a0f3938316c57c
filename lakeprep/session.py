"""Spark session creation, temporary config overrides and concurrent job execution."""

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8
# Compressed rows expand 10-20x in memory when a task sorts or hashes them.
MAX_SCAN_BYTES_PER_TASK = 16 << 20

# Exceptions raised by a failed job. PySpark converts only some JVM exceptions to its own types.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("lakeprep").config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Settings that already have the requested value are skipped, so contexts can be nested or run
    in concurrent threads without one restoring another's temporary value.
    """
    previous = {key: spark.conf.get(key, None) for key in values}
    changed_keys = [key for key in values if previous[key] != values[key]]
    for key in changed_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def get_small_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap each scan task at ``MAX_SCAN_BYTES_PER_TASK``.

    The file open cost is capped in proportion, so a task reads the usual number of small files.
    """
    split_conf = _cap_size_setting(
        spark, "spark.sql.files.maxPartitionBytes", MAX_SCAN_BYTES_PER_TASK
    )
    return split_conf | _cap_size_setting(
        spark, "spark.sql.files.openCostInBytes", MAX_SCAN_BYTES_PER_TASK // 32
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes, so the task count scales with ``rows``.

    Use this for exact counts of high-cardinality values, where a task holds its entire input.
    """
    spark = rows.sparkSession
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    coalesce_conf = _cap_size_setting(
        spark,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        MAX_SCAN_BYTES_PER_TASK,
    )
    with settings(spark, get_small_scan_settings(spark) | coalesce_conf):
        shuffle_partitions = int(
            spark.conf.get(initial_partitions_key, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        # Force a new plan, because an already executed plan would reuse its input splits.
        scan_partitions = rows.select("*").rdd.getNumPartitions()
        with settings(
            spark,
            {initial_partitions_key: str(max(shuffle_partitions, 2 * scan_partitions))},
        ):
            yield


def disable_variable_substitution(
    spark: SparkSession, *sql_fragments: str
) -> AbstractContextManager[None]:
    """Temporarily disable SQL variable substitution if any fragment contains ``${``."""
    has_placeholder = any("${" in fragment for fragment in sql_fragments)
    return settings(
        spark, {"spark.sql.variable.substitute": "false"} if has_placeholder else {}
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module by value, so executors don't need this library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so small jobs don't leave the cluster idle.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def _cap_size_setting(spark: SparkSession, key: str, max_bytes: int) -> dict[str, str]:
    """Return an override capping a size setting at ``max_bytes``, or ``{}`` if none is needed."""
    size = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size).groups()
    return (
        {key: str(max_bytes)}
        if int(number) << 10 * "bkmgtp".index(unit or "b") > max_bytes
        else {}
    )
