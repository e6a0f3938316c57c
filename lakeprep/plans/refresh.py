"""Full refresh: the raw-to-staging and staging-to-curated jobs, and their orchestration."""

import datetime
import logging
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeprep.functions.columns import quote
from lakeprep.operators.arrays import find_rejected_bodies, split_arrays
from lakeprep.operators.curation import summarize
from lakeprep.operators.parsing import parse_lines
from lakeprep.operators.staging import to_staging
from lakeprep.operators.uploads import join_upload_lines
from lakeprep.plans.accounting import RowCountTracker
from lakeprep.plans.lake import Lake
from lakeprep.sources import files
from lakeprep.sources.array_files import RANGE_BYTES, scan_arrays
from lakeprep.sources.catalog import (
    create_database,
    register_table,
    write_managed_table,
)
from lakeprep.sources.raw import (
    opened_lines,
    require_lines,
    write_lines,
    write_many_keys,
)
from lakeprep.sources.zones import read_zone, write_zone
from lakeprep.vocabulary import INGEST_ID_PREFIX

STEPS = ("land", "stage", "curate", "register")

log = logging.getLogger(__name__)


class RefreshFailed(RuntimeError):
    """A refresh ended early. ``remaining`` starts with the failed ``step``; pass it to resume."""

    def __init__(
        self, completed: Sequence[str], remaining: Sequence[str], reason: object
    ):
        self.completed = list(completed)
        self.remaining = list(remaining)
        self.step = remaining[0]
        super().__init__(f"the refresh failed at the step '{self.step}': {reason}")


def stage(
    spark: SparkSession,
    raw: str,
    staging: str,
    run_date: datetime.date | None = None,
    schema: StructType | str | None = None,
    declared: StructType | str | None = None,
    *,
    ledger: RowCountTracker | None = None,
    require: Column | None = None,
    allow_empty: bool = False,
) -> None:
    """Overwrite staging with all rows of the JSON lines under ``raw``, partitioned by date.

    If raw has no lines, ``NoInputError`` is raised and staging is unchanged. Passing ``schema``
    skips schema inference. If ``declared`` includes a timestamp field, it determines the partition
    date even when no line contains it, so rows stay undated instead of defaulting to the run date.

    ``ledger`` tracks line and row counts. Any row that violates the ``require`` condition fails
    the write. With ``allow_empty``, empty input produces an empty zone.
    """
    files.require_disjoint_paths(spark, raw, staging)
    with opened_lines(spark, raw, repeatedly=schema is None) as lines:
        if not allow_empty:
            require_lines(lines, raw)
        staged = _build_staging_rows(lines, staging, run_date, schema, declared, ledger)
        write_zone(staged, staging, require)


def curate(
    spark: SparkSession,
    staging: str,
    curated: str,
    ledger: RowCountTracker | None = None,
) -> None:
    """Overwrite curated with the daily summary of staging."""
    files.require_disjoint_paths(spark, staging, curated)
    summary = summarize(read_zone(spark, staging))
    write_zone(ledger.curated(summary, curated) if ledger else summary, curated)


def register(
    spark: SparkSession, lake: Lake, database: str, dataset: str | None = None
) -> None:
    """Register the ``staging`` and ``curated`` tables, with an optional ``_<dataset>`` suffix."""
    create_database(spark, database, lake.warehouse)
    suffix = f"_{dataset}" if dataset else ""
    if not lake.managed_staging:
        register_table(spark, f"{database}.staging{suffix}", lake.staging)
    register_table(spark, f"{database}.curated{suffix}", lake.curated)


def refresh_lake(
    spark: SparkSession,
    lake: Lake,
    source: DataFrame | None = None,
    *,
    key: str = "events",
    database: str | None = None,
    steps: Sequence[str] = STEPS,
    run_date: datetime.date | None = None,
    schema: StructType | str | None = None,
    declared: StructType | str | None = None,
    should_stop: Callable[[str], bool] = lambda step: False,
    ledger: RowCountTracker | None = None,
) -> list[str]:
    """Land, stage, curate and register, and return the names of the steps that ran.

    ``source`` holds the JSON lines to land at ``key``; if omitted, the existing raw data is used.
    Registration is skipped without a ``database``. ``should_stop`` is called before each step, so
    a scheduler can cancel the run between jobs.

    A run that both stages and curates tracks line and row counts, and fails before registration
    if they don't reconcile. Pass a new tracker as ``ledger`` to read the counts afterwards.

    The first failure raises ``RefreshFailed``. Nothing is rolled back: downstream zones stay
    readable but stale, and since each step overwrites its whole output, a rerun repairs them.
    If readers must never see a failed run, use ``publishing.publish_refresh``.
    """
    if unknown_steps := set(steps) - set(STEPS):
        raise ValueError(f"unknown steps {sorted(unknown_steps)}; choose from {STEPS}")
    if lake.managed_staging and database is None:
        raise ValueError("managed staging needs the database that is to own it")

    ledger = (
        (ledger or RowCountTracker()) if {"stage", "curate"} <= set(steps) else None
    )

    def stage_step() -> None:
        if lake.managed_staging:
            with opened_lines(spark, lake.raw, repeatedly=schema is None) as lines:
                require_lines(lines, lake.raw)
                staged = _build_staging_rows(
                    lines, lake.staging, run_date, schema, declared, ledger
                )
                _write_managed_staging(staged, lake, database)
        else:
            stage(
                spark, lake.raw, lake.staging, run_date, schema, declared, ledger=ledger
            )

    def curate_step() -> None:
        curate(spark, lake.staging, lake.curated, ledger)
        if ledger:
            log.info("refresh of %s: %s", lake.root, ledger.balance())

    actions = {
        "land": lambda: _land(source, lake.raw_key(key)),
        "stage": stage_step,
        "curate": curate_step,
        "register": lambda: register(spark, lake, database),
    }
    skipped = {"land": source is None, "register": database is None}
    planned_steps = [step for step in STEPS if step in steps and not skipped.get(step)]
    for index, step in enumerate(planned_steps):
        if should_stop(step):
            raise RefreshFailed(
                planned_steps[:index], planned_steps[index:], "it was asked to stop"
            )
        log.info("refresh of %s: %s", lake.root, step)
        try:
            actions[step]()
        except Exception as error:
            raise RefreshFailed(
                planned_steps[:index], planned_steps[index:], error
            ) from error
    return planned_steps


def lines_from_arrays(
    bodies: DataFrame, report: str, id_prefix: str = INGEST_ID_PREFIX
) -> DataFrame:
    """Split downloaded JSON arrays into JSON lines, and write rejected bodies to ``report``."""
    _report_rejected(find_rejected_bodies(bodies), report)
    return split_arrays(bodies, id_prefix)


def lines_from_array_files(
    spark: SparkSession,
    path: str,
    report: str,
    id_prefix: str = INGEST_ID_PREFIX,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Like ``lines_from_arrays``, but for files of any size at or under ``path``."""
    lines, rejected = scan_arrays(spark, path, id_prefix, range_bytes)
    _report_rejected(rejected, report)
    return lines


def land_uploads(lines: DataFrame, uploads: DataFrame, raw: str) -> None:
    """Overwrite the raw file at each upload's object key, leaving other keys untouched."""

    def get_upload_lines(keys: DataFrame) -> DataFrame:
        # Add a null line per key, so that an empty upload still overwrites the existing file.
        return join_upload_lines(lines, keys).unionByName(
            keys, allowMissingColumns=True
        )

    write_many_keys(
        uploads.select("upload_id", "object_key"), get_upload_lines, raw, "object_key"
    )


def _build_staging_rows(
    lines: DataFrame,
    staging: str,
    run_date: datetime.date | None,
    schema: StructType | str | None,
    declared: StructType | str | None,
    ledger: RowCountTracker | None,
) -> DataFrame:
    parsed = parse_lines(ledger.landed(lines) if ledger else lines, schema, declared)
    staged = to_staging(parsed, run_date)
    return ledger.staged(staged, staging) if ledger else staged


def _report_rejected(rejected: DataFrame, report: str) -> None:
    rejected.write.mode("overwrite").parquet(report)
    if (
        count := rejected.sparkSession.read.schema(rejected.schema)
        .parquet(report)
        .count()
    ):
        log.warning("%d bodies aren't JSON arrays of objects; see %s", count, report)


def _write_managed_staging(df: DataFrame, lake: Lake, database: str) -> None:
    spark = df.sparkSession
    table = f"{database}.staging"
    create_database(spark, database, lake.warehouse)
    location = spark.catalog.getDatabase(quote(database)).locationUri
    if files.qualify_path(spark, unquote(location)) != files.qualify_path(
        spark, lake.warehouse
    ):
        raise ValueError(
            f"the database {database} keeps its tables outside the lake, in {location}"
        )
    write_managed_table(df, table)


def _land(source: DataFrame, path: str) -> None:
    require_lines(source, "the input")
    write_lines(source, path)
