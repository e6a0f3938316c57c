"""Atomic lake refresh using the write-audit-publish pattern.

A run builds staging and curated as a new *release* alongside the active one. The ``staging`` and
``curated`` views switch to it only if its row counts reconcile. They point at tables in the
``<database>_releases`` database, and a single catalog update switches both. If anything fails
before that, both keep serving the previous release, and the next run overwrites the partial output.

Two releases are retained. A query on the previous release can continue until the next run begins.
"""

import datetime
import json
import logging
from dataclasses import asdict, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeprep.plans import refresh
from lakeprep.plans.accounting import RowCountTracker, RowCounts
from lakeprep.plans.lake import Lake
from lakeprep.sources import catalog, files, zones
from lakeprep.sources.generations import GenerationStore, slot
from lakeprep.sources.raw import require_lines, write_lines

_ZONES = ("staging", "curated")
_RUNS_SCHEMA = ", ".join(
    [
        "run_no int",
        "status string",
        *(f"{f.name} long" for f in fields(RowCounts)),
        "error string",
    ]
)

log = logging.getLogger(__name__)


def publish_refresh(
    spark: SparkSession,
    lake: Lake,
    database: str,
    source: DataFrame | None = None,
    *,
    key: str = "events",
    run_date: datetime.date | None = None,
    declared: StructType | str | None = None,
    require: Column | None = None,
    allow_empty: bool = False,
) -> RowCounts:
    """Land ``source`` if given, build a release from all of raw, publish it and return its counts.

    Raises without publishing if a staged row violates the ``require`` condition, if the row counts
    don't reconcile, or if the input is empty and ``allow_empty`` is not set. Both successful and
    failed runs are recorded; see ``read_runs``.
    """
    releases = _releases(spark, lake)
    tracker = RowCountTracker()
    run = {
        "run_no": len(files.list_child_names(spark, lake.folder("runs"))) + 1,
        "status": "failed",
    }
    _record_run(spark, lake, run | {"error": "the run hasn't ended"})
    try:
        # A run that was killed before its commit may have left the views on the inactive release.
        serve(spark, lake, database)
        if source is not None:
            if not allow_empty:
                require_lines(source, "the input")
            write_lines(source, lake.raw_key(key))
        release_no = releases.begin()
        release = Lake(releases.folder(release_no))
        options = {"ledger": tracker, "require": require, "allow_empty": allow_empty}
        refresh.stage(
            spark, lake.raw, release.staging, run_date, declared=declared, **options
        )
        refresh.curate(spark, release.staging, release.curated, tracker)
        counts = tracker.balance()
        _publish(spark, lake, database, release_no)
    except Exception as error:
        _record_run(spark, lake, run | {"error": str(error).strip().partition("\n")[0]})
        raise
    _record_run(spark, lake, run | asdict(counts) | {"status": "published"})
    log.info("published run %d of %s: %s", run["run_no"], lake.root, counts)
    return counts


def serve(spark: SparkSession, lake: Lake, database: str) -> None:
    """Point the views at the published release, if any, for example to set up a new catalog."""
    if release_no := _releases(spark, lake).current():
        _update_views(spark, lake, database, release_no)


def roll_back(spark: SparkSession, lake: Lake, database: str) -> None:
    """Republish the previous release, which is only available until another run begins."""
    _releases(spark, lake).roll_back()
    serve(spark, lake, database)


def published(spark: SparkSession, lake: Lake) -> Lake | None:
    """Return the layout of the active release, if any, for consumers that read by path."""
    releases = _releases(spark, lake)
    return (
        Lake(releases.folder(release_no))
        if (release_no := releases.current())
        else None
    )


def read_runs(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the run history: ``run_no``, ``status``, and either row counts or an ``error``."""
    if not files.exists(spark, lake.folder("runs")):
        return zones.create_empty_df(spark, _RUNS_SCHEMA)
    return spark.read.schema(_RUNS_SCHEMA).json(lake.folder("runs"))


def _publish(spark: SparkSession, lake: Lake, database: str, release_no: int) -> None:
    try:
        _update_views(spark, lake, database, release_no)
        _releases(spark, lake).commit(release_no)
    except Exception:
        serve(spark, lake, database)
        raise


def _update_views(
    spark: SparkSession, lake: Lake, database: str, release_no: int
) -> None:
    release = Lake(_releases(spark, lake).folder(release_no))
    releases_db = f"{database}_releases"
    catalog.create_database(spark, database, lake.warehouse)
    catalog.create_database(spark, releases_db, lake.folder("releases", "warehouse"))
    tables = {zone: f"{releases_db}.{zone}_{slot(release_no)}" for zone in _ZONES}
    for zone, table in tables.items():
        catalog.register_table(spark, table, release.folder(zone))
    view_targets = {f"{database}.{zone}": table for zone, table in tables.items()}
    catalog.point_views(spark, f"{releases_db}.published", view_targets)


def _releases(spark: SparkSession, lake: Lake) -> GenerationStore:
    return GenerationStore(spark, lake.folder("releases"))


def _record_run(spark: SparkSession, lake: Lake, run: dict) -> None:
    files.write_marker(
        spark, lake.folder("runs", f"{run['run_no']:08d}.json"), json.dumps(run)
    )
