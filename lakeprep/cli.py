"""Command-line interface with one subcommand per manual or scheduled job."""

import argparse
import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeprep.operators.drift import inject_drift
from lakeprep.operators.staging import EVENT_TIME_FIELD
from lakeprep.plans import (
    handoffs,
    lookups,
    maintenance,
    publishing,
    refresh,
    serving,
    sync,
    validation,
)
from lakeprep.plans.accounting import RowCountMismatch
from lakeprep.plans.lake import Lake
from lakeprep.session import SPARK_ERRORS, build_session
from lakeprep.sources import files, raw, zones
from lakeprep.sources.exports import read_csv, write_csv
from lakeprep.sources.synthetic import DEFAULT_ROWS, generate_events
from lakeprep.streaming.arrivals import start_raw_sync, stage_arrivals

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if the job failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lakeprep").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (
        refresh.RefreshFailed,
        RowCountMismatch,
        OSError,
        ValueError,
        *SPARK_ERRORS,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeprep", description="Turn raw JSON into lake tables."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; omit under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                path_arg, help=f"path or URI of the {path_arg} folder"
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh, "lake")
    source_group = refresh_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--lines", metavar="PATH", help="land these JSON-lines files first"
    )
    source_group.add_argument(
        "--arrays", metavar="PATH", help="land the objects of these JSON arrays first"
    )
    source_group.add_argument(
        "--generate",
        metavar="ROWS",
        type=int,
        nargs="?",
        const=DEFAULT_ROWS,
        help="land made-up events first",
    )
    refresh_parser.add_argument(
        "--seed", type=int, default=0, help="seed of the made-up events"
    )
    refresh_parser.add_argument(
        "--key", default="events", help="where to land below raw/ (default: events)"
    )
    refresh_parser.add_argument(
        "--database", help="register the zones in this database"
    )
    mode_group = refresh_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--publish",
        action="store_true",
        help="build a new release beside the served one, and switch to it only if all goes well",
    )
    mode_group.add_argument(
        "--steps",
        nargs="+",
        choices=refresh.STEPS,
        default=refresh.STEPS,
        help="run only these steps",
    )

    stage_parser = add_command("stage", _stage, "raw", "staging")
    stage_parser.add_argument(
        "--schema", help="DDL of the raw lines; saves the pass that infers it"
    )
    stage_parser.add_argument(
        "--strict",
        action="store_true",
        help="rescue all that isn't exactly as --schema says",
    )
    add_command("curate", _curate, "staging", "curated")

    incremental_parsers = add_command("watch", _watch, "lake"), add_command(
        "sync", _sync, "lake"
    )
    for incremental_parser in incremental_parsers:
        incremental_parser.add_argument(
            "--every", help="such as '1 minute'; without it, stop once caught up"
        )
        incremental_parser.add_argument(
            "--declared", default=EVENT_TIME_FIELD, help="DDL of the time key"
        )
    for ingest_parser in (refresh_parser, stage_parser, *incremental_parsers):
        ingest_parser.add_argument(
            "--run-date",
            type=datetime.date.fromisoformat,
            help="date of undated datasets (default: today)",
        )

    sql_parser = add_command("sql", _sql, "lake")
    sql_parser.add_argument("statement", help="SQL over the tables staging and curated")
    sql_parser.add_argument(
        "--name", default="latest", help="name of the result below results/"
    )
    sql_parser.add_argument(
        "--database", default="lake", help="database in which to register the zones"
    )

    cluster_parser = add_command("cluster", _cluster, "zone")
    cluster_parser.add_argument("key", help="column to look rows up by")
    cluster_parser.add_argument(
        "--buckets", type=int, help="divide each date of a new zone by the key"
    )
    lookup_parser = add_command("lookup", _lookup, "lake")
    lookup_parser.add_argument(
        "ids", help="path or URI of text files with one id on each line"
    )
    lookup_parser.add_argument(
        "--key", default="event_id", help="column of the ids (default: event_id)"
    )
    changes_parser = add_command("changes", _changes, "lake")
    changes_parser.add_argument(
        "--name", default="changes", help="the consumer's folder below results/"
    )
    rollback_parser = add_command("rollback", _rollback, "lake")
    rollback_parser.add_argument(
        "--database", default="lake", help="database in which the zones are served"
    )

    add_command("compact", _compact, "zone")
    add_command("reconcile", _reconcile, "lake")
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land new input if given, then stage, curate and register."""
    lake = Lake(args.lake)
    source_df = _read_input(spark, lake, args)
    common_kwargs = {"key": args.key, "run_date": args.run_date}
    if args.publish:
        publishing.publish_refresh(
            spark, lake, args.database or "lake", source_df, **common_kwargs
        )
    else:
        refresh.refresh_lake(
            spark,
            lake,
            source_df,
            database=args.database,
            steps=args.steps,
            **common_kwargs,
        )


def _read_input(
    spark: SparkSession, lake: Lake, args: argparse.Namespace
) -> DataFrame | None:
    if args.generate is not None:
        return inject_drift(
            generate_events(spark, args.generate, seed=args.seed), seed=args.seed
        )
    if path := args.lines or args.arrays:
        files.require_disjoint_paths(spark, path, lake.raw_key(args.key))
    if args.arrays:
        quarantine_path = lake.folder("quarantine", args.key)
        return refresh.lines_from_array_files(spark, args.arrays, quarantine_path)
    return raw.read_lines(spark, args.lines) if args.lines else None


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace staging with all raw rows, partitioned by date."""
    if not args.strict:
        refresh.stage(spark, args.raw, args.staging, args.run_date, args.schema)
        return
    if args.schema is None:
        raise ValueError("--strict needs --schema")
    files.require_disjoint_paths(spark, args.raw, args.staging)
    lines_df = raw.read_lines(spark, args.raw)
    raw.require_lines(lines_df, args.raw)
    validation.stage_with_schema(lines_df, args.staging, args.schema, args.run_date)


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace curated with the daily summary of staging."""
    refresh.curate(spark, args.staging, args.curated)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each file that arrives in the raw zone to staging."""
    lake = Lake(args.lake)
    checkpoint = lake.folder("checkpoints", "arrivals")
    stage_arrivals(
        spark,
        lake.raw,
        lake.staging,
        checkpoint,
        args.declared,
        args.run_date,
        args.every,
    ).awaitTermination()


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring staging up to date from the raw files that were added, overwritten or removed."""
    lake = Lake(args.lake)
    staging_args = (args.declared, args.run_date)
    if args.every:
        checkpoint = lake.folder("checkpoints", "sync")
        query = start_raw_sync(
            spark, lake.raw, lake.staging, checkpoint, args.every, *staging_args
        )
        query.awaitTermination()
    else:
        log.info(
            "files: %s", sync.sync_raw(spark, lake.raw, lake.staging, *staging_args)
        )


def _cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Have a zone's later writes arrange their files for lookups by one column."""
    zones.cluster_by(spark, args.zone, args.key, args.buckets)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the staged rows of the listed ids as CSV, and show the first."""
    lake = Lake(args.lake)
    ids_df = raw.read_lines(spark, args.ids).toDF(args.key)
    path = lake.result("lookup")
    result_df = lookups.look_up(
        ids_df, _get_serving_lake(spark, lake).staging, args.key
    )
    read_csv(spark, path, write_csv(result_df, path)).show()
    log.info("saved at %s", path)


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save what has changed in curated since the last hand-off."""
    lake = Lake(args.lake)
    export_dir = lake.result(args.name)
    changes_df = handoffs.export_changes(
        spark, _get_serving_lake(spark, lake).curated, export_dir
    )
    changes_df.groupBy("change_type").count().show()
    log.info(
        "saved at %s",
        handoffs.handoff_folder(
            export_dir, handoffs.get_last_handoff(spark, export_dir)
        ),
    )


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve the release before the published one again."""
    publishing.roll_back(spark, Lake(args.lake), args.database)


def _get_serving_lake(spark: SparkSession, lake: Lake) -> Lake:
    return publishing.published(spark, lake) or lake


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the zones, save the result as CSV and show its first rows."""
    lake = Lake(args.lake)
    register = (
        publishing.serve if publishing.published(spark, lake) else refresh.register
    )
    register(spark, lake, args.database)
    serving.export_query(
        spark, args.statement, lake.result(args.name), args.database
    ).show()
    log.info("saved at %s", lake.result(args.name))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a zone's small files."""
    log.info("compacted %d dates", len(maintenance.compact_zone(spark, args.zone)))


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the row counts of all zones per date and source, and show how many groups lag."""
    lake = Lake(args.lake)
    report_df = validation.reconcile(spark, lake)
    path = lake.result("reconciliation")
    read_csv(spark, path, write_csv(report_df, path)).groupBy("status").count().show()
    log.info("saved at %s", path)
