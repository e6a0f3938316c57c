"""Check that physical plans prune reads and avoid Python execution and Cartesian joins."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from lakeprep.operators.curation import summarize
from lakeprep.operators.serving import latest_volumes
from lakeprep.queries import analytics, monitoring, quality, serving
from lakeprep.queries.inputs import staged
from lakeprep.session import settings
from lakeprep.sources import scratch
from lakeprep.sources.zones import read_zone, write_zone
from tests.support import day, list_parquet_files, get_physical_plan

# The event fields each job should read after column pruning.
EXPECTED_READ_FIELDS = {
    analytics.rollup_volumes: {"event_id", "event_ts", "source"},
    analytics.rolling_source_volumes: {"event_id", "event_ts", "source"},
    analytics.tag_breakdown: {"message", "amount", "tags"},
    analytics.payment_failure_rates: {
        "event_id",
        "event_ts",
        "source",
        "message",
        "region",
    },
    analytics.top_skus_by_region: {"event_id", "event_ts", "message", "region", "sku"},
    analytics.approx_amount_percentiles: {"event_ts", "region", "amount"},
    analytics.approx_frequent_skus: {"sku"},
    monitoring.find_event_id_gaps: {"event_id"},
    monitoring.find_heartbeat_gaps: {"event_ts", "source", "message"},
    monitoring.find_silent_days: {"event_ts", "source"},
    monitoring.measure_arrival_delay: {"arrived_at", "event_ts", "source"},
    monitoring.flag_volume_anomalies: {"event_ts", "source"},
    quality.parse_blob_pairs: {"message", "raw_blob"},
    serving.sample_staging_events: {
        "ingest_no",
        "event_id",
        "event_ts",
        "source",
        "message",
    },
}


def parse_read_fields(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):(?!struct)", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )


@pytest.mark.parametrize("job", EXPECTED_READ_FIELDS, ids=lambda job: job.__name__)
def test_jobs_prune_columns_and_avoid_python_udfs_and_cross_joins(spark, odd_dir, job):
    plan = get_physical_plan(job(spark, odd_dir))
    assert parse_read_fields(plan) == EXPECTED_READ_FIELDS[job]
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        monitoring.measure_arrival_delay,
        monitoring.find_event_id_gaps,
        analytics.summarize_records_by_decade,
    ],
    ids=lambda job: job.__name__,
)
def test_blockwise_jobs_scan_their_table_once(spark, odd_dir, job):
    result = job(spark, odd_dir)
    result.collect()
    final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_curation_prunes_columns_and_serving_prunes_partitions(spark, odd_dir, lake):
    write_zone(staged(spark, odd_dir), lake.staging)
    summary_df = summarize(read_zone(spark, lake.staging))
    assert parse_read_fields(get_physical_plan(summary_df)) == {"event_id", "source"}

    write_zone(summary_df, lake.curated)
    plan = get_physical_plan(latest_volumes(read_zone(spark, lake.curated)))
    assert re.search(r"PartitionFilters: .*>= 2025-01-01", plan)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_top_skus_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(analytics.top_skus_by_region(spark, odd_dir)),
    )


def test_date_partition_has_one_file_unless_it_exceeds_advisory_size(spark, lake):
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS n", f"DATE '{day('2025-01-01')}' AS dt"
    )
    write_zone(df, lake.staging)
    assert len(list_parquet_files(lake.staging)) == 1
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        write_zone(df, lake.staging)
    assert len(list_parquet_files(lake.staging)) == 8


def test_intermediate_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch.materialized(spark.range(3), "numbers") as numbers_df:
        assert numbers_df.count() == 3
        scratch_files = [Path(urlparse(file).path) for file in numbers_df.inputFiles()]
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_files and all(
        Path(urlparse(checkpoint_dir).path) in file.parents for file in scratch_files
    )
    assert not scratch_files[0].parent.exists()
