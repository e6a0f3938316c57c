"""Landing table readers and date constants shared by the built-in jobs."""

import datetime
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeprep.functions.dates import month_start, to_utc_date
from lakeprep.operators.staging import to_staging
from lakeprep.plans.lake import Lake
from lakeprep.sources import files, zones
from lakeprep.sources.catalog import create_database
from lakeprep.sources.scratch import create_scratch_folder

BUCKET = "lake-main"
FIRST_DAY = datetime.date(2024, 12, 1)
LAST_DAY = datetime.date(2025, 2, 28)
RUN_DATE = datetime.date(2025, 3, 1)
# In jobs with two loads, rows that arrived before this timestamp form the initial load.
CUTOFF = datetime.datetime(2025, 2, 15, tzinfo=datetime.UTC)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landing table ``name``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def staged(spark: SparkSession, data_dir: str, name: str = "app_events") -> DataFrame:
    """Read a landing table and convert it to staging format, including the ``dt`` column."""
    return to_staging(table(spark, data_dir, name), RUN_DATE)


def is_before_cutoff(time_column: str = "arrived_at") -> Column:
    """Return a predicate matching the initial load: rows before ``CUTOFF``."""
    return col(time_column) < CUTOFF


def iter_monthly_loads(
    df: DataFrame, time_column: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a load id and DataFrame for each UTC month of ``time_column``, oldest first."""
    timestamp = col(time_column)
    months = sorted(zones.get_distinct_dates(df, month_start(to_utc_date(timestamp))))
    for month in months:
        start = datetime.datetime.fromisoformat(month).replace(tzinfo=datetime.UTC)
        end = (start + datetime.timedelta(days=31)).replace(day=1)
        yield f"{start:%Y-%m}", df.filter((timestamp >= start) & (timestamp < end))
    if not months:
        yield "empty", df


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch folder."""
    return Lake(create_scratch_folder(spark, "lake"))


def create_scratch_database(spark: SparkSession, lake: Lake) -> str:
    """Create an empty database for ``lake`` and return its name."""
    name = f"lake_{uuid.uuid4().hex}"
    create_database(spark, name, lake.warehouse)
    return name
