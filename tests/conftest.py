import uuid

import pytest
from pyspark.sql import SparkSession

from lakeprep.plans.lake import Lake
from lakeprep.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Provide a session in a non-UTC time zone to expose any dependence on that setting."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Much of the code runs only once in tests, so the optimizing JIT costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Provide a directory of small landing tables with the edge cases that producers may send."""
    tables_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def database() -> str:
    """Return a unique database name, since all tests share one catalog."""
    return f"test_{uuid.uuid4().hex}"
