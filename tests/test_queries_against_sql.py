"""Check that each built-in job with reference SQL matches that SQL's result in DuckDB."""

import importlib
import pkgutil

import pytest

import lakeprep.queries
from tests.support import assert_matches_sql, data_dir


def _discover_jobs_with_sql():
    for module_info in pkgutil.iter_modules(lakeprep.queries.__path__):
        members = vars(importlib.import_module(f"lakeprep.queries.{module_info.name}"))
        for name, job in members.items():
            if callable(job) and f"{name.upper()}_SQL" in members:
                yield pytest.param(job, members[f"{name.upper()}_SQL"], id=name)


JOBS = list(_discover_jobs_with_sql())


@pytest.mark.parametrize(("job", "statement"), JOBS)
def test_job_matches_sql_on_edge_case_tables(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), statement, odd_dir)


@pytest.mark.parametrize(("job", "statement"), JOBS)
def test_job_matches_sql_on_sample_tables(spark, job, statement):
    sample_dir = data_dir("sf0.001")
    assert_matches_sql(job(spark, sample_dir), statement, sample_dir)
