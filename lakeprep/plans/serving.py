"""Run ad hoc SQL against the registered tables and export the results."""

from collections.abc import Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakeprep.functions.columns import quote
from lakeprep.functions.schemas import conform_to_schema
from lakeprep.plans.lake import Lake
from lakeprep.session import SPARK_ERRORS
from lakeprep.sources.exports import read_csv, write_csv
from lakeprep.sources.zones import create_empty_df

_REPORT_SCHEMA = (
    "name string, status string, columns string, row_count bigint, error string"
)

# Plan node name prefixes of the read-only commands that inspect the catalog or a query plan.
_REPORTING_COMMANDS = ("Show", "Describe", "Explain")


class NotReadOnly(PermissionError):
    """Raised when a statement could modify tables or settings and changes are not allowed."""


def require_read_only(spark: SparkSession, sql: str) -> None:
    """Raise ``NotReadOnly`` unless ``sql`` parses as a query, SHOW, DESCRIBE or EXPLAIN."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(sql.rstrip("; \t\r\n"))
    except ParseException:
        command = parser.parsePlan(sql).nodeName()
        if not command.startswith(_REPORTING_COMMANDS):
            raise NotReadOnly(f"only queries are allowed, not {command}") from None


def export_query(
    spark: SparkSession,
    sql: str,
    path: str,
    database: str | None = None,
    args: Mapping[str, object] | None = None,
    allow_changes: bool = False,
) -> DataFrame:
    """Run SQL, write the result to ``path`` as CSV with a header, and return the saved data.

    Unqualified table names resolve against ``database``, and ``args`` binds named parameters such
    as ``:since``. Statements that aren't read-only are rejected unless ``allow_changes`` is set.
    """
    if not allow_changes:
        require_read_only(spark, sql)
    previous_database = spark.catalog.currentDatabase()
    if database is not None:
        spark.catalog.setCurrentDatabase(quote(database))
    try:
        result = spark.sql(sql, args=dict(args) if args else None)
        if not result.columns:
            return result
        return read_csv(spark, path, write_csv(result, path))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def run_statements(
    spark: SparkSession,
    statements: Mapping[str, str],
    lake: Lake,
    database: str,
    allow_changes: bool = False,
) -> DataFrame:
    """Run named statements and save each result under its name in the lake's results directory.

    A failed statement doesn't stop the others. The returned report has each statement's ``status``
    and either its ``columns`` and saved ``row_count``, or the first line of its ``error``.
    """
    reports = []
    for name, sql in statements.items():
        outcome = _run_statement(spark, sql, lake.result(name), database, allow_changes)
        reports.append(
            conform_to_schema(outcome.withColumn("name", lit(name)), _REPORT_SCHEMA)
        )
    return reduce(DataFrame.union, reports, create_empty_df(spark, _REPORT_SCHEMA))


def _run_statement(
    spark: SparkSession, sql: str, path: str, database: str, allow_changes: bool
) -> DataFrame:
    try:
        result = export_query(spark, sql, path, database, allow_changes=allow_changes)
    except (*SPARK_ERRORS, NotReadOnly) as error:
        cause = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        outcome = {"status": "failed", "error": str(cause).strip().partition("\n")[0]}
        report = spark.range(1)
    else:
        outcome = {"status": "succeeded", "columns": ", ".join(result.columns)}
        report = result.agg(count("*").alias("row_count"))
    return report.withColumns({name: lit(value) for name, value in outcome.items()})
