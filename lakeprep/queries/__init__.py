"""Predefined jobs over a directory of landing tables, each a function of ``(spark, data_dir)``.

Jobs that write data build their lake in a fresh scratch directory and return the data read back
from it. Where a job has a SQL equivalent, it is defined below the job as a ``*_SQL`` constant in
DuckDB's dialect, and the tests compare the two results.
"""
