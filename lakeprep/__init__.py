"""Turn messy JSON into queryable, date-partitioned lake tables with PySpark."""
