"""Route queries to only the vector index shards they need to search.

An index partitions the vector space into *cells*. Each cell's rows are hash-partitioned into
``parts`` of bounded size, so a shard is a (``cell``, ``part``) pair and even a dense region is
spread across many tasks. The number of cells is bounded by the size of the sample that defines
them, so they can be broadcast. A query is identified by its ``id`` and ``version``.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lakeprep.operators.skew import join_lookup
from lakeprep.sources.scratch import materialize

SHARD_KEYS = ["cell", "part"]


def with_part(df: DataFrame, cells: DataFrame, row_hash: Column) -> DataFrame:
    """Assign each row a ``part`` within its ``cell``, or null if the cell is not in ``cells``."""
    joined = df.join(broadcast(cells), "cell", "left")
    return joined.withColumn("part", pmod(row_hash, "parts")).drop("parts")


def route_to_other_shards(queries: DataFrame, cells: DataFrame) -> DataFrame:
    """Replicate each query to every shard of its ``reached`` cells, excluding its own shard."""
    shard_key = struct(*SHARD_KEYS)
    routes = materialize(queries.withColumn("home", shard_key), "routes")
    routed_queries = routes.withColumn("cell", explode("reached")).join(
        broadcast(cells), "cell"
    )
    routed_queries = routed_queries.withColumn("part", _explode_range(col("parts")))
    return routed_queries.filter(~col("home").eqNullSafe(shard_key)).drop(
        "reached", "parts", "home"
    )


def query_shards(
    shards: DataFrame,
    routed_queries: DataFrame,
    block_size: int,
    search_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``search_func`` to each shard and its queries, about ``block_size`` queries at a time.

    Shards that receive no queries are not shuffled.
    """
    num_blocks = ceil(F.count("*") / block_size).alias("blocks")
    block_counts = materialize(
        routed_queries.groupBy(SHARD_KEYS).agg(num_blocks), "demand"
    )
    shard_rows = join_lookup(shards, block_counts, SHARD_KEYS).withColumn(
        "block", _explode_range(col("blocks"))
    )
    queries = join_lookup(routed_queries, block_counts, SHARD_KEYS)
    queries = queries.withColumn("block", pmod(xxhash64("version", "id"), "blocks"))
    # Re-alias the columns, because the two sides of a cogroup must not share a column reference.
    shard_rows, queries = (
        df.toDF(*df.columns).groupBy(*SHARD_KEYS, "block")
        for df in (shard_rows, queries)
    )
    return shard_rows.cogroup(queries).applyInArrow(search_func, schema_ddl)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))
