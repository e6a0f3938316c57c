"""Point lookups of events across all staging partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from lakeprep.functions.columns import column
from lakeprep.operators.lookup import filter_by_keys
from lakeprep.operators.skew import join_lookup
from lakeprep.sources.scratch import materialize
from lakeprep.sources.zones import read_zone


def look_up(requests: DataFrame, zone_path: str, key: str = "event_id") -> DataFrame:
    """Left join requests to a zone on ``key``, with each match in ``row`` (null if unmatched).

    Keys are compared as exact strings, and null or empty keys never match. The zone is not
    modified. If it is clustered by the key, looking up a few keys scans only a small part of it.
    """
    join_key = column(key).cast("string")
    zone_df = read_zone(requests.sparkSession, zone_path)
    matches = filter_by_keys(zone_df, requests.filter(join_key != ""), key)
    row_struct = struct(*map(column, zone_df.columns)).alias("row")
    matches = materialize(matches.select(join_key.alias("_text"), row_struct), "found")
    # Use an inner join plus an anti join: unlike an outer join, an inner join can split skewed keys.
    keyed_requests = requests.drop("row").withColumn("_text", join_key)
    unmatched_requests = join_lookup(
        keyed_requests, matches.select("_text").distinct(), ["_text"], "anti"
    )
    matched_requests = join_lookup(keyed_requests, matches, ["_text"])
    return matched_requests.unionByName(
        unmatched_requests, allowMissingColumns=True
    ).drop("_text")
