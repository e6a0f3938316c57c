"""Clustering of rows by key within each date partition of a zone.

Files are sorted by the key and written with Bloom filters to enable data skipping. A partition may
also be split into hash *buckets*, one folder each, so that deleting a row rewrites one bucket
instead of the whole partition.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import NullType, StringType, StructField

from lakeprep.functions import conversions as sql
from lakeprep.functions import versions
from lakeprep.functions.columns import quote
from lakeprep.sources import files

BUCKET = "lakeprep_bucket"
MAX_BUCKETS = 1024

_CLUSTERING_FILE = "_clustering.json"
# Widening a key between these types preserves its string representation, and so its bucket.
_KEY_TYPES = {"void", "int", "bigint", "decimal(38,0)", "double", "string", "variant"}

# Each filter is sized to the number of keys in its row group, from 1 KB to 4 MB.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 << 20),
}
_COLUMN_BLOOM_FILTER_OPTIONS = {"enabled": "true", "candidates.number": "13"}


@dataclass(frozen=True)
class Clustering:
    """A zone's optional clustering key and its number of buckets per date partition."""

    key: str | None = None
    buckets: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"a date can have 1 to {MAX_BUCKETS} buckets, not {self.buckets}"
            )

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Clustering":
        """Load the clustering config of the zone at ``path``."""
        return cls(
            **json.loads(
                files.read_marker(spark, files.join(path, _CLUSTERING_FILE)) or "{}"
            )
        )

    @property
    def is_bucketed(self) -> bool:
        return self.buckets > 1

    def note(self, spark: SparkSession, path: str) -> None:
        """Save this clustering config for future writes to the zone."""
        files.write_marker(
            spark, files.join(path, _CLUSTERING_FILE), json.dumps(asdict(self))
        )

    def bucket(self, df: DataFrame) -> Column:
        """Return each row's bucket ID. A missing key column is treated as null."""
        if not self.is_bucketed:
            return lit(0)
        if BUCKET in map(str.lower, df.columns):
            raise ValueError(f"a zone with buckets can't have a field named {BUCKET}")
        key_field = versions.get_latest_column(df.schema, self.key) or StructField(
            self.key, NullType()
        )
        if key_field.dataType.simpleString() not in _KEY_TYPES:
            raise ValueError(
                f"buckets need a key of numbers or text, and {self.key} is neither"
            )
        string_key_sql = sql.cast_sql(
            quote(key_field.name), key_field.dataType, StringType()
        )
        return pmod(xxhash64(expr(string_key_sql)), lit(self.buckets)).cast("int")


def bloom_filter_options(column_name: str) -> dict[str, str]:
    """Return the Parquet writer options that enable Bloom filters on ``column_name``."""
    column_options = {
        f"parquet.bloom.filter.{option}#{column_name}": v
        for option, v in _COLUMN_BLOOM_FILTER_OPTIONS.items()
    }
    return _BLOOM_FILTER_OPTIONS | column_options
