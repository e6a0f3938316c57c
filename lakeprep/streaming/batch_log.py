"""A log of a stream's batches, stored in a logarithmic number of directories.

Levels are compacted like the digits of a binary counter. Before batch ``n``, the log consists of
one directory per set bit of ``n``. The batch merges its entries with the levels that carry and
writes them to the level of the newly set bit. It never overwrites its inputs, so retries are safe.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeprep.sources import files, zones
from lakeprep.streaming.runner import parse_batch_id


@dataclass(frozen=True)
class BatchLog:
    """One stream's log at ``path``. Every batch must call ``add`` once, even with no rows."""

    path: str
    schema: StructType

    def before(self, spark: SparkSession, load_id: str) -> DataFrame:
        """Return the entries of all earlier batches."""
        return self._read(spark, parse_batch_id(load_id))

    def add(self, entries: DataFrame, load_id: str) -> None:
        """Write a batch's entries, replacing those from any earlier attempt at the same batch."""
        batch_id = parse_batch_id(load_id)
        carry_mask = batch_id & ~(batch_id + 1)
        merged = self._read(entries.sparkSession, carry_mask).union(
            entries.select(self.schema.names)
        )
        merged.hint("rebalance").write.parquet(
            self._folder(carry_mask.bit_length()), mode="overwrite"
        )

    def _read(self, spark: SparkSession, level_mask: int) -> DataFrame:
        paths = [
            self._folder(level)
            for level in range(level_mask.bit_length())
            if level_mask >> level & 1
        ]
        if not paths:
            return zones.create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _folder(self, level: int) -> str:
        return files.join(self.path, f"level-{level}")
