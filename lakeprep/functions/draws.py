"""Deterministic pseudorandom values derived from a seed, a label and a key.

Spark's ``rand`` depends on partitioning, so a task retry or a larger cluster could change the
result. Hashing is independent of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

_FRACTION_BITS = 53


@dataclass(frozen=True, eq=False)
class SeededRandom:
    """Hash-based generator for a ``seed`` and ``key``. Different labels give independent values."""

    seed: int
    key: Column

    def bits(self, label: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return xxhash64(lit(f"{self.seed}:{label}"), self.key)

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
        return pmod(self.bits(label), lit(high - low + 1)) + low

    def choice(self, label: str, values: Sequence[str | None]) -> Column:
        """Pick one of ``values`` uniformly at random."""
        index = self.integer(label, 0, len(values) - 1).cast("int")
        return get(array(*map(lit, values)), index)

    def subset(self, label: str, values: Sequence[str], size: Column) -> Column:
        """Sample ``size`` items from ``values`` without replacement, in random order."""
        keyed_values = [
            struct(
                self.bits(f"{label}:{value}").alias("ticket"), lit(value).alias("value")
            )
            for value in values
        ]
        return F.slice(sort_array(array(*keyed_values))["value"], 1, size.cast("int"))

    def chance(self, label: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        if not 0 <= probability <= 1:
            raise ValueError(
                f"the probability of {label} must lie from 0 to 1, not {probability}"
            )
        fraction = shiftrightunsigned(self.bits(label), 64 - _FRACTION_BITS)
        return fraction < round(probability * 2**_FRACTION_BITS)
