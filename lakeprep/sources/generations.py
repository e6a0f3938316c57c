"""Atomic replacement of stored data by alternating writes between two folders.

Generation n is stored in the ``odd`` or ``even`` folder and is committed once that folder's marker
file contains n. The next generation is written to the other folder, so a failure at any point,
even during a marker write, leaves the current generation intact. At most two generations exist.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeprep.sources import files


@dataclass(frozen=True)
class GenerationStore:
    """Manages the generations under ``root``. Supports only one writer at a time."""

    spark: SparkSession
    root: str

    def current(self) -> int:
        """Return the latest committed generation number, or 0 if there is none."""
        return max(map(self._held, (0, 1)))

    def begin(self) -> int:
        """Invalidate the previous generation and return the generation number to write next."""
        generation = self.current() + 1
        files.write_marker(self.spark, self._marker(generation), "")
        return generation

    def commit(self, generation: int) -> None:
        """Mark a fully written generation as current."""
        files.write_marker(self.spark, self._marker(generation), str(generation))

    def roll_back(self) -> None:
        """Restore the previous generation by committing it under the next generation number."""
        generation = self.current() + 1
        if not self._held(generation):
            raise FileNotFoundError(f"{self.root} holds no earlier generation")
        self.commit(generation)

    def folder(self, generation: int) -> str:
        """Return the path of a generation's folder."""
        return files.join(self.root, slot(generation))

    def store(self, df: DataFrame) -> None:
        """Write ``df`` as Parquet and commit it as the next generation."""
        generation = self.begin()
        df.write.mode("overwrite").parquet(self.folder(generation))
        self.commit(generation)

    def load(self) -> DataFrame | None:
        """Read the current generation, or return ``None`` if there is none."""
        generation = self.current()
        return self.spark.read.parquet(self.folder(generation)) if generation else None

    def _held(self, generation: int) -> int:
        return int(files.read_marker(self.spark, self._marker(generation)) or 0)

    def _marker(self, generation: int) -> str:
        return files.join(self.root, f"_{slot(generation)}")


def slot(generation: int) -> str:
    """Return the name of a generation's folder."""
    return "odd" if generation % 2 else "even"
