"""Directory layout of a data lake."""

from dataclasses import dataclass

from lakeprep.sources import files


@dataclass(frozen=True)
class Lake:
    """A lake root on any Hadoop-compatible file system, with one directory per zone.

    With ``managed_staging``, staging is a managed table in the lake's database, so the catalog can
    expire its partitions. This requires a persistent catalog.
    """

    root: str
    managed_staging: bool = False

    @property
    def raw(self) -> str:
        """Path of the raw zone, which holds unmodified JSON lines from producers."""
        return self.folder("raw")

    @property
    def staging(self) -> str:
        """Path of the staging zone, which holds all raw rows as Parquet, partitioned by date."""
        return self.folder("warehouse/staging" if self.managed_staging else "staging")

    @property
    def curated(self) -> str:
        """Path of the curated zone, which holds the daily summary of staging."""
        return self.folder("curated")

    @property
    def warehouse(self) -> str:
        """Location of the lake's database. Dropping the database deletes it and any zone in it."""
        return self.folder("warehouse")

    def raw_key(self, key: str) -> str:
        """Return the landing path of the raw dataset ``key``, such as ``events/web``."""
        return self.folder("raw", key)

    def result(self, name: str) -> str:
        """Return the output path of the saved result ``name``."""
        return self.folder("results", name)

    def folder(self, *names: str) -> str:
        """Return a path under the root. Writers overwrite paths, so unsafe names are rejected."""
        for name in names:
            if any(not part or part[0] in "._" for part in name.split("/")):
                raise ValueError(
                    f"no part of {name!r} may be empty or start with '.' or '_'"
                )
        return files.join(self.root, *names)
