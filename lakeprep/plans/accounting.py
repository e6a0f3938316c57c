"""Reconcile row counts across a refresh, using observed metrics to avoid extra scans."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from lakeprep.functions.json_text import is_blank
from lakeprep.sources.zones import read_zone
from lakeprep.vocabulary import CORRUPT_RECORD, DATE


@dataclass(frozen=True)
class RowCounts:
    """Row counts per zone for one refresh. Each staged row is corrupt, undated or dated."""

    landed_lines: int = 0
    blank_lines: int = 0
    corrupt_rows: int = 0
    undated_rows: int = 0
    dated_rows: int = 0
    curated_rows: int = 0

    @property
    def adds_up(self) -> bool:
        """Whether the non-blank line count, staged row count and curated total all match."""
        staged_rows = self.corrupt_rows + self.undated_rows + self.dated_rows
        return self.landed_lines - self.blank_lines == staged_rows == self.curated_rows


class RowCountMismatch(RuntimeError):
    """Raised when rows are lost or duplicated between zones."""

    def __init__(self, counts: RowCounts):
        self.counts = counts
        super().__init__(f"the zones don't account for the same rows: {counts}")


class RowCountTracker:
    """Track row counts for one refresh. Each returned DataFrame is counted by its next action."""

    def __init__(self):
        self.counts: RowCounts | None = None
        self._entries: list[tuple[Observation, Callable[[], DataFrame]]] = []

    def landed(self, lines: DataFrame) -> DataFrame:
        """Observe the total and blank line counts of the raw input."""
        blank_count = count_if(is_blank(col("line")))
        return self._observed(
            lines, lambda: lines, landed_lines=F.count("*"), blank_lines=blank_count
        )

    def staged(self, df: DataFrame, path: str) -> DataFrame:
        """Observe row counts as ``df`` is written to the staging zone at ``path``."""
        is_valid = col(CORRUPT_RECORD).isNull()
        has_date = col(DATE).isNotNull()
        return self._observed(
            df,
            lambda: read_zone(df.sparkSession, path),
            corrupt_rows=count_if(~is_valid),
            undated_rows=count_if(is_valid & ~has_date),
            dated_rows=count_if(is_valid & has_date),
        )

    def curated(self, summary: DataFrame, path: str) -> DataFrame:
        """Observe total ``row_count`` as ``summary`` is written to the curated zone at ``path``."""
        total = coalesce(F.sum("row_count"), lit(0))
        return self._observed(
            summary, lambda: read_zone(summary.sparkSession, path), curated_rows=total
        )

    def balance(self) -> RowCounts:
        """Reconcile and return the counts. Call after all three zones have been written.

        A stage retried after executor loss may double-count rows, so mismatched counts are first
        recomputed from the stored data. Raises ``RowCountMismatch`` if they still differ.
        """
        counts = _merged(
            _get_observed_metrics(observation) for observation, _ in self._entries
        )
        if not counts.adds_up:
            counts = _merged(recount().first().asDict() for _, recount in self._entries)
        self.counts = counts
        if not counts.adds_up:
            raise RowCountMismatch(counts)
        return counts

    def _observed(
        self, df: DataFrame, read_stored: Callable[[], DataFrame], **metrics: Column
    ) -> DataFrame:
        observation = Observation()
        metric_cols = [expr.alias(name) for name, expr in metrics.items()]
        self._entries.append((observation, lambda: read_stored().agg(*metric_cols)))
        return df.observe(observation, *metric_cols)


def _get_observed_metrics(observation: Observation) -> dict[str, int]:
    try:
        return observation.get
    except Py4JJavaError:
        # Spark prunes subplans that turn out to be empty, along with their observed metrics.
        return {}


def _merged(zone_metrics: Iterable[dict[str, int]]) -> RowCounts:
    return RowCounts(
        **{name: count for metrics in zone_metrics for name, count in metrics.items()}
    )
