"""Upserts and deduplicated appends that read and rewrite only the partitions affected by the incoming rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.tables.base import Batch
from millrace.tables.commits import PartitionSpec, Segment
from millrace.tables.versioned import VersionedTable


def _get_affected_segments(table: VersionedTable, df: DataFrame) -> list[Segment]:
    segments = table.head().segments
    if not segments:
        return []
    partitions = {
        partition for (partition,) in df.select(table.partition()).distinct().collect()
    }
    return [segment for segment in segments if segment.partition in partitions]


@dataclass(frozen=True)
class MergedTable:
    """A table that merges incoming rows on write, so every commit stores one row per key.

    ``combine`` reduces a DataFrame with the table's schema to one row per key. It must be associative and commutative,
    such as a sum, a maximum or selecting the latest record. The key must determine the partition under ``layout``.
    """

    table: VersionedTable
    combine: Callable[[DataFrame], DataFrame]
    layout: PartitionSpec

    def created_for(self, df: DataFrame) -> "MergedTable":
        """Create the table if missing, deriving its schema from ``df``. An existing table keeps its partition spec."""
        if not self.table.exists():
            self.table.create_if_missing(self.combine(df).schema, self.layout)
        return self

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Merge ``df`` into the table in a single commit. ``df`` is evaluated twice, so it must be deterministic."""
        if self.table.has_batch(batch):
            return
        head = self.created_for(df).table.head()
        affected_segments = _get_affected_segments(self.table, df)
        union_df = (
            self.table.read_segments(affected_segments).unionByName(df)
            if affected_segments
            else df
        )
        self.table.rewrite(
            head, affected_segments, self.combine(union_df), "merge", batch
        )

    def read(self) -> DataFrame:
        """Return the current row for each key using a plain table scan."""
        return self.table.read()


def filter_new_rows(
    table: VersionedTable, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose non-null ``keys`` are not in the table yet. ``df`` should be cached.

    Only the key columns of the affected partitions are read. They are first semi-joined with the keys in ``df``, so
    the planner can broadcast a small batch instead of shuffling the existing rows.
    """
    if not (affected_segments := _get_affected_segments(table, df)):
        return df
    existing_keys_df = table.read_segments(affected_segments).select(*keys)
    return df.join(
        existing_keys_df.join(df.select(*keys), list(keys), "left_semi"),
        list(keys),
        "left_anti",
    )
