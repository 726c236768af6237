"""Idempotent table sinks for streaming queries. A replayed micro-batch is written only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.streaming.batches import BatchWriter
from millrace.tables.base import Batch, Table
from millrace.tables.loading import ValidatedTable
from millrace.tables.maintenance import compact_small_segments
from millrace.tables.merging import filter_new_rows
from millrace.tables.versioned import VersionedTable
from millrace.workspace import cached

# Every micro-batch adds a segment. Compact small segments into one once this many have accumulated.
COMPACT_AFTER_SEGMENTS = 100


def _compact_tables(*tables: Table) -> None:
    for table in tables:
        if isinstance(table, VersionedTable):
            compact_small_segments(table, COMPACT_AFTER_SEGMENTS)


def append_to(table: Table) -> BatchWriter:
    """Return a writer that appends all rows, creating one snapshot per batch."""

    def write_batch(df: DataFrame, batch: Batch) -> None:
        table.append(df, batch)
        _compact_tables(table)

    return write_batch


def append_with_quarantine(target: ValidatedTable) -> BatchWriter:
    """Return a writer that appends valid rows and quarantines the rest. Each batch is read and decoded only once."""

    def write_batch(df: DataFrame, batch: Batch) -> None:
        with cached(df):
            target.append(df, batch)
        _compact_tables(target.table, target.quarantine)

    return write_batch


def append_deduplicated(
    table: VersionedTable, keys: Sequence[str], before: BatchWriter | None = None
) -> BatchWriter:
    """Return a writer that appends only new rows. Rows with the same ``keys`` must be exact duplicates.

    Deduplicating against the table catches arbitrarily late duplicates without a watermark or growing executor
    state. The ``before`` hook receives the new rows before the append, so it sees the same rows when a batch is
    replayed after a crash.
    """

    def write_batch(df: DataFrame, batch: Batch) -> None:
        if table.has_batch(batch):
            return
        with cached(df.distinct()) as distinct_df:
            new_df = filter_new_rows(table, distinct_df, keys)
            if before:
                before(new_df, batch)
            table.append(new_df, batch)
        _compact_tables(table)

    return write_batch
