"""Commit metadata for versioned tables."""

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, VarcharType

from millrace.tables.base import Batch

SNAPSHOT_FIELDS = (
    "commit_no int, snapshot_id bigint, parent_id bigint, parent_commit_no int, committed_at timestamp_ntz, "
    "operation string, changed_records bigint, total_records bigint, column_count int, first_ancestor_id bigint"
)

# The partition for rows with a null timestamp, and for all rows in an unpartitioned table.
DEFAULT_PARTITION = "none"


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions rows by the date of a timestamp column or, if ``buckets`` is set, by a hash of any column.

    Upserts prune unaffected partitions. Choose enough buckets to keep each one to a few files.
    """

    column: str
    buckets: int | None = None

    def partition_of(self, value: Column) -> Column:
        """Return the partition name for a value of the partition column."""
        partition = (
            value.cast("date")
            if self.buckets is None
            else F.pmod(F.xxhash64(value), F.lit(self.buckets))
        )
        return F.coalesce(partition.cast("string"), F.lit(DEFAULT_PARTITION))


@dataclass(frozen=True)
class TableColumn:
    """A column definition. Its physical name, ``stored_as``, is immutable and never reused by another column."""

    name: str
    data_type: str
    stored_as: str
    max_length: int | None = None

    @classmethod
    def declare(
        cls, schema_field: StructField, stored_as: str | None = None
    ) -> "TableColumn":
        """Create a column from a schema field. A ``varchar`` is stored as a string with a maximum length."""
        if isinstance(schema_field.dataType, VarcharType):
            return cls(
                schema_field.name,
                "string",
                stored_as or schema_field.name,
                schema_field.dataType.length,
            )
        return cls(
            schema_field.name,
            schema_field.dataType.simpleString(),
            stored_as or schema_field.name,
        )


@dataclass(frozen=True)
class Segment:
    """A directory of Parquet files from one write. In a partitioned table, it belongs to a single partition."""

    folder: str
    rows: int
    partition: str = DEFAULT_PARTITION


@dataclass(frozen=True)
class Snapshot:
    """Metadata for a commit that changed data. Schema-only changes do not create a snapshot."""

    commit_no: int
    snapshot_id: int
    parent_id: int | None
    parent_commit_no: int | None
    committed_at: str
    operation: str
    changed_records: int
    total_records: int
    column_count: int
    first_ancestor_id: int


@dataclass(frozen=True)
class Commit:
    """The complete table state after a change.

    ``batches`` maps each writer to its highest batch number. Snapshots with IDs below ``oldest_kept_id`` have expired.
    """

    number: int = 0
    columns: tuple[TableColumn, ...] = ()
    layout: PartitionSpec | None = None
    segments: tuple[Segment, ...] = ()
    snapshot: Snapshot | None = None
    batches: dict[str, int] = field(default_factory=dict)
    oldest_kept_id: int = 0

    @classmethod
    def from_record(cls, record: dict) -> "Commit":
        """Deserialize a commit from the output of ``dataclasses.asdict``."""
        nested = {
            "columns": tuple(TableColumn(**column) for column in record["columns"]),
            "layout": record["layout"] and PartitionSpec(**record["layout"]),
            "segments": tuple(Segment(**segment) for segment in record["segments"]),
            "snapshot": record["snapshot"] and Snapshot(**record["snapshot"]),
        }
        return cls(**record | nested)

    def column(self, name: str) -> TableColumn | None:
        """Look up a column by name, ignoring case as Spark does."""
        return next(
            (column for column in self.columns if column.name.lower() == name.lower()),
            None,
        )

    def with_rows_changed(
        self,
        removed: Collection[Segment],
        added: Collection[Segment],
        operation: str,
        batch: Batch | None,
        changed_records: int | None,
    ) -> "Commit":
        """Return a copy with the segment changes applied and a new snapshot whose ID is the next commit number."""
        removed_set = set(removed)
        segments = (
            *(segment for segment in self.segments if segment not in removed_set),
            *added,
        )
        previous = self.snapshot
        parent = None if operation == "replace" else previous
        now = datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")
        snapshot = Snapshot(
            commit_no=previous.commit_no + 1 if previous else 1,
            snapshot_id=self.number + 1,
            parent_id=parent and parent.snapshot_id,
            parent_commit_no=parent and parent.commit_no,
            committed_at=max(now, previous.committed_at) if previous else now,
            operation=operation,
            changed_records=(
                sum(segment.rows for segment in added)
                if changed_records is None
                else changed_records
            ),
            total_records=sum(segment.rows for segment in segments),
            column_count=len(self.columns),
            first_ancestor_id=parent.first_ancestor_id if parent else self.number + 1,
        )
        batches = self.batches | ({batch.writer: batch.number} if batch else {})
        return replace(self, segments=segments, snapshot=snapshot, batches=batches)
