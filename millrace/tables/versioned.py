"""Snapshots, schema evolution and updates on plain Parquet, for clusters without a table-format connector.

Each change is a regular Spark write to a new directory, followed by a small commit record listing the active
directories. Data is never modified in place, so a failed write leaves the last commit readable and old snapshots
remain intact until they are expired. Concurrent writers are not supported.
"""

import dataclasses
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.text import quote_identifier
from millrace.operators.reports import create_report_df
from millrace.sources import paths
from millrace.sources.journal import Journal
from millrace.tables.base import Batch, UnknownSnapshotError, within_length
from millrace.tables.commits import (
    SNAPSHOT_FIELDS,
    DEFAULT_PARTITION,
    Commit,
    PartitionSpec,
    Segment,
    TableColumn,
)
from millrace.workspace import store

Audit = Callable[[DataFrame], None]

_PARTITION = "__part"


class VersionedTable:
    """A ``Table`` backed by a directory of Parquet files and a commit log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._journal = Journal(spark, f"{self.folder}/commits")
        self._head = Commit()
        self._written_by_commit: dict[int, list[Segment]] = {}

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._journal.last_number() > 0

    def head(self) -> Commit:
        """Return the latest commit."""
        version = self._journal.last_number()
        if not version:
            raise FileNotFoundError(f"There is no table at {self.folder}.")
        if version != self._head.number:
            self._head = Commit.from_record(self._journal.read(version))
        return self._head

    def snapshot_id(self) -> int | None:
        """Return the current snapshot ID, or None if no data has been committed."""
        snapshot = self.head().snapshot
        return snapshot and snapshot.snapshot_id

    def has_batch(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return (
            batch is not None
            and self.exists()
            and batch.number <= self.head().batches.get(batch.writer, -1)
        )

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        commit = (
            self.head() if snapshot_id is None else self._snapshot_commit(snapshot_id)
        )
        return self._scan(commit, commit.segments)

    def read_segments(self, segments: Collection[Segment]) -> DataFrame:
        """Read the given segments using the current schema."""
        return self._scan(self.head(), segments)

    def read_differing(
        self, first_id: int, second_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read two snapshots for a diff. If their schemas match, shared segments cannot differ and are skipped."""
        first = self._snapshot_commit(first_id)
        second = self._snapshot_commit(second_id)
        shared = (
            set(first.segments) & set(second.segments)
            if first.columns == second.columns
            else set()
        )
        return self._scan(first, set(first.segments) - shared), self._scan(
            second, set(second.segments) - shared
        )

    def snapshots(self) -> DataFrame:
        commits_df = self._journal.records(
            f"number bigint, snapshot struct<{SNAPSHOT_FIELDS}>"
        )
        retained_df = commits_df.filter(F.col("number") >= self.head().oldest_kept_id)
        return retained_df.filter("snapshot.snapshot_id = number").select("snapshot.*")

    def history(self) -> DataFrame:
        current = self.head().snapshot
        is_ancestor = F.col("first_ancestor_id") == F.lit(
            current and current.first_ancestor_id
        )
        history_df = self.snapshots().withColumnRenamed(
            "committed_at", "made_current_at"
        )
        return history_df.withColumn("is_current_ancestor", is_ancestor)

    def create_if_missing(
        self, columns: str | StructType, partition_spec: PartitionSpec | None = None
    ) -> None:
        """Create the table if missing. With a ``partition_spec``, each write creates one directory per partition."""
        if not self.exists():
            schema = (
                StructType.fromDDL(columns) if isinstance(columns, str) else columns
            )
            self._publish(
                Commit(
                    columns=tuple(map(TableColumn.declare, schema)),
                    layout=partition_spec,
                )
            )

    def add_column(self, name: str, data_type: str) -> None:
        head = self.head()
        if head.column(name):
            raise ValueError(f"The table already has a column {name}.")
        field = StructType.fromDDL(f"{quote_identifier(name)} {data_type}")[0]
        new_column = TableColumn.declare(
            field, stored_as=f"{name}__{uuid.uuid4().hex[:8]}"
        )
        self._publish(dataclasses.replace(head, columns=(*head.columns, new_column)))

    def rename_column(self, name: str, new_name: str) -> None:
        head = self.head()
        _require_columns(head, [name])
        old_column = head.column(name)
        if head.column(new_name) not in (None, old_column):
            raise ValueError(f"The table already has a column {new_name}.")
        renamed_column = dataclasses.replace(old_column, name=new_name)
        columns = tuple(
            renamed_column if column == old_column else column
            for column in head.columns
        )
        self._publish(dataclasses.replace(head, columns=columns))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        if not self.has_batch(batch):
            self.rewrite(self.head(), [], rows, "append", batch)

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, audit: Audit | None = None
    ) -> None:
        """Replace the table. ``audit`` receives the written rows before the commit and can raise to abort it."""
        if not self.has_batch(batch):
            head = self.head() if self.exists() else Commit()
            base_commit = dataclasses.replace(
                head, columns=tuple(map(TableColumn.declare, rows.schema)), layout=None
            )
            self.rewrite(
                base_commit, head.segments, rows, "replace", batch, audit=audit
            )

    def update(self, assignments: Mapping[str, str], where: str) -> None:
        """Update the rows matching ``where``, rewriting only the segments that contain a match."""
        head = self.head()
        _require_columns(head, assignments)
        match_counts = self._count_matches(head, where)
        affected_segments = [
            segment for segment in head.segments if segment.folder in match_counts
        ]
        update_exprs = {
            name: F.when(
                F.expr(where), F.expr(value).cast(head.column(name).data_type)
            ).otherwise(F.col(quote_identifier(name)))
            for name, value in assignments.items()
        }
        updated_df = self._scan(head, affected_segments).withColumns(update_exprs)
        self.rewrite(
            head,
            affected_segments,
            updated_df,
            "overwrite",
            changed_records=sum(match_counts.values()),
        )

    def rewrite(
        self,
        base_commit: Commit,
        removed_segments: Collection[Segment],
        rows: DataFrame,
        operation: str,
        batch: Batch | None = None,
        changed_records: int | None = None,
        audit: Audit | None = None,
        files: int | None = None,
    ) -> None:
        """Replace ``removed_segments`` with ``rows`` in one commit. Fails if ``base_commit`` is no longer the latest.

        ``files`` is the approximate number of output files. By default, it depends on the data size.
        """
        added_segments = self._write(base_commit, rows, files)
        if audit:
            audit(self._scan(base_commit, added_segments))
        self._publish(
            base_commit.with_rows_changed(
                removed_segments, added_segments, operation, batch, changed_records
            )
        )
        self._written_by_commit[self._head.number] = added_segments

    def partition(self) -> Column:
        """Return an expression that computes each row's ``Segment.partition`` value."""
        head = self.head()
        if not head.layout:
            return F.lit(DEFAULT_PARTITION)
        (column,) = (
            column for column in head.columns if column.stored_as == head.layout.column
        )
        return head.layout.partition_of(
            F.col(quote_identifier(column.name)).cast(column.data_type)
        )

    def files(self, segments: Collection[Segment] | None = None) -> DataFrame:
        """Return ``folder`` and ``bytes`` for each data file in ``segments``, or for all stored files by default."""
        folders = (
            ["data"] if segments is None else [segment.folder for segment in segments]
        )
        if not folders or not paths.exists(self.spark, f"{self.folder}/data"):
            return create_report_df(self.spark, [], "folder string, bytes bigint")
        locations = [f"{self.folder}/{name}" for name in folders]
        files_df = self.spark.read.load(
            locations, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(
            _extract_segment_folder("path").alias("folder"),
            F.col("length").alias("bytes"),
        )

    def expire_snapshots(self, retain_last: int) -> None:
        """Expire all but the latest ``retain_last`` snapshots, making them unreadable.

        Directories referenced only by expired snapshots are deleted if this instance wrote them. Data from earlier
        runs is never deleted; ``unused_folders`` lists those directories for storage-level cleanup.
        """
        if retain_last < 1:
            raise ValueError("The current snapshot cannot be expired.")
        retained_df = self.snapshots().orderBy(F.desc("snapshot_id")).limit(retain_last)
        if (
            oldest_retained_id := retained_df.agg(F.min("snapshot_id")).first()[0]
        ) is None:
            return
        self._publish(
            dataclasses.replace(self.head(), oldest_kept_id=oldest_retained_id)
        )
        # Removed segments are never re-added, so checking the oldest retained snapshot is enough.
        referenced_segments = set(self._snapshot_commit(oldest_retained_id).segments)
        for version in [
            version
            for version in self._written_by_commit
            if version < oldest_retained_id
        ]:
            for segment in set(self._written_by_commit[version]) - referenced_segments:
                paths.remove_own_folder(self.spark, f"{self.folder}/{segment.folder}")
                self._written_by_commit[version].remove(segment)

    def unused_folders(self) -> DataFrame:
        """Return ``path``, ``files`` and ``bytes`` for stored directories referenced only by expired snapshots."""
        commits_df = self._journal.records(
            "number bigint, segments array<struct<folder string>>"
        )
        last_refs_df = (
            commits_df.select("number", F.inline("segments"))
            .groupBy("folder")
            .agg(F.max("number").alias("number"))
        )
        expired_df = self.files().join(
            last_refs_df.filter(F.col("number") < self.head().oldest_kept_id), "folder"
        )
        path = F.concat(F.lit(f"{self.folder}/"), "folder").alias("path")
        return expired_df.groupBy(path).agg(
            F.count("*").alias("files"), F.sum("bytes").alias("bytes")
        )

    def _snapshot_commit(self, snapshot_id: int) -> Commit:
        if 0 < snapshot_id < self.head().oldest_kept_id:
            raise UnknownSnapshotError(
                f"The snapshots of {self.folder} up to {snapshot_id} have expired."
            )
        if self._journal.has(snapshot_id):
            commit = Commit.from_record(self._journal.read(snapshot_id))
            if commit.snapshot and commit.snapshot.snapshot_id == snapshot_id:
                return commit
        raise UnknownSnapshotError(
            f"The table at {self.folder} has no snapshot {snapshot_id}."
        )

    def _scan(
        self, commit: Commit, segments: Collection[Segment], *extra_exprs: str
    ) -> DataFrame:
        """Read the segments in a single Parquet scan. Columns added after a file was written read as null."""
        storage_schema = ", ".join(
            f"{quote_identifier(column.stored_as)} {column.data_type}"
            for column in commit.columns
        )
        if segments:
            df = self.spark.read.schema(storage_schema).parquet(
                *(f"{self.folder}/{segment.folder}" for segment in segments)
            )
        else:
            df = create_report_df(self.spark, [], storage_schema)
        alias_exprs = (
            f"{quote_identifier(column.stored_as)} AS {quote_identifier(column.name)}"
            for column in commit.columns
        )
        return df.selectExpr(*alias_exprs, *extra_exprs)

    def _count_matches(self, commit: Commit, where: str) -> dict[str, int]:
        if not commit.segments:
            return {}
        matched_df = self._scan(
            commit, commit.segments, "_metadata.file_path AS __file"
        ).filter(where)
        return dict(
            matched_df.groupBy("__file")
            .count()
            .groupBy(_extract_segment_folder("__file"))
            .agg(F.sum("count"))
            .collect()
        )

    def _write(
        self, commit: Commit, rows: DataFrame, files: int | None
    ) -> list[Segment]:
        """Write ``rows`` to a new directory and return its segments, with row counts read from the written files."""
        folder = f"data/{uuid.uuid4().hex}"
        storage_df = _to_storage_schema(commit, rows)
        if not commit.layout:
            count = store(
                storage_df.coalesce(files) if files else storage_df,
                f"{self.folder}/{folder}",
            ).count()
            return [Segment(folder, count)] if count else []
        source_col = F.col(quote_identifier(commit.layout.column))
        partitioned_df = storage_df.withColumn(
            _PARTITION, commit.layout.partition_of(source_col)
        )
        partitioned_df = (
            partitioned_df.repartitionByRange(files, _PARTITION, source_col)
            if files
            else partitioned_df.hint("rebalance", _PARTITION)
        )
        counts = (
            store(partitioned_df, f"{self.folder}/{folder}", [_PARTITION])
            .groupBy(_PARTITION)
            .count()
            .collect()
        )
        return [
            Segment(f"{folder}/{_PARTITION}={partition}", count, partition)
            for partition, count in sorted(counts)
        ]

    def _publish(self, commit: Commit) -> None:
        commit = dataclasses.replace(commit, number=commit.number + 1)
        self._journal.write(commit.number, dataclasses.asdict(commit))
        self._head = commit


def _extract_segment_folder(path_col: str) -> Column:
    return F.regexp_extract(
        path_col, rf"/(data/\w+(?:/{_PARTITION}=[^/]+)?)/[^/]+\z", 1
    )


def _require_columns(commit: Commit, names: Iterable[str]) -> None:
    if unknown_columns := [name for name in names if not commit.column(name)]:
        raise ValueError(f"The table has no column {', '.join(unknown_columns)}.")


def _to_storage_schema(commit: Commit, rows: DataFrame) -> DataFrame:
    """Convert ``rows`` to the table's physical column names and types, filling missing columns with nulls.

    Casts follow the store assignment rules of an INSERT: strings are not coerced to numbers and overflow is an error.
    """
    _require_columns(commit, rows.columns)
    table_schema = StructType.fromDDL(
        ", ".join(
            f"{quote_identifier(column.name)} {column.data_type}"
            for column in commit.columns
        )
    )
    return rows.to(table_schema).select(
        *(
            _enforce_max_length(column).alias(column.stored_as)
            for column in commit.columns
        )
    )


def _enforce_max_length(column: TableColumn) -> Column:
    value = F.col(quote_identifier(column.name))
    if column.max_length is None:
        return value
    length_error = F.raise_error(
        F.lit(
            f"A value of {column.name} is longer than {column.max_length} characters."
        )
    )
    return F.when(within_length(column.name, column.max_length), value).otherwise(
        length_error
    )
