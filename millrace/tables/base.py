"""The storage-independent table interface used by jobs."""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VarcharType

from millrace.functions.text import quote_identifier


class Batch(NamedTuple):
    """An idempotency key for a write. Tables skip a batch unless its number exceeds the writer's last committed one."""

    writer: str
    number: int


class UnknownSnapshotError(LookupError):
    """The table has no snapshot with the given ID."""


class Table(Protocol):
    """A table with snapshots. Every change is a single atomic commit."""

    spark: SparkSession

    def create_if_missing(self, schema_ddl: str) -> None:
        """Create an empty table from a DDL schema such as ``id bigint, name varchar(100)``, unless it exists."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, matching columns by name. Widens integers and raises if a string exceeds its length limit."""

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Create the table from ``df`` or replace its schema and data, starting a new snapshot lineage."""

    def add_column(self, name: str, data_type: str) -> None:
        """Add a column at the end of the schema. It is null for all existing rows."""

    def rename_column(self, name: str, new_name: str) -> None:
        """Rename a column, preserving its position and values."""

    def update(self, assignments: Mapping[str, str], condition: str) -> None:
        """Set columns to SQL expressions in rows matching ``condition``. Expressions use the pre-update values."""

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Read the current table, or time travel to a snapshot using that snapshot's schema."""

    def snapshots(self) -> DataFrame:
        """Return all snapshots, with at least ``committed_at``, ``snapshot_id``, ``parent_id`` and ``operation``."""

    def history(self) -> DataFrame:
        """Return history, including ``made_current_at``, ``snapshot_id``, ``parent_id`` and ``is_current_ancestor``."""


def within_length(name: str, max_length: int) -> Column:
    """Return a predicate that the column is null or at most ``max_length`` characters, including trailing spaces."""
    return F.isnull(quote_identifier(name)) | (
        F.length(quote_identifier(name)) <= max_length
    )


def within_varchar_limits(schema_ddl: str) -> Column:
    """Return a predicate that a row satisfies every ``varchar`` limit in ``schema_ddl``. Never evaluates to null."""
    varchar_fields = [
        field
        for field in StructType.fromDDL(schema_ddl)
        if isinstance(field.dataType, VarcharType)
    ]
    return reduce(
        and_,
        (within_length(field.name, field.dataType.length) for field in varchar_fields),
        F.lit(True),
    )
