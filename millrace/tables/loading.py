"""Append to tables with length constraints, quarantining the rows that violate them."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.tables.base import Batch, Table, within_varchar_limits


class ValidatedTable:
    """A table paired with a quarantine table. Each row goes to exactly one of them, and strings are never truncated."""

    def __init__(self, table: Table, quarantine: Table, columns: str):
        self.table = table
        self.quarantine = quarantine
        self.columns = columns

    def create_if_missing(self, source_schema: StructType) -> None:
        """Create both tables if missing. The quarantine has all source columns, including any the target lacks."""
        self.table.create_if_missing(self.columns)
        self.quarantine.create_if_missing(source_schema.toNullable().toDDL())

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Commit valid rows, then any invalid rows. If interrupted in between, replaying the batch commits the rest."""
        is_valid = within_varchar_limits(self.columns)
        self.table.append(
            df.filter(is_valid).select(*StructType.fromDDL(self.columns).names), batch
        )
        if not (invalid_df := df.filter(~is_valid)).isEmpty():
            self.quarantine.append(invalid_df.hint("rebalance"), batch)
