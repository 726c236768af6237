"""Table lookup by name."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.tables.versioned import VersionedTable
from millrace.workspace import scratch_folder


def parse_table_name(name: str) -> list[str]:
    """Split a dotted table name. Parts may contain only word characters, since they are used in paths and SQL."""
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"{name!r} is not a table name.")
    return name.split(".")


@dataclass(frozen=True)
class Warehouse:
    """A directory of versioned tables, addressed by names such as ``schema.table``."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in shared scratch storage."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(
            self.spark, "/".join([self.folder.rstrip("/"), *parse_table_name(name)])
        )


def scratch_table(spark: SparkSession, label: str) -> VersionedTable:
    """Return a handle to a new table in shared scratch storage, without creating the table."""
    return VersionedTable(spark, scratch_folder(spark, label))


def materialize_to_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in shared scratch storage and read it back."""
    table = scratch_table(df.sparkSession, label)
    table.replace(df)
    return table.read()
