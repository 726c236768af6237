"""Apache Iceberg implementation of the table interface. Requires the Iceberg connector on the cluster."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriterV2, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import quote_identifier
from millrace.tables.base import Batch, UnknownSnapshotError


def catalog_settings(catalog: str, warehouse: str) -> dict[str, str]:
    """Return the Spark session config for an Iceberg Hadoop catalog in a warehouse directory."""
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        f"spark.sql.catalog.{catalog}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{catalog}.type": "hadoop",
        f"spark.sql.catalog.{catalog}.warehouse": warehouse,
    }


@dataclass(frozen=True)
class IcebergTable:
    """A ``Table`` named ``catalog.schema.table``. Batch numbers are stored in the snapshot summaries."""

    spark: SparkSession
    name: str

    def create_if_missing(self, schema_ddl: str) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl})")

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self._has_batch(batch):
            self._writer(df, batch).append()

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self._has_batch(batch):
            self._writer(df, batch).createOrReplace()

    def add_column(self, name: str, data_type: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMN {quote_identifier(name)} {data_type}"
        )

    def rename_column(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} RENAME COLUMN {quote_identifier(name)} TO {quote_identifier(new_name)}"
        )

    def update(self, assignments: Mapping[str, str], condition: str) -> None:
        set_clause = ", ".join(
            f"{quote_identifier(name)} = {value}" for name, value in assignments.items()
        )
        self.spark.sql(f"UPDATE {self.name} SET {set_clause} WHERE {condition}")

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        if snapshot_id is None:
            return self.spark.table(self.name)
        if self.snapshots().filter(F.col("snapshot_id") == snapshot_id).isEmpty():
            raise UnknownSnapshotError(
                f"The table {self.name} has no snapshot {snapshot_id}."
            )
        return self.spark.sql(
            f"SELECT * FROM {self.name} VERSION AS OF {snapshot_id:d}"
        )

    def snapshots(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(f"{self.name}.snapshots")

    def history(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(f"{self.name}.history")

    def _writer(self, df: DataFrame, batch: Batch | None) -> DataFrameWriterV2:
        writer = df.writeTo(self.name)
        return (
            writer.option(f"snapshot-property.{_batch_key(batch)}", batch.number)
            if batch
            else writer
        )

    def _has_batch(self, batch: Batch | None) -> bool:
        if batch is None or not self.spark.catalog.tableExists(self.name):
            return False
        committed_batch_id = F.col("summary")[_batch_key(batch)].cast("bigint")
        return not self.snapshots().filter(committed_batch_id >= batch.number).isEmpty()


def _batch_key(batch: Batch) -> str:
    return f"batch.{batch.writer}".lower()
