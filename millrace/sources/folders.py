"""Access Parquet directories as tables and streaming sources."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace.sources import paths
from millrace.workspace import unique_name

# Input size limit per micro-batch when a stream catches up on a backlog.
BYTES_PER_BATCH = 64 << 30


def file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataStreamReader:
    """Create a stream reader that picks up files regardless of their age.

    By default, Spark ignores files more than a week older than the newest one, which can skip late-arriving files.
    """
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``. It may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a file stream."""
    return stream_folder(
        spark, table_path(data_dir, name), read_table(spark, data_dir, name).schema
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet files currently in ``folder`` with schema merging. Columns missing from a file are null."""
    return spark.read.parquet(folder, mergeSchema=True)


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # Use a glob pattern so that the path can be either a single file or a directory.
    glob_pattern = f"{parent}{separator}{{{name}}}"
    return file_stream_reader(spark, schema, bytes_per_batch).parquet(glob_pattern)


def land(rows: DataFrame, folder: str) -> None:
    """Append ``rows`` to ``folder`` as new Parquet files, leaving existing files unchanged."""
    rows.write.parquet(folder, mode="append", compression="snappy")


def create_external_table(
    spark: SparkSession, name: str, folder: str, columns: str | None = None
) -> None:
    """Register an external table over ``folder`` if it does not exist. Dropping the table does not delete the files."""
    if not spark.catalog.tableExists(name):
        schema = StructType.fromDDL(columns) if columns else None
        spark.catalog.createTable(
            name,
            path=paths.qualify_path(spark, folder),
            source="parquet",
            schema=schema,
        )


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a catalog table, picking up files added since it was last read."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


@contextmanager
def temporary_table(
    spark: SparkSession, label: str, folder: str, columns: str | None = None
) -> Iterator[str]:
    """Register an external table, yield its fully qualified name and drop it on exit.

    DataFrames read from the table remain usable after the context exits.
    """
    name = f"spark_catalog.default.{unique_name(label)}"
    create_external_table(spark, name, folder, columns)
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")
