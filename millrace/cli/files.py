"""CLI commands for files and object stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.flows import convert
from millrace.jobs.flows.generate import write_flow_csv
from millrace.jobs.markets import closes
from millrace.jobs.objects import buckets, sync
from millrace.sources import archives
from millrace.sources.connections import Connection
from millrace.sources.s3 import S3Service
from millrace.sources.transfer import transfer as transfer_data_set
from millrace.streaming.batches import EVERY_30_SECONDS, AVAILABLE_NOW


def generate_flows(
    spark: SparkSession, output: str, rows: int = 1_600_000, seed: int = 1
) -> DataFrame:
    """Write synthetic flow records as CSV for load testing."""
    return write_flow_csv(spark, rows, seed, output)


def convert_flows(spark: SparkSession, csv_file: str, parquet_output: str) -> DataFrame:
    """Convert a flow CSV file, or a directory of them, to Snappy Parquet."""
    return convert.csv_to_parquet(spark, csv_file, parquet_output)


def convert_flow_files(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Convert each flow CSV file under a directory to a separate Parquet output."""
    return convert.convert_each_file(spark, input_folder, output_folder)


def watch_flows(
    spark: SparkSession,
    folder: str,
    parquet_output: str,
    checkpoint: str,
    every: str = EVERY_30_SECONDS,
    drain: bool = False,
) -> StreamingQuery:
    """Convert flow CSV files as they arrive. With --drain, stop once all available files are loaded."""
    return convert.start_ingest(
        spark, folder, parquet_output, checkpoint, AVAILABLE_NOW if drain else every
    )


def extract_archives(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Decompress each LZ4 file under a directory to CSV, next to the source file by default."""
    return archives.extract_archives(spark, folder, output_folder or folder)


def load_archives(
    spark: SparkSession, folder: str, parquet_output: str, broken_output: str
) -> DataFrame:
    """Load LZ4-compressed flow files to Parquet and list any corrupt files."""
    return convert.archives_to_parquet(spark, folder, parquet_output, broken_output)


def transfer(
    spark: SparkSession,
    source: str,
    source_format: str,
    target: str,
    target_format: str,
) -> DataFrame:
    """Copy a dataset to another store and format."""
    return transfer_data_set(spark, source, source_format, target, target_format)


def inspect_csv(spark: SparkSession, path: str) -> DataFrame:
    """Show the first rows and inferred schema of CSV files."""
    return closes.inspect_csv(spark, path)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List every object in a store, with totals per bucket."""
    return buckets.build_inventory(spark, root)


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Read every object in a store as text."""
    return buckets.read_texts(spark, root)


def upload_tree(
    spark: SparkSession, source: str, target: str, prefix: str = ""
) -> DataFrame:
    """Upload a directory tree to an object store under a prefix."""
    return buckets.upload_tree(spark, source, target, prefix)


def sync_stores(
    spark: SparkSession,
    source: str,
    target: str,
    source_endpoint: str | None = None,
    target_endpoint: str | None = None,
) -> DataFrame:
    """Copy missing or changed objects from the source store to the target store.

    A store is a directory, or an s3:// path if an endpoint is given. Executors read credentials from
    SOURCE_ACCESS_KEY_ID and SOURCE_SECRET_ACCESS_KEY, or their TARGET equivalents.
    """

    def build_connection(name: str, location: str, endpoint: str | None) -> Connection:
        return Connection(
            name,
            "store",
            location,
            service=S3Service(endpoint, name.upper()) if endpoint else None,
        )

    conns = build_connection("source", source, source_endpoint), build_connection(
        "target", target, target_endpoint
    )
    return sync.sync_stores(spark, *conns)


COMMANDS = (
    generate_flows,
    convert_flows,
    convert_flow_files,
    watch_flows,
    extract_archives,
    load_archives,
    transfer,
    inspect_csv,
    list_objects,
    read_objects,
    upload_tree,
    sync_stores,
)
