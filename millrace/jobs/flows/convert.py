"""Convert flow files to Snappy-compressed Parquet without shuffling the records."""

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.aggregates import total
from millrace.jobs.flows.layout import FLOW_SCHEMA, FIELD_NAMES, cast_fields
from millrace.operators.tasks import map_records
from millrace.sources import archives, delimited, objects, paths
from millrace.sources.lines import parse_csv_lines
from millrace.sources.stores import Location, resolve_location
from millrace.streaming.batches import EVERY_30_SECONDS, trigger_options
from millrace.workspace import materialize, store

# Hidden and metadata files that Spark's readers skip, such as _SUCCESS and .crc files.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*+(?:/|\z))|\._COPYING_\z"

# Hex digits of the path hash used in an output name. The path itself may be too long for a folder name.
_NAME_HASH_LENGTH = 32


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Convert a CSV file or folder to Parquet, overwriting existing output. Return the written records."""
    paths.require_no_overlap(spark, csv_path, parquet_path)
    return store(
        cast_fields(delimited.read_raw_csv(spark, csv_path, FIELD_NAMES)), parquet_path
    )


def convert_each_file(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Convert each CSV file to its own output partition, named by ``get_output_name``, and return per-file statistics.

    All files are processed in one job, so small files share tasks and large files are split. The output folder can
    also be read as a single table with a ``file_path`` column.
    """
    paths.require_no_overlap(spark, input_folder, output_folder)
    file_path = _relative_file_path(paths.qualify_path(spark, input_folder)).alias(
        "file_path"
    )
    records = cast_fields(
        delimited.read_raw_csv(spark, input_folder, FIELD_NAMES, file_path), "file_path"
    )
    output_df = records.withColumn(
        "output",
        F.concat(
            F.lit("f"), F.substring(F.sha2("file_path", 256), 1, _NAME_HASH_LENGTH)
        ),
    )
    file_stats = (
        store(output_df, output_folder, partition_by=["output"])
        .groupBy("file_path")
        .agg(
            F.count("*").alias("row_count"),
            total("data_length_bytes_uint16").alias("data_bytes"),
            F.max("timestamp_uint64").alias("max_clock"),
        )
    )
    files = (
        objects.list_objects(spark, input_folder)
        .where(~F.col("key").rlike(_HIDDEN_PATH_PATTERN))
        .selectExpr("key AS file_path")
    )
    report = files.join(file_stats, "file_path", "left").fillna(
        0, ["row_count", "data_bytes"]
    )
    write_empty_outputs = partial(
        _add_empty_outputs,
        resolve_location(spark, output_folder),
        _build_empty_parquet_file(),
    )
    return materialize(
        map_records(report, write_empty_outputs, report.schema.toNullable().toDDL()),
        "conversion_report",
    )


def get_output_name(file_path: str) -> str:
    """Return the partition folder that ``convert_each_file`` writes for the given relative input path."""
    return (
        f"output=f{hashlib.sha256(file_path.encode()).hexdigest()[:_NAME_HASH_LENGTH]}"
    )


def _relative_file_path(root: str) -> Column:
    """Return each row's URL-decoded source file path, relative to the fully qualified ``root``."""
    depth = len([part for part in root.split("/") if part])
    relative_path = F.regexp_extract(
        "_metadata.file_path", rf"\A(?:[^/]++/++){{{depth}}}(.*)", 1
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def _build_empty_parquet_file() -> bytes:
    buffer = pa.BufferOutputStream()
    schema = to_arrow_schema(StructType.fromDDL(f"file_path string, {FLOW_SCHEMA}"))
    pq.write_table(schema.empty_table(), buffer, compression="snappy")
    return buffer.getvalue().to_pybytes()


def _add_empty_outputs(
    location: Location, empty_file: bytes, reports: Iterator[dict]
) -> Iterator[tuple]:
    """Write an empty Parquet file per empty input so its output is readable, since Spark creates no folder for it."""
    output_store = location.open()
    for report in reports:
        if not report["row_count"]:
            output_store.write(
                f"{get_output_name(report['file_path'])}/empty.snappy.parquet",
                [empty_file],
            )
        yield tuple(report.values())


def archives_to_parquet(
    spark: SparkSession, archive_folder: str, parquet_path: str, error_report_path: str
) -> DataFrame:
    """Convert all ``*.lz4`` flow files under a folder to Parquet and list corrupt archives at ``error_report_path``.

    Both outputs are overwritten. Return the written records with their ``archive_path``.
    """
    for source, target in (
        (archive_folder, parquet_path),
        (archive_folder, error_report_path),
        (parquet_path, error_report_path),
    ):
        paths.require_no_overlap(spark, source, target)
    lines, corrupt_archives = archives.read_archived_csv(spark, archive_folder)
    store(corrupt_archives.hint("rebalance"), error_report_path)
    return store(
        cast_fields(parse_csv_lines(lines, FIELD_NAMES), "archive_path"), parquet_path
    )


def start_ingest(
    spark: SparkSession,
    input_folder: str,
    parquet_path: str,
    checkpoint: str,
    trigger_interval: str | None = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Start a stream that appends each new CSV file to a Parquet table exactly once. Files must arrive atomically."""
    paths.require_no_overlap(spark, input_folder, parquet_path)
    writer = cast_fields(
        delimited.stream_raw_csv(spark, input_folder, FIELD_NAMES)
    ).writeStream.trigger(**trigger_options(trigger_interval))
    return writer.start(
        parquet_path,
        format="parquet",
        compression="snappy",
        checkpointLocation=checkpoint,
    )


def read_converted(spark: SparkSession, parquet_path: str) -> DataFrame:
    """Read the flow records written by a batch conversion or the streaming ingest."""
    return spark.read.schema(FLOW_SCHEMA).parquet(parquet_path)
