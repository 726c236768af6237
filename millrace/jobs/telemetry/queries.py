"""Telemetry jobs over the ``telemetry`` table in a data directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.telemetry import reports, upkeep
from millrace.jobs.telemetry.readings import (
    READING_COLUMNS,
    TEXT_COLUMNS,
    load_typed,
    valid_readings,
)
from millrace.operators.inspection import profile, reconcile_counts
from millrace.operators.periods import split_at_days
from millrace.sources import folders, paths
from millrace.streaming.batches import AVAILABLE_NOW
from millrace.tables.warehouse import scratch_table
from millrace.workspace import materialize, scratch_folder


def _read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return folders.read_table(spark, data_dir, "telemetry")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the landing table without reading any columns."""
    return _read_landing(spark, data_dir).agg(F.count("*").alias("num_records"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landing table's columns: names, types and counts."""
    return profile(_read_landing(spark, data_dir))


def reconciled_landing(
    spark: SparkSession, data_dir: str, split_dates: Sequence[str] = ("2025-03-15",)
) -> DataFrame:
    """Load in batches, reconciling row counts across the directory, an external table and a snapshot after each batch.

    The external table picks up new files automatically. The snapshot is deliberately left stale for the check to detect.
    """
    landing_dir = scratch_folder(spark, "landing")
    paths.make_folder(spark, landing_dir)
    schema_ddl = ", ".join(f"{name} string" for name in TEXT_COLUMNS)
    checks, snapshot = [], None
    with folders.temporary_table(
        spark, "telemetry", landing_dir, schema_ddl
    ) as table_name:
        for batch_number, batch_df in enumerate(
            split_at_days(_read_landing(spark, data_dir), "landed_at", split_dates),
            start=1,
        ):
            folders.land(batch_df.select(*TEXT_COLUMNS), landing_dir)
            raw_df = folders.read_folder(spark, landing_dir)
            if snapshot is None:
                snapshot = materialize(raw_df, "copy")
            access_paths = {
                "folder": raw_df,
                "declared": folders.read_catalog_table(spark, table_name),
                "stale_copy": snapshot,
            }
            checks.append(
                reconcile_counts(access_paths).select(
                    F.lit(batch_number).alias("wave"), "*"
                )
            )
    return reduce(DataFrame.unionByName, checks)


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return typed readings, quarantining rows that fail to parse."""
    return load_typed(
        _read_landing(spark, data_dir), scratch_folder(spark, "readings")
    ).accepted


def compacted_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated landing data."""
    table = scratch_table(spark, "compacted")
    upkeep.compact_landing(_read_landing(spark, data_dir), table)
    return table.read()


def corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three weekly batches, replay the second to demonstrate idempotency, and return the readings."""
    first, second, third = split_at_days(
        _read_landing(spark, data_dir), "landed_at", ["2025-03-08", "2025-03-15"]
    )
    readings = upkeep.corrected_readings(scratch_table(spark, "readings"))
    for batch_df in (first, second, third, second):
        readings.upsert(valid_readings(batch_df))
    return readings.read().select(*READING_COLUMNS, "landed_at")


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landing files and return the latest reading for each machine."""
    table = scratch_table(spark, "machines")
    raw_stream = folders.stream_table(spark, data_dir, "telemetry")
    upkeep.start_latest_readings(
        raw_stream, table, scratch_folder(spark, "checkpoint"), AVAILABLE_NOW
    ).awaitTermination()
    return (
        upkeep.latest_readings(table).read().select(*READING_COLUMNS, "readings_seen")
    )


def machine_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily dashboard metrics for each machine."""
    return reports.machine_days(_read_landing(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each machine's hourly readings."""
    return reports.reporting_gaps(_read_landing(spark, data_dir))


def measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each machine's measures."""
    return reports.measure_quantiles(_read_landing(spark, data_dir))
