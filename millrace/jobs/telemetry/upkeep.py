"""Compaction and upserts for readings tables, handling new, redelivered and corrected landing files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.aggregates import total
from millrace.jobs.telemetry.readings import MEASURES, TEXT_COLUMNS, valid_readings
from millrace.streaming.batches import EVERY_30_SECONDS, start_stream
from millrace.tables.commits import PartitionSpec
from millrace.tables.merging import MergedTable
from millrace.tables.versioned import VersionedTable

# For each machine and timestamp, keep the highest reading by these columns, so results are independent of load order.
PRECEDENCE = ("landed_at", "landing_file", *MEASURES)


class CountMismatchError(RuntimeError):
    """Raised when a compacted table does not reconcile with the landing row count."""


def compact_landing(landing_df: DataFrame, table: VersionedTable) -> None:
    """Overwrite ``table`` with the deduplicated landing rows, compacted into a few large files.

    Each row records its occurrence count (``copies``) and its first landing time and file. The table is published only
    if ``copies`` sums to the landing row count. The landing files are not modified.
    """

    def check_counts(written_df: DataFrame) -> None:
        actual = written_df.agg(total("copies")).first()[0]
        expected = landing_df.count()
        if actual != expected:
            raise CountMismatchError(
                f"The compacted table stands for {actual} rows, but {expected} have landed."
            )

    first_landing = F.min(F.struct("landed_at", "landing_file"))
    deduplicated_df = landing_df.groupBy(*TEXT_COLUMNS).agg(
        F.count("*").alias("copies"),
        first_landing["landed_at"].alias("first_landed_at"),
        first_landing["landing_file"].alias("first_file"),
    )
    table.replace(deduplicated_df, audit=check_counts)


def corrected_readings(table: VersionedTable) -> MergedTable:
    """Return an upsert target for ``valid_readings`` that keeps one reading per machine and timestamp.

    The table is partitioned by day, so a load reads and rewrites only the affected partitions.
    """

    def deduplicate(readings_df: DataFrame) -> DataFrame:
        latest_df = readings_df.groupBy("machineid", "reading_at").agg(
            F.max(F.struct(*PRECEDENCE)).alias("winner")
        )
        return latest_df.select("machineid", "reading_at", "winner.*")

    return MergedTable(table, deduplicate, PartitionSpec("reading_at"))


def latest_readings(table: VersionedTable) -> MergedTable:
    """Return an upsert target that keeps each machine's latest reading and its ``readings_seen`` count."""

    def get_latest_per_machine(readings_df: DataFrame) -> DataFrame:
        per_machine_df = readings_df.groupBy("machineid").agg(
            F.max(F.struct("reading_at", *PRECEDENCE)).alias("newest"),
            F.sum("readings_seen").alias("readings_seen"),
        )
        return per_machine_df.select("machineid", "newest.*", "readings_seen")

    return MergedTable(
        table, get_latest_per_machine, PartitionSpec("machineid", buckets=16)
    )


def start_latest_readings(
    landing_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Start a streaming query that upserts valid landing rows into ``latest_readings(table)``."""
    readings_df = valid_readings(landing_df).withColumn("readings_seen", F.lit(1))
    return start_stream(
        readings_df,
        latest_readings(table).created_for(readings_df).upsert,
        checkpoint,
        interval,
    )
