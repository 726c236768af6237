"""Sessionize a stream of error lines into incidents per service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.logs.lines import is_error, is_fatal
from millrace.streaming.batches import EVERY_30_SECONDS, start_stream
from millrace.streaming.sinks import append_deduplicated
from millrace.tables.base import Batch
from millrace.tables.commits import PartitionSpec
from millrace.tables.merging import MergedTable
from millrace.tables.versioned import VersionedTable

# A gap longer than this between a service's errors starts a new incident.
SESSION_GAP = "300 seconds"


def _to_incidents(errors: DataFrame) -> DataFrame:
    return errors.selectExpr(
        "service",
        "logged_at AS started_at",
        "logged_at AS ended_at",
        "1 AS error_lines",
        "int(fatal) AS fatal_lines",
    )


def join_incidents(incidents: DataFrame) -> DataFrame:
    """Merge each service's incidents that overlap or are at most ``SESSION_GAP`` apart.

    Incidents starting in the same tumbling window of that duration always merge, so they are pre-aggregated. This
    bounds each service's window partition to one row per tumbling window, regardless of error volume.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("error_lines").alias("error_lines"),
        F.sum("fatal_lines").alias("fatal_lines"),
    ]
    service_window = Window.partitionBy("service").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        service_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        incidents.groupBy("service", F.window("started_at", SESSION_GAP))
        .agg(*aggregations)
        .withColumn(
            "is_new",
            F.col("started_at") > previous_max_end + F.expr(f"INTERVAL {SESSION_GAP}"),
        )
        .withColumn(
            "incident_no",
            F.count_if("is_new").over(
                service_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("service", "incident_no")
        .agg(*aggregations)
        .drop("incident_no")
    )


def get_incident_table(table: VersionedTable) -> MergedTable:
    """Return the merged table with one row per incident, creating it if missing."""
    schema = "service string, started_at timestamp_ntz, ended_at timestamp_ntz, error_lines bigint, fatal_lines bigint"
    partition_spec = PartitionSpec("service", buckets=16)
    table.create_if_missing(schema, partition_spec)
    return MergedTable(table, join_incidents, partition_spec)


def start_incident_stream(
    logs: DataFrame,
    table: VersionedTable,
    seen: VersionedTable,
    checkpoint: str,
    every: str | None = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Upsert incidents into ``get_incident_table(table)``, tracking processed lines in ``seen`` for deduplication.

    No watermark is used: late-arriving lines are always counted and may merge two existing incidents.
    """
    incident_table = get_incident_table(table)

    def upsert_incidents(new_errors: DataFrame, batch: Batch) -> None:
        incident_table.upsert(_to_incidents(new_errors), batch)

    errors = logs.filter(is_error()).select(
        "run_id", "line_no", "service", "logged_at", is_fatal().alias("fatal")
    )
    seen.create_if_missing(errors.schema, PartitionSpec("logged_at"))
    return start_stream(
        errors,
        append_deduplicated(seen, ["run_id", "line_no"], upsert_incidents),
        checkpoint,
        every,
    )
