"""CLI commands for the payment topic. ``--broker`` is ``kafka://host:port`` or a directory of message files."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.cli.locations import open_table, open_topic
from millrace.jobs.payments import dashboard, ingest, offsets, route
from millrace.jobs.payments.generate import generate_payments
from millrace.jobs.payments.landing import Consumer
from millrace.jobs.payments.messages import publish
from millrace.streaming.batches import EVERY_30_SECONDS, AVAILABLE_NOW
from millrace.tables.versioned import VersionedTable
from millrace.tables.warehouse import Warehouse

# Materialized views that a stream can maintain besides the ingest table, as (start function, read function) pairs.
VIEWS = {
    "archive": (ingest.start_archive, VersionedTable.read),
    "without-retries": (ingest.start_without_retries, VersionedTable.read),
    "payers": (ingest.start_payer_totals, ingest.read_payer_totals),
    "figures": (dashboard.start_headline_figures, dashboard.read_headline_figures),
    "windows": (dashboard.start_window_figures, dashboard.read_window_figures),
    "preview": (dashboard.start_preview, dashboard.read_preview),
}
View = Literal[*VIEWS]


def produce_payments(
    spark: SparkSession, broker: str, topic: str, records: int = 100, seed: int = 1
) -> str:
    """Publish synthetic payment records to a topic."""
    return f"{publish(generate_payments(spark, records, seed), open_topic(spark, broker, topic))} messages sent"


def publish_payments(
    spark: SparkSession, payments: str, broker: str, topic: str
) -> str:
    """Publish payment records from a Parquet path to a topic."""
    return f"{publish(spark.read.parquet(payments), open_topic(spark, broker, topic))} messages sent"


def ingest_payments(
    spark: SparkSession,
    broker: str,
    topic: str,
    warehouse: str,
    table: str,
    checkpoint: str,
    every: str = EVERY_30_SECONDS,
    drain: bool = False,
) -> StreamingQuery:
    """Stream a topic into a table; oversized messages go to TABLE_quarantine. With --drain, stop when caught up."""
    tables = (
        open_table(spark, warehouse, name) for name in (table, f"{table}_quarantine")
    )
    return ingest.start_ingest(
        open_topic(spark, broker, topic),
        *tables,
        checkpoint,
        AVAILABLE_NOW if drain else every,
    )


def follow_payments(
    spark: SparkSession,
    view: View,
    broker: str,
    topic: str,
    warehouse: str,
    table: str,
    checkpoint: str,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain a materialized view of a topic. With --drain, stop when caught up."""
    start_fn, _ = VIEWS[view]
    trigger = {"every": AVAILABLE_NOW} if drain else {}
    return start_fn(
        open_topic(spark, broker, topic),
        Warehouse(spark, warehouse).table(table),
        checkpoint,
        **trigger,
    )


def read_view(spark: SparkSession, view: View, warehouse: str, table: str) -> DataFrame:
    """Read a materialized view maintained by follow-payments."""
    _, read_fn = VIEWS[view]
    return read_fn(Warehouse(spark, warehouse).table(table))


def consume_payments(
    spark: SparkSession, broker: str, topic: str, landing_folder: str, state_folder: str
) -> DataFrame:
    """Write previously unconsumed messages to the landing directory as Parquet."""
    return Consumer(
        open_topic(spark, broker, topic), landing_folder, state_folder
    ).run()


def show_offsets(spark: SparkSession, broker: str, topic: str) -> DataFrame:
    """Report each partition's offsets, gaps and late messages."""
    return offsets.compute_high_water_marks(
        open_topic(spark, broker, topic).read()
    ).orderBy("partition_no")


def run_route(
    spark: SparkSession,
    payments: str,
    broker: str,
    topic: str,
    warehouse: str,
    checkpoint: str,
) -> DataFrame:
    """Publish payments, stream them into a table, migrate it and list the high-value rows."""
    payments_df = spark.read.parquet(payments)
    return route.run_route(
        payments_df,
        open_topic(spark, broker, topic),
        Warehouse(spark, warehouse),
        checkpoint,
    )


COMMANDS = (
    produce_payments,
    publish_payments,
    ingest_payments,
    follow_payments,
    read_view,
    consume_payments,
    show_offsets,
    run_route,
)
