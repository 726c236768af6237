"""Run the payment jobs on the ``payments`` and ``payment_messages`` tables in a data directory."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.payments import (
    dashboard,
    high_value,
    ingest,
    landing,
    messages,
    offsets,
)
from millrace.jobs.payments.generate import generate_payments
from millrace.jobs.payments.messages import (
    FIELD_NAMES,
    HIGH_VALUE_THRESHOLD,
    IS_HIGH_VALUE,
    POSITION_KEY,
)
from millrace.jobs.payments.route import run_route
from millrace.operators import inspection
from millrace.sources import delimited, folders
from millrace.sources.topics import FileTopic
from millrace.streaming.batches import AVAILABLE_NOW
from millrace.tables.base import within_varchar_limits
from millrace.tables.versioned import VersionedTable
from millrace.tables.warehouse import Warehouse, scratch_table
from millrace.workspace import scratch_folder

TOPIC = "payments"


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return folders.read_table(spark, data_dir, "payments")


def open_payment_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Open the ``payments`` topic in the data directory's message log."""
    return FileTopic(spark, folders.table_path(data_dir, "payment_messages"), TOPIC)


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> VersionedTable:
    """Run a streaming job over the whole topic and return its output table."""
    table = scratch_table(spark, "streamed")
    start_query(
        open_payment_topic(spark, data_dir),
        table,
        scratch_folder(spark, "checkpoint"),
        AVAILABLE_NOW,
    ).awaitTermination()
    return table


def generated_payments(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Generate synthetic payments with the same row count as the ``payments`` table."""
    return generate_payments(spark, _read_payments(spark, data_dir).count(), seed)


def published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record to a new topic, and return the messages read back from it."""
    topic = FileTopic(spark, scratch_folder(spark, "topic"), TOPIC)
    messages.publish(_read_payments(spark, data_dir), topic)
    decoded = messages.decode(topic.read(), messages.UNBOUNDED_SCHEMA)
    return decoded.select(
        *POSITION_KEY,
        F.col("msg_value").cast("string").alias("message_text"),
        *FIELD_NAMES,
    )


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, ingest and migrate all payments, and return the high-value rows."""
    topic = FileTopic(spark, scratch_folder(spark, "topic"), TOPIC)
    return run_route(
        _read_payments(spark, data_dir),
        topic,
        Warehouse.scratch(spark),
        scratch_folder(spark, "checkpoint"),
    )


def high_value_list(
    spark: SparkSession, data_dir: str, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return client payments above ``threshold``, read through the session catalog."""
    with folders.temporary_table(
        spark, "payments", folders.table_path(data_dir, "payments")
    ) as table_name:
        return high_value.build_client_report(spark.table(table_name), threshold)


def head_and_tail(
    spark: SparkSession, data_dir: str, head: int = 300, tail: int = 5
) -> DataFrame:
    """Return the earliest ``head`` and latest ``tail`` payments."""
    sort_columns = ["received_at", "id", "amount", "name", "address"]
    return inspection.head_and_tail(
        _read_payments(spark, data_dir), sort_columns, head, tail
    )


def exported_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the high-value payments and then the remaining payments to one CSV folder, and read it back."""
    payments = _read_payments(spark, data_dir).select(*FIELD_NAMES)
    folder = scratch_folder(spark, "export")
    delimited.export_csv(payments.filter(IS_HIGH_VALUE), folder)
    delimited.export_csv(
        payments.filter(f"amount IS NULL OR NOT {IS_HIGH_VALUE}"), folder
    )
    return delimited.read_export(spark, folder, payments.schema)


def migrated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the payments after adding, renaming and populating the high-value flag column."""
    return high_value.migrate(
        _read_payments(spark, data_dir),
        Warehouse.scratch(spark).table("payments.flagged"),
    )


def migration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the high-value flag migration and return its audit trail."""
    working_table = Warehouse.scratch(spark).table("payments.flagged")
    return high_value.migrate_with_audit(
        _read_payments(spark, data_dir), working_table, scratch_folder(spark, "audit")
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges, gaps and late messages for every topic partition."""
    return offsets.compute_high_water_marks(
        folders.read_table(spark, data_dir, "payment_messages")
    )


def message_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic's messages, and return both valid and rejected rows with their ``verdict``."""
    valid, rejected = messages.validate_messages(
        open_payment_topic(spark, data_dir).read(), scratch_folder(spark, "decoded")
    )
    return valid.unionByName(rejected).drop("msg_value")


def ingest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into a table with length limits, then reconcile the table with the topic."""
    topic = open_payment_topic(spark, data_dir)
    table = scratch_table(spark, "ingested")
    table.create_if_missing(f"{ingest.POSITION_SCHEMA}, {messages.TABLE_SCHEMA}")
    table.append(
        messages.decode(topic.read())
        .filter(within_varchar_limits(messages.TABLE_SCHEMA))
        .select(*POSITION_KEY, *FIELD_NAMES)
    )
    return offsets.reconcile_with_table(topic.read(), table.read())


def consumer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the backlog in two runs split at each partition's midpoint, then run again to confirm nothing remains."""
    topic = open_payment_topic(spark, data_dir)
    consumer = landing.Consumer(
        topic, scratch_folder(spark, "landing"), scratch_folder(spark, "offsets")
    )
    reports = [
        consumer.run(end_offsets)
        for end_offsets in (offsets.get_midpoint_offsets(topic.read()), None, None)
    ]
    return reduce(DataFrame.unionByName, reports)


def daily_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the topic into one landing partition per day."""
    return landing.backfill_days(
        open_payment_topic(spark, data_dir).read(), scratch_folder(spark, "landing")
    )


def distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct payer counts."""
    return dashboard.estimate_distinct_payers(
        open_payment_topic(spark, data_dir).read()
    ).drop("topic")


def ingested_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into the ingest table and return its rows."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table("payments.ingest")
    quarantine = warehouse.table("payments.ingest_quarantine")
    checkpoint = scratch_folder(spark, "checkpoint")
    ingest.start_ingest(
        open_payment_topic(spark, data_dir),
        table,
        quarantine,
        checkpoint,
        AVAILABLE_NOW,
    ).awaitTermination()
    return warehouse.table("payments.ingest").read()


def payments_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the deduplicated payments."""
    return (
        _run_stream_to_completion(spark, data_dir, ingest.start_without_retries)
        .read()
        .drop("fingerprint")
    )


def payer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the totals for each payer."""
    return ingest.read_payer_totals(
        _run_stream_to_completion(spark, data_dir, ingest.start_payer_totals)
    )


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the dashboard's summary metrics."""
    return dashboard.read_headline_figures(
        _run_stream_to_completion(spark, data_dir, dashboard.start_headline_figures)
    )


def window_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the dashboard's windowed metrics."""
    return dashboard.read_window_figures(
        _run_stream_to_completion(spark, data_dir, dashboard.start_window_figures)
    )


def newest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return a preview of the latest messages."""
    return dashboard.read_preview(
        _run_stream_to_completion(spark, data_dir, dashboard.start_preview)
    )
