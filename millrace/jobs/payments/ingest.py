"""Stream payment messages into tables with exactly-once semantics across restarts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.text import is_blank
from millrace.jobs.payments.messages import (
    FIELD_NAMES,
    IS_HIGH_VALUE,
    MESSAGE_SCHEMA,
    POSITION_KEY,
    TABLE_SCHEMA,
    UNBOUNDED_SCHEMA,
    decode,
)
from millrace.sources.topics import Topic
from millrace.streaming import sinks
from millrace.streaming.batches import EVERY_30_SECONDS, start_stream
from millrace.tables.base import Table
from millrace.tables.loading import ValidatedTable
from millrace.tables.commits import PartitionSpec
from millrace.tables.merging import MergedTable
from millrace.tables.versioned import VersionedTable

POSITION_SCHEMA = "partition_no bigint, offset_no bigint"
ARCHIVE_SCHEMA = f"{POSITION_SCHEMA}, {UNBOUNDED_SCHEMA}"


def start_ingest(
    topic: Topic,
    table: Table,
    quarantine: Table,
    checkpoint: str,
    every: str | None = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Append the topic's payments to ``table``, one snapshot per micro-batch, creating the table if needed.

    Messages that exceed the table's length limits go to ``quarantine`` with their offsets instead of failing the query.
    """
    payments = decode(topic.stream()).select(*POSITION_KEY, *FIELD_NAMES)
    target = ValidatedTable(table, quarantine, TABLE_SCHEMA)
    target.create_if_missing(payments.schema)
    return start_stream(
        payments, sinks.append_with_quarantine(target), checkpoint, every
    )


def start_archive(
    topic: Topic,
    table: Table,
    checkpoint: str,
    every: str | None = EVERY_30_SECONDS,
    tags: dict | None = None,
) -> StreamingQuery:
    """Append every message to ``table`` with its partition and offset, without length limits.

    The output uses the table's schema. Columns in ``tags`` are set to the given literals; other extra columns are read
    from the message field of the same name. To store a new field, stop the stream, add the column and restart.
    """
    tags = tags or {}
    table.create_if_missing(ARCHIVE_SCHEMA)
    target_df = table.read()
    known_columns = {*StructType.fromDDL(ARCHIVE_SCHEMA).names, *tags}
    extra_fields = (
        f"{name} {data_type}"
        for name, data_type in target_df.dtypes
        if name not in known_columns
    )
    decoded = decode(
        topic.stream().select(*POSITION_KEY, "msg_value"),
        ", ".join([MESSAGE_SCHEMA, *extra_fields]),
    )
    output_df = decoded.select(
        *(
            F.lit(tags[name]).alias(name) if name in tags else name
            for name in target_df.columns
        )
    )
    return start_stream(output_df, sinks.append_to(table), checkpoint, every)


def start_without_retries(
    topic: Topic,
    table: VersionedTable,
    checkpoint: str,
    every: str | None = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Append deduplicated payments, treating messages with the same ``sent_at`` and payload as producer retries.

    The table is partitioned by ``sent_at`` date, so each micro-batch is checked only against the partitions it touches.
    """
    table.create_if_missing(
        f"sent_at timestamp_ntz, fingerprint binary, {UNBOUNDED_SCHEMA}",
        PartitionSpec("sent_at"),
    )
    fingerprint = F.unhex(F.coalesce(F.sha2("msg_value", 256), F.lit("")))
    payments = decode(topic.stream()).select(
        "sent_at", fingerprint.alias("fingerprint"), *FIELD_NAMES
    )
    return start_stream(
        payments,
        sinks.append_deduplicated(table, ["sent_at", "fingerprint"]),
        checkpoint,
        every,
    )


def _aggregate_by_payer(payments: DataFrame) -> DataFrame:
    return payments.groupBy("name").agg(
        F.sum("payment_count").alias("payment_count"),
        F.sum("total_amount").alias("total_amount"),
        F.max("highval").alias("highval"),
        F.max("newest").alias("newest"),
    )


def start_payer_totals(
    topic: Topic,
    table: VersionedTable,
    checkpoint: str,
    every: str | None = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Upsert running totals per payer into ``table``. Map-side aggregation reduces hot keys before any shuffle."""
    payments = (
        decode(topic.stream())
        .filter(~is_blank("name"))
        .select(
            "name",
            F.lit(1).alias("payment_count"),
            F.zeroifnull("amount").alias("total_amount"),
            F.when(F.expr(IS_HIGH_VALUE), "Y").alias("highval"),
            F.struct("sent_at", *POSITION_KEY, "address").alias("newest"),
        )
    )
    target = MergedTable(table, _aggregate_by_payer, PartitionSpec("name", buckets=16))
    return start_stream(
        payments, target.created_for(payments).upsert, checkpoint, every
    )


def read_payer_totals(table: VersionedTable) -> DataFrame:
    """Return each payer's running totals, with the timestamp and address from their latest message."""
    latest_columns = {
        "last_sent_at": F.col("newest.sent_at"),
        "last_address": F.col("newest.address"),
    }
    return table.read().withColumns(latest_columns).drop("newest")
