"""Streaming dashboards for the payment topic. All messages are counted, including retries and malformed messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.aggregates import build_hll_sketch, total
from millrace.functions.text import truncate_text
from millrace.jobs.payments.messages import IS_HIGH_VALUE, POSITION_KEY, decode
from millrace.operators.inspection import top_n_rows
from millrace.operators.reports import create_report_df
from millrace.sources.topics import MESSAGE_COLUMNS, Topic
from millrace.streaming.batches import EVERY_30_SECONDS, start_stream
from millrace.tables.base import Batch
from millrace.tables.commits import PartitionSpec
from millrace.tables.merging import MergedTable
from millrace.tables.versioned import VersionedTable
from millrace.workspace import cached

WINDOW_DURATION = "30 seconds"

PREVIEW_INTERVAL = "59 seconds"
PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20
_MESSAGE_SORT_COLUMNS = ("sent_at", *POSITION_KEY)


def compute_summary_metrics(messages: DataFrame) -> DataFrame:
    """Aggregate a batch or stream of messages into a single row of dashboard metrics."""
    return decode(messages, "amount int").agg(
        F.count("*").alias("num_records"),
        F.count("amount").alias("with_amount"),
        total("amount").alias("total_amount"),
        F.try_divide(F.sum("amount"), F.count("amount")).alias("avg_amount"),
        F.max("amount").cast("bigint").alias("max_amount"),
        F.count_if(F.expr(IS_HIGH_VALUE)).alias("high_value_records"),
        F.max("sent_at").alias("newest_sent_at"),
    )


def start_headline_figures(
    topic: Topic,
    table: VersionedTable,
    checkpoint: str,
    every: str | None = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Overwrite ``table`` with the summary metrics after each micro-batch. The streaming state is a single row."""
    return start_stream(
        compute_summary_metrics(topic.stream()),
        table.replace,
        checkpoint,
        every,
        output_mode="complete",
    )


def read_headline_figures(table: VersionedTable) -> DataFrame:
    """Return the latest summary metrics, or those of an empty topic before the first micro-batch."""
    return (
        table.read()
        if table.exists()
        else compute_summary_metrics(create_report_df(table.spark, [], MESSAGE_COLUMNS))
    )


def _windows(table: VersionedTable) -> MergedTable:
    def aggregate_by_window(metrics: DataFrame) -> DataFrame:
        return metrics.groupBy("window_start").agg(
            F.sum("num_records").alias("num_records"),
            total("total_amount").alias("total_amount"),
            F.max("max_amount").alias("max_amount"),
            total("high_value_records").alias("high_value_records"),
        )

    return MergedTable(table, aggregate_by_window, PartitionSpec("window_start"))


def start_window_figures(
    topic: Topic,
    table: VersionedTable,
    checkpoint: str,
    every: str | None = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Start a stream that upserts tumbling-window metrics into ``table``.

    Each micro-batch is merged into the stored aggregates, so the stream is stateless. A message arriving days late
    still updates its window, whereas a watermark would drop it.
    """
    metrics = decode(topic.stream(), "amount int").select(
        F.window("sent_at", WINDOW_DURATION)["start"].alias("window_start"),
        F.lit(1).alias("num_records"),
        F.col("amount").alias("total_amount"),
        F.col("amount").cast("bigint").alias("max_amount"),
        F.expr(IS_HIGH_VALUE).cast("int").alias("high_value_records"),
    )
    return start_stream(
        metrics, _windows(table).created_for(metrics).upsert, checkpoint, every
    )


def read_window_figures(table: VersionedTable) -> DataFrame:
    """Return one row of metrics per non-empty window."""
    return _windows(table).read()


def start_preview(
    topic: Topic,
    table: VersionedTable,
    checkpoint: str,
    every: str | None = PREVIEW_INTERVAL,
) -> StreamingQuery:
    """Print the decoded schema and each micro-batch's latest rows, and store the latest rows overall in ``table``.

    Only the displayed messages are decoded.
    """

    def get_latest_rows(df: DataFrame) -> DataFrame:
        return df.orderBy(*_MESSAGE_SORT_COLUMNS, ascending=False).limit(PREVIEW_ROWS)

    def format_preview(messages: DataFrame) -> DataFrame:
        name, address = (
            truncate_text(column, PREVIEW_WIDTH).alias(column)
            for column in ("name", "address")
        )
        return decode(messages).select(
            *_MESSAGE_SORT_COLUMNS, "id", name, address, "amount"
        )

    def show_and_save_preview(messages: DataFrame, batch: Batch) -> None:
        # Cache before decoding: a projection between the sort and its limit would make Spark sort the whole batch.
        with cached(get_latest_rows(messages)) as latest_messages:
            preview_df = format_preview(latest_messages)
            preview_df.show(PREVIEW_ROWS, truncate=False)
            table.replace(get_latest_rows(table.read().unionByName(preview_df)), batch)

    preview_stream = format_preview(topic.stream())
    preview_stream.printSchema()
    table.create_if_missing(preview_stream.schema)
    return start_stream(topic.stream(), show_and_save_preview, checkpoint, every)


def read_preview(table: VersionedTable) -> DataFrame:
    """Return the latest processed messages, numbered from newest to oldest."""
    return top_n_rows(
        table.read(), _MESSAGE_SORT_COLUMNS, PREVIEW_ROWS, descending=True
    ).drop("sent_at")


def estimate_distinct_payers(messages: DataFrame) -> DataFrame:
    """Return the message count and approximate daily and cumulative distinct payer counts per topic and day.

    The cumulative count merges small daily HyperLogLog sketches, so its window has one row per day, not per payer.
    """
    daily_sketches = (
        decode(messages, "name string")
        .groupBy("topic", F.col("sent_at").cast("date").alias("sent_date"))
        .agg(
            F.count("*").alias("num_records"), build_hll_sketch("name").alias("sketch")
        )
    )
    running_window = (
        Window.partitionBy("topic")
        .orderBy("sent_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_sketches.select(
        "topic",
        "sent_date",
        "num_records",
        F.hll_sketch_estimate("sketch").alias("payers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "payers_to_date"
        ),
    )
