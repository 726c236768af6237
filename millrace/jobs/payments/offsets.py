"""Compute topic offset statistics and reconcile a table with its source topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_summary
from millrace.operators.ordered import with_running_max


def compute_high_water_marks(messages: DataFrame) -> DataFrame:
    """Return the offset range, unused offset count and late message count for each topic partition.

    A message is late if another message in its partition has a lower offset and a later ``sent_at``.
    """
    keys = ["topic", "partition_no"]
    running_max_df = with_running_max(
        messages.select(*keys, "offset_no", "sent_at"),
        keys,
        "offset_no",
        "sent_at",
        "newest",
    )
    count = F.count("*")
    min_offset = F.min("offset_no")
    max_offset = F.max("offset_no")
    return running_max_df.groupBy(*keys).agg(
        count.alias("messages"),
        min_offset.alias("low_offset"),
        max_offset.alias("high_offset"),
        (max_offset - min_offset + 1 - count).alias("unused_offsets"),
        F.count_if(F.col("sent_at") < F.col("newest")).alias("late_messages"),
        F.max_by("sent_at", "offset_no").alias("high_sent_at"),
    )


def reconcile_with_table(messages: DataFrame, table_df: DataFrame) -> DataFrame:
    """Report, per topic partition, how many messages are missing from the table and whether the latest was ingested."""
    topic_stats = messages.groupBy("partition_no").agg(
        F.count("*").alias("topic_messages"),
        F.max("offset_no").alias("topic_last_offset"),
    )
    table_stats = table_df.groupBy("partition_no").agg(
        F.count("*").alias("table_rows"), F.max("offset_no").alias("offset_no")
    )
    latest_rows = join_summary(table_df, table_stats, ["partition_no", "offset_no"])
    return (
        topic_stats.join(
            latest_rows.dropDuplicates(["partition_no"]), "partition_no", "left"
        )
        .fillna(0, ["table_rows"])
        .selectExpr(
            "partition_no",
            "topic_messages",
            "table_rows",
            "topic_messages - table_rows AS missing_rows",
            "topic_last_offset",
            "offset_no AS table_last_offset",
            "id AS last_id",
            "name AS last_name",
            "amount AS last_amount",
            "offset_no <=> topic_last_offset AS newest_arrived",
        )
    )


def get_midpoint_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the midpoint of each topic partition's offset range."""
    midpoint = F.expr("min(offset_no) + (max(offset_no) - min(offset_no)) div 2")
    return dict(messages.groupBy("partition_no").agg(midpoint).collect())
