"""Message topics backed by Kafka, or by Parquet files when no broker is available.

Both implementations expose the ``MESSAGE_COLUMNS`` schema, so jobs are independent of the backend.
"""

import os
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_text import to_compact_json
from millrace.functions.times import to_utc
from millrace.operators.ordered import with_index
from millrace.sources import folders, paths
from millrace.sources.journal import Journal

MESSAGE_COLUMNS = "topic string, partition_no bigint, offset_no bigint, sent_at timestamp_ntz, msg_value binary"

# The inclusive (first, last) offset range to read from each partition.
OffsetRanges = dict[int, tuple[int, int]]


class Topic(Protocol):
    """A named log of messages."""

    spark: SparkSession
    name: str

    def read(self, ranges: OffsetRanges | None = None) -> DataFrame:
        """Read the topic's current messages, optionally limited to the given offset ranges."""

    def stream(self) -> DataFrame:
        """Stream messages starting from the earliest offset."""

    def publish(self, df: DataFrame) -> int:
        """Publish each ``msg_value`` as a message without a key, and return the message count."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files. Concurrent publishers are not supported."""

    spark: SparkSession
    path: str
    name: str
    partitions: int = 12
    bytes_per_batch: int = folders.BYTES_PER_BATCH

    def read(self, ranges: OffsetRanges | None = None) -> DataFrame:
        messages_df = (
            self.spark.read.schema(MESSAGE_COLUMNS)
            .parquet(self.path)
            .filter(F.col("topic") == self.name)
        )
        if ranges is None:
            return messages_df
        predicates = [
            f"partition_no = {partition:d} AND offset_no BETWEEN {first:d} AND {last:d}"
            for partition, (first, last) in ranges.items()
        ]
        return messages_df.filter(" OR ".join(predicates) or "false")

    def stream(self) -> DataFrame:
        messages_df = folders.stream_folder(
            self.spark, self.path, MESSAGE_COLUMNS, self.bytes_per_batch
        )
        return messages_df.filter(F.col("topic") == self.name)

    def publish(self, df: DataFrame) -> int:
        """Publish messages round-robin across partitions without a shuffle, continuing each partition's offsets.

        The next offsets are recorded in a journal. The topic is scanned for them only on the first publish or after
        an interrupted one.
        """
        paths.make_folder(self.spark, self.path)
        journal = Journal(
            self.spark, f"{self.path}/_offsets/{quote(self.name, safe='')}"
        )
        last_entry_no = journal.last_number()
        saved_offsets = last_entry_no and journal.read(last_entry_no)["next_offsets"]
        offsets = (
            saved_offsets
            if saved_offsets and len(saved_offsets) == self.partitions
            else self._next_offsets()
        )
        next_offsets = F.lit(offsets)
        indexed_df, count = with_index(df.select("msg_value"), "index")
        partition = F.col("index") % self.partitions
        messages_df = indexed_df.select(
            F.lit(self.name).alias("topic"),
            partition.alias("partition_no"),
            (
                next_offsets[partition.cast("int")]
                + F.expr(f"index div {self.partitions:d}")
            ).alias("offset_no"),
            to_utc(F.current_timestamp()).alias("sent_at"),
            "msg_value",
        )
        journal.write(last_entry_no + 1, {"next_offsets": None})
        folders.land(messages_df, self.path)
        end_offsets = [
            start + len(range(index, count, self.partitions))
            for index, start in enumerate(offsets)
        ]
        journal.write(last_entry_no + 2, {"next_offsets": end_offsets})
        return count

    def _next_offsets(self) -> list[int]:
        max_offsets = dict(
            self.read().groupBy("partition_no").agg(F.max("offset_no")).collect()
        )
        return [
            max_offsets.get(partition, -1) + 1 for partition in range(self.partitions)
        ]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    With ``credentials="ORDERS"``, the SASL/PLAIN credentials are read from ``ORDERS_USER`` and ``ORDERS_PASSWORD``.
    """

    spark: SparkSession
    servers: str
    name: str
    credentials: str | None = None
    security_protocol: str = "SASL_SSL"
    messages_per_batch: int = 200_000_000
    messages_per_task: int = 1_000_000

    def options(self) -> dict[str, str]:
        """Return the broker connection and authentication options."""
        options = {"kafka.bootstrap.servers": self.servers}
        if self.credentials:
            user, password = (
                to_compact_json(os.environ[f"{self.credentials}_{suffix}"])
                for suffix in ("USER", "PASSWORD")
            )
            module = "org.apache.kafka.common.security.plain.PlainLoginModule"
            options |= {
                "kafka.security.protocol": self.security_protocol,
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": f"{module} required username={user} password={password};",
            }
        return options

    def read_options(self, ranges: OffsetRanges | None = None) -> dict[str, str]:
        """Return the connector's read options. Large partitions are split across multiple tasks."""
        options = self.options() | {
            "maxRecordsPerPartition": str(self.messages_per_task)
        }
        if ranges is None:
            return options | {"subscribe": self.name, "startingOffsets": "earliest"}
        return options | {
            "assign": to_compact_json({self.name: list(ranges)}),
            "startingOffsets": to_compact_json(
                {self.name: {part: first for part, (first, _) in ranges.items()}}
            ),
            "endingOffsets": to_compact_json(
                {self.name: {part: last + 1 for part, (_, last) in ranges.items()}}
            ),
        }

    def read(self, ranges: OffsetRanges | None = None) -> DataFrame:
        if ranges == {}:
            return self.spark.createDataFrame([], MESSAGE_COLUMNS)
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options(ranges)).load()
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )

    def publish(self, df: DataFrame) -> int:
        """Publish with at-least-once delivery: a retried task resends its messages."""
        records_df = df.select(F.col("msg_value").alias("value"))
        records_df.write.format("kafka").options(
            **self.options(), topic=self.name
        ).save()
        return records_df.count()


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Kafka connector records to the ``MESSAGE_COLUMNS`` schema."""
    return df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        to_utc(F.col("timestamp")).alias("sent_at"),
        F.col("value").alias("msg_value"),
    )
