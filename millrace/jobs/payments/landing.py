"""Batch-ingest a topic's payments into a Parquet landing zone."""

import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millrace.functions.aggregates import total
from millrace.functions.times import minute_label, run_stamp
from millrace.jobs.payments.messages import (
    FIELD_NAMES,
    MESSAGE_SCHEMA,
    POSITION_KEY,
    decode,
)
from millrace.operators.reports import create_report_df
from millrace.sources.journal import Journal
from millrace.sources.topics import Topic
from millrace.workspace import materialize, store

LANDING_SCHEMA = f"partition_no bigint, offset_no bigint, {MESSAGE_SCHEMA}, landing_label string, run_id string"


class _RunPlan(NamedTuple):
    """A run's output folder, ``ranges`` (partition, first offset, last offset) and ``offsets`` (partition, max offset)."""

    run_no: int
    folder: str
    ranges: list[tuple[int, int, int]]
    offsets: list[tuple[int, int]]
    landed: bool = False


class Consumer:
    """Incremental batch consumer that writes every message exactly once, tracking one offset per partition.

    Each run records its offset ranges and output folder in a write-ahead log, and commits after writing the data. If it
    is interrupted in between, the next run replays the same ranges and overwrites the same folder.
    """

    def __init__(self, topic: Topic, landing_folder: str, state_folder: str):
        self.topic = topic
        self.landing_folder = landing_folder.rstrip("/")
        self._journal = Journal(topic.spark, state_folder)

    def run(self, end_offsets: dict[int, int] | None = None) -> DataFrame:
        """Write new messages up to ``end_offsets`` (inclusive), and return per-partition metrics for the output."""
        previous_run = self._last_run()
        if previous_run and not previous_run.landed:
            self._land(previous_run)
        committed = dict(previous_run.offsets) if previous_run else {}
        stats = self._look(committed, end_offsets or {})
        ranges = [
            (row.partition_no, row.first_new, row.highest)
            for row in stats
            if row.first_new is not None
        ]
        offsets = committed | {
            partition: last_offset for partition, _, last_offset in ranges
        }
        run_no = previous_run.run_no + 1 if previous_run else 1
        folder = f"landing_label={datetime.now(UTC):%Y-%m-%d-%H-%M}/run_id={run_no}-{uuid.uuid4().hex}"
        plan = _RunPlan(run_no, folder, ranges, list(offsets.items()))
        self._record(plan)
        landed_df = self._land(plan)

        progress = [
            (run_no, row.partition_no, row.skipped, offsets[row.partition_no])
            for row in stats
        ]
        schema = "run_no int, partition_no bigint, skipped_messages bigint, stored_offset bigint"
        metrics = landed_df.groupBy("partition_no").agg(
            F.count("*").alias("new_messages"), total("amount").alias("new_amount")
        )
        report = (
            create_report_df(self.topic.spark, progress, schema)
            .join(metrics, "partition_no", "left")
            .fillna(0)
        )
        return report.select(
            "run_no", *metrics.columns, "skipped_messages", "stored_offset"
        )

    def read(self) -> DataFrame:
        """Read the output of all runs as one DataFrame."""
        return self.topic.spark.read.schema(LANDING_SCHEMA).parquet(self.landing_folder)

    def _look(
        self, committed: dict[int, int], end_offsets: dict[int, int]
    ) -> list[Row]:
        """Return one row per partition with the number of consumed messages and the unconsumed offset range."""
        bounds = [
            (partition, committed.get(partition), end_offsets.get(partition))
            for partition in committed | end_offsets
        ]
        bounds_df = F.broadcast(
            create_report_df(
                self.topic.spark,
                bounds,
                "partition_no bigint, stored bigint, until bigint",
            )
        )
        messages = (
            self.topic.read()
            .join(bounds_df, "partition_no", "left")
            .filter("until IS NULL OR offset_no <= until")
        )
        is_new = F.expr("stored IS NULL OR offset_no > stored")
        partition_stats = messages.groupBy("partition_no").agg(
            F.count_if(~is_new).alias("skipped"),
            F.min(F.when(is_new, F.col("offset_no"))).alias("first_new"),
            F.max("offset_no").alias("highest"),
        )
        return partition_stats.collect()

    def _land(self, plan: _RunPlan) -> DataFrame:
        messages = self.topic.read(
            {partition: (first, last) for partition, first, last in plan.ranges}
        )
        landed_df = store(
            decode(messages).select(*POSITION_KEY, *FIELD_NAMES),
            f"{self.landing_folder}/{plan.folder}",
        )
        self._record(plan._replace(landed=True))
        return landed_df

    def _last_run(self) -> _RunPlan | None:
        last_entry_no = self._journal.last_number()
        return _RunPlan(**self._journal.read(last_entry_no)) if last_entry_no else None

    def _record(self, plan: _RunPlan) -> None:
        self._journal.write(self._journal.last_number() + 1, plan._asdict())


def backfill_days(messages: DataFrame, landing_folder: str) -> DataFrame:
    """Overwrite ``landing_folder`` with one partition per day, and return metrics for each partition.

    Each partition is labelled with the minute of that day's last message. The rebalance hint produces one file for a
    low-volume day and splits a high-volume day across tasks.
    """
    dated = messages.withColumn("day", F.col("sent_at").cast("date"))
    last_ts = F.max("sent_at")
    labels = dated.groupBy("day").agg(
        minute_label(last_ts).alias("landing_label"),
        run_stamp(last_ts).alias("run_stamp"),
    )
    days = materialize(labels, "days")
    labelled = (
        decode(dated)
        .join(days, "day")
        .select(*FIELD_NAMES, "landing_label")
        .hint("rebalance", "landing_label")
    )
    metrics = (
        store(labelled, landing_folder, partition_by=["landing_label"])
        .groupBy("landing_label")
        .agg(F.count("*").alias("row_count"), total("amount").alias("total_amount"))
    )
    return days.drop("day").join(metrics, "landing_label")
