"""Tests that each stream matches its batch result across out-of-order micro-batches, restarts and crashes."""

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.jobs.logs import expected_sql as logs_sql
from millrace.jobs.logs import incidents
from millrace.jobs.payments import dashboard, ingest, messages
from millrace.jobs.payments import expected_sql as payments_sql
from millrace.jobs.payments.landing import Consumer
from millrace.jobs.payments.queries import published_messages
from millrace.jobs.support.labelling import TOPIC
from millrace.jobs.support.routing import start_routing
from millrace.jobs.telemetry import expected_sql as telemetry_sql
from millrace.jobs.telemetry import upkeep
from millrace.sources import folders
from millrace.sources.folders import read_table, stream_folder
from millrace.sources.topics import MESSAGE_COLUMNS, FileTopic, KafkaTopic, from_kafka
from millrace.streaming import sinks
from millrace.streaming.batches import AVAILABLE_NOW
from millrace.tables.base import Batch
from millrace.tables.versioned import VersionedTable
from tests.helpers import assert_same, row_multiset, run_duckdb, make_df, records


class CrashAfterCommitTable(VersionedTable):
    """Table that raises right after committing, before the stream can checkpoint the batch."""

    def rewrite(self, *args, **kwargs) -> None:
        super().rewrite(*args, **kwargs)
        raise RuntimeError("crash staged by the test")


class StreamRecoveryHarness:
    """Streams a table as three randomly ordered files: one before a clean stop, and two across a crash and restart."""

    def __init__(self, spark, folder: Path, name: str):
        self.spark = spark
        self.data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
        self.name = name
        self.arrivals = str(folder / "arrivals")
        self.checkpoint = str(folder / "checkpoint")
        self.table, self.side_table = (
            VersionedTable(spark, str(folder / subdir)) for subdir in ("table", "side")
        )
        self.topic = FileTopic(spark, self.arrivals, "payments", bytes_per_batch=1)

    def stream(self):
        return stream_folder(
            self.spark,
            self.arrivals,
            read_table(self.spark, self.data_dir, self.name).schema,
            1,
        )

    def run(self, start_query) -> None:
        source = pq.read_table(f"{self.data_dir}/{self.name}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(source.num_rows), source.num_rows
        )
        Path(self.arrivals).mkdir()
        pq.write_table(
            source.take(shuffled_indices[0::3]), f"{self.arrivals}/0.parquet"
        )
        start_query(self.table, self.checkpoint, AVAILABLE_NOW).awaitTermination()
        for part in (1, 2):
            pq.write_table(
                source.take(shuffled_indices[part::3]),
                f"{self.arrivals}/{part}.parquet",
            )
        with pytest.raises(StreamingQueryException, match="crash staged"):
            start_query(
                CrashAfterCommitTable(self.spark, self.table.folder),
                self.checkpoint,
                AVAILABLE_NOW,
            ).awaitTermination()
        for _ in range(2):
            start_query(self.table, self.checkpoint, AVAILABLE_NOW).awaitTermination()
        assert list(self.table.head().batches.values()) == [2]

    def assert_result(self, actual_df, sql: str) -> None:
        expected = run_duckdb(sql, self.data_dir)
        assert_same(actual_df.select(*expected.column_names), expected)


PAYMENT_STREAMS = {
    "archive": (
        ingest.start_archive,
        VersionedTable.read,
        f"SELECT partition_no, offset_no, id, name, address, amount FROM {payments_sql.DECODED_MESSAGES}",
    ),
    "retries": (
        ingest.start_without_retries,
        VersionedTable.read,
        payments_sql.PAYMENTS_WITHOUT_RETRIES,
    ),
    "payers": (
        ingest.start_payer_totals,
        ingest.read_payer_totals,
        payments_sql.PAYER_TOTALS,
    ),
    "figures": (
        dashboard.start_headline_figures,
        dashboard.read_headline_figures,
        payments_sql.HEADLINE_FIGURES,
    ),
    "windows": (
        dashboard.start_window_figures,
        dashboard.read_window_figures,
        payments_sql.WINDOW_FIGURES,
    ),
    "preview": (
        dashboard.start_preview,
        dashboard.read_preview,
        payments_sql.NEWEST_MESSAGES,
    ),
}


@pytest.mark.parametrize("name", PAYMENT_STREAMS)
def test_payment_stream_matches_batch_result(spark, tmp_path, name):
    start_query, read_result, expected_sql = PAYMENT_STREAMS[name]
    harness = StreamRecoveryHarness(spark, tmp_path, "payment_messages")
    harness.run(lambda *args: start_query(harness.topic, *args))
    harness.assert_result(read_result(harness.table), expected_sql)


def test_ingest_completes_quarantine_write_after_crash(spark, tmp_path):
    harness = StreamRecoveryHarness(spark, tmp_path, "payment_messages")
    harness.run(
        lambda table, *args: ingest.start_ingest(
            harness.topic, table, harness.side_table, *args
        )
    )
    harness.assert_result(harness.table.read(), payments_sql.INGESTED_PAYMENTS)
    quarantine_sql = f"SELECT partition_no, offset_no, name FROM {payments_sql.DECODED_MESSAGES} WHERE NOT ({payments_sql.WITHIN_LENGTH_LIMITS})"
    harness.assert_result(harness.side_table.read(), quarantine_sql)
    assert harness.table.snapshots().count() == 3


def test_latest_readings_stream_matches_batch_result(spark, tmp_path):
    harness = StreamRecoveryHarness(spark, tmp_path, "telemetry")
    harness.run(lambda *args: upkeep.start_latest_readings(harness.stream(), *args))
    harness.assert_result(
        upkeep.latest_readings(harness.table).read(), telemetry_sql.LATEST_READINGS
    )


def test_late_log_lines_are_merged_into_incidents(spark, tmp_path):
    harness = StreamRecoveryHarness(spark, tmp_path, "service_logs")
    harness.run(
        lambda table, *args: incidents.start_incident_stream(
            harness.stream(), table, harness.side_table, *args
        )
    )
    harness.assert_result(
        incidents.get_incident_table(harness.table).read(), logs_sql.INCIDENTS
    )


def test_routing_stream_matches_batch_predictions(spark, tmp_path):
    harness = StreamRecoveryHarness(spark, tmp_path, "support_messages")
    messages_df = read_table(spark, harness.data_dir, "support_messages")
    classifier = TOPIC.train(messages_df)
    classifier.save(spark, str(tmp_path / "model"))
    harness.run(
        lambda *args: start_routing(harness.stream(), str(tmp_path / "model"), *args)
    )
    expected_df = TOPIC.apply(messages_df.distinct(), classifier).selectExpr(
        "message_id", "sent_at", "topic IS NOT NULL", "topic"
    )
    assert row_multiset(harness.table.read()) == row_multiset(expected_df)


def payments(spark, count: int):
    return make_df(
        spark, [(n, "x", None, n) for n in range(count)], messages.UNBOUNDED_SCHEMA
    )


def test_restart_picks_up_new_column_and_new_checkpoint_reprocesses_topic(
    spark, tmp_path
):
    topic = FileTopic(spark, str(tmp_path / "topic"), "t")
    table = VersionedTable(spark, str(tmp_path / "table"))
    payloads_df = make_df(
        spark, [(b'{"id": 1, "channel": "web"}',)], "msg_value binary"
    )
    topic.publish(payloads_df)
    query = ingest.start_archive(
        topic, table, str(tmp_path / "first"), every="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    table.add_column("channel", "string")
    topic.publish(payloads_df)
    ingest.start_archive(
        topic, table, str(tmp_path / "first"), AVAILABLE_NOW
    ).awaitTermination()
    assert row_multiset(table.read().select("offset_no", "channel")) == row_multiset(
        [(0, None), (1, "web")]
    )
    ingest.start_archive(
        topic, table, str(tmp_path / "second"), AVAILABLE_NOW
    ).awaitTermination()
    assert table.read().count() == 4


def test_append_sink_compacts_table_at_segment_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_AFTER_SEGMENTS", 3)
    table = VersionedTable(spark, str(tmp_path))
    table.create_if_missing("id bigint")
    for batch_id in (0, 1, 2, 2, 3):
        sinks.append_to(table)(
            spark.range(batch_id, batch_id + 1), Batch("stream", batch_id)
        )
    assert row_multiset(table.read()) == row_multiset([(0,), (1,), (2,), (3,)])
    assert [segment.rows for segment in table.head().segments] == [3, 1]


def test_published_messages_round_trip(spark, data_dir):
    published = records(published_messages(spark, data_dir))
    assert row_multiset([row[3:] for row in published]) == row_multiset(
        run_duckdb("SELECT id, name, address, amount FROM payments", data_dir)
    )
    assert all(
        list(json.loads(row[2]).items()) == list(zip(messages.FIELD_NAMES, row[3:]))
        for row in published
    )


def test_partition_offsets_are_contiguous_across_publishes(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path), "t", partitions=3)
    messages.publish(payments(spark, 4), FileTopic(spark, str(tmp_path), "another"))
    assert [
        messages.publish(payments(spark, count), topic) for count in (2, 0, 20)
    ] == [2, 0, 20]
    expected = [
        (partition, offset)
        for partition, count in enumerate([8, 8, 6])
        for offset in range(count)
    ]
    assert sorted(records(topic.read().select("partition_no", "offset_no"))) == expected
    assert row_multiset(
        topic.read({1: (6, 99)}).select("partition_no", "offset_no")
    ) == row_multiset([(1, 6), (1, 7)])


def test_consumer_crash_before_offset_commit_creates_no_duplicates(spark, tmp_path):
    class CrashBeforeCommitConsumer(Consumer):
        def _record(self, run):
            if run.landed:
                raise RuntimeError("stop staged by the test")
            super()._record(run)

    topic = FileTopic(spark, str(tmp_path / "topic"), "t", partitions=1)
    consumer_dirs = str(tmp_path / "landing"), str(tmp_path / "state")
    messages.publish(payments(spark, 3), topic)
    with pytest.raises(RuntimeError):
        CrashBeforeCommitConsumer(topic, *consumer_dirs).run()
    messages.publish(payments(spark, 2), topic)
    assert records(Consumer(topic, *consumer_dirs).run()) == [(2, 0, 2, 1, 3, 4)]
    assert row_multiset(Consumer(topic, *consumer_dirs).read().select("offset_no")) == {
        (offset,): 1 for offset in range(5)
    }


def test_landing_writes_in_same_minute_do_not_overwrite_each_other(spark, tmp_path):
    for name in ("first", "second"):
        topic = FileTopic(spark, str(tmp_path / "broker"), name)
        messages.publish(payments(spark, 3), topic)
        consumer = Consumer(topic, str(tmp_path / "landing"), str(tmp_path / name))
        consumer.run()
    assert consumer.read().count() == 6


def test_kafka_options_and_schema(spark, monkeypatch):
    # These are dummy credentials.
    monkeypatch.setenv("BROKER_USER", "tester")
    monkeypatch.setenv("BROKER_PASSWORD", 'made"up')
    topic = KafkaTopic(spark, "broker.example:9093", "t", credentials="BROKER")
    assert topic.options()["kafka.sasl.jaas.config"].endswith(
        r'username="tester" password="made\"up";'
    )
    assert "made" not in repr(topic)
    assert topic.read_options()["startingOffsets"] == "earliest"
    bounded_options = topic.read_options({2: (5, 9)})
    assert [
        bounded_options[key] for key in ("assign", "startingOffsets", "endingOffsets")
    ] == [
        '{"t":[2]}',
        '{"t":{"2":5}}',
        '{"t":{"2":10}}',
    ]
    kafka_df = make_df(
        spark,
        [],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert from_kafka(kafka_df).dtypes == make_df(spark, [], MESSAGE_COLUMNS).dtypes


def test_offsets_resume_from_journal_and_after_publisher_crash(
    spark, tmp_path, monkeypatch
):
    topic = FileTopic(spark, str(tmp_path), "t", partitions=3)
    payloads_df = spark.range(7).selectExpr("CAST(string(id) AS binary) AS msg_value")
    topic.publish(payloads_df)
    original_land = folders.land

    def land_then_crash(*args):
        original_land(*args)
        raise RuntimeError("stop staged by the test")

    with monkeypatch.context() as patch:
        patch.delattr(FileTopic, "read")
        topic.publish(payloads_df)
        patch.setattr(folders, "land", land_then_crash)
        with pytest.raises(RuntimeError):
            topic.publish(payloads_df)
    topic.publish(payloads_df)
    expected = [
        (partition, offset)
        for partition, count in enumerate([12, 8, 8])
        for offset in range(count)
    ]
    assert row_multiset(
        topic.read().select("partition_no", "offset_no")
    ) == row_multiset(expected)
