"""Log queries over the ``service_logs`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.logs import followup, incidents, lines, triage
from millrace.models.chat import ChatClient
from millrace.models.endpoints import ChatModel
from millrace.models.stand_ins import DIGEST_MODEL
from millrace.sources.folders import read_table, stream_table
from millrace.streaming.batches import AVAILABLE_NOW
from millrace.tables.warehouse import materialize_to_table, scratch_table
from millrace.workspace import scratch_folder


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_logs")


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multiline log entries, with each stack trace attached to its message."""
    return lines.assemble_entries(_read_logs(spark, data_dir))


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's error patterns, ranked by descending frequency."""
    return lines.rank_error_patterns(_read_logs(spark, data_dir))


def first_error_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines surrounding each run's first error."""
    return lines.extract_first_error_context(_read_logs(spark, data_dir))


def error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each error line as Infrastructure, Application or Configuration."""
    logs = _read_logs(spark, data_dir)
    return materialize_to_table(
        triage.classify_errors(logs, triage.train_error_classifier(logs)),
        "error_classes",
    )


def triage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary, error class, root cause and remediation steps for each failed run, based on all its errors."""
    logs = _read_logs(spark, data_dir)
    return triage.triage_by_runbook(logs, triage.train_error_classifier(logs))


def followup_chats(
    spark: SparkSession, data_dir: str, model: ChatModel = DIGEST_MODEL
) -> DataFrame:
    """Run a three-turn chat about each failed run, including its errors and chat history in every prompt."""
    turns = followup.follow_up(
        _read_logs(spark, data_dir), ChatClient.scratch(spark, model)
    )
    return materialize_to_table(turns, "conversations").drop("status", "error")


def streamed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available logs and return the incidents per service."""
    table = scratch_table(spark, "incidents")
    seen = scratch_table(spark, "seen_errors")
    logs = stream_table(spark, data_dir, "service_logs")
    incidents.start_incident_stream(
        logs, table, seen, scratch_folder(spark, "checkpoint"), AVAILABLE_NOW
    ).awaitTermination()
    return incidents.get_incident_table(table).read()
