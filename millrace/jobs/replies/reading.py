"""Parse answers from raw model responses.

Parsing runs before deduplication, so only the parsed results are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import sql_text
from millrace.functions.aggregates import total
from millrace.functions.labels import count_labels, extract_first_label
from millrace.functions.structs import evaluate_once
from millrace.jobs.logs.triage import parse_triage_report
from millrace.jobs.support.labelling import TOPIC
from millrace.jobs.support.risk import parse_risk_rating
from millrace.models.responses import (
    transport_failure,
    with_first_choice,
    with_response,
)

# Fallback messages shown to the user when the agent returns no answer.
TIMEOUT_TEXT = "Query timed out after 60 seconds"
HTTP_ERROR_TEXT = "Query failed with status "
UNREADABLE_TEXT = "Sorry, I couldn't process that query. Please try again."

_AGENT_RESPONSE_SCHEMA = "outputs array<struct<outputs array<struct<results struct<message struct<text string>>>>>>"


def _filter_by_call_kind(responses: DataFrame, kind: str) -> DataFrame:
    return responses.filter((F.col("call_kind") == kind) & (F.col("seq_no") == 0))


def parse_chat_answers(responses: DataFrame) -> DataFrame:
    """Return each chat call's answer, or a ``status`` explaining why it is missing."""
    is_ok = F.col("status") == "ok"
    metadata_columns = (
        F.when(is_ok, F.col(name)).alias(name)
        for name in ("model_name", "finish_reason")
    )
    replies = with_first_choice(_filter_by_call_kind(responses, "chat"))
    return replies.select(
        "call_id", "status", F.col("content").alias("answer"), *metadata_columns
    ).distinct()


def normalised_topics(responses: DataFrame) -> DataFrame:
    """Extract the first support topic in each classification and count the distinct topics it mentions."""
    content = F.col("content")
    topic = extract_first_label(content, TOPIC.labels)
    label_count = count_labels(content, TOPIC.labels)
    replies = with_first_choice(_filter_by_call_kind(responses, "topic"))
    return replies.select(
        "call_id", topic.alias("topic"), label_count.alias("labels_mentioned")
    ).distinct()


def risk_ratings(responses: DataFrame) -> DataFrame:
    """Extract the risk level and reason from each fraud rating, and flag whether both are present."""
    replies = with_first_choice(_filter_by_call_kind(responses, "risk"))
    ratings = replies.select(
        "call_id", evaluate_once(**parse_risk_rating(F.col("content")))
    ).distinct()
    return ratings.withColumn(
        "well_formed", F.isnotnull("risk") & F.isnotnull("reason")
    )


def triage_sections(responses: DataFrame) -> DataFrame:
    """Split each log analysis into summary, error class, root cause and remediation."""
    replies = with_first_choice(_filter_by_call_kind(responses, "triage"))
    return replies.select(
        "call_id", evaluate_once(**parse_triage_report(F.col("content")))
    ).distinct()


def screened_statements(responses: DataFrame) -> DataFrame:
    """Extract each reply's SQL with a ``verdict`` on whether it is a single read-only query. Nothing is executed."""
    replies = with_first_choice(_filter_by_call_kind(responses, "sql"))
    statements = replies.select(
        "call_id", sql_text.statement_in(F.col("content")).alias("statement")
    ).distinct()
    return sql_text.validate_statements(statements)


def parse_agent_answers(responses: DataFrame) -> DataFrame:
    """Extract the answer and SQL from each agent response, using a fallback message if there is no answer."""
    outputs = F.get("response.outputs", 0)["outputs"]
    answer, sql = (
        F.get(outputs, index)["results"]["message"]["text"] for index in (0, 1)
    )
    status = F.coalesce(
        transport_failure(), F.when(answer.isNull(), "unreadable"), F.lit("ok")
    )
    fallback = (
        F.when(status == "timeout", TIMEOUT_TEXT)
        .when(
            status == "http_error",
            F.concat(F.lit(HTTP_ERROR_TEXT), F.col("http_status").cast("string")),
        )
        .otherwise(UNREADABLE_TEXT)
    )
    parsed = with_response(
        _filter_by_call_kind(responses, "agent"), _AGENT_RESPONSE_SCHEMA
    )
    return parsed.select(
        "call_id",
        status.alias("status"),
        F.coalesce(answer, fallback).alias("answer"),
        F.when(answer.isNotNull(), sql).alias("sql_text"),
    ).distinct()


def build_usage_report(responses: DataFrame) -> DataFrame:
    """Aggregate calls, failures and tokens by day, call kind and model. Stream and agent calls report no usage."""
    replies = with_first_choice(
        responses.filter("seq_no = 0 AND call_kind NOT IN ('stream', 'agent')")
    )
    calls = replies.select(
        "call_id",
        F.col("received_at").cast("date").alias("call_date"),
        "call_kind",
        F.coalesce("model_name", F.lit("unknown")).alias("model_name"),
        "http_status",
        F.isnotnull("content").alias("answered"),
        "prompt_tokens",
        "completion_tokens",
    ).distinct()
    return calls.groupBy("call_date", "call_kind", "model_name").agg(
        F.count("*").alias("calls"),
        F.count_if(F.isnull("http_status")).alias("timeouts"),
        F.count_if(F.col("http_status") != 200).alias("http_errors"),
        F.count_if("answered").alias("answered"),
        total("prompt_tokens").alias("prompt_tokens"),
        total("completion_tokens").alias("completion_tokens"),
    )
