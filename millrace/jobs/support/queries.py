"""Help-desk jobs over the ``support_messages`` and ``account_actions`` tables in a data directory.

Jobs that exercise model calls default to a stub model. Translation requires a real model, so it is not included here;
see ``assistance.translate_messages``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.support import (
    assistance,
    labelling,
    plan_advice,
    playbook,
    prompts,
    risk,
)
from millrace.jobs.support.labelling import TEXT, TONE, TOPIC
from millrace.jobs.support.routing import start_routing
from millrace.models.chat import ChatClient
from millrace.models.endpoints import ChatModel
from millrace.models.stand_ins import (
    ECHO_MODEL,
    RESULT_ECHO_MODEL,
    STREAMING_ECHO_MODEL,
)
from millrace.sources.folders import read_table, stream_table
from millrace.streaming.batches import AVAILABLE_NOW
from millrace.tables.warehouse import materialize_to_table, scratch_table
from millrace.workspace import scratch_folder

# A valid request template, and a malformed copy missing its closing brace.
REQUEST_TEMPLATES = {
    "chat": '{"model":"m","messages":[{"role":"user","content":"<prompt>"}]}',
    "broken": '{"model":"m","messages":[{"role":"user","content":"<prompt>"}]',
}


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "support_messages")


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as positive or negative, with a confidence score."""
    return materialize_to_table(
        labelling.score_sentiment(_read_messages(spark, data_dir)), "sentiment"
    )


def topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message into one of seven topics."""
    labelled = TOPIC.train_and_apply(_read_messages(spark, data_dir))
    return materialize_to_table(
        labelled.select("message_id", "status", "held_out", "topic"), "topics"
    )


def tones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the tone of each message."""
    labelled = TONE.train_and_apply(_read_messages(spark, data_dir))
    return materialize_to_table(
        labelled.select("message_id", "status", "held_out", "tone"), "tones"
    )


def churn_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer churn risk for each non-blank message."""
    return materialize_to_table(
        labelling.rate_churn(_read_messages(spark, data_dir)), "churn"
    )


def routed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the topic classifier, then route all messages as a stream."""
    model_dir = scratch_folder(spark, "topic_model")
    checkpoint_dir = scratch_folder(spark, "checkpoint")
    TOPIC.train(_read_messages(spark, data_dir)).save(spark, model_dir)
    table = scratch_table(spark, "routed")
    message_stream = stream_table(spark, data_dir, "support_messages")
    start_routing(
        message_stream, model_dir, table, checkpoint_dir, AVAILABLE_NOW
    ).awaitTermination()
    return table.read()


def fraud_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraud risk of each account request, with a reason."""
    return materialize_to_table(
        risk.assess_risk(read_table(spark, data_dir, "account_actions")), "fraud_risk"
    )


def risk_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the fraud risk prompt for each account request."""
    return risk.render_risk_prompts(read_table(spark, data_dir, "account_actions"))


def styled_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each non-blank message in all six prompt styles."""
    return prompts.render_prompts(_read_messages(spark, data_dir))


def templated_requests(
    spark: SparkSession,
    data_dir: str,
    templates: Mapping[str, str] = REQUEST_TEMPLATES,
    model: ChatModel = ECHO_MODEL,
) -> DataFrame:
    """Render each template for each message and send the valid requests. Return both sent and skipped requests."""
    deduplicated = _read_messages(spark, data_dir).select("message_id", TEXT).distinct()
    requests = prompts.render_requests(deduplicated, TEXT, templates).drop(TEXT)
    return (
        ChatClient.scratch(spark, model)
        .send(requests, F.col("request_body"))
        .select(*requests.columns)
    )


def chat_answers(
    spark: SparkSession, data_dir: str, model: ChatModel = ECHO_MODEL
) -> DataFrame:
    """Return the model's answer or error for each message."""
    return assistance.answer_messages(
        _read_messages(spark, data_dir), ChatClient.scratch(spark, model)
    )


def streamed_answers(
    spark: SparkSession, data_dir: str, model: ChatModel = STREAMING_ECHO_MODEL
) -> DataFrame:
    """Return the streamed response text for each message, and whether it is complete, truncated or broken."""
    return assistance.stream_answers(
        _read_messages(spark, data_dir), ChatClient.scratch(spark, model)
    ).drop("error")


def templated_replies(
    spark: SparkSession,
    data_dir: str,
    template: str = REQUEST_TEMPLATES["chat"],
    answer_path: str = "result.text",
    model: ChatModel = RESULT_ECHO_MODEL,
) -> DataFrame:
    """Send each message using a custom request template and return the full response or error."""
    client = ChatClient.scratch(spark, model)
    return assistance.call_with_template(
        _read_messages(spark, data_dir), client, template, answer_path
    )


def reply_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a three-part reply to each message from its topic's playbook entry and the customer's context."""
    messages = _read_messages(spark, data_dir)
    return playbook.draft_replies(messages, TOPIC.train(messages))


def problem_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each customer's problem in plain language using the playbook, with supporting reasoning."""
    messages = _read_messages(spark, data_dir)
    return playbook.explain_problems(messages, TOPIC.train(messages))


def plan_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the plan whose example is most similar to each customer's messages."""
    return plan_advice.recommend_by_similarity(_read_messages(spark, data_dir))
