"""CLI commands for model inference.

``--endpoint`` is a chat-completions URL; executors read its token from ``MILLRACE_MODEL_TOKEN``. ``--replies`` is the
directory of the response cache table; rerunning a command with the same directory sends only uncached requests.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.invoices.answering import answer_shipping_questions
from millrace.jobs.invoices.open_questions import answer_open_questions
from millrace.jobs.logs import followup, triage
from millrace.jobs.retail.queries import create_retail_sql_validator
from millrace.jobs.retail.questions import answer_questions
from millrace.jobs.support import assistance, labelling, plan_advice, risk
from millrace.models.chat import ChatClient
from millrace.models.endpoints import ChatModel, HttpEndpoint, StreamingEndpoint
from millrace.models.pretrained import PretrainedClassifier
from millrace.tables.versioned import VersionedTable
from millrace.workspace import scratch_folder

# Row-level enrichment tasks, keyed by CLI name.
TASKS = {
    "translate": assistance.translate_messages,
    "draft-reply": assistance.draft_replies,
    "explain": assistance.explain_problems,
    "recommend-plan": plan_advice.ask_for_plans,
    "topic": labelling.TOPIC.ask,
    "tone": labelling.TONE.ask,
    "churn": labelling.CHURN.ask,
    "fraud-risk": risk.ask_for_risk,
    "triage-logs": lambda logs_df, client: triage.triage_runs(
        logs_df, triage.train_error_classifier(logs_df), client
    ),
    "follow-up-logs": followup.follow_up,
}
Task = Literal[*TASKS]


def _create_chat_client(
    spark: SparkSession, endpoint: str, model: str, replies: str, calls: int
) -> ChatClient:
    return ChatClient(
        ChatModel(HttpEndpoint(endpoint), model, calls), VersionedTable(spark, replies)
    )


def score_sentiment(
    spark: SparkSession, messages: str, pretrained: str | None = None
) -> DataFrame:
    """Classify support messages as positive or negative, using their manual labels or an ONNX model directory."""
    messages_df = spark.read.parquet(messages)
    if pretrained:
        return labelling.score_sentiment_pretrained(
            messages_df, PretrainedClassifier(pretrained)
        )
    return labelling.score_sentiment(messages_df)


def chat(
    spark: SparkSession,
    messages: str,
    endpoint: str,
    model: str,
    replies: str,
    system: str | None = None,
    calls: int = 64,
) -> DataFrame:
    """Send each support message in a Parquet dataset to a model, with at most --calls concurrent requests."""
    client = _create_chat_client(spark, endpoint, model, replies, calls)
    return assistance.answer_messages(spark.read.parquet(messages), client, system)


def stream_chat(
    spark: SparkSession,
    messages: str,
    endpoint: str,
    model: str,
    replies: str,
    calls: int = 64,
) -> DataFrame:
    """Stream a response for each support message, retaining partial text from truncated or failed responses."""
    streaming_model = ChatModel(
        StreamingEndpoint(HttpEndpoint(endpoint).events), model, calls
    )
    client = ChatClient(streaming_model, VersionedTable(spark, replies))
    return assistance.stream_answers(spark.read.parquet(messages), client)


def call_template(
    spark: SparkSession,
    messages: str,
    endpoint: str,
    template: str,
    answer_path: str,
    replies: str,
    calls: int = 64,
) -> DataFrame:
    """Send each support message as the <prompt> of a JSON template and store the full responses."""
    client = _create_chat_client(spark, endpoint, "template", replies, calls)
    return assistance.call_with_template(
        spark.read.parquet(messages), client, template, answer_path
    )


def enrich(
    spark: SparkSession,
    task: Task,
    rows: str,
    endpoint: str,
    model: str,
    replies: str,
    calls: int = 64,
) -> DataFrame:
    """Run a model enrichment task on each row of a Parquet dataset."""
    return TASKS[task](
        spark.read.parquet(rows),
        _create_chat_client(spark, endpoint, model, replies, calls),
    )


def ask_invoices(
    spark: SparkSession,
    questions: str,
    documents: str,
    endpoint: str,
    model: str,
    replies: str,
    calls: int = 64,
) -> DataFrame:
    """Answer invoice shipping questions from a document collection."""
    client = _create_chat_client(spark, endpoint, model, replies, calls)
    return answer_shipping_questions(
        spark.read.parquet(questions), spark.read.parquet(documents), client
    )


def ask_documents(
    spark: SparkSession,
    questions: str,
    documents: str,
    endpoint: str,
    model: str,
    replies: str,
    sources: int = 5,
    calls: int = 64,
) -> DataFrame:
    """Answer open-ended questions from the most similar documents, citing them as sources."""
    client = _create_chat_client(spark, endpoint, model, replies, calls)
    return answer_open_questions(
        spark.read.parquet(questions), spark.read.parquet(documents), client, sources
    )


def ask_retail(
    spark: SparkSession,
    questions: str,
    data_dir: str,
    endpoint: str,
    model: str,
    replies: str,
    calls: int = 64,
) -> DataFrame:
    """Answer business questions with validated SQL over the retail tables in a data directory."""
    validator = create_retail_sql_validator(spark, data_dir)
    client = _create_chat_client(spark, endpoint, model, replies, calls)
    return answer_questions(
        spark.read.parquet(questions),
        validator,
        scratch_folder(spark, "results"),
        client,
    )


COMMANDS = (
    score_sentiment,
    chat,
    stream_chat,
    call_template,
    enrich,
    ask_invoices,
    ask_documents,
    ask_retail,
)
