"""Reply queries over the ``model_replies`` and ``conversations`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.replies import reading
from millrace.jobs.replies.chunks import assemble_replies
from millrace.jobs.replies.history import build_user_turn_history
from millrace.sources.folders import read_table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")


def chat_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat call's answer, or the reason it is missing."""
    return reading.parse_chat_answers(_read_responses(spark, data_dir))


def streamed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble each streamed reply from its chunks."""
    return assemble_replies(_read_responses(spark, data_dir))


def normalised_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the model's free-text classifications to support topics."""
    return reading.normalised_topics(_read_responses(spark, data_dir))


def risk_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the risk level and reason from the model's fraud ratings."""
    return reading.risk_ratings(_read_responses(spark, data_dir))


def triage_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the model's log analyses into their four sections."""
    return reading.triage_sections(_read_responses(spark, data_dir))


def screened_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model-generated SQL statement with its validation result."""
    return reading.screened_statements(_read_responses(spark, data_dir))


def agent_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent's answers with their SQL."""
    return reading.parse_agent_answers(_read_responses(spark, data_dir))


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call, failure and token counts by day, call kind and model."""
    return reading.build_usage_report(_read_responses(spark, data_dir))


def chat_histories(
    spark: SparkSession, data_dir: str, history_size: int = 6
) -> DataFrame:
    """Return each user turn with its preceding turns, for use as chat history in a prompt."""
    return build_user_turn_history(
        read_table(spark, data_dir, "conversations"), history_size
    )
