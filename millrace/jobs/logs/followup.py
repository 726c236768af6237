"""Multi-turn conversations with a chat model about failed runs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.prompts import Prompt, render_template
from millrace.jobs.logs.lines import format_pattern_list, aggregate_run_patterns
from millrace.models.chat import ChatClient, call_status

QUESTIONS = ("What failed first?", "Why did that happen?", "How do I fix it?")

ANALYST_SYSTEM_TEXT = (
    "You analyse the logs of data jobs. The context lists a run's errors in the order of their first appearance, each "
    "after its count and with # for numbers. Answer the query from that and the chat so far. Do not guess."
)
TURN_TEMPLATE = (
    "Context:\n{context}\n\nChat_Conversations:\n{history}\n\nQuery:\n{query_text}"
)


def follow_up(
    logs: DataFrame, client: ChatClient, questions: Sequence[str] = QUESTIONS
) -> DataFrame:
    """Ask the questions in order for each run with errors, including its error patterns and chat history in the prompt.

    Return one row per run and turn. Each turn is batched across runs. A failed or truncated call is reported in
    ``status`` and ends only that run's conversation; rerunning with the same client resumes from that turn.
    """
    if not questions:
        raise ValueError("A conversation needs at least one question.")
    contexts = (
        aggregate_run_patterns(logs)
        .groupBy("run_id")
        .agg(format_pattern_list().alias("context"))
    )
    active_chats = contexts.withColumn("history", F.lit(None).cast("string"))
    turns = []
    for turn_no, question in enumerate(questions, start=1):
        requests = active_chats.withColumns(
            {"turn_no": F.lit(turn_no), "query_text": F.lit(question)}
        )
        requests = requests.withColumn(
            "prompt", render_template(TURN_TEMPLATE, requests.columns)
        )
        responses = client.ask(
            requests, Prompt("{prompt}", ANALYST_SYSTEM_TEXT)
        ).withColumn("status", call_status())
        turns.append(
            responses.select(
                "run_id", "turn_no", "query_text", "prompt", "answer", "status", "error"
            )
        )
        turn_text = render_template(
            "user: {query_text}\nassistant: {answer}", responses.columns
        )
        history = F.concat_ws("\n", "history", turn_text).alias("history")
        active_chats = responses.filter("status = 'ok'").select(
            "run_id", "context", history
        )
    return reduce(DataFrame.union, turns)
