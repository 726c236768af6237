"""Answer, explain and translate messages with a chat model. Each job reports ``status`` and ``error`` per row.

A reply truncated at the token limit has the status ``cut``, never ``ok``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import extract_section, strip_emphasis
from millrace.functions.prompts import Prompt, escape_template
from millrace.functions.text import is_blank, words
from millrace.jobs.support.labelling import TEXT
from millrace.jobs.support.prompts import STYLES, render_requests, with_context
from millrace.models.chat import OUTCOME_COLUMNS, ChatClient, call_status, request_body
from millrace.models.responses import read_any_json, read_streams, streamed_deltas

HELP_DESK_SYSTEM_PROMPT = (
    "You answer the customers of a phone company briefly and politely."
)
MAX_ANSWER_TOKENS = 1024
MAX_ADVICE_TOKENS = 500


def _distinct_message_texts(messages: DataFrame) -> DataFrame:
    return messages.select("message_id", TEXT).distinct()


def _select_call_results(
    responses: DataFrame, client: ChatClient, *result_columns: Column | str
) -> DataFrame:
    model_name = F.lit(client.model.name).alias("written_by")
    return responses.select(
        "message_id",
        call_status().alias("status"),
        *result_columns,
        model_name,
        "error",
    )


def _extract_sections(**headings: str) -> list[Column]:
    text = strip_emphasis(F.col("answer"))
    return [
        extract_section(text, heading, list(headings.values())).alias(name)
        for name, heading in headings.items()
    ]


def answer_messages(
    messages: DataFrame,
    client: ChatClient,
    system: str | None = HELP_DESK_SYSTEM_PROMPT,
) -> DataFrame:
    """Send each message verbatim, with an optional system prompt, and return the first choice or the error."""
    prompt = Prompt(f"{{{TEXT}}}", system and escape_template(system))
    responses = client.ask(
        _distinct_message_texts(messages),
        prompt,
        only=~is_blank(TEXT),
        max_tokens=MAX_ANSWER_TOKENS,
    )
    return responses.select(
        "message_id", call_status().alias("status"), "answer", "error"
    )


def stream_answers(messages: DataFrame, client: ChatClient) -> DataFrame:
    """Send each message to a ``StreamingEndpoint`` and return the streamed text, even if it is incomplete.

    ``status`` is ``ok``, ``cut`` (token limit reached), ``blank``, or ``broken`` (the text is from the last attempt).
    """
    body = request_body(
        client.model.name, Prompt(f"{{{TEXT}}}").messages([TEXT]), stream=True
    )
    responses = client.send(
        _distinct_message_texts(messages),
        F.when(~is_blank(TEXT), body),
        read_streams,
        [*OUTCOME_COLUMNS, "body"],
    )
    finish_reason = F.col("finish_reason")
    status = (
        F.when(is_blank(TEXT), "blank")
        .when(finish_reason == "stop", "ok")
        .when(finish_reason == "length", "cut")
    )
    return responses.select(
        "message_id",
        status.otherwise("broken").alias("status"),
        F.col("answer").alias("reply_text"),
        F.when(~is_blank(TEXT), F.size(streamed_deltas())).alias("pieces"),
        "finish_reason",
        "error",
    )


def call_with_template(
    messages: DataFrame, client: ChatClient, template: str, answer_path: str
) -> DataFrame:
    """Send each message using a custom JSON request template and return the full response, regardless of its schema.

    ``answer`` is the value at ``answer_path``, e.g. ``result.text``. ``status`` is ``ok``, ``no_prompt``,
    ``invalid_json`` (malformed request, not sent), ``timeout``, ``http_error``, or ``unreadable`` (non-JSON response).
    """
    requests = render_requests(
        _distinct_message_texts(messages), TEXT, {"own": template}
    ).select("message_id", "status", "request_body")
    responses = client.send(
        requests,
        F.col("request_body"),
        read_any_json,
        ["http_status", "answer", "error"],
    )
    template_error = F.when(
        F.col("status") == "invalid_json", "The filled template is not JSON."
    )
    return responses.select(
        "message_id",
        F.coalesce(F.substring_index("error", " ", 1), "status").alias("status"),
        "http_status",
        F.col("answer").alias("response_body"),
        F.get_json_object(
            "answer", f"${'' if answer_path.startswith('[') else '.'}{answer_path}"
        ).alias("answer"),
        F.coalesce("error", template_error).alias("error"),
    )


def translate_messages(messages: DataFrame, client: ChatClient) -> DataFrame:
    """Translate each message into French. No token limit is set, since that would truncate long messages.

    ``unchanged_share`` is the fraction of the message's distinct words that also appear in the translation. A high
    value indicates that the model left the text largely untranslated.
    """
    responses = client.ask(
        _distinct_message_texts(messages),
        STYLES["system"].prompt,
        only=~is_blank(TEXT),
        temperature=0,
    )
    source_words, translated_words = (
        F.array_distinct(words(column)) for column in (TEXT, "answer")
    )
    unchanged_share = F.try_divide(
        F.array_size(F.array_intersect(source_words, translated_words)),
        F.array_size(source_words),
    )
    return _select_call_results(
        responses,
        client,
        TEXT,
        F.col("answer").alias("translation"),
        unchanged_share.alias("unchanged_share"),
    )


def draft_replies(messages: DataFrame, client: ChatClient) -> DataFrame:
    """Draft a reply to each message using the customer's context, and return the full text and its three sections."""
    responses = client.ask(
        with_context(messages),
        STYLES["role"].prompt,
        only=~is_blank(TEXT),
        max_tokens=MAX_ADVICE_TOKENS,
    )
    sections = _extract_sections(
        acknowledgement="Acknowledgement",
        explanation="Explanation",
        next_step="Next Step",
    )
    return _select_call_results(
        responses, client, *sections, F.col("answer").alias("reply")
    )


def explain_problems(messages: DataFrame, client: ChatClient) -> DataFrame:
    """Explain each customer's problem in plain language, with the staff-only reasoning in a separate column."""
    prompt = STYLES["step_by_step"].prompt
    responses = client.ask(
        with_context(messages),
        prompt,
        only=~is_blank(TEXT),
        max_tokens=MAX_ADVICE_TOKENS,
    )
    return _select_call_results(
        responses,
        client,
        *_extract_sections(explanation="Explanation", reasoning="Reasoning"),
    )
