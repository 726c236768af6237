"""Parsers for chat-completion responses stored in the ``http_status`` and ``body`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import with_parsed_json

_RESPONSE_FIELDS = """
    model string,
    choices array<struct<message struct<content string>, finish_reason string>>,
    usage struct<prompt_tokens bigint, completion_tokens bigint>
"""
_CHUNKS_SCHEMA = "array<struct<choices array<struct<delta struct<content string>, finish_reason string>>>>"


def with_response(responses: DataFrame, schema: str) -> DataFrame:
    """Parse the body into ``response``; null unless the status is 200 and the body is one complete JSON object."""
    return with_parsed_json(
        responses,
        "response",
        F.when(F.col("http_status") == 200, F.col("body")),
        schema,
    )


def transport_failure() -> Column:
    """Return ``timeout`` if there was no response, ``http_error`` for a non-200 status, otherwise null."""
    return F.when(F.isnull("http_status"), "timeout").when(
        F.col("http_status") != 200, "http_error"
    )


def with_first_choice(responses: DataFrame) -> DataFrame:
    """Add the first choice's ``content`` and ``finish_reason``, the ``model_name``, the token counts and a ``status``.

    The status is ``ok`` or an error type: ``timeout``, ``http_error``, ``invalid_json`` or ``no_content``.
    """
    choice = F.get("response.choices", 0)
    content = choice["message"]["content"]
    body_status = (
        F.when(F.isnull("response"), "invalid_json")
        .when(content.isNull(), "no_content")
        .otherwise("ok")
    )
    return with_response(responses, _RESPONSE_FIELDS).select(
        *responses.columns,
        F.coalesce(transport_failure(), body_status).alias("status"),
        content.alias("content"),
        choice["finish_reason"].alias("finish_reason"),
        F.col("response.model").alias("model_name"),
        "response.usage.*",
    )


def _with_outcome(
    responses: DataFrame, answer: Column, finish_reason: Column, error_type: Column
) -> DataFrame:
    """Add ``answer``, ``finish_reason`` and ``error``, which concatenates the error type, HTTP status and body."""
    error = F.when(
        error_type.isNotNull(),
        F.concat_ws(" ", error_type, F.col("http_status").cast("string"), "body"),
    )
    return responses.withColumns(
        {"answer": answer, "finish_reason": finish_reason, "error": error}
    )


def read_completions(responses: DataFrame) -> DataFrame:
    """Add the first choice as ``answer`` with its ``finish_reason``, or an ``error``."""
    error_type = F.nullif("status", F.lit("ok"))
    parsed_df = _with_outcome(
        with_first_choice(responses),
        F.col("content"),
        F.col("finish_reason"),
        error_type,
    )
    return parsed_df.select(*responses.columns, "answer", "finish_reason", "error")


def read_any_json(responses: DataFrame) -> DataFrame:
    """Like ``read_completions``, for an unknown response schema: ``answer`` is the whole body if it is valid JSON."""
    # The parser ignores trailing content. Only a single complete value is valid inside both an object and an array.
    parsed_df = with_parsed_json(
        responses,
        "_member",
        F.concat(F.lit('{"value":'), "body", F.lit("}")),
        "unused string",
    )
    is_json = F.isnotnull("_member") & F.json_array_length(
        F.concat(F.lit("["), "body", F.lit("]"))
    ).eqNullSafe(1)
    error_type = F.when(F.isnull("http_status"), "timeout").when(
        F.col("http_status") >= 400, "http_error"
    )
    error_type = error_type.when(~is_json, "unreadable")
    answer = F.when(error_type.isNull(), F.col("body"))
    return _with_outcome(
        parsed_df, answer, F.lit(None).cast("string"), error_type
    ).drop("_member")


def _streamed_choices() -> Column:
    return F.transform(
        F.coalesce(F.from_json("body", _CHUNKS_SCHEMA), F.array()),
        lambda chunk: F.get(chunk["choices"], 0),
    )


def streamed_deltas() -> Column:
    """Return the non-empty text deltas from a ``StreamingEndpoint`` response ``body``, in order."""
    return F.filter(_streamed_choices()["delta"]["content"], lambda delta: delta != "")


def read_streams(responses: DataFrame) -> DataFrame:
    """Like ``read_completions``, for a ``StreamingEndpoint``. Interrupted streams get an error and a partial answer."""
    finish_reason = F.get(F.array_compact(_streamed_choices()["finish_reason"]), 0)
    error_type = F.coalesce(
        transport_failure(), F.when(finish_reason.isNull(), "broken")
    )
    return _with_outcome(
        responses, F.array_join(streamed_deltas(), ""), finish_reason, error_type
    )
