"""Reassemble streamed replies from their chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import concat_ordered
from millrace.functions.json_text import with_parsed_json
from millrace.operators.ordered import BLOCK_WIDTH, block_of

END_OF_STREAM = "[DONE]"

_CHUNK_SCHEMA = (
    "choices array<struct<delta struct<content string>, finish_reason string>>"
)


def assemble_replies(responses: DataFrame, width: int = BLOCK_WIDTH) -> DataFrame:
    """Return each streamed call's text, its last finish reason, and whether all of its chunks arrived intact.

    Chunks are pre-aggregated in blocks of ``width``, so even a very long stream sends few rows to the final aggregation.
    """
    choice = F.get("chunk.choices", 0)
    chunks = (
        with_parsed_json(
            responses.filter("call_kind = 'stream'"),
            "chunk",
            F.col("body"),
            _CHUNK_SCHEMA,
        )
        .select(
            "call_id",
            F.col("seq_no").alias("first_no"),
            F.col("seq_no").alias("last_no"),
            F.lit(1).alias("chunks"),
            F.isnotnull("chunk").cast("int").alias("readable"),
            choice["delta"]["content"].alias("reply_text"),
            choice["finish_reason"].alias("finish_reason"),
            F.when(F.col("body") == END_OF_STREAM, F.col("seq_no")).alias("end_no"),
        )
        .distinct()
    )
    agg_exprs = [
        F.min("first_no").alias("first_no"),
        F.max("last_no").alias("last_no"),
        F.sum("chunks").alias("chunks"),
        F.sum("readable").alias("readable"),
        concat_ordered("reply_text", "first_no", "").alias("reply_text"),
        F.max_by(
            "finish_reason", F.when(F.isnotnull("finish_reason"), F.col("first_no"))
        ).alias("finish_reason"),
        F.max("end_no").alias("end_no"),
    ]
    replies = (
        chunks.groupBy("call_id", block_of("first_no", width))
        .agg(*agg_exprs)
        .groupBy("call_id")
        .agg(*agg_exprs)
    )
    is_complete = "first_no = 0 AND last_no = chunks - 1 AND end_no <=> last_no AND readable = chunks - 1"
    return replies.selectExpr(
        "call_id",
        "chunks",
        "reply_text",
        "finish_reason",
        f"{is_complete} AS is_complete",
    )
