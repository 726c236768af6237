"""Run chat model inference on every row of a table.

Spark builds the requests and parses the responses; Python handles only the transport. Calls are slow and expensive, so
requests are deduplicated and every response is persisted as it arrives. A job can be interrupted at any point; on
restart it repeats only the calls that were in flight or had failed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.prompts import Prompt
from millrace.models.calls import RAW_RESPONSE_SCHEMA, call_all
from millrace.models.endpoints import ChatModel
from millrace.models.responses import read_completions
from millrace.operators.tasks import map_records
from millrace.sources import paths
from millrace.sources.stores import resolve_location
from millrace.tables.base import Batch
from millrace.tables.versioned import VersionedTable
from millrace.tables.warehouse import scratch_table
from millrace.workspace import materialize

OUTCOME_COLUMNS = ("answer", "finish_reason", "error")
REPLY_SCHEMA = f"{RAW_RESPONSE_SCHEMA}, run_no int, answer string, finish_reason string, error string"

CALLS_PER_TASK = 16

# Adds OUTCOME_COLUMNS to raw responses. Requests with an error are retried on the next run.
ResponseParser = Callable[[DataFrame], DataFrame]


def request_body(model_name: str, messages: Column, **settings: float) -> Column:
    """Build a chat-completions request as JSON. ``settings`` are additional fields, such as ``max_tokens``."""
    extra_fields = (F.lit(value).alias(name) for name, value in settings.items())
    return F.to_json(
        F.struct(
            F.lit(model_name).alias("model"), messages.alias("messages"), *extra_fields
        )
    )


@dataclass(frozen=True)
class ChatClient:
    """A chat model client that caches replies in a table."""

    model: ChatModel
    replies: VersionedTable

    @classmethod
    def scratch(cls, spark: SparkSession, model: ChatModel) -> "ChatClient":
        """Create a client with a new replies table in shared scratch storage."""
        return cls(model, scratch_table(spark, "replies"))

    def ask(
        self,
        df: DataFrame,
        prompt: Prompt,
        only: Column | None = None,
        **settings: float,
    ) -> DataFrame:
        """Prompt the model for each row, adding ``OUTCOME_COLUMNS``. Rows failing ``only`` are unsent and get nulls."""
        body = request_body(self.model.name, prompt.messages(df.columns), **settings)
        return self.send(df, body if only is None else F.when(only, body))

    def send(
        self,
        df: DataFrame,
        body: Column,
        parser: ResponseParser = read_completions,
        output_cols: Sequence[str] = OUTCOME_COLUMNS,
    ) -> DataFrame:
        """Like ``ask``, but with custom bodies and any ``output_cols`` of ``REPLY_SCHEMA``. Skips null bodies."""
        keyed = df.withColumn("_request", body).withColumn(
            "_request_id", F.sha2("_request", 256)
        )
        requests = materialize(keyed.drop(*output_cols), "requests")
        self.replies.create_if_missing(REPLY_SCHEMA)
        if paths.exists(self.replies.spark, self._arrivals_folder()):
            self._commit_arrivals(parser)
        run_no = self._next_run_no()
        self._call_unanswered(
            requests.selectExpr("_request_id AS request_id", "_request AS request"),
            parser,
        )

        replies = self.replies.read().filter(
            F.isnull("error") | (F.col("run_no") == run_no)
        )
        sent = requests.join(
            replies.select(F.col("request_id").alias("_request_id"), *output_cols),
            "_request_id",
        )
        unsent = requests.filter("_request_id IS NULL")
        return sent.unionByName(unsent, allowMissingColumns=True).drop(
            "_request", "_request_id"
        )

    def _next_run_no(self) -> int:
        return self.replies.head().batches.get("calls", 0) + 1

    def _arrivals_folder(self) -> str:
        """Return the response staging folder. It exists before a run only if the previous run was interrupted."""
        return f"{self.replies.folder}/arrivals/{self._next_run_no()}"

    def _call_unanswered(self, requests: DataFrame, parser: ResponseParser) -> None:
        spark = self.replies.spark
        folder = self._arrivals_folder()
        succeeded = self.replies.read().filter("error IS NULL")
        pending = (
            requests.dropna().distinct().join(succeeded, "request_id", "left_anti")
        )
        threads = min(CALLS_PER_TASK, self.model.max_concurrent_calls)
        n_partitions = min(
            self.model.max_concurrent_calls // threads,
            spark.sparkContext.defaultParallelism,
        )
        paths.make_folder(spark, folder)
        send_requests = partial(
            call_all, self.model, threads, resolve_location(spark, folder)
        )
        calls = map_records(
            pending.repartition(n_partitions, F.xxhash64("request_id")),
            send_requests,
            "request_id string",
        )
        calls.write.format("noop").mode("overwrite").save()
        self._commit_arrivals(parser)
        paths.remove_own_folder(spark, folder)

    def _commit_arrivals(self, parser: ResponseParser) -> None:
        """Commit staged responses, deduplicating those from overlapping task attempts in favor of a successful one."""
        staged = self.replies.spark.read.json(
            self._arrivals_folder(), RAW_RESPONSE_SCHEMA, recursiveFileLookup=True
        )
        best = F.max(
            F.struct(
                (F.col("http_status") < 300).alias("got_through"),
                "http_status",
                "body",
                "tries",
            )
        )
        deduplicated = (
            staged.filter("tries IS NOT NULL")
            .groupBy("request_id")
            .agg(best.alias("best"))
        )
        responses = deduplicated.select("request_id", "best.*").drop("got_through")
        run_no = self._next_run_no()
        self.replies.append(
            parser(responses).withColumn("run_no", F.lit(run_no)),
            Batch("calls", run_no),
        )


def call_status() -> Column:
    """Classify each ``ask`` result as ``ok``, ``cut`` (truncated), ``failed`` or ``blank`` (not sent)."""
    is_truncated = F.col("finish_reason").isin("length", "content_filter")
    status = F.when(F.isnotnull("error"), "failed").when(is_truncated, "cut")
    return status.when(F.isnotnull("answer"), "ok").otherwise("blank")
