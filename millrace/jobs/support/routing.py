"""Route a stream of support messages to one queue per topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.support.labelling import TEXT, TOPIC
from millrace.models.classifier import Classifier
from millrace.streaming.batches import EVERY_30_SECONDS, start_stream
from millrace.streaming.sinks import append_deduplicated
from millrace.tables.commits import PartitionSpec
from millrace.tables.versioned import VersionedTable

ROUTED_SCHEMA = "message_id bigint, sent_at timestamp_ntz, routed boolean, queue string"


def start_routing(
    messages: DataFrame,
    model_dir: str,
    table: VersionedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Assign queues with the saved topic classifier and append to ``table``, deduplicating on ``message_id``."""
    classifier = Classifier.load(messages.sparkSession, model_dir)
    labelled = TOPIC.apply(messages.select("message_id", "sent_at", TEXT), classifier)
    routed = labelled.selectExpr(
        "message_id", "sent_at", "status = 'ok' AS routed", "topic AS queue"
    )
    table.create_if_missing(ROUTED_SCHEMA, PartitionSpec("sent_at"))
    return start_stream(
        routed,
        append_deduplicated(table, ["message_id"]),
        checkpoint_dir,
        trigger_interval,
    )
