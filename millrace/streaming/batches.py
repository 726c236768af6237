"""Run streaming queries in micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.tables.base import Batch

EVERY_30_SECONDS = "30 seconds"

# Pass instead of a trigger interval to process all available data and then stop.
AVAILABLE_NOW = None

BatchWriter = Callable[[DataFrame, Batch], None]


def trigger_options(interval: str | None) -> dict:
    """Return the ``DataStreamWriter.trigger`` arguments for an interval or ``AVAILABLE_NOW``."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def start_stream(
    df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch of ``df`` to ``batch_writer``.

    After a crash, Spark replays the last micro-batch with the same ``Batch``, so tables can skip it. The writer name
    is the query ID, which is tied to the checkpoint, so a new checkpoint starts a new writer at batch 0.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "The stream's id is not available, so repeated batches could not be recognised."
            )
        batch_writer(batch_df, Batch(query_id, batch_id))

    writer = (
        df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger_options(interval))
    )
    return writer.option("checkpointLocation", checkpoint).start()
