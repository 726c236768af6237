"""End-to-end payment pipeline: producer, topic, ingest table, flagged table."""

from pyspark.sql import DataFrame

from millrace.jobs.payments import high_value
from millrace.jobs.payments.ingest import start_ingest
from millrace.jobs.payments.messages import publish
from millrace.sources.topics import Topic
from millrace.streaming.batches import AVAILABLE_NOW
from millrace.tables.warehouse import Warehouse

INGEST_TABLE = "payments.ingest"
QUARANTINE_TABLE = "payments.ingest_quarantine"
FLAGGED_TABLE = "payments.flagged"


class LostMessagesError(RuntimeError):
    """Raised when the ingested and quarantined row counts do not add up to the topic's message count."""


def run_route(
    payments: DataFrame, topic: Topic, warehouse: Warehouse, checkpoint: str
) -> DataFrame:
    """Publish ``payments``, ingest the topic into the warehouse, flag a copy and return its high-value rows.

    The copy is made only if every message ever published to the topic has been either ingested or quarantined.
    """
    publish(payments, topic)
    ingest_table = warehouse.table(INGEST_TABLE)
    quarantine = warehouse.table(QUARANTINE_TABLE)
    start_ingest(
        topic, ingest_table, quarantine, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    num_sent, num_stored, num_quarantined = (
        source.read().count() for source in (topic, ingest_table, quarantine)
    )
    if num_sent != num_stored + num_quarantined:
        raise LostMessagesError(
            f"{num_sent} messages were sent, but {num_stored} are stored and {num_quarantined} set aside."
        )
    return high_value.migrate(
        ingest_table.read(), warehouse.table(FLAGGED_TABLE)
    ).filter(high_value.IS_FLAGGED)
