"""Resolve CLI options to topics and tables."""

import os

from pyspark.sql import SparkSession

from millrace.sources.topics import FileTopic, KafkaTopic, Topic
from millrace.tables.base import Table
from millrace.tables.iceberg import IcebergTable
from millrace.tables.warehouse import Warehouse, parse_table_name

BROKER_CREDENTIALS_PREFIX = "MILLRACE_BROKER"


def open_topic(spark: SparkSession, broker: str, name: str) -> Topic:
    """Open a Kafka topic if ``broker`` is ``kafka://host:port``, otherwise a file-backed topic in that directory."""
    if not broker.startswith("kafka://"):
        return FileTopic(spark, broker, name)
    credentials_prefix = (
        BROKER_CREDENTIALS_PREFIX
        if f"{BROKER_CREDENTIALS_PREFIX}_USER" in os.environ
        else None
    )
    protocol = os.environ.get(
        f"{BROKER_CREDENTIALS_PREFIX}_PROTOCOL", KafkaTopic.security_protocol
    )
    return KafkaTopic(
        spark, broker.removeprefix("kafka://"), name, credentials_prefix, protocol
    )


def open_table(spark: SparkSession, warehouse: str, name: str) -> Table:
    """Open an Iceberg table if ``warehouse`` is ``iceberg://catalog``, otherwise a table in that directory."""
    if not warehouse.startswith("iceberg://"):
        return Warehouse(spark, warehouse).table(name)
    return IcebergTable(
        spark,
        ".".join(parse_table_name(f"{warehouse.removeprefix('iceberg://')}.{name}")),
    )
