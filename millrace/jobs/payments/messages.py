"""Schemas, JSON serialization and validation for payment messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.json_text import to_json_object, utf8_text, with_parsed_json
from millrace.operators.quarantine import QuarantineResult, write_with_quarantine
from millrace.sources.topics import Topic
from millrace.tables.base import within_varchar_limits

# Payment field names, the message schema, and the table schemas with and without length limits.
FIELD_NAMES = ("id", "name", "address", "amount")
MESSAGE_SCHEMA = "id int, name string, address string, amount int"
TABLE_SCHEMA = "id bigint, name varchar(100), address varchar(500), amount bigint"
UNBOUNDED_SCHEMA = "id bigint, name string, address string, amount bigint"

# Payment ids are not unique, so a message is identified by its partition and offset.
POSITION_KEY = ("partition_no", "offset_no")

# A payment is high-value if its amount is strictly above this threshold.
HIGH_VALUE_THRESHOLD = 400_000
IS_HIGH_VALUE = f"amount > {HIGH_VALUE_THRESHOLD}"


def publish(payments: DataFrame, topic: Topic) -> int:
    """Publish each record to the topic as a UTF-8 JSON object, and return the number published."""
    return topic.publish(
        payments.select(to_json_object(*FIELD_NAMES).cast("binary").alias("msg_value"))
    )


def decode(messages: DataFrame, schema: str = MESSAGE_SCHEMA) -> DataFrame:
    """Add the ``schema`` fields parsed from each payload, and an ``is_readable`` flag for valid JSON objects.

    No message is dropped. A field of the wrong type is null, and a malformed payload yields null for every field.
    """
    parsed = with_parsed_json(messages, "_payment", utf8_text("msg_value"), schema)
    field_exprs = (f"_payment.{name}" for name in StructType.fromDDL(schema).names)
    return parsed.selectExpr(
        *messages.columns, *field_exprs, "_payment IS NOT NULL AS is_readable"
    )


def validate_messages(messages: DataFrame, output_folder: str) -> QuarantineResult:
    """Write valid (``good``) messages in decoded form, and quarantine invalid ones with their raw payloads.

    A rejected message's ``verdict`` is its first failed check: ``empty``, ``malformed``, ``bad_number``,
    ``incomplete`` or ``too_long``.
    """
    verdict = (
        F.when(F.isnull("msg_value") | (F.length("msg_value") == 0), "empty")
        .when(~F.col("is_readable"), "malformed")
        .when(_is_invalid_number("id") | _is_invalid_number("amount"), "bad_number")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in FIELD_NAMES)), "incomplete"
        )
        .when(~within_varchar_limits(TABLE_SCHEMA), "too_long")
        .otherwise("good")
    )
    is_valid = F.col("verdict") == "good"
    validated = decode(messages).select(
        *POSITION_KEY, verdict.alias("verdict"), *FIELD_NAMES, "msg_value"
    )
    return write_with_quarantine(
        validated.withColumn("msg_value", F.when(~is_valid, F.col("msg_value"))),
        is_valid,
        output_folder,
    )


def _is_invalid_number(field: str) -> Column:
    """Check whether ``field`` has a value in the payload but decoded to null. Only the rare null rows are reparsed."""
    return (
        F.isnull(field)
        & F.from_json(utf8_text("msg_value"), f"{field} string")[field].isNotNull()
    )
