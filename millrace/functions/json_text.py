"""Strict JSON parsing and serialization."""

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from millrace.functions.structs import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches text whose string literals are all terminated and contain no control characters or invalid escapes.
_VALID_STRINGS_PATTERN = (
    r'\A(?:[^"]++|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+")*+\z'
)

# A 1,000-digit number makes the parser reject the whole input. This many digits already overflow every numeric type.
_MAX_DIGITS = 320
_STRING_OR_LONG_NUMBER_PATTERN = (
    rf'(?s)("(?:[^"\\]++|\\.)*+"?)|(\d{{{_MAX_DIGITS}}})\d++'
)


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Parse JSON into a struct column matching ``schema_ddl``; null unless the text is exactly one complete object.

    A type mismatch nulls only the affected field. ``from_json`` ignores trailing content after the object, so the text
    is wrapped in an array and followed by a sentinel element that the parser must also reach. Each value is parsed
    once, regardless of how many fields and filters reference it.
    """
    sentinel = F.xxhash64("_json")
    json_array = F.concat(
        F.lit("["),
        _truncate_long_numbers("_json"),
        F.lit(',{"__end":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    items = F.from_json(
        json_array, f"array<struct<{schema_ddl}, __end bigint>>", _STRICT_JSON_OPTIONS
    )
    record = F.get("_items", 0)
    # A malformed string only nulls its field and parsing continues, so validate the strings if any field may be null.
    is_valid = _has_no_nulls(record, StructType.fromDDL(schema_ddl)) | F.col(
        "_json"
    ).rlike(_VALID_STRINGS_PATTERN)
    validated_record = F.when(
        (F.get("_items", 1)["__end"] == sentinel) & is_valid, record
    )
    parsed_df = df.withColumn("_json", text).withColumn("_items", items)
    return parsed_df.select("*", evaluate_once(**{output_col: validated_record})).drop(
        "_json", "_items"
    )


def _truncate_long_numbers(col_name: str) -> Column:
    """Truncate oversized digit sequences outside JSON strings so that they null only their own field."""
    text = F.col(col_name)
    may_have_long_number = (F.octet_length(text) > 1000) & text.rlike(
        rf"\d{{{_MAX_DIGITS + 1}}}"
    )
    return F.when(
        may_have_long_number,
        F.regexp_replace(text, _STRING_OR_LONG_NUMBER_PATTERN, "$1$2"),
    ).otherwise(text)


def _has_no_nulls(struct: Column, schema: StructType) -> Column:
    """Return true only for a flat struct with no null fields."""
    if any(not isinstance(field.dataType, AtomicType) for field in schema):
        return F.lit(False)
    return reduce(and_, (struct[name].isNotNull() for name in schema.names))


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, preserving their order and including nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def escape_json_string(text: Column) -> Column:
    """Escape text for use in a JSON string, without the enclosing quotes."""
    json_array = F.to_json(F.array(text))
    return F.when(
        text.isNotNull(), F.substring(json_array, F.lit(3), F.length(json_array) - 4)
    )


def utf8_text(content: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(
        (F.col(content) if isinstance(content, str) else content).cast("string")
    )


def to_compact_json(value: object) -> str:
    """Serialize a Python value as JSON without extra whitespace, leaving non-ASCII characters unescaped."""
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
