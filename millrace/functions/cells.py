"""Strict parsers for string columns. Each returns null for invalid input instead of raising an error.

Spark's casts are lenient: they ignore padding, truncate fractions and accept many timestamp formats. These parsers
validate the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]{1,9}+(?:\.[0-9]++)?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
COMPACT_TIMESTAMP_PATTERN = (
    r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"
)
_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def to_integer(cell: Column, data_type: str) -> Column:
    """Parse an optionally signed integer that fits in ``data_type``."""
    return F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast(data_type))


def to_double(cell: Column) -> Column:
    """Parse a number with an optional fraction and exponent. Literals such as ``NaN`` are rejected."""
    return F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double"))


def to_plain_decimal(cell: Column) -> Column:
    """Parse a double with an optional minus sign, one to nine integer digits and an optional fractional part."""
    return F.when(cell.rlike(PLAIN_DECIMAL_PATTERN), cell.try_cast("double"))


def to_spaced_time(cell: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``, without a time zone."""
    return F.when(cell.rlike(TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz"))


def to_compact_time(cell: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyyMMddHHmmss``, without a time zone."""
    formatted = F.regexp_replace(cell, COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(
        cell.rlike(COMPACT_TIMESTAMP_PATTERN), formatted.try_cast("timestamp_ntz")
    )


def to_address(cell: Column) -> Column:
    """Validate a dotted-decimal IPv4 address and return it unchanged."""
    return F.when(cell.rlike(IPV4_PATTERN), cell)


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < float("inf"), number)
