"""Expressions for timezone-naive timestamps (``timestamp_ntz``).

``date_format`` and ``date_trunc`` convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_FIELDS_PATTERN = r"\A(.+)-(..)-(..) (..):(..):(..).*"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_before(time: str, cutoff_date: str) -> Column:
    """Return whether the ``time`` column is before the start of ``cutoff_date``. Null timestamps yield false."""
    return F.isnotnull(time) & (F.col(time) < F.lit(cutoff_date).cast("timestamp_ntz"))


def to_utc(instant: Column) -> Column:
    """Convert an instant to a timezone-naive timestamp in UTC."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        instant
    )


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. Like any time window, this drops rows with a null timestamp."""
    return F.window(time, "1 hour")["start"]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def minute_label(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd-HH-mm``, the format used for landing labels."""
    return F.regexp_replace(
        time.cast("string"), _TIMESTAMP_FIELDS_PATTERN, "$1-$2-$3-$4-$5"
    )


def run_stamp(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``, the format used for run names."""
    return F.regexp_replace(
        time.cast("string"), _TIMESTAMP_FIELDS_PATTERN, "$1$2$3_$4$5$6"
    )
