"""Parse CSV files ingested into a table with ``file_path``, ``line_no`` and ``line`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.structs import expand_struct
from millrace.functions.text import is_blank
from millrace.operators.joins import join_summary
from millrace.sources.delimited import DIALECT, string_schema

_QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header, which is its first non-blank line."""
    non_blank_df = lines_df.select("file_path", "line_no", "line").filter(
        ~is_blank("line")
    )
    headers_df = non_blank_df.groupBy("file_path").agg(
        F.min("line_no").alias("line_no")
    )
    return join_summary(non_blank_df, headers_df, ["file_path", "line_no"], "left_anti")


def parse_csv_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``line`` and add its fields as string columns by position. Empty and missing fields are null.

    The non-character U+FFFF is replaced with U+FFFD, as ``from_csv`` would truncate the record there and also corrupt
    the next row.
    """
    sanitized_line = F.replace("line", F.lit("\uffff"), F.lit("\ufffd"))
    return lines_df.select(
        "*",
        expand_struct(
            F.from_csv(sanitized_line, string_schema(columns).toDDL(), DIALECT)
        ),
    )


def cell_count(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quoted fields."""
    stripped_line = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    return (
        F.octet_length(stripped_line)
        - F.octet_length(F.replace(stripped_line, F.lit(",")))
        + 1
    )
