"""The 27 fields of a flow record.

A file's header has only 20 names, so cells bind by position. Unsigned 64-bit fields are ``decimal(20,0)``: as
``bigint``, half of their range would silently turn into nulls.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.cells import to_integer
from millrace.sources.lines import filter_data_lines, parse_csv_lines

BIT = 1
UINT8 = 2**8 - 1
UINT16 = 2**16 - 1
UINT64 = 2**64 - 1


class Field(NamedTuple):
    """A field and, for a number, its greatest legal value."""

    name: str
    limit: int | None = None

    @property
    def data_type(self) -> str:
        """The type that the field is stored as."""
        if self.limit is None:
            return "string"
        return "decimal(20,0)" if self.limit == UINT64 else "int"

    def from_cell(self) -> Column:
        """The field's value, read from the text column of its name. An unreadable number is null."""
        cell = F.col(self.name)
        return (
            cell
            if self.limit is None
            else to_integer(cell, self.data_type).alias(self.name)
        )

    def in_range(self) -> str:
        """The SQL condition that the typed number is legal."""
        return f"{self.name} BETWEEN 0 AND {self.limit}"


# The fields of a flow record, in the order of its cells.
FIELDS = (
    Field("timestamp"),
    Field("id_uint16", UINT16),
    Field("id_string"),
    Field("ip_string1"),
    Field("port_uint16", UINT16),
    Field("ip_string2"),
    Field("port_uint16_2", UINT16),
    Field("num_uint16_1", UINT16),
    Field("num_uint16_2", UINT16),
    Field("num_uint16_3", UINT16),
    Field("num_uint16_4", UINT16),
    Field("data_string1"),
    Field("data_string2"),
    Field("numeric_uint16", UINT16),
    Field("time_usec_uint64", UINT64),
    Field("timestamp_uint64", UINT64),
    Field("flags_uint16", UINT16),
    Field("one_or_zero_uint8", BIT),
    Field("response_code_uint16", UINT16),
    Field("data_string3"),
    Field("numeric_uint8", UINT8),
    Field("data_length_bytes_uint16", UINT16),
    Field("numeric_uint16_2", UINT16),
    Field("time_seconds_uint16", UINT16),
    Field("data_string4"),
    Field("one_or_zero_uint8_2", BIT),
    Field("flag_uint16", UINT16),
)
FIELDS_BY_NAME = {field.name: field for field in FIELDS}
FIELD_NAMES = tuple(FIELDS_BY_NAME)
NUMERIC_FIELDS = tuple(field for field in FIELDS if field.limit)
FLOW_SCHEMA = ", ".join(f"{field.name} {field.data_type}" for field in FIELDS)


def cast_fields(cells: DataFrame, *leading: Column | str) -> DataFrame:
    """The ``leading`` columns and the 27 typed fields, from text cells."""
    return cells.select(*leading, *(field.from_cell() for field in FIELDS))


def parse_flow_lines(lines: DataFrame) -> DataFrame:
    """The records in a table of file lines, with their 27 cells as text."""
    return parse_csv_lines(filter_data_lines(lines), FIELD_NAMES)
