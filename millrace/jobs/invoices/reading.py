"""Decode and parse plain-text invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import utf8_text
from millrace.functions.structs import evaluate_once
from millrace.functions.text import trimmed_or_null

INVOICE_BUCKET = "invoices"

# A line item has exactly seven pipe-delimited fields. The third, the quantity, must be an unsigned integer.
_CELL_PATTERN = r"[^|\n]*+"
_ITEM_LINE_PATTERN = rf"(?md)^{_CELL_PATTERN}\|{_CELL_PATTERN}\|[ \t\r]*+[0-9]{{1,9}}+[ \t\r]*+(?:\|{_CELL_PATTERN}){{4}}$"
_PRICE_PATTERN = r"\A[0-9]{1,12}(?:\.[0-9]{1,2})?\z"


def decode_invoices(objects: DataFrame) -> DataFrame:
    """Return ``object_key``, ``modified_at`` and the decoded ``text`` of each invoice that is valid UTF-8."""
    invoices = objects.filter(F.col("bucket_name") == INVOICE_BUCKET)
    return invoices.select(
        "object_key", "modified_at", evaluate_once(text=utf8_text("body"))
    ).filter("text IS NOT NULL")


def parse_invoice_items(invoices: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``text`` into one row per line item, numbered in order. Unparseable prices are null, not recomputed."""
    item_lines = F.regexp_extract_all("text", F.lit(_ITEM_LINE_PATTERN), 0)
    lines = invoices.select(
        *passthrough_columns, F.posexplode(item_lines).alias("place", "line")
    )
    item, description, quantity, unit, unit_price, rebate, line_total = (
        trimmed_or_null(F.col("cells")[index]) for index in range(7)
    )
    return lines.withColumn("cells", F.split("line", r"\|")).select(
        *passthrough_columns,
        (F.col("place") + 1).alias("item_no"),
        item.alias("item"),
        description.alias("description"),
        quantity.cast("int").alias("quantity"),
        unit.alias("unit"),
        parse_amount(unit_price).alias("unit_price"),
        rebate.alias("rebate"),
        parse_amount(line_total).alias("line_total"),
    )


def parse_amount(raw_value: Column) -> Column:
    """Parse an amount with up to 12 integer digits and 2 decimal places, ignoring commas. Other input yields null."""
    return F.regexp_substr(
        F.replace(raw_value, F.lit(",")), F.lit(_PRICE_PATTERN)
    ).cast("decimal(14,2)")
