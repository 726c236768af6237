"""Build a register of the latest record per invoice, reconciling each stated total against its line items."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import utf8_text
from millrace.functions.structs import evaluate_once
from millrace.functions.text import trim_whitespace, trimmed_or_null
from millrace.jobs.invoices.reading import INVOICE_BUCKET, parse_amount
from millrace.tables.base import Table
from millrace.workspace import materialize

# Captures the last field of a line with exactly seven pipe-delimited fields.
_LINE_TOTAL_PATTERN = r"(?md)^(?:[^|\n]*+\|){6}([^|\n]*+)$"


def _extract_field(label: str) -> Column:
    """Extract the trimmed value from the first line that starts with ``label``, or null if it is blank or missing."""
    return trimmed_or_null(
        F.regexp_extract("text", rf"(?imd)^{re.escape(label)}:(.*)", 1)
    )


def _sum_line_totals() -> Column:
    def add_amount(acc: Column, raw_value: Column) -> Column:
        return (acc + F.zeroifnull(parse_amount(trim_whitespace(raw_value)))).cast(
            "decimal(24,2)"
        )

    return F.aggregate(
        F.regexp_extract_all("text", F.lit(_LINE_TOTAL_PATTERN), 1),
        F.lit(0).cast("decimal(24,2)"),
        add_amount,
    )


def parse_documents(objects: DataFrame) -> DataFrame:
    """Parse the fields of each object in the invoice bucket, setting ``reason`` for those that are rejected."""
    invoices = objects.filter(F.col("bucket_name") == INVOICE_BUCKET).select(
        "*", evaluate_once(text=utf8_text("body"))
    )
    invoice_number = _extract_field("Invoice number")
    reason = F.when(F.isnull("body"), "unreadable").when(F.isnull("text"), "not_utf8")
    return invoices.select(
        reason.when(invoice_number.isNull(), "no_invoice_number").alias("reason"),
        invoice_number.alias("invoice_number"),
        "modified_at",
        "object_key",
        _extract_field("Supplier").alias("supplier"),
        _extract_field("Bill to").alias("bill_to"),
        _extract_field("Shipping method").alias("shipping_method"),
        F.regexp_substr(_extract_field("Date"), F.lit(r"\A(?!0000)\d{4}-\d\d-\d\d\z"))
        .try_cast("date")
        .alias("invoice_date"),
        parse_amount(_extract_field("Total")).alias("stated_total"),
        _sum_line_totals().alias("items_total"),
    )


def load_register(objects: DataFrame, register: Table, quarantine: Table) -> None:
    """Overwrite ``register`` with the latest document per invoice, and ``quarantine`` with the rejected objects.

    ``document_count`` includes duplicates and revisions. Ties on ``modified_at`` go to the greatest ``object_key``.
    """
    documents = materialize(parse_documents(objects), "invoices")
    quarantine.replace(
        documents.filter("reason IS NOT NULL").select(
            "object_key", "modified_at", "reason"
        )
    )
    latest_revision = F.max(
        F.struct(*documents.drop("reason", "invoice_number").columns)
    )
    by_invoice = documents.filter("reason IS NULL").groupBy("invoice_number")
    latest_invoices = by_invoice.agg(
        F.count("*").alias("document_count"), latest_revision.alias("newest")
    ).selectExpr(
        "invoice_number",
        "newest.object_key AS source_key",
        "document_count",
        "newest.*",
        "newest.stated_total <=> newest.items_total AS totals_agree",
    )
    register.replace(latest_invoices.drop("modified_at", "object_key"))
