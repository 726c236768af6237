"""Answer questions about an invoice's shipping method, using only that invoice as context."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import build_labelled_line_pattern
from millrace.functions.prompts import Prompt
from millrace.functions.text import trim_whitespace, trimmed_or_null
from millrace.jobs.invoices.reading import decode_invoices
from millrace.models.chat import ChatClient, call_status
from millrace.models.stand_ins import RuleEndpoint, offline_model
from millrace.operators.joins import join_summary

NOT_STATED = "NOT STATED"

SHIPPING_PROMPT = Prompt(
    system=f"Answer from the document only. Give the shipping method and nothing else, or {NOT_STATED} if it has none.",
    user="Question: {question}\n\nDocument:\n{text}",
)


def retrieve_invoices(questions: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the ``invoice_number`` each question mentions, and the ``source_key`` and ``text`` of its latest revision.

    Uses an exact join rather than embedding search, since invoices look alike and their numbers may differ by a digit.
    """
    keyed_questions = questions.withColumn(
        "invoice_number", F.regexp_substr("question", F.lit("[0-9]{5,}"))
    )
    text_without_bom = F.regexp_replace("text", r"\A﻿", "")
    invoice_numbers = F.regexp_extract_all(
        text_without_bom, F.lit(build_labelled_line_pattern("Invoice number")), 1
    )
    latest_revision = F.max(F.struct("modified_at", "object_key", "text"))
    sources = (
        decode_invoices(objects)
        .withColumn("stated_number", F.explode(invoice_numbers))
        .withColumn("invoice_number", trim_whitespace("stated_number"))
        .groupBy("invoice_number")
        .agg(
            latest_revision["object_key"].alias("source_key"),
            latest_revision["text"].alias("text"),
        )
        # Spark pushes this semi join below the aggregation when the questions are small enough to broadcast.
        .join(keyed_questions, "invoice_number", "left_semi")
    )
    return join_summary(keyed_questions, sources, ["invoice_number"], "left")


def answer_shipping_questions(
    questions: DataFrame, objects: DataFrame, client: ChatClient
) -> DataFrame:
    """Return each question's ``answer`` and source document. The model call is skipped if no document matches."""
    retrieved = retrieve_invoices(questions.select("question_id", "question"), objects)
    responses = client.ask(
        retrieved,
        SHIPPING_PROMPT,
        only=F.isnotnull("source_key"),
        temperature=0,
        max_tokens=2048,
    )
    answer = F.nullif(trimmed_or_null("answer"), F.lit(NOT_STATED))
    output_columns = answer.alias("answer"), call_status().alias("status"), "error"
    return responses.select(
        "question_id", "invoice_number", "source_key", *output_columns
    )


def quote_shipping_method(prompt: str) -> str:
    """Extract the first ``Shipping method:`` value from the prompt's document as the offline stub model's answer."""
    document = prompt.partition("\n\nDocument:\n")[2]
    match = re.search(
        r"^[ \t\r]*Shipping method:(.*)", document, re.IGNORECASE | re.MULTILINE
    )
    return match and match[1].strip() or NOT_STATED


INVOICE_READER = offline_model("invoice-reader", RuleEndpoint(quote_shipping_method))
