"""Run the document jobs on the ``stored_objects`` and ``questions`` tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.invoices import reading
from millrace.jobs.invoices.answering import (
    INVOICE_READER,
    answer_shipping_questions,
    retrieve_invoices,
)
from millrace.jobs.invoices.open_questions import OBJECT_KEY, answer_open_questions
from millrace.jobs.invoices.register import load_register
from millrace.models.chat import ChatClient
from millrace.models.endpoints import ChatModel
from millrace.models.stand_ins import DIGEST_MODEL
from millrace.operators.nearest import nearest_documents
from millrace.operators.vector_index import VectorIndex
from millrace.sources.folders import read_table
from millrace.tables.warehouse import materialize_to_table, scratch_table
from millrace.workspace import scratch_folder


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_objects")


def _read_invoice_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions").filter("subject = 'invoices'")


def _read_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions").withColumnRenamed(
        "question_id", "query_id"
    )


def invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of every stored invoice."""
    return reading.parse_invoice_items(
        reading.decode_invoices(_read_objects(spark, data_dir)), "object_key"
    )


def asked_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items from the latest revision of the invoice that each question mentions."""
    retrieved = retrieve_invoices(
        _read_invoice_questions(spark, data_dir), _read_objects(spark, data_dir)
    )
    return reading.parse_invoice_items(
        retrieved, "question_id", "invoice_number", "source_key"
    )


def shipping_answers(
    spark: SparkSession, data_dir: str, model: ChatModel = INVOICE_READER
) -> DataFrame:
    """Return the answer and source document for each invoice question."""
    questions = _read_invoice_questions(spark, data_dir)
    client = ChatClient.scratch(spark, model)
    return answer_shipping_questions(
        questions, _read_objects(spark, data_dir), client
    ).drop("status", "error")


def invoice_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each invoice, with its stated total reconciled against its line items."""
    register = scratch_table(spark, "register")
    load_register(
        _read_objects(spark, data_dir), register, scratch_table(spark, "quarantine")
    )
    return register.read()


def open_answers(
    spark: SparkSession, data_dir: str, count: int = 5, model: ChatModel = DIGEST_MODEL
) -> DataFrame:
    """Answer each question from its most similar documents and return the answer, sources and prompt."""
    questions = read_table(spark, data_dir, "questions")
    client = ChatClient.scratch(spark, model)
    answers = answer_open_questions(
        questions, _read_objects(spark, data_dir), client, count
    )
    return materialize_to_table(answers, "answers").drop("error")


def nearest_objects(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the documents most similar to each question using exact nearest-neighbour search."""
    matches = nearest_documents(
        _read_search_queries(spark, data_dir),
        _read_objects(spark, data_dir),
        OBJECT_KEY,
        count,
    )
    return matches.withColumnRenamed("query_id", "question_id")


def nearest_indexed_objects(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Build and persist a vector index, then search it for the documents most similar to each question."""
    index = VectorIndex(spark, scratch_folder(spark, "vector_index")).build(
        _read_objects(spark, data_dir), OBJECT_KEY
    )
    return index.search(_read_search_queries(spark, data_dir), count).withColumnRenamed(
        "query_id", "question_id"
    )
