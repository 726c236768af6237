"""Answer open-ended questions with retrieval-augmented generation (RAG) over stored documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import concat_ordered
from millrace.functions.json_text import utf8_text
from millrace.functions.prompts import Prompt, render_template
from millrace.functions.text import is_blank
from millrace.models.chat import ChatClient, call_status
from millrace.operators.nearest import nearest_documents
from millrace.workspace import materialize

OBJECT_KEY = ("bucket_name", "object_key")

QUESTION_TEMPLATE = (
    "Answer from these documents only, and say so if they do not hold the answer.\n\n"
    "{context_text}\n\nQuestion: {question}"
)


def answer_open_questions(
    questions: DataFrame, objects: DataFrame, client: ChatClient, top_k: int = 5
) -> DataFrame:
    """Return each question's ``answer`` and the ``sources`` included in full in its ``prompt``, most similar first.

    Only valid UTF-8 objects are used as sources. ``status`` is ``ok``, ``cut`` (truncated) or ``failed`` for questions
    sent to the model, and ``blank`` or ``no_context`` for skipped questions.
    """
    documents = objects.withColumn("text", utf8_text("body")).filter("text IS NOT NULL")
    queries = questions.filter(~is_blank("question")).withColumnRenamed(
        "question_id", "query_id"
    )
    # Materialize first so the planner sees that the matches are small and avoids shuffling the documents.
    matches = materialize(
        nearest_documents(queries, documents, OBJECT_KEY, top_k), "sources"
    )
    contexts = (
        documents.join(matches, list(OBJECT_KEY))
        .withColumn("source", F.concat_ws("/", *OBJECT_KEY))
        .groupBy(F.col("query_id").alias("question_id"))
        .agg(
            concat_ordered("source", "rank_no", "\n").alias("sources"),
            concat_ordered("text", "rank_no", "\n\n").alias("context_text"),
        )
    )
    model_inputs = questions.select("question_id", "question").join(
        contexts, "question_id", "left"
    )
    has_context = F.isnotnull("sources")
    model_inputs = model_inputs.withColumn(
        "prompt",
        F.when(has_context, render_template(QUESTION_TEMPLATE, model_inputs.columns)),
    )
    responses = client.ask(
        model_inputs,
        Prompt("{prompt}"),
        has_context,
        temperature=0,
        frequency_penalty=1,
        max_tokens=2048,
    )
    status = F.when(has_context | is_blank("question"), call_status()).otherwise(
        "no_context"
    )
    output_columns = ("sources", "context_text", "prompt", "answer", "error")
    return responses.select("question_id", status.alias("status"), *output_columns)
