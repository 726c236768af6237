"""Answer business questions: generate SQL, validate and run it in Spark, and summarize the result."""

import warnings
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import sql_text
from millrace.functions.aggregates import concat_ordered
from millrace.functions.json_text import to_json_object
from millrace.functions.prompts import Prompt, escape_template
from millrace.functions.text import is_blank
from millrace.jobs.retail import forms
from millrace.models.chat import ChatClient, call_status
from millrace.operators.bucketing import co_bucket_tables
from millrace.operators.ordered import with_rank
from millrace.operators.reports import create_report_df
from millrace.plans.sql_gate import QueryValidationError, SqlValidator, summarize_error
from millrace.sources import paths
from millrace.sources.folders import land
from millrace.workspace import materialize, unique_name

SQL_GENERATION_INSTRUCTION = "Write one Spark SQL query that answers the question."
RESULT_SUMMARY_INSTRUCTION = "Answer the question in plain words from these rows of the query's result, one JSON object per line."

MAX_CONCURRENT_QUERIES = 8

# Number of statements fetched to the driver per batch for planning.
STATEMENTS_PER_FETCH = 512

# Join keys for the two large tables.
ORDER_KEYS = {"orders": "o_orderkey", "lineitem": "l_orderkey"}


def run_sql(gate: SqlValidator, sql: str, show_sql: bool = False) -> DataFrame:
    """Validate a query and return its full result. If ``show_sql`` is set, add the statement as ``sql_text``."""
    result = gate.query(sql)
    return result.withColumn("sql_text", F.lit(sql)) if show_sql else result


def answer_questions(
    questions: DataFrame,
    gate: SqlValidator,
    results_folder: str,
    client: ChatClient | None = None,
    rows_per_part: int = 200,
) -> DataFrame:
    """Return each question with its ``sql_text``, full ``result`` and natural-language ``answer``, or an ``error``.

    A chat model generates the SQL and the answer. Without a ``client``, only questions matching a pattern in ``forms``
    are answered and the rest are ``declined``. Otherwise ``status`` is ``ok``, ``blank``, ``failed``, or ``refused``
    for anything other than a single read-only query on the validator's tables. Each distinct statement runs once, and
    a failure does not affect the others. Results are split into parts of up to ``rows_per_part`` rows, with one output
    row per part, numbered by ``part_no``.
    """
    generated = _with_generated_sql(
        questions.select("question_id", "question"), gate, client
    )
    validated = sql_text.validate_statements(materialize(generated, "statements"))
    validated = validated.withColumn(
        "statement_id", F.concat(F.lit("s"), F.sha2("statement", 256))
    )
    valid_statements = (
        validated.filter("verdict = 'ok'")
        .select("statement_id", "statement")
        .distinct()
    )
    bucketed_validator = _with_bucketed_tables(
        gate, valid_statements, all_columns=client is not None
    )
    outcomes, rows = _execute_statements(
        bucketed_validator,
        valid_statements,
        f"{results_folder.rstrip('/')}/{unique_name('run')}",
    )

    part_no = F.ceil(F.col("row_no") / rows_per_part).alias("part_no")
    parts = rows.groupBy("statement_id", part_no).agg(
        concat_ordered("line", "row_no", "\n").alias("result")
    )
    row_counts = rows.groupBy("statement_id").agg(F.count("*").alias("result_rows"))
    results = parts.join(row_counts, "statement_id")
    question_results = validated.join(outcomes, "statement_id", "left").join(
        results, "statement_id", "left"
    )
    empty_defaults = {"result": "", "result_rows": 0, "part_no": 1}
    succeeded = F.col("outcome") == "ok"
    question_results = question_results.withColumns(
        {
            name: F.when(succeeded, F.coalesce(name, F.lit(value)))
            for name, value in empty_defaults.items()
        }
    )

    status = (
        F.when(is_blank("question"), "blank")
        .when(F.isnotnull("writing_error") | F.isnotnull("wording_error"), "failed")
        .when(F.isnull("statement"), "declined")
        .otherwise(F.coalesce("outcome", F.lit("refused")))
    )
    rejection_reason = F.when(
        status == "declined", "The question was not wholly understood."
    ).when(
        status == "refused",
        F.concat(F.lit("The statement was turned away as: "), "verdict"),
    )
    return _with_answer(question_results, client).select(
        "question_id",
        "question",
        status.alias("status"),
        F.col("statement").alias("sql_text"),
        *("result_rows", "part_no", "result", "answer"),
        F.lit(client.model.name if client else "known forms").alias("written_by"),
        F.coalesce(
            "writing_error", "query_error", "wording_error", rejection_reason
        ).alias("error"),
    )


def _call_error_message() -> Column:
    return F.coalesce(
        "error", F.when(call_status() == "cut", "The model's reply was cut short.")
    )


def _with_generated_sql(
    questions: DataFrame, gate: SqlValidator, client: ChatClient | None
) -> DataFrame:
    """Generate SQL for each question. Truncated SQL is discarded, as it may be valid but answer a different question."""
    if client is None:
        return forms.with_sql_statement(questions).withColumn(
            "writing_error", F.lit(None).cast("string")
        )
    tables = escape_template(gate.describe())
    prompt = Prompt(
        f"{SQL_GENERATION_INSTRUCTION}\nQuestion: {{question}}",
        system=f"You may read only these tables:\n{tables}",
    )
    statement = F.when(call_status() == "ok", sql_text.statement_in(F.col("answer")))
    replies = client.ask(questions, prompt, only=~is_blank("question"), temperature=0)
    return replies.select(
        *questions.columns,
        statement.alias("statement"),
        _call_error_message().alias("writing_error"),
    )


def _with_answer(results: DataFrame, client: ChatClient | None) -> DataFrame:
    if client is None:
        return results.withColumns(
            {
                "answer": forms.format_as_sentences(F.col("result")),
                "wording_error": F.lit(None),
            }
        )
    prompt = Prompt(
        RESULT_SUMMARY_INSTRUCTION
        + "\nQuestion: {question}\nRows in all: {result_rows}\nPart {part_no}:\n{result}"
    )
    summaries = client.ask(results, prompt, only=F.isnotnull("result"), temperature=0)
    return summaries.withColumn("wording_error", _call_error_message())


def _with_bucketed_tables(
    gate: SqlValidator, statements: DataFrame, all_columns: bool
) -> SqlValidator:
    """Return a validator with ``orders`` and ``lineitem`` co-bucketed, if worthwhile, to avoid a shuffle per join.

    Rule-based SQL names every column it reads. Model-generated SQL may use ``SELECT *``, so it needs ``all_columns``.
    """
    if not all(
        name in gate.tables and key in gate.tables[name].columns
        for name, key in ORDER_KEYS.items()
    ):
        return gate
    columns = [column for name in ORDER_KEYS for column in gate.tables[name].columns]
    sql = F.lower("statement")
    has_join = (
        sql.contains(ORDER_KEYS["orders"]) & sql.contains(ORDER_KEYS["lineitem"])
    ).cast("int")
    # Count the joins that would shuffle each column; null if no statement references it.
    shuffle_counts = statements.agg(
        *(F.sum(F.when(sql.contains(column.lower()), has_join)) for column in columns)
    ).first()
    unused_columns = (
        []
        if all_columns
        else [column for column, count in zip(columns, shuffle_counts) if count is None]
    )
    # Bucketing moves each column twice (one shuffle, one write), so it is not worth it for only a few joins.
    if sum(filter(None, shuffle_counts)) <= 2 * (len(columns) - len(unused_columns)):
        return gate
    try:
        bucketed_tables = co_bucket_tables(
            {name: gate.tables[name].drop(*unused_columns) for name in ORDER_KEYS},
            ORDER_KEYS,
        )
    except (PySparkException, Py4JJavaError) as error:
        # An unreadable table must fail only the statements that read it.
        warnings.warn(
            f"Orders and their lines could not be bucketed: {summarize_error(error)}",
            stacklevel=3,
        )
        return gate
    return SqlValidator(gate.spark, gate.tables | bucketed_tables)


def _execute_statements(
    gate: SqlValidator, statements: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Run the statements and return their outcomes and numbered result rows. Results never pass through the driver."""
    spark = gate.spark
    outcome_schema = "statement_id string, outcome string, query_error string"
    for name in ("outcomes", "rows"):
        paths.make_folder(spark, f"{folder}/{name}")
    execute = inheritable_thread_target(spark)(
        partial(_execute_statement, gate, folder)
    )
    pending = statements.toLocalIterator()
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        while batch := list(islice(pending, STATEMENTS_PER_FETCH)):
            land(
                create_report_df(
                    spark, list(pool.map(execute, *zip(*batch))), outcome_schema
                ),
                f"{folder}/outcomes",
            )
    rows = spark.read.schema("place bigint, line string, statement_id string").parquet(
        f"{folder}/rows"
    )
    outcomes = spark.read.schema(outcome_schema).parquet(f"{folder}/outcomes")
    return outcomes, with_rank(rows, ["statement_id"], ["place"], "row_no")


def _execute_statement(
    gate: SqlValidator, folder: str, statement_id: str, sql: str
) -> tuple:
    try:
        json_lines = gate.query(sql).select(
            F.monotonically_increasing_id().alias("place"),
            to_json_object("*").alias("line"),
        )
        land(json_lines, f"{folder}/rows/statement_id={statement_id}")
        return statement_id, "ok", None
    except QueryValidationError as validation_error:
        return statement_id, "refused", str(validation_error)
    except (PySparkException, Py4JJavaError) as error:
        return statement_id, "failed", summarize_error(error)
