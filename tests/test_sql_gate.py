"""Tests for validation of model-generated SQL and for text-to-SQL answers. The malicious statements are synthetic."""

import json

import pytest

from millrace.jobs.retail.queries import question_answers
from millrace.jobs.retail.questions import (
    RESULT_SUMMARY_INSTRUCTION,
    answer_questions,
    run_sql,
)
from millrace.models.chat import ChatClient
from millrace.models.stand_ins import RuleEndpoint, completion, offline_model
from millrace.plans.sql_gate import QueryValidationError, SqlValidator
from millrace.sources.folders import temporary_table
from tests.helpers import run_duckdb, make_df, records

QUESTION_COLUMNS = "question_id bigint, question string"


@pytest.fixture(scope="module")
def gate(spark):
    return SqlValidator(spark, {"orders": spark.range(100)})


@pytest.fixture(scope="module")
def secret(spark, tmp_path_factory):
    """Create a catalog table that is not on the validator's allowlist."""
    table_dir = str(tmp_path_factory.mktemp("secret") / "rows")
    spark.range(3).write.parquet(table_dir)
    with temporary_table(spark, "secret", table_dir) as table_name:
        yield {
            "qualified": table_name,
            "plain": table_name.rpartition(".")[2],
            "folder": table_dir,
        }
        assert spark.read.parquet(table_dir).count() == 3


@pytest.mark.parametrize(
    "sql",
    [
        "",
        "DROP TABLE {plain}",
        "SET spark.sql.ansi.enabled=false",
        "SELECT 1; DROP TABLE {plain}",
        "WITH t AS (SELECT 1L) INSERT INTO {plain} SELECT * FROM t",
        r"WITH t AS (SELECT length(r'\')) INSERT INTO {plain} SELECT * FROM t --'",
        "FROM orders INSERT INTO {plain} SELECT id",
        "SELECT * FROM {plain}",
        "SELECT * FROM {qualified}",
        "SELECT * FROM default.orders",
        "SELECT * FROM parquet.`{folder}`",
        "SELECT * FROM IDENTIFIER('{plain}')",
        "SELECT * FROM IDENTIFIER(lower('{plain}'))",
        "SELECT (SELECT max(id) FROM {plain})",
        "SELECT * FROM orders WHERE id IN (TABLE {plain})",
        "SELECT 1L) UNION (SELECT * FROM {plain}",
        "WITH {plain} AS (SELECT * FROM {plain}) SELECT * FROM {plain}",
        "SELECT CASE WHEN EXISTS (SELECT * FROM {plain}) THEN 1 END",
        "SELECT * FROM orders, LATERAL (SELECT * FROM {plain})",
        "SELECT count(*) FROM orders GROUP BY ROLLUP (id + (SELECT max(id) FROM {plain}))",
        "SELECT * FROM orders a JOIN orders b ON a.id = (SELECT max(id) FROM {plain})",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.name')",
        "SELECT `Try_Reflect` ('java.lang.System', 'getProperty', 'user.name')",
        "SELECT "
        + "1, " * 40
        + "java_method('java.lang.System', 'getProperty', 'user.name')",
        "SELECT IDENTIFIER(lower('REFLECT'))('java.lang.System', 'getProperty', 'user.name')",
        "SELECT * FROM VALUES (reflect('java.lang.System', 'getProperty', 'user.name'))",
        "SELECT max(id) OVER w FROM orders WINDOW w AS (ORDER BY (SELECT max(id) FROM {plain}))",
        "SELECT TRANSFORM(id) USING 'cat' FROM orders",
        "SELECT '${{env:HOME}}'",
        "SELECT * FROM range(10)",
        "SELECT nothing FROM orders",
        "SELECT * FROM nowhere",
    ],
)
def test_rejects_unsafe_or_invalid_sql(gate, secret, sql):
    with pytest.raises(QueryValidationError):
        gate.query(sql.format(**secret))


def test_rejects_session_and_global_temp_views(spark, gate):
    spark.range(1).createOrReplaceTempView("private_view")
    spark.sql("VALUES (1)").createOrReplaceGlobalTempView("private_view")
    for sql in ("SELECT * FROM private_view", "SELECT * FROM global_temp.private_view"):
        with pytest.raises(QueryValidationError):
            gate.query(sql)


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        ("select count(*) from ORDERS; -- done", [(100,)]),
        (
            "WITH t AS (SELECT id FROM orders) SELECT id FROM t WHERE id > 97 ORDER BY id DESC",
            [(99,), (98,)],
        ),
        (
            "SELECT count(*) FROM orders JOIN VALUES (1), (2) v(id) USING (id) WHERE id IN (TABLE orders)",
            [(2,)],
        ),
        (
            "SELECT 'drop; {it}' AS last_update FROM orders LIMIT 1 /* delete */",
            [("drop; {it}",)],
        ),
    ],
)
def test_accepts_read_only_queries_on_allowed_tables(gate, sql, expected):
    assert records(gate.query(sql)) == expected


def test_describes_tables_and_includes_sql_on_request(gate):
    assert gate.describe() == "orders(id bigint)"
    assert records(run_sql(gate, "SELECT 1", show_sql=True)) == [(1, "SELECT 1")]


def test_reports_status_per_question(spark, gate, tmp_path):
    def echo_question(prompt: str) -> str:
        return (
            "worded"
            if prompt.startswith(RESULT_SUMMARY_INSTRUCTION)
            else prompt.partition("Question: ")[2]
        )

    expected = {
        "SELECT max(id) AS top FROM orders": ("ok", 1),
        "SELECT id FROM orders WHERE id < 0": ("ok", 0),
        "SELECT id FROM orders": ("ok", 100),
        "SELECT 1 / (id - id) FROM orders": ("failed", None),
        "SELECT * FROM customers": ("refused", None),
        "DELETE FROM orders": ("refused", None),
        " ": ("blank", None),
    }
    questions_df = make_df(spark, list(enumerate(expected)), QUESTION_COLUMNS)
    client = ChatClient.scratch(
        spark, offline_model("repeat", RuleEndpoint(echo_question))
    )
    answers = {
        row.question: row
        for row in answer_questions(questions_df, gate, str(tmp_path), client).collect()
    }
    assert {
        question: (row.status, row.result_rows) for question, row in answers.items()
    } == expected
    for row in answers.values():
        assert (row.answer is not None, row.error is not None) == (
            row.status == "ok",
            row.status in ("failed", "refused"),
        )
    assert len(answers["SELECT id FROM orders"].result.splitlines()) == 100


@pytest.mark.parametrize(("part_rows", "parts"), [(200, 1), (50, 3)])
def test_chunked_result_is_complete_and_ordered(spark, tmp_path, part_rows, parts):
    def respond(prompt: str) -> str:
        return (
            prompt.partition(":\n")[2]
            if prompt.startswith(RESULT_SUMMARY_INSTRUCTION)
            else "SELECT id FROM t ORDER BY id DESC"
        )

    client = ChatClient.scratch(spark, offline_model("fixed", RuleEndpoint(respond)))
    questions_df = make_df(spark, [(1, "All?")], QUESTION_COLUMNS)
    validator = SqlValidator(spark, {"t": spark.range(117)})
    answers = (
        answer_questions(questions_df, validator, str(tmp_path), client, part_rows)
        .orderBy("part_no")
        .collect()
    )
    assert [(row.status, row.result_rows, row.part_no) for row in answers] == [
        ("ok", 117, n + 1) for n in range(parts)
    ]
    assert [
        json.loads(line)["id"] for row in answers for line in row.answer.splitlines()
    ] == list(range(116, -1, -1))


def test_truncated_sql_is_not_executed(spark, gate, tmp_path):
    truncating_model = offline_model(
        "cut", lambda body: completion("m", "SELECT id FROM orders", "length")
    )
    client = ChatClient.scratch(spark, truncating_model)
    answer = answer_questions(
        make_df(spark, [(1, "Some?")], QUESTION_COLUMNS), gate, str(tmp_path), client
    ).first()
    assert (answer.status, answer.result) == ("failed", None)


def test_retail_answers_match_duckdb(spark, data_dir):
    answers = question_answers(spark, data_dir).collect()
    assert (
        len(answers)
        == run_duckdb(
            "SELECT * FROM questions WHERE subject = 'retail'", data_dir
        ).num_rows
    )
    for row in answers:
        question = (row.question or "").strip()
        assert row.status == (
            "declined" if "remove" in question else "ok" if question else "blank"
        )
        if row.status == "ok":
            expected = records(
                run_duckdb(row.sql_text.replace("TIMESTAMP_NTZ", "TIMESTAMP"), data_dir)
            )
            actual = [
                tuple(json.loads(line).values()) for line in row.result.splitlines()
            ]
            assert [values[:-1] for values in actual] == [
                values[:-1] for values in expected
            ]
            assert [values[-1] for values in actual] == pytest.approx(
                [float(values[-1]) for values in expected], abs=0.011
            )


def test_supported_question_patterns_match_hand_computed_results(spark, tmp_path):
    orders = [
        (1, 1, 100.0, "1995-01-01"),
        (2, 1, 50.0, "1995-12-31"),
        (3, 2, 400.0, "1996-01-01"),
    ]
    orders += [(4, 3, 10.0, "1997-12-31"), (5, 2, 20.0, "1998-01-01")]
    line_items = [
        (1, 100.0, 0.5, "R"),
        (2, 30.0, 0.0, "N"),
        (2, 20.0, 0.0, "N"),
        (2, 5.0, 0.0, "A"),
        (3, 400.0, 0.25, "R"),
    ]
    tables = {
        "orders": make_df(
            spark,
            orders,
            "o_orderkey int, o_custkey int, o_totalprice double, day string",
        ).selectExpr("*", "CAST(day AS timestamp_ntz) AS o_orderdate"),
        "lineitem": make_df(
            spark,
            line_items,
            "l_orderkey int, l_extendedprice double, l_discount double, l_returnflag string",
        ),
        "customer": make_df(
            spark,
            [(1, "A", 1, "CARS"), (2, "B", 2, "CARS"), (3, "C", 2, "TOYS")],
            "c_custkey int, c_name string, c_nationkey int, c_mktsegment string",
        ),
        "nation": make_df(
            spark,
            [(1, "PERU", 1), (2, "JAPAN", 2)],
            "n_nationkey int, n_name string, n_regionkey int",
        ),
        "region": make_df(
            spark, [(1, "AMERICA"), (2, "ASIA")], "r_regionkey int, r_name string"
        ),
    }
    expected = {
        "How many orders came in during 1995?": [(2,)],
        "How many orders were placed between 1995 and 1997?": [(4,)],
        "number of orders before 1996": [(2,)],
        "How many orders came in after 1996?": [(2,)],
        " HOW MANY  customers ordered since 1996": [(2,)],
        "What was the total revenue in 1995?": [(105,)],
        "What share of order lines came back in 1995?": [(25,)],
        "average order value per market segment, 1995": [("CARS", 75)],
        "Number of orders per year": [(1995, 2), (1996, 1), (1997, 1), (1998, 1)],
        "Which region brought the most revenue?": [("ASIA", 300)],
        "Which nation brought the least revenue?": [("PERU", 105)],
        "Which segments placed the fewest orders?": [("TOYS", 1), ("CARS", 4)],
        "Name the two customers who spent least.": [(3, "C", 10), (1, "A", 150)],
        "the 20 customers who spent most": [(2, "B", 420), (1, "A", 150), (3, "C", 10)],
        "Which region brought the most revenue in 2020?": [],
        "How many orders came from Germany in 1997?": None,
        "How many orders came in during March 1995?": None,
        "How many orders came in during 1995 and 1997?": None,
        "Please remove every order older than 1995.": None,
    }
    questions_df = make_df(spark, list(enumerate(expected)), QUESTION_COLUMNS)
    answers_df = answer_questions(
        questions_df, SqlValidator(spark, tables), str(tmp_path)
    )
    answers = {row.question: row for row in answers_df.collect()}
    for question, expected_rows in expected.items():
        assert answers[question].status == (
            "declined" if expected_rows is None else "ok"
        ), question
        json_lines = (answers[question].result or "").splitlines()
        assert [tuple(json.loads(line).values()) for line in json_lines] == (
            expected_rows or []
        ), question
    assert (
        answers["Which region brought the most revenue?"].answer
        == "The region is ASIA and the revenue is 300.00."
    )
