"""Tests that bucketing lets queries on the same large join share one shuffle without changing their results."""

import json

import pytest

from millrace.jobs.retail.questions import RESULT_SUMMARY_INSTRUCTION, answer_questions
from millrace.models.chat import ChatClient
from millrace.models.stand_ins import RuleEndpoint, offline_model
from millrace.operators.bucketing import co_bucket_tables
from millrace.plans.sql_gate import SqlValidator
from tests.helpers import row_multiset, make_df, get_physical_plan, settings

LINES = 40_000
ORDER_KEYS = {"orders": "o_orderkey", "lineitem": "l_orderkey"}


@pytest.fixture(autouse=True)
def too_large_to_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def tables(spark):
    """Build eight years of orders with 5,000 line items per year. Return rates are 100% in odd years and 0% in even."""
    order_date = "make_timestamp_ntz(1990 + id % 8, 6, 1, 0, 0, 0) AS o_orderdate"
    return {
        "orders": spark.range(800).selectExpr("id AS o_orderkey", order_date),
        "lineitem": spark.range(LINES).selectExpr(
            "id % 800 AS l_orderkey",
            "if(id % 2 = 1, 'R', 'N') AS l_returnflag",
            "id AS l_partkey",
        ),
    }


def ask(spark, tables, folder, questions, client=None):
    questions_df = make_df(
        spark, list(enumerate(questions)), "question_id bigint, question string"
    )
    answers = sorted(
        answer_questions(
            questions_df, SqlValidator(spark, tables), str(folder), client
        ).collect()
    )
    return [
        json.loads(row.result) if row.status == "ok" else row.status for row in answers
    ]


def make_return_questions(years):
    return [f"What share of order lines came back in {year}?" for year in years]


def test_lineitem_is_not_rescanned_for_each_question(spark, tables, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tables["lineitem"] = tables["lineitem"].mapInArrow(
        count_rows, tables["lineitem"].schema
    )
    answers = ask(spark, tables, tmp_path, make_return_questions(range(1990, 1998)))
    assert answers == [{"percent_returned": percent} for percent in (0, 100) * 4]
    assert LINES <= rows_read.value <= 2 * LINES


def test_columns_are_not_pruned_for_model_generated_select_star(
    spark, tables, tmp_path
):
    # Stub model that echoes each question back as the generated SQL.
    def echo_sql(prompt: str) -> str:
        return (
            "worded"
            if prompt.startswith(RESULT_SUMMARY_INSTRUCTION)
            else prompt.partition("Question: ")[2]
        )

    join_sql = "SELECT * FROM lineitem LEFT SEMI JOIN orders ON o_orderkey = l_orderkey"
    statements = [f"{join_sql} ORDER BY 3 LIMIT 1 OFFSET {n}" for n in range(6)]
    client = ChatClient.scratch(spark, offline_model("repeat", RuleEndpoint(echo_sql)))
    assert ask(spark, tables, tmp_path, statements, client) == [
        {"l_orderkey": n, "l_returnflag": "NR"[n % 2], "l_partkey": n} for n in range(6)
    ]


def test_lineitem_read_error_fails_only_dependent_questions(spark, tables, tmp_path):
    tables["lineitem"] = tables["lineitem"].selectExpr(
        "l_orderkey", "string(raise_error('broken')) AS l_returnflag"
    )
    with pytest.warns(UserWarning, match="could not be bucketed"):
        answers = ask(
            spark,
            tables,
            tmp_path,
            ["How many orders came in?", *make_return_questions(range(1990, 1993))],
        )
    assert answers == [{"number_of_orders": 800}, "failed", "failed", "failed"]


def test_bucketed_tables_preserve_rows_and_join_without_shuffle(spark):
    tables = {
        "orders": make_df(spark, [(1,), (1,), (2,), (None,)], "o_orderkey bigint"),
        "lineitem": make_df(
            spark,
            [(1, "a"), (1, "a"), (3, None), (None, "b")],
            "l_orderkey bigint, l_comment string",
        ),
    }
    catalog_before = spark.catalog.listTables()
    bucketed = co_bucket_tables(tables, ORDER_KEYS)
    assert spark.catalog.listTables() == catalog_before
    assert {name: row_multiset(df) for name, df in bucketed.items()} == {
        name: row_multiset(df) for name, df in tables.items()
    }
    joined_df = SqlValidator(spark, bucketed).query(
        "SELECT * FROM orders JOIN lineitem ON l_orderkey = o_orderkey"
    )
    assert "Exchange" not in get_physical_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset([(1, 1, "a")] * 4)


def test_bucket_count_scales_with_row_count(spark, tables):
    assert (
        len(
            co_bucket_tables(tables, ORDER_KEYS, rows_per_bucket=LINES // 20)[
                "lineitem"
            ].inputFiles()
        )
        >= 20
    )


def test_skips_bucketing_for_skewed_join_key(tables):
    tables["lineitem"] = tables["lineitem"].selectExpr(
        "if(l_partkey % 3 = 0, 0, l_orderkey) AS l_orderkey"
    )
    assert (
        co_bucket_tables(tables, ORDER_KEYS, rows_per_bucket=1_000)["lineitem"]
        is tables["lineitem"]
    )
