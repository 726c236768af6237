"""Retail queries over the order tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.retail import aggregates
from millrace.jobs.retail.questions import answer_questions, run_sql
from millrace.models.chat import ChatClient
from millrace.models.endpoints import ChatModel
from millrace.operators.periods import split_at_days
from millrace.plans.sql_gate import SqlValidator
from millrace.sources.folders import read_table, table_path, temporary_table
from millrace.tables.warehouse import Warehouse, scratch_table
from millrace.workspace import scratch_folder

RETAIL_TABLES = ("lineitem", "orders", "customer", "part", "nation", "region")

REVENUE_BY_REGION_TYPE_AND_YEAR = """
    SELECT r_name AS region_name, p_type AS part_type, year(o_orderdate) AS order_year,
           sum(line_count) AS line_count, count(*) AS order_count, coalesce(sum(revenue), 0) AS revenue
    FROM (
        SELECT l_orderkey, p_type, count(*) AS line_count,
               sum(l_extendedprice * (1 - l_discount))
                   FILTER (WHERE greatest(abs(l_extendedprice), abs(l_discount)) < double('inf')) AS revenue
        FROM lineitem JOIN part ON p_partkey = l_partkey
        GROUP BY l_orderkey, p_type
    )
    JOIN orders ON o_orderkey = l_orderkey
    JOIN (
        SELECT c_custkey, r_name
        FROM customer JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey
    ) ON c_custkey = o_custkey
    GROUP BY ALL
"""


def create_retail_sql_validator(spark: SparkSession, data_dir: str) -> SqlValidator:
    """Create a validator that restricts SQL to reading the retail tables."""
    return SqlValidator(
        spark, {name: read_table(spark, data_dir, name) for name in RETAIL_TABLES}
    )


def sql_answer(
    spark: SparkSession,
    data_dir: str,
    sql: str = REVENUE_BY_REGION_TYPE_AND_YEAR,
    show_sql: bool = False,
) -> DataFrame:
    """Validate and run a query on the retail tables. Defaults to revenue by region, product type and year."""
    return run_sql(create_retail_sql_validator(spark, data_dir), sql, show_sql)


def question_answers(
    spark: SparkSession, data_dir: str, model: ChatModel | None = None
) -> DataFrame:
    """Answer retail questions in natural language, with their SQL. Without a model, only known patterns are handled."""
    questions = read_table(spark, data_dir, "questions").filter("subject = 'retail'")
    client = model and ChatClient.scratch(spark, model)
    return answer_questions(
        questions,
        create_retail_sql_validator(spark, data_dir),
        scratch_folder(spark, "results"),
        client,
    )


def cached_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order aggregates by status and priority from a cached catalog table that each run overwrites."""
    summary = aggregates.aggregate_orders_by_status(
        read_table(spark, data_dir, "orders")
    )
    return aggregates.save_and_cache_table(
        summary, "millrace_orders_by_status", scratch_folder(spark, "aggregate")
    )


def refreshed_customer_totals(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2001-01-01"
) -> DataFrame:
    """Build customer totals from orders before ``cutoff_date``, then merge in the newer orders incrementally."""
    totals = aggregates.CustomerTotals(scratch_table(spark, "customer_totals"))
    for batch_id, orders in enumerate(
        split_at_days(
            read_table(spark, data_dir, "orders"), "o_orderdate", [cutoff_date]
        )
    ):
        totals.refresh(orders, batch_id)
    return totals.read()
