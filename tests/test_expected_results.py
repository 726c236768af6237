"""Compare queries that can be expressed in SQL against their DuckDB reference results."""

import pytest
from millrace.jobs.invoices import expected_sql as invoices_sql
from millrace.jobs.invoices import queries as invoices
from millrace.jobs.lifecycle import expected_sql as lifecycle_sql
from millrace.jobs.lifecycle import queries as lifecycle
from millrace.jobs.replies import queries as replies
from millrace.jobs.support import expected_sql as support_sql
from millrace.jobs.support import queries as support
from tests.helpers import assert_same, run_duckdb

# These queries also return columns with arbitrary values (IDs, timestamps, free text), which are not compared.
PARTIAL_RESULTS = {
    lifecycle.snapshot_list: lifecycle_sql.SNAPSHOT_FIGURES,
    lifecycle.replacement_history: lifecycle_sql.HISTORY_FIGURES,
    support.risk_prompts: support_sql.RISK_PROMPT_BLOCKS,
    support.styled_prompts: support_sql.FILLED_TEXTS,
    support.templated_requests: support_sql.REQUEST_STATUSES,
    support.chat_answers: support_sql.ECHOED_ANSWERS,
    support.templated_replies: support_sql.TEMPLATED_REPLIES,
    invoices.open_answers: invoices_sql.OPEN_QUESTION_CONTEXTS,
}


def name_of(query) -> str:
    return f"{query.__module__.split('.')[-2]}.{query.__name__}"


@pytest.mark.parametrize("query", PARTIAL_RESULTS, ids=name_of)
def test_deterministic_columns_match_reference_sql(spark, data_dir, query):
    expected = run_duckdb(PARTIAL_RESULTS[query], data_dir)
    assert expected.num_rows
    assert_same(query(spark, data_dir).select(*expected.column_names), expected)
