"""Test each operator's physical plans, including those of materialized intermediate results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from millrace.llm import queries
from millrace.sources.folders import read_table
from tests.helpers import get_physical_plan, settings


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that captures all of a query's plans as text, with auto-broadcast off to mimic large tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def capture_plans(query) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            final_plan = get_physical_plan(query(spark, small_dir))
        return "\n".join([*plans, final_plan])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return capture_plans


def count_text_shuffles(plans: str) -> int:
    return len(re.findall(r"\) Exchange\nInput.*\b(?:text|words|segment)#", plans))


@pytest.mark.parametrize(
    ("query", "text_shuffles"),
    [
        (queries.secret_findings, 1),
        (queries.benchmark_contamination, 0),
        (queries.source_mix, 0),
    ],
)
def test_native_operators_avoid_python_udfs_and_extra_text_shuffles(
    plans_of, query, text_shuffles
):
    plans = plans_of(query)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
    assert count_text_shuffles(plans) == text_shuffles


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_duplicates,
        queries.license_notices,
        queries.personal_data_findings,
        queries.document_languages,
    ],
)
def test_udf_operators_use_one_arrow_eval_and_no_text_shuffle(plans_of, query):
    plans = plans_of(query)
    assert len(re.findall(r"\) ArrowEvalPython", plans)) == 1
    assert not count_text_shuffles(plans) and not re.search(
        "Cartesian|NestedLoop", plans
    )


def test_source_mixing_samples_documents_without_shuffle(spark, small_dir):
    assert ") Exchange" not in get_physical_plan(
        queries.standard_mix(read_table(spark, small_dir, "documents")).documents
    )
