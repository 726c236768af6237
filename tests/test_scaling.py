"""Scalability tests: scans and shuffles in physical plans, and correctness when skewed keys are split."""

import random
import re

import pytest
from pyspark.sql import functions as F

from millrace.jobs.flows import queries as flows
from millrace.jobs.flows.generate import generate_flows
from millrace.jobs.invoices import queries as invoices
from millrace.jobs.logs import queries as logs
from millrace.jobs.payments import messages
from millrace.jobs.payments import queries as payments
from millrace.jobs.replies import expected_sql as replies_sql
from millrace.jobs.replies import queries as replies
from millrace.jobs.replies.chunks import assemble_replies
from millrace.jobs.replies.history import build_user_turn_history
from millrace.jobs.support import queries as support
from millrace.jobs.telemetry import queries as telemetry
from millrace.operators.joins import join_before_grouping, join_summary
from millrace.sources.folders import read_table
from millrace.tables.base import within_varchar_limits
from millrace.tables.warehouse import scratch_table
from millrace.workspace import materialize
from tests.helpers import (
    assert_same,
    run_duckdb,
    get_physical_plan,
    settings,
    write_table,
)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(payments.high_value_list(spark, small_dir))
    assert "GreaterThan(amount,400000)" in plan and "address" not in plan
    assert "EqualTo(call_kind,chat)" in get_physical_plan(
        replies.chat_answers(spark, small_dir)
    )
    assert "ReadSchema: struct<>" in get_physical_plan(
        telemetry.row_count(spark, small_dir)
    )
    assert "body" not in get_physical_plan(invoices.nearest_objects(spark, small_dir))


def test_schema_evolution_preserves_single_scan_and_predicate_pushdown(spark):
    table = scratch_table(spark, "numbers")
    table.replace(spark.range(5))
    table.rename_column("id", "number")
    table.add_column("id", "bigint")
    table.append(spark.range(5))
    plan = get_physical_plan(table.read().filter("number > 3"))
    assert plan.count("ReadSchema") == 1 and "GreaterThan(id,3)" in plan


def test_filters_do_not_duplicate_json_or_csv_parsing(spark, small_dir):
    decoded_df = messages.decode(
        payments.open_payment_topic(spark, small_dir).read()
    ).filter(within_varchar_limits(messages.TABLE_SCHEMA))
    assert get_physical_plan(decoded_df).count("from_json(") == 1
    assert (
        get_physical_plan(flows.hourly_traffic(spark, small_dir)).count("from_csv(")
        == 1
    )


def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small_dir):
    result_dfs = (
        generate_flows(spark, 10, 1),
        support.risk_prompts(spark, small_dir),
        invoices.invoice_items(spark, small_dir),
    )
    for df in result_dfs:
        assert not re.search("Exchange|Python|Arrow", get_physical_plan(df))


def test_head_and_tail_avoids_global_sort(spark, small_dir):
    plan = get_physical_plan(payments.head_and_tail(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_physical_plan(logs.first_error_contexts(spark, small_dir)),
    )


def test_uses_skew_join_when_summary_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(60_000, numPartitions=6).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)
        keys_df = materialize(skewed_df.select("key").distinct(), "keys")
        grouped_df = (
            join_before_grouping(skewed_df, keys_df, ["key"])
            .groupBy("key", "id")
            .count()
        )
        assert len(grouped_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(grouped_df)


@pytest.mark.parametrize(
    ("turns_per_block", "rows_per_shard"), [(1, 1000), (3, 4), (1000, 10)]
)
def test_histories_are_independent_of_block_and_shard_size(
    spark, tmp_path, turns_per_block, rows_per_shard
):
    # Synthetic data: a long conversation with gaps, one with many rows per turn, and a short one.
    rng = random.Random(4)
    conversation_sizes = {1: (120, 300), 2: (120, 4), 3: (3, 3)}
    rows = [
        (
            conv_id,
            rng.randrange(num_turns),
            rng.choice(["user", "assistant"]),
            str(rng.randrange(30)),
        )
        for conv_id, (num_rows, num_turns) in conversation_sizes.items()
        for _ in range(num_rows)
    ]
    data_dir = write_table(
        spark,
        tmp_path,
        "conversations",
        rows,
        "conv_id bigint, turn bigint, role string, text string",
    )
    histories_df = build_user_turn_history(
        read_table(spark, data_dir, "conversations"), 6, turns_per_block, rows_per_shard
    )
    assert_same(histories_df, run_duckdb(replies_sql.CHAT_HISTORIES, data_dir))


def test_assembled_replies_are_independent_of_chunk_grouping(spark, data_dir):
    assembled_df = assemble_replies(
        read_table(spark, data_dir, "model_replies"), width=3
    )
    assert_same(assembled_df, run_duckdb(replies_sql.STREAMED_REPLIES, data_dir))
