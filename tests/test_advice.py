"""Tests for reply drafts, plan advice, triage reports and follow-up chats. Messages and log lines are synthetic."""

import json

import numpy as np
import pytest

from millrace.jobs.expected_sql import filled
from millrace.jobs.logs import triage
from millrace.jobs.logs.followup import follow_up
from millrace.jobs.logs.queries import triage_reports
from millrace.jobs.support import queries
from millrace.jobs.support.plan_advice import ask_for_plans, recommend_by_similarity
from millrace.models.chat import ChatClient
from millrace.models.endpoints import Response
from millrace.models.stand_ins import RuleEndpoint, completion, offline_model
from millrace.sources.folders import read_table
from tests.helpers import row_multiset, run_duckdb, make_df, records
from tests.samples import timestamp_at

MESSAGE_COLUMNS = "message_id int, customer_id int, sent_at int, plan_name string, customer_message string"
LOG_COLUMNS = "run_id bigint, line_no bigint, service string, logged_at timestamp_ntz, line string"

# Keyword expected in the explanation for each hand-labelled topic.
TOPIC_KEYWORDS = {
    "Billing Issue": "A bill",
    "Network Coverage": "signal",
    "Data Speed": "slows",
    "Roaming": "roaming",
    "Device Issue": "SIM card",
    "Plan Change": "contract",
    "Other": "general team",
}


@pytest.mark.parametrize(
    ("query", "parts"),
    [
        (
            queries.reply_drafts,
            ["acknowledgement", "explanation", "next_step", "reply"],
        ),
        (queries.problem_explanations, ["explanation", "reasoning"]),
    ],
)
def test_non_blank_messages_get_complete_on_topic_responses(
    spark, data_dir, query, parts
):
    columns = f"message_id, {filled('customer_message')}, topic_label, network_status"
    messages_sql = f"SELECT DISTINCT {columns} FROM support_messages"
    messages = records(run_duckdb(messages_sql, data_dir))
    results = query(spark, data_dir).collect()
    by_id = {row.message_id: row for row in results}
    assert len(results) == len(by_id) == len(messages)
    for message_id, has_text, _, network_status in messages:
        row = by_id[message_id]
        assert all(bool(row[part]) == has_text for part in parts)
        if network_status == "outage nearby" and has_text:
            assert (network_status in row.explanation) == (
                row.topic in ("Network Coverage", "Data Speed")
            )
    held_out = [
        (id_, topic)
        for id_, has_text, topic, _ in messages
        if has_text and id_ % 5 == 0
    ]
    held_out = [(id_, topic) for id_, topic in held_out if topic in TOPIC_KEYWORDS]
    assert (
        np.mean(
            [TOPIC_KEYWORDS[topic] in by_id[id_].explanation for id_, topic in held_out]
        )
        >= 0.8
    )


def test_recommended_plan_matches_described_usage(spark):
    expected = {
        "I only call and text": "Basic 5",
        "I never stream video. I only call and text.": "Basic 5",
        "I don't play games or watch videos but I keep texting": "Basic 5",
        "I use 80 GB of data every month.": "Max 200",
        "I call and text, and need 30GB.": "Family 40",
        "Filler. " * 5000 + "We are STREAMING all day.": "Max 200",
        "Please add lines for my children.": "Family 40",
        "My bill is wrong.": None,
        None: None,
    }
    rows = [(i, i, 1, "Basic 5", text) for i, text in enumerate(expected)]
    rows += [
        (20, 0, 2, "Max 200", "Hello."),
        (20, 0, 2, "Max 200", "Hello."),
        (21, None, 1, None, "I travel."),
    ]
    advice = (
        recommend_by_similarity(make_df(spark, rows, MESSAGE_COLUMNS))
        .orderBy("customer_id")
        .collect()
    )
    assert [row.recommended_plan for row in advice] == list(expected.values())
    assert [row.status == "no_use_described" for row in advice] == [
        plan is None for plan in expected.values()
    ]
    assert (advice[0].messages, advice[0].current_plan, advice[0].evidence) == (
        2,
        "Max 200",
        "call, text",
    )


def test_ask_for_plans_sends_each_message_and_keeps_latest_recommendation(spark):
    rows = [
        (1, 1, 1, None, "Basic 5"),
        (2, 1, 2, None, "Max 200"),
        (3, 1, 3, None, "NONE"),
        (4, 2, 1, None, None),
    ]
    echo_model = offline_model(
        "repeat", RuleEndpoint(lambda text: text.rpartition("Message:")[2])
    )
    client = ChatClient.scratch(spark, echo_model)
    advice = ask_for_plans(make_df(spark, rows, MESSAGE_COLUMNS), client)[
        "customer_id", "status", "recommended_plan"
    ]
    assert row_multiset(advice) == row_multiset(
        [(1, "ok", "Max 200"), (2, "no_use_described", None)]
    )
    assert client.replies.read().count() == 3


def test_triage_reports_cover_all_errors_and_meet_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    errors_sql = "SELECT DISTINCT run_id, line_no, line, cause_label FROM service_logs WHERE line[:6] ~ '(ERROR|FATAL) '"
    lines = records(run_duckdb(f"{errors_sql} ORDER BY line_no", data_dir))
    reports = triage_reports(spark, data_dir).collect()
    assert {row.run_id: row.error_lines for row in reports} == row_multiset(
        [run_id for run_id, *_ in lines]
    )
    last_fatal = {
        run_id: line for run_id, _, line, _ in lines if line.startswith("FATAL")
    }
    for row in reports:
        assert last_fatal.get(row.run_id, "None was fatal") in row.root_cause
        assert (
            sum(int(entry.split()[0]) for entry in row.patterns.split("\n"))
            == row.error_lines
        )
        assert row.service in row.summary and row.remediation.startswith("1. ")
    held_out = {
        (run_id, line_no): label
        for run_id, line_no, _, label in lines
        if label and line_no % 5 == 0
    }
    labels = [held_out.get((row.run_id, row.decisive_line_no)) for row in reports]
    label_matches = [
        row.error_class == label for row, label in zip(reports, labels) if label
    ]
    assert len(label_matches) > 30 and np.mean(label_matches) >= 0.8


def test_triage_prioritises_late_fatal_error_over_earlier_transient_error(
    spark, data_root
):
    classifier = triage.train_error_classifier(
        read_table(spark, str(data_root / "sf0.01"), "service_logs")
    )
    fatal_line = "FATAL reader: disk read failed at block 7"
    lines = (
        ["ERROR client: divided by zero in step 1"] * 2
        + ["INFO worker: going on"] * 100
        + [fatal_line]
    )
    logs = make_df(
        spark,
        [
            (1, line_no, "loader", timestamp_at(), line)
            for line_no, line in enumerate(lines)
        ],
        LOG_COLUMNS,
    )
    (report,) = triage.triage_by_runbook(logs, classifier).collect()
    assert (
        report.error_class == "Infrastructure"
        and fatal_line in report.summary
        and fatal_line in report.root_cause
    )
    echo_model = offline_model(
        "quote",
        RuleEndpoint(lambda prompt: f"{triage.HEADINGS['root_cause']}: {prompt}"),
    )
    (report,) = triage.triage_runs(
        logs, classifier, ChatClient.scratch(spark, echo_model)
    ).collect()
    assert (
        fatal_line in report.root_cause
        and "2 ERROR client: divided by zero in step #" in report.root_cause
    )


def test_failed_turn_stops_only_its_conversation_and_resumes_on_restart(spark):
    def flaky_endpoint(body: str) -> Response:
        prompt = json.loads(body)["messages"][-1]["content"]
        return (
            Response(500, "down")
            if "second" in prompt and prompt.endswith("Why?")
            else completion("m", "old")
        )

    logs = make_df(
        spark,
        [
            (1, 1, "a", timestamp_at(), "ERROR first"),
            (2, 1, "a", timestamp_at(), "ERROR second"),
        ],
        LOG_COLUMNS,
    )
    client = ChatClient.scratch(spark, offline_model("m", flaky_endpoint))
    questions = ["What?", "Why?", "How?"]
    turns = follow_up(logs, client, questions).orderBy("run_id", "turn_no")
    assert [status for (status,) in records(turns.select("status"))] == ["ok"] * 4 + [
        "failed"
    ]
    healthy_client = ChatClient(
        offline_model("m", RuleEndpoint(lambda prompt: "new")), client.replies
    )
    turns = (
        follow_up(logs, healthy_client, questions)
        .orderBy("run_id", "turn_no")
        .collect()
    )
    assert [row.answer for row in turns] == ["old"] * 4 + ["new"] * 2
    assert (
        "user: What?\nassistant: old\nuser: Why?\nassistant: new\n\nQuery:\nHow?"
        in turns[-1].prompt
    )
