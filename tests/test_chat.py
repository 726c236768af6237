"""Tests for batch chat model calls. All texts, tokens and responses are synthetic; no test uses the network."""

import io
import json
import os
import time
import urllib.error
import urllib.request
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from millrace.functions.prompts import Prompt
from millrace.jobs.invoices.open_questions import answer_open_questions
from millrace.jobs.invoices.queries import open_answers
from millrace.jobs.support import assistance, queries
from millrace.jobs.support.labelling import TOPIC
from millrace.jobs.support.prompts import PromptStyle, render_requests, render_prompts
from millrace.jobs.support.risk import ask_for_risk
from millrace.models import calls
from millrace.models.chat import ChatClient
from millrace.models.endpoints import (
    ChatModel,
    HttpEndpoint,
    Response,
    StreamingEndpoint,
)
from millrace.models.stand_ins import (
    RuleEndpoint,
    completion,
    digest,
    echo_in_chunks,
    offline_model,
)
from millrace.sources.folders import read_table
from millrace.sources.stores import Location
from millrace.tables.versioned import VersionedTable
from tests.helpers import row_multiset, make_df, records

MESSAGE_COLUMNS = "message_id bigint, customer_message string"


def recording_model(log_dir, **options) -> ChatModel:
    """Build a prompt-controlled fake model that logs each call's prompt, start time and end time to its own file."""
    log_dir.mkdir(exist_ok=True)

    def endpoint(body: str) -> Response:
        text = json.loads(body)["messages"][-1]["content"]
        start_time = time.time()
        time.sleep(0.02)
        (log_dir / uuid.uuid4().hex).write_text(
            json.dumps([text, start_time, time.time()])
        )
        if text == "hang":
            raise TimeoutError("timed out")
        if text == "garble":
            return Response(200, "<html>")
        return (
            Response(int(text), "no")
            if text.isdigit()
            else completion("m", text.upper())
        )

    return ChatModel(endpoint, "m", first_wait_seconds=0, **options)


def read_recorded_calls(log_dir) -> list[list]:
    return [json.loads(path.read_text()) for path in log_dir.iterdir()]


def make_text_df(spark, values):
    return make_df(spark, [(value,) for value in values], "text string")


def test_failures_are_isolated_per_row_and_only_transient_errors_are_retried(
    spark, tmp_path
):
    client = ChatClient.scratch(spark, recording_model(tmp_path))
    input_df = make_text_df(
        spark, ["a", "a", None, "400", "429", "503", "hang", "garble"]
    )
    answers_df = client.ask(input_df, Prompt("{text}"), only=F.isnotnull("text")).drop(
        "finish_reason"
    )
    assert (
        row_multiset(answers_df)
        == row_multiset(answers_df)
        == row_multiset(
            [
                ("a", "A", None),
                ("a", "A", None),
                (None, None, None),
                *(
                    (status, None, f"http_error {status} no")
                    for status in ("400", "429", "503")
                ),
                ("hang", None, "timeout TimeoutError: timed out"),
                ("garble", None, "invalid_json 200 <html>"),
            ]
        )
    )
    attempts = row_multiset([text for text, *_ in read_recorded_calls(tmp_path)])
    assert attempts == {"a": 1, "400": 1, "garble": 1, "429": 3, "503": 3, "hang": 3}
    assert client.ask(input_df, Prompt("{text}"), only=F.isnotnull("text")).count() == 8
    assert row_multiset([text for text, *_ in read_recorded_calls(tmp_path)]) == {
        text: 2 * n for text, n in attempts.items()
    } | {"a": 1}


def test_restart_after_crash_resends_only_in_flight_requests(spark, tmp_path):
    model = recording_model(tmp_path / "calls", max_concurrent_calls=4)
    replies_path = str(tmp_path / "replies")

    def crash_after_150_calls(body: str) -> Response:
        if len(os.listdir(tmp_path / "calls")) >= 150:
            os._exit(1)
        return model.endpoint(body)

    input_df = make_text_df(spark, [f"text {n}" for n in range(200)])
    with pytest.raises(Exception, match="worker"):
        ChatClient(
            ChatModel(crash_after_150_calls, "m", 4),
            VersionedTable(spark, replies_path),
        ).ask(input_df, Prompt("{text}"))
    assert 150 <= len(os.listdir(tmp_path / "calls")) < 160
    answers_df = ChatClient(model, VersionedTable(spark, replies_path)).ask(
        input_df, Prompt("{text}")
    )
    assert (
        answers_df.filter("answer = upper(text)").count() == answers_df.count() == 200
    )
    assert len(os.listdir(tmp_path / "calls")) <= 204


def test_task_retry_skips_completed_requests_and_ignores_truncated_line(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(
        calls.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )
    model = offline_model("mirror", lambda body: Response(200, body))
    log_dir = Location(f"file:{tmp_path}")
    requests = [{"request_id": request_id, "request": "{}"} for request_id in "abc"]
    assert sorted(calls.call_all(model, 2, log_dir, requests[:2])) == [("a",), ("b",)]
    (tmp_path / "task-7/torn.json").write_text('{"request_id": "c", "http_st')
    assert list(calls.call_all(model, 2, log_dir, requests)) == [("c",)]


def test_reply_truncated_by_token_limit_is_not_marked_ok(spark, small_dir):
    client = ChatClient.scratch(
        spark, offline_model("short", lambda body: completion("m", "Expla", "length"))
    )
    messages, questions, objects = (
        read_table(spark, small_dir, name)
        for name in ("support_messages", "questions", "stored_objects")
    )
    results = [
        job(messages, client)
        for job in (assistance.answer_messages, assistance.draft_replies)
    ]
    for result in (*results, answer_open_questions(questions, objects, client)):
        assert {status for (status,) in records(result.select("status"))} - {
            "blank",
            "no_context",
        } == {"cut"}
    assert records(client.replies.read().select("finish_reason").distinct()) == [
        ("length",)
    ]


def test_restart_retries_only_interrupted_streams(spark, tmp_path):
    def record_and_stream(body: str):
        (tmp_path / uuid.uuid4().hex).write_text(body)
        return echo_in_chunks(body)

    client = ChatClient.scratch(
        spark, offline_model("streams", StreamingEndpoint(record_and_stream))
    )
    for _ in range(2):
        answers_df = assistance.stream_answers(
            make_df(spark, [(1, "whole"), (2, "$" * 20)], MESSAGE_COLUMNS), client
        )
        assert sorted(records(answers_df.drop("error"))) == [
            (1, "ok", "Re: whole", 1, "stop"),
            (2, "broken", "Re: " + "$" * 12, 1, None),
        ]
    assert all(request["stream"] is True for request in read_recorded_calls(tmp_path))
    assert row_multiset(
        [
            request["messages"][0]["content"][0]
            for request in read_recorded_calls(tmp_path)
        ]
    ) == {"w": 1, "$": 6}


def test_server_sent_events_are_parsed_until_done_sentinel(monkeypatch):
    events = b': keep-alive\n\ndata: {"choices":\r\ndata: []}\r\n\r\n'
    events += b'data:{"choices": [{"finish_reason": "stop"}]}\n\ndata: [DONE]\n\ndata: never read\n\n'
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda request, timeout: io.BytesIO(events)
    )
    status, body = StreamingEndpoint(HttpEndpoint("https://models.example").events)(
        "{}"
    )
    assert (status, json.loads(body)) == (
        200,
        [{"choices": []}, {"choices": [{"finish_reason": "stop"}]}],
    )


def test_templated_call_accepts_any_valid_json_response(spark):
    expected_by_body = {
        '[{"text": "é\\n"}]': ("ok", "é\n"),
        "{}": ("ok", None),
        " 7": ("ok", None),
        "null": ("ok", None),
    }
    expected_by_body |= {
        body: ("unreadable", None)
        for body in ("{} more", '{"a": ', " ", "{'a': 1}", '1, "b": 2')
    }
    client = ChatClient.scratch(
        spark,
        offline_model("mirror", lambda body: Response(201, json.loads(body)["say"])),
    )
    messages = make_df(spark, list(enumerate(expected_by_body)), MESSAGE_COLUMNS)
    replies = assistance.call_with_template(
        messages, client, '{"say": "<prompt>"}', "[0].text"
    ).orderBy("message_id")
    assert records(
        replies.select("status", "answer", "response_body", F.isnull("error"))
    ) == [
        (status, answer, body if status == "ok" else None, status == "ok")
        for body, (status, answer) in expected_by_body.items()
    ]
    rejected_df = assistance.call_with_template(
        messages, client, '{"say": "<prompt>"', "text"
    )
    assert records(rejected_df.select("status", "http_status").distinct()) == [
        ("invalid_json", None)
    ]


def test_open_question_prompts_use_fixed_template_with_context_first(spark, data_dir):
    answers = open_answers(spark, data_dir).collect()
    ok_rows = [row for row in answers if row.status == "ok"]
    questions = dict(
        records(
            read_table(spark, data_dir, "questions").select("question_id", "question")
        )
    )
    assert all(
        row.answer == digest(row.prompt)
        and row.prompt.endswith(questions[row.question_id])
        for row in ok_rows
    )
    assert (
        len(
            {
                row.prompt.removesuffix(questions[row.question_id]).replace(
                    row.context_text, ""
                )
                for row in ok_rows
            }
        )
        == 1
    )
    assert all(
        row.prompt is row.answer is None for row in answers if row.status != "ok"
    )


def test_concurrent_calls_are_limited(spark, tmp_path):
    client = ChatClient.scratch(
        spark, recording_model(tmp_path, max_concurrent_calls=3)
    )
    client.ask(
        make_text_df(spark, [f"text {n}" for n in range(60)]).repartition(8),
        Prompt("{text}"),
    )
    recorded_calls = read_recorded_calls(tmp_path)
    assert (
        1
        < max(
            sum(start <= ts < end for _, start, end in recorded_calls)
            for _, ts, _ in recorded_calls
        )
        <= 3
    )


def test_http_requests_include_bearer_token_and_timeout(monkeypatch):
    sent_requests = []

    def raise_rate_limit_error(request, timeout):
        sent_requests.append(
            (request.get_method(), request.data, request.unredirected_hdrs, timeout)
        )
        raise urllib.error.HTTPError(
            request.full_url, 429, "busy", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setenv("MILLRACE_MODEL_TOKEN", "made-up")
    monkeypatch.setattr(urllib.request, "urlopen", raise_rate_limit_error)
    endpoint = HttpEndpoint(
        "https://models.example/v1/chat/completions", timeout_seconds=5
    )
    assert endpoint('{"a":"é"}') == (429, "slow down")
    assert sent_requests == [
        ("POST", '{"a":"é"}'.encode(), {"Authorization": "Bearer made-up"}, 5)
    ]
    assert "made-up" not in repr(endpoint)


def test_requests_include_system_prompt_and_model_parameters(spark):
    echo_model = offline_model("mirror", lambda body: completion("m", body))
    answers_df = ChatClient.scratch(spark, echo_model).ask(
        make_text_df(spark, ['a "b"\n']), Prompt("{text}", "Be brief."), max_tokens=9
    )
    assert json.loads(answers_df.first().answer) == {
        "model": "offline-mirror",
        "messages": [
            {"role": "system", "content": "Be brief."},
            {"role": "user", "content": 'a "b"\n'},
        ],
        "max_tokens": 9,
    }


def test_prompts_are_json_escaped_in_request_body(spark):
    prompts = ['"}],"model":"other', "<prompt> $1 \\ \n\t🙂", " "]
    requests_df = render_requests(
        make_text_df(spark, prompts),
        "text",
        {"chat": queries.REQUEST_TEMPLATES["chat"]},
    )
    for row in requests_df.collect():
        assert json.loads(row.request_body) == {
            "model": "m",
            "messages": [{"role": "user", "content": row.text}],
        }


def test_prompt_template_is_fixed_per_style(spark, data_dir):
    prompts = queries.styled_prompts(spark, data_dir).collect()
    assert (
        len(
            {
                (row.style, *row.prompt.rpartition(row.filled_text)[::2])
                for row in prompts
            }
        )
        == 6
    )
    risk_prompts = queries.risk_prompts(spark, data_dir).collect()
    (template,) = {
        row.prompt.replace(row.context_block, "1", 1).replace(
            row.transaction_block, "2", 1
        )
        for row in risk_prompts
    }
    assert (
        template.index("1")
        < template.index("2")
        < template.index("Risk:")
        < template.index("Reason:")
    )
    with pytest.raises(KeyError, match="shoe_size"):
        render_prompts(
            read_table(spark, data_dir, "support_messages"),
            {"own": PromptStyle("context", Prompt("{shoe_size}"))},
        )


def test_parses_labels_and_ratings_from_model_responses(spark, data_dir):
    def make_client(answer: str) -> ChatClient:
        return ChatClient.scratch(
            spark, offline_model("fixed", RuleEndpoint(lambda prompt: answer))
        )

    messages = make_df(
        spark,
        [(1, "text"), (1, "text"), (2, " ")],
        "message_id bigint, customer_message string",
    )
    assert row_multiset(
        TOPIC.ask(messages, make_client("It is **roaming**."))
    ) == row_multiset([(1, "ok", "Roaming", None), (2, "blank", None, None)])
    ratings = ask_for_risk(
        read_table(spark, data_dir, "account_actions"),
        make_client("**Risk:** high\nReason: New SIM."),
    )
    assert records(ratings.drop("action_id").distinct()) == [
        ("ok", "High", "New SIM.", None)
    ]


def test_parses_advice_sections_from_model_responses(spark, small_dir):
    reply = "**Acknowledgement:** a\nExplanation: b\nNext Step: c"
    client = ChatClient.scratch(
        spark, offline_model("fixed", RuleEndpoint(lambda prompt: reply))
    )
    messages = read_table(spark, small_dir, "support_messages")
    drafts = assistance.draft_replies(messages, client).filter("status = 'ok'")
    assert records(
        drafts.select("acknowledgement", "explanation", "next_step").distinct()
    ) == [("a", "b", "c")]
    assert (
        assistance.translate_messages(messages, client)
        .filter("status = 'ok'")
        .first()
        .translation
        == reply
    )
    assert (
        assistance.explain_problems(messages, client)
        .filter("status = 'ok'")
        .first()
        .explanation.startswith("b")
    )
