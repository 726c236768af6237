"""Edge-case tests for column expressions."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions import cells, labels, sql_text, text, times
from millrace.functions.json_text import (
    escape_json_string,
    to_json_object,
    utf8_text,
    with_parsed_json,
)
from millrace.functions.prompts import Prompt, render_template, escape_template
from tests.helpers import make_df, records


def check(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(records(df.select("value", column_fn(F.col("value"))))) == cases


def test_integer_parsing_is_strict(spark):
    invalid = dict.fromkeys(
        [
            " 80",
            "80 ",
            "80\n",
            "12.5",
            "1e2",
            "0x1f",
            "-",
            "",
            None,
            "٣",
            "2147483648",
            "1,000",
        ]
    )
    check(
        spark,
        lambda col: cells.to_integer(col, "int"),
        {"+7": 7, "-007": -7, "2147483647": 2**31 - 1} | invalid,
    )
    decimal_cases = {
        str(2**64 - 1): Decimal(2**64 - 1),
        "0" * 50 + "1": Decimal(1),
        "1" + "0" * 20: None,
        "1.0": None,
    }
    check(spark, lambda col: cells.to_integer(col, "decimal(20,0)"), decimal_cases)


def test_decimal_and_double_parsing(spark):
    invalid = dict.fromkeys(
        ["+1", "1.", ".5", "1,5", " 1", "NaN", "1e3", "1234567890", "1\n"]
    )
    check(
        spark,
        cells.to_plain_decimal,
        {"-1.50": -1.5, "123456789": 123456789.0} | invalid,
    )
    check(
        spark,
        cells.to_double,
        {"3": 3.0, "-.5": -0.5, "1e3": 1000.0}
        | dict.fromkeys(["NaN", "inf", "1d", "n/a", "."]),
    )


def test_timestamp_parsing_requires_valid_value_and_exact_format(spark):
    in_daylight_saving_gap = datetime(2025, 3, 9, 2, 30)
    invalid = [
        "2025-02-30 00:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "2025-3-9 02:30:00",
        "2025-03-09",
    ]
    check(
        spark,
        cells.to_spaced_time,
        {"2025-03-09 02:30:00": in_daylight_saving_gap} | dict.fromkeys(invalid),
    )
    compact_cases = {
        "20250309023000": in_daylight_saving_gap,
        "20240229000000": datetime(2024, 2, 29),
    }
    check(
        spark,
        cells.to_compact_time,
        compact_cases
        | dict.fromkeys(["20250229000000", "00000101000000", "202503090230001"]),
    )


def test_time_functions_truncate_and_ignore_session_timezone(spark):
    timestamp = datetime(2025, 3, 9, 2, 59, 59, 999999)
    check(spark, times.minute_label, {timestamp: "2025-03-09-02-59"}, "timestamp_ntz")
    check(spark, times.run_stamp, {timestamp: "20250309_025959"}, "timestamp_ntz")
    check(
        spark, times.hour_start, {timestamp: datetime(2025, 3, 9, 2)}, "timestamp_ntz"
    )
    midnight = F.lit("2025-03-09").cast("timestamp_ntz")
    check(
        spark,
        lambda end: times.seconds_between(midnight, end),
        {datetime(2025, 3, 10): 86400},
        "timestamp_ntz",
    )
    epoch_cases = {1_741_487_400_000_001: datetime(2025, 3, 9, 2, 30, 0, 1)}
    check(
        spark,
        lambda micros: times.to_utc(F.timestamp_micros(micros)),
        epoch_cases,
        "bigint",
    )


def test_ipv4_address_validation(spark):
    invalid = dict.fromkeys(
        [
            "1.2.3",
            "1.2.3.4.5",
            "1.2.3.256",
            "1.2.3.0001",
            "1.2.3.4 ",
            "a.b.c.d",
            "1..2.3",
        ]
    )
    check(spark, cells.to_address, {"010.0.099.255": "010.0.099.255"} | invalid)


def test_whitespace_is_limited_to_space_tab_cr_and_lf(spark):
    check(
        spark,
        text.is_blank,
        {None: True, "": True, " \t\r\n": True, "\u00a0": False, "\f": False},
    )
    check(
        spark,
        text.trimmed_or_null,
        {" \r\n": None, "\t a\nb \r": "a\nb", "x": "x", "\u00a0": "\u00a0"},
    )
    check(
        spark,
        lambda value: text.truncate_text(value, 5),
        {"🙂" * 5: "🙂" * 5, "🙂" * 6: "🙂🙂...", None: None},
    )


def test_invalid_utf8_decodes_to_null(spark):
    invalid = dict.fromkeys([b"\xff", b"\xc0\x80", b"\xed\xa0\x80", b"\xe2\x82"])
    check(
        spark,
        utf8_text,
        {b"": "", b"\xef\xbb\xbfa\x00": "\ufeffa\x00"} | invalid,
        "binary",
    )


def test_json_parsing_requires_single_complete_object(spark):
    # Synthetic inputs, deliberately malformed.
    malformed = [
        '{"n": 1} x',
        '{"n": 1}}',
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"n": 2}',
        '{"n": 1},{"__end": 0}]',
        '{"n": 1',
    ]
    non_objects = [
        '[{"n": 1}]',
        "null",
        "7",
        '"n"',
        "",
        " ",
        None,
        "{'n': 1}",
        '{"n": NaN}',
        '{"s": "a\nb"}',
        '{"n": 1,}',
    ]
    cases = dict.fromkeys(malformed + non_objects) | {
        ' {"n": 1, "s": "a"}\n': (1, "a"),
        "{}": (None, None),
        '{"s": "'
        + "a\\n" * 100_000
        + '", "t": ['
        + '"a",' * 100_000
        + "1]}": (None, "a\n" * 100_000),
        '{"N": 1, "other": {"n": 2}}': (None, None),
        **{
            f'{{"n": {invalid_int}, "s": "a"}}': (None, "a")
            for invalid_int in ('"1"', "1.0", "1e2", "2147483648", '{"n": 1}', "[1]")
        },
    }
    parsed_df = with_parsed_json(
        make_df(spark, [(case,) for case in cases], "text string"),
        "got",
        F.col("text"),
        "n int, s string",
    )
    assert {
        case: parsed and (parsed["n"], parsed["s"])
        for case, parsed in records(parsed_df)
    } == cases


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.text(), min_size=30, max_size=60))
def test_json_round_trips_arbitrary_text(spark, texts):
    df = make_df(spark, [(value,) for value in texts], "s string")
    round_trip_df = with_parsed_json(df, "got", to_json_object("s"), "s string").select(
        "s", "got.s", escape_json_string(F.col("s"))
    )
    for value, parsed, escaped in round_trip_df.collect():
        assert value == parsed == json.loads(f'"{escaped}"')


def test_extracts_labels_from_free_text(spark):
    topics = ("Data Speed", "Other")
    label_cases = {
        "another DATA speed, or other": "Data Speed",
        "others": None,
        "_other9": "Other",
        "data ſpeed": None,
    }
    check(
        spark,
        lambda reply: labels.extract_first_label(reply, topics),
        label_cases | {None: None},
    )
    check(
        spark,
        lambda reply: labels.count_labels(reply, topics),
        {"other Other data speed": 2, None: 0},
    )
    value_cases = {
        "a\n  RISK: x \r\nRisk: y": "x",
        "Risk:\nRisk: y": None,
        "No Risk: x": None,
        "a\rRisk: x": None,
    }
    check(
        spark, lambda reply: labels.extract_labelled_value(reply, "Risk"), value_cases
    )
    section_cases = {
        "1. A: one\ntwo B: no\n## b: x\nA: again": "one\ntwo B: no",
        "A:\nB: x": None,
        "- A: x": None,
    }
    check(
        spark,
        lambda reply: labels.extract_section(reply, "A", ["A", "B"]),
        section_cases,
    )


def test_templates_substitute_values_literally(spark):
    special_chars = r"{value} $1 \n %s"
    check(
        spark,
        lambda _: render_template("{{x}} <{value}>", ["value"]),
        {special_chars: f"{{x}} <{special_chars}>", None: "{x} <>"},
    )
    check(spark, lambda _: render_template(escape_template("{a} }"), []), {"": "{a} }"})
    with pytest.raises(KeyError, match="missing"):
        Prompt("{value}", system="{missing}").messages(["value"])


def test_extracts_sql_from_first_fenced_block(spark):
    cases = {
        "Try:\n```sql\r\n a\r\nb\n```\n```\nc\n```": "a\r\nb",
        "```\n```": None,
        "```\na": "```\na",
        " \n": None,
    }
    check(spark, sql_text.statement_in, cases)


def test_sql_statement_validation(spark):
    cases = {
        None: "empty",
        "-- SELECT\n;": "empty",
        "SELECT 1;; -- done": "ok",
        "(with t as (select last_update from x) select 'drop; it' /* delete */)": "ok",
        r"SELECT 'a\'; DROP TABLE t": "ok",
        r"SELECT 'a\\'; DROP TABLE t": "several",
        "SELECT '" + "x\\'" * 50_000 + "' /*" + "* " * 50_000: "ok",
        "/* SELECT */ update t set a = 1": "not_query",
        "selection": "not_query",
        "WITH t AS (SELECT 1) Insert INTO u SELECT * FROM t": "forbidden",
        "SELECT/**/java_method('a', 'b')": "forbidden",
    }
    assert (
        dict(
            records(
                sql_text.validate_statements(
                    make_df(spark, [(case,) for case in cases], "statement string")
                )
            )
        )
        == cases
    )
