"""Fuzz the regex-based parsers against Python reference implementations, using synthetic edge-case inputs."""

import csv
import json
import random
import string
from decimal import Decimal
from itertools import groupby

from pyspark.sql import functions as F

from millrace.functions.sql_text import FORBIDDEN_KEYWORDS
from millrace.jobs.invoices.reading import parse_invoice_items
from millrace.jobs.logs.triage import ERROR_CLASSES, HEADINGS
from millrace.jobs.payments.messages import decode
from millrace.jobs.replies import reading
from millrace.jobs.support.labelling import TOPIC
from millrace.sources.lines import cell_count, parse_csv_lines
from tests.helpers import make_df, records
from tests.samples import payment, response

SPACE = " \t\r\n"
NOISE = [" ", " ", "\n", "\n", "\n", "\r", "\t", "*", "x", " ", "\x85", " "]


def random_texts(tokens: list[str], token_limit: int, count: int = 3000) -> list[str]:
    rng = random.Random(5)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(count)
    ]


def check_replies(
    spark, call_kind: str, parse, parse_reference, texts: list[str]
) -> None:
    rows = [
        (call_id, 0, call_kind, 200, response(text))
        for call_id, text in enumerate(texts)
    ]
    parsed_df = parse(
        make_df(
            spark,
            rows,
            "call_id int, seq_no int, call_kind string, http_status int, body string",
        )
    )
    assert {texts[call_id]: tuple(rest) for call_id, *rest in records(parsed_df)} == {
        t: parse_reference(t) for t in texts
    }


def test_topics_match_reference(spark):
    def parse_reference(text: str) -> tuple:
        padded = f" {text.lower()} "
        matches = [
            label
            for start in range(1, len(padded))
            for label in TOPIC.labels
            if padded.startswith(label.lower(), start)
            and not set(padded[start - 1] + padded[start + len(label)])
            & set(string.ascii_letters)
        ]
        return next(iter(matches), None), len(set(matches))

    tokens = [*TOPIC.labels, "OTHER", "roaming", "Data", "Speed", "é", "1", "_", *NOISE]
    check_replies(
        spark,
        "topic",
        reading.normalised_topics,
        parse_reference,
        random_texts(tokens, 8),
    )


def test_risk_ratings_match_reference(spark):
    def parse_reference(text: str) -> tuple:
        lines = [line.strip(SPACE) for line in text.replace("*", "").split("\n")]
        level, reason = (
            next(
                (
                    line[len(label) :].strip(SPACE)
                    for line in lines
                    if line.lower().startswith(label)
                ),
                "",
            )
            for label in ("risk:", "reason:")
        )
        risk = level.title() if level.lower() in ("low", "medium", "high") else None
        return risk, reason or None, bool(risk and reason)

    tokens = [
        "\nRisk:",
        "RISK: low",
        "\nreason:",
        "Reason: x",
        "High",
        "\nRisk: Medium\n",
        *NOISE,
    ]
    check_replies(
        spark, "risk", reading.risk_ratings, parse_reference, random_texts(tokens, 9)
    )


def test_triage_sections_match_reference(spark):
    def parse_reference(text: str) -> tuple:
        sections, current_section = {}, []
        for line in text.replace("*", "").split("\n"):
            name, colon, rest = line.lstrip("0123456789.# ").partition(":")
            if colon and name.lower() in map(str.lower, HEADINGS.values()):
                current_section = [rest]
                sections.setdefault(name.lower(), current_section)
            else:
                current_section.append(line)
        summary, classification, *others = (
            "\n".join(sections.get(name.lower(), [])).strip(SPACE)
            for name in HEADINGS.values()
        )
        matches = sorted(
            (classification.lower().find(name.lower()), name)
            for name in ERROR_CLASSES
            if name.lower() in classification.lower()
        )
        return tuple(
            value or None for value in (summary, matches and matches[0][1], *others)
        )

    headings = [
        f"{prefix}{name}:"
        for name in HEADINGS.values()
        for prefix in ("", "\n", "\n1. ")
    ]
    tokens = [
        *headings,
        "\nERROR CLASSIFICATION:",
        "#",
        *ERROR_CLASSES,
        "application",
        *NOISE,
    ]
    check_replies(
        spark,
        "triage",
        reading.triage_sections,
        parse_reference,
        random_texts(tokens, 16),
    )


def code_outside_quotes(statement: str) -> str:
    closing_delimiters = {"--": "\n", "/*": "*/", "'": "'", '"': '"'}
    code, pos = "", 0
    while pos < len(statement):
        opener = next(
            (
                opener
                for opener in closing_delimiters
                if statement.startswith(opener, pos)
            ),
            None,
        )
        code += " " if opener else statement[pos]
        pos += len(opener or " ")
        if opener:
            while pos < len(statement) and not statement.startswith(
                closing_delimiters[opener], pos
            ):
                pos += 2 if opener in "'\"" and statement[pos] == "\\" else 1
            pos += len(closing_delimiters[opener])
    return code


def test_sql_validation_matches_reference(spark):
    def split_words(code: str) -> list[str]:
        runs = groupby(
            code.upper(),
            lambda char: char in string.ascii_uppercase + string.digits + "_",
        )
        return ["".join(run) for is_word, run in runs if is_word]

    def parse_reference(text: str) -> tuple:
        lines = text.strip(SPACE).split("\n")
        fences = [i for i, line in enumerate(lines) if line.startswith("```")]
        statement = "\n".join(
            lines[fences[0] + 1 : fences[1]] if len(fences) > 1 else lines
        ).strip(SPACE)
        code = code_outside_quotes(statement)
        violations = {
            "empty": not split_words(code),
            "several": split_words(code.partition(";")[2]),
            "not_query": split_words(code)[:1] not in (["SELECT"], ["WITH"]),
            "forbidden": set(split_words(code)) & set(FORBIDDEN_KEYWORDS),
        }
        return statement or None, next(
            (status for status, violated in violations.items() if violated), "ok"
        )

    symbols = ["--", "-", "/*", "*/", "/", "'", '"', "\\", ";", "\n```", "```", "é"]
    tokens = [*[" select "] * 5, " With ", " drop ", "Merge", *symbols, *NOISE]
    check_replies(
        spark,
        "sql",
        reading.screened_statements,
        parse_reference,
        random_texts(tokens, 14),
    )


def test_invoice_items_match_reference(spark):
    def parse_price(field: str) -> Decimal | None:
        whole, point, cents = field.replace(",", "").partition(".")
        is_valid = (
            whole.isdecimal()
            and len(whole) <= 12
            and (not point or (cents.isdecimal() and len(cents) <= 2))
        )
        return Decimal(whole + point + cents) if is_valid else None

    def parse_reference(text: str) -> list[tuple]:
        rows = (
            [field.strip(SPACE) for field in line.split("|")]
            for line in text.split("\n")
        )
        items = [
            fields
            for fields in rows
            if len(fields) == 7 and fields[2].isdecimal() and len(fields[2]) <= 9
        ]
        return [
            (
                item or None,
                description or None,
                int(quantity),
                unit or None,
                parse_price(unit_price),
                discount or None,
                parse_price(total),
            )
            for item, description, quantity, unit, unit_price, discount, total in items
        ]

    texts = random_texts([*"||||||111,. \r ", "\n||7|", "\n", "|2.5|", "123456789"], 60)
    expected = [
        (key, item_no, *item)
        for key, text in enumerate(texts)
        for item_no, item in enumerate(parse_reference(text), 1)
    ]
    items_df = parse_invoice_items(
        make_df(spark, list(enumerate(texts)), "key int, text string"), "key"
    )
    assert len(expected) > 100 and sorted(records(items_df)) == expected


def test_csv_parsing_matches_stdlib_reader(spark):
    tokens = [
        "a,",
        ",",
        " b ,",
        "\\,",
        "#,",
        '"",',
        '"""",',
        '"a,b",',
        '",",',
        '"\\",',
        '""",""",',
        '" ",',
    ]
    lines = [text[:-1] for text in random_texts(tokens, 7) if text.strip(",")]
    parsed_df = parse_csv_lines(
        make_df(spark, [(line,) for line in lines], "line string"), list("wxyz")
    )
    expected = [
        (line, *(field or None for field in (row + [""] * 4)[:4]), len(row))
        for line, row in zip(lines, csv.reader(lines))
    ]
    assert records(parsed_df.withColumn("cells", cell_count(F.col("line")))) == expected


def test_unicode_noncharacter_does_not_corrupt_next_line(spark):
    lines_df = make_df(
        spark, [("\uffffa\uffff,b",), ("c,d",)] * 2, "line string"
    ).coalesce(1)
    assert (
        records(parse_csv_lines(lines_df, ["x", "y"]).drop("line"))
        == [("\ufffda\ufffd", "b"), ("c", "d")] * 2
    )


def test_corrupt_message_decoding_matches_reference(spark):
    def parse_reference(payload: bytes) -> tuple:
        try:
            fields = json.loads(payload.decode())
        except ValueError:
            return None, None, False
        return (
            *(
                fields.get(name) if type(fields.get(name)) is int else None
                for name in ("id", "amount")
            ),
            True,
        )

    valid = payment(extra={"list": [1, "a"]}, note="b")
    insertions = [b"", *(bytes([byte]) for byte in b"\"\\{}[],:.-0e \n'\xff")]
    payloads = {
        valid[:pos] + inserted + valid[pos + num_deleted :]
        for pos in range(len(valid))
        for num_deleted in (0, 1)
        for inserted in insertions
    }
    decoded_df = decode(
        make_df(spark, [(payload,) for payload in payloads], "msg_value binary")
    ).drop("name", "address")
    assert {payload: tuple(rest) for payload, *rest in records(decoded_df)} == {
        payload: parse_reference(payload) for payload in payloads
    }


def test_oversized_number_nulls_only_its_own_field(spark):
    digits = "7" * 1200
    numbers = [digits, f"-{digits}", f"0.{digits}", f"{digits}.{digits}e{digits}"]
    rows = [
        (rf'{{"id":1,"name":"\"{digits}","amount":{number},"address":"x"}}'.encode(),)
        for number in numbers
    ]
    decoded_df = decode(
        make_df(spark, [*rows, (rows[0][0][:-3],)], "msg_value binary")
    ).drop("msg_value")
    assert records(decoded_df) == [(1, f'"{digits}', "x", None, True)] * len(
        numbers
    ) + [(None, None, None, None, False)]
