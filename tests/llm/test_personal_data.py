"""Test PII detection against a Python regex reference. All addresses and numbers are synthetic test data."""

import hashlib
import random
import re
import time

import pytest

from millrace.llm import queries
from millrace.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_spans,
)
from tests.helpers import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    data_folder,
    documents,
    read_stored_rows,
    with_edge_case_rows,
)


def extract_digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def is_card(span: str) -> bool:
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(span)))
    ]
    return (
        16 <= len(weighted_digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def check_query(spark, data_dir: str) -> None:
    expected = []
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        serialized_spans = ",".join(reference_spans(text))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, REFERENCE_RULES),
                digest,
                serialized_spans,
            )
        )
    actual = [
        (
            *row[:-1],
            ",".join(
                span
                for span in row.spans.split(",")
                if span.partition(":")[0] in REFERENCE_RULES
            ),
        )
        for row in queries.personal_data_findings(spark, data_dir).collect()
    ]
    assert all(any(row[i] for row in expected) for i in range(1, 5))
    assert row_multiset(actual) == row_multiset(expected)


def test_full_table_matches_reference(spark, data_dir):
    check_query(spark, data_dir)


def test_near_matches_and_edge_case_rows(spark, tmp_path):
    fragments = [
        *"a_@.+ -()",
        "b.example",
        "1.",
        "255.",
        "256",
        "007",
        "4111 1111 1111 1111",
    ]
    fragments += ["𝒳", "٣", " version order total noreply "]
    rng = random.Random(8)
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(2000)] + [
        "@a.b@c.d",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    check_query(spark, data_folder(spark, tmp_path, with_edge_case_rows(texts)))


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "run", ["a", "1", "1.", "a@", "a.", "1 ", "+1", "(", "0", "4 ", "BE68 "]
)
def test_repetitive_input_is_scanned_in_linear_time(run):
    start_time = time.process_time()
    find_spans(f"x@ +1{run * 200_000} {run * 10_000}.1.1.1")
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("GB82 WEST 1234 5698 7654 32", ["iban"]),
        ("GB82WEST12345698765433", []),
        ("4111-1111-1111-1112", []),
        ("card 4111 1111 1111 1111.", ["card"]),
        ("card 4111 1111 1111 1111 12/29", ["joined_card"]),
        ("card 2 4111-1111-1111-1111", ["joined_card"]),
        ("card 4111 1111 1111 1112 12/29", []),
        ("rows 4111 1111 1111 1111 12", []),
        ("my card 378282246310005", ["short_card"]),
        ("ticket 378282246310005", []),
        ("SSN: 123-45-6789", ["ssn"]),
        ("SSN: 000-45-6789", []),
        ("routing 123456780", ["routing"]),
        ("routing 123456781", []),
        ("from 2001:db8::1 at 2025:10:30", ["ipv6"]),
    ],
)
def test_detection_uses_validation_and_context(text, kinds):
    assert [kind for kind, *_ in find_spans(text)] == kinds


@pytest.mark.parametrize("after", ["", ".", " 100 EUR", " 2025", " SEPA"])
@pytest.mark.parametrize(
    "account",
    [
        "BE68 5390 0754 7034",
        "BE68539007547034",
        "NO93 8601 1117 947",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ],
)
def test_iban_span_uses_country_specific_length(account, after):
    text = f"pay {account}{after}"
    assert [
        text[start:end] for kind, start, end, _ in find_spans(text) if kind == "iban"
    ] == [account]


def test_iban_with_unknown_country_is_detected_by_checksum():
    accounts = [
        f"ZZ{check_digits:02d} ABCD 1234 5678 90" for check_digits in range(2, 99)
    ]
    assert [kind for account in accounts for kind, *_ in find_spans(account)] == [
        "iban"
    ]


def test_context_raises_or_lowers_score():
    lowered, baseline, raised = (
        find_spans(f"{word} 192.0.2.1")[0][3] for word in ("Version", "see", "client")
    )
    assert lowered < baseline < raised


def test_masking(spark):
    docs = documents(
        spark, with_edge_case_rows(["𝒳 a@192.0.2.1.example or +1 202 555 0100."])
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert row_multiset(masked_df.select("doc_id", "text")) == row_multiset(
        [(0, "𝒳 <EMAIL> or <PHONE>."), *(row[:2] for row in EDGE_CASE_ROWS)]
    )


def test_masks_card_number_followed_by_expiry_date(spark):
    docs = documents(spark, with_edge_case_rows(["Visa 4111 1111 1111 1111 12/29"]))
    assert (
        mask_personal_data(docs).filter("doc_id = 0").first().text
        == "Visa <JOINED_CARD> 12/29"
    )
