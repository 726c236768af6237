"""Test secret scanning against a Python regex reference. All credentials are synthetic test data."""

import hashlib
import random
import re

from millrace.llm import queries
from millrace.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    Rule,
    read_ledger,
    scan_secrets,
)
from tests.helpers import row_multiset, make_df, records
from tests.llm.corpus import data_folder, read_stored_rows, with_edge_case_rows

# Maps each secret kind to (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
VERSION_COLUMNS = "path string, revision int, text string"


def reference_secret_scan(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for *_, span in spans)
    counts = (serialized_spans.count(kind) for kind in REFERENCE_RULES)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_full_table_matches_reference(spark, data_dir):
    expected = [
        reference_secret_scan(*row)
        for row in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert row_multiset(
        queries.secret_findings(spark, data_dir).drop("blob")
    ) == row_multiset(expected)


def test_near_matches_and_edge_case_rows(spark, tmp_path):
    fragments = [
        "token",
        "API_Key",
        "paſſwd",
        "=",
        ": ",
        "'",
        " ",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "abc",
        "𝒳",
        "\n",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "token=token: abcdefg",
        "a" * 23,
        "a" * 24,
        "AKIA" + "A" * 15,
        "𝒳 secret=123456 " * 20_000,
    ]
    rows = with_edge_case_rows(texts)
    actual = queries.secret_findings(spark, data_folder(spark, tmp_path, rows))
    assert row_multiset(actual.drop("blob")) == row_multiset(
        [reference_secret_scan(*row[:2]) for row in rows]
    )


def test_empty_table(spark, tmp_path):
    assert queries.secret_findings(spark, data_folder(spark, tmp_path, [])).isEmpty()


def test_detects_known_credential_formats(spark, tmp_path):
    samples = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "web_token": ".".join(["eyJ" + "x" * 10] * 3),
        "forge_token": "ghp_" + "x" * 36,
        "chat_token": "xoxb-" + "x" * 12,
        "url_login": "nobody:made-up",
        "bearer": "Bearer " + "x" * 24,
    }
    text = " ".join(samples.values()).replace(
        "nobody:made-up", "db://nobody:made-up@host.example"
    )
    (row,) = scan_secrets(
        make_df(spark, [(1, text)], "doc_id int, text string"), str(tmp_path)
    ).collect()
    assert [rule.kind for rule in FORMAT_RULES] == list(samples)
    assert [(kind, text[start:end]) for kind, start, end in row.findings] == list(
        samples.items()
    )


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    def scan(versions: list[tuple], rules: tuple[Rule, ...]) -> tuple[dict, list[int]]:
        findings_df = scan_secrets(
            make_df(spark, versions, VERSION_COLUMNS),
            str(tmp_path),
            ["path", "revision"],
            rules,
        )
        kinds = {
            (path, revision): [span["kind"] for span in spans]
            for path, revision, _, spans in records(findings_df)
        }
        return kinds, sorted(
            len(row.scanned) for row in read_ledger(spark, str(tmp_path)).collect()
        )

    secret_text = "password=made-up pin 1234"
    n_rules = len(RULES)
    history = [
        ("a.cfg", 1, secret_text),
        ("a.cfg", 2, "clean"),
        ("copy.cfg", 1, secret_text),
        ("copy.cfg", 1, secret_text),
    ]
    initial_kinds = {
        ("a.cfg", 1): ["assign"],
        ("a.cfg", 2): [],
        ("copy.cfg", 1): ["assign"],
    }
    assert scan(history, RULES) == (initial_kinds, [n_rules] * 2)

    history += [("moved.cfg", 3, secret_text), ("new.cfg", 3, "nothing")]
    assert scan(history, RULES) == (
        initial_kinds | {("moved.cfg", 3): ["assign"], ("new.cfg", 3): []},
        [n_rules] * 3,
    )

    updated_rules = (
        RULES[0]._replace(min_length=12),
        *RULES[1:],
        Rule("pin", "pin [0-9]{4}"),
    )
    kinds, scanned_rule_counts = scan(history, updated_rules)
    assert scanned_rule_counts == [2] * 3 + [n_rules] * 3
    assert kinds == {
        (path, revision): ["pin"] if text == secret_text else []
        for path, revision, text in history
    }
