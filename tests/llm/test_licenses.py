"""Test license detection against exact word matching and a reference edit distance. All typos are synthetic."""

import random
import re

from millrace.llm import queries
from millrace.llm.licenses import Notice, find_notices, scan_licenses
from tests.helpers import row_multiset
from tests.llm.corpus import (
    data_folder,
    documents,
    read_stored_rows,
    with_edge_case_rows,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_exact_matches(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    tokenized_phrases = [
        (phrase.encode().split(), label) for phrase, label in PHRASES.items()
    ]
    matches = [
        (pos, label)
        for tokens, label in tokenized_phrases
        for pos in range(len(words))
        if words[pos : pos + len(tokens)] == tokens
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for a in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for j, b in enumerate(target):
            costs.append(
                min(costs[-1] + 1, prev_costs[j + 1] + 1, prev_costs[j] + (a != b))
            )
    return costs[-1]


def check_query(spark, data_dir: str) -> None:
    actual = queries.license_notices(spark, data_dir).collect()
    expected = [
        reference_exact_matches(*row)
        for row in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert row_multiset(
        [tuple(row[name] for name in BASE_COLUMNS) for row in actual]
    ) == row_multiset(expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.labels) == (row.score > 0)


def test_full_table_matches_reference(spark, data_dir):
    check_query(spark, data_dir)


def test_near_matches_and_edge_case_rows(spark, tmp_path):
    fragments = [
        "under the ",
        "MIT",
        " license",
        "Apache",
        ",\nVersion ",
        "2",
        "0",
        "CC-",
        "by_",
        "nc",
        " ",
        " ",
        "é",
        "s",
    ]
    fragments += [*PHRASES, *(f" {phrase} " for phrase in PHRASES)]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)] + [
        *PHRASES,
        "under the mit license " * 5000,
    ]
    check_query(spark, data_folder(spark, tmp_path, with_edge_case_rows(texts)))


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_span_offsets_refer_to_original_text():
    text = "𝒳 — Released  UNDER the M.I.T. licence; or: under\nthe MIT Licnse!\nApache Licence, Version 2.0"
    n_words, matches = find_notices(text)
    assert n_words == 19
    assert [
        (label, edits, word_index, text[start:end])
        for label, _, edits, word_index, start, end in matches
    ] == [
        ("mit", 1, 10, "under\nthe MIT Licnse"),
        ("apache-2", 1, 14, "Apache Licence, Version 2"),
    ]


def test_different_name_or_version_is_not_treated_as_typo():
    assert (
        find_notices("under the MTK license and the Apache License, Version 1.1")[1]
        == []
    )


def test_seeded_search_finds_all_matches_within_max_edit_distance():
    rng = random.Random(6)
    notice = Notice("any", "gnu general public license", 3)
    for _ in range(1500):
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.choice([0, len(chars), rng.randrange(len(chars))])
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "e", " "])
        words = f"see a {''.join(chars)} e too".split()
        candidates = (
            " ".join(words[start : len(words) - trim])
            for start in range(5)
            for trim in range(5)
        )
        min_distance = min(
            edit_distance(notice.phrase, candidate) for candidate in candidates
        )
        matches = find_notices(" ".join(words), (notice,))[1]
        assert [edits for _, _, edits, *_ in matches] == (
            [min_distance] if min_distance <= 3 else []
        ), words
