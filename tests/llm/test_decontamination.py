"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.decontamination import (
    SEGMENT_WORDS,
    drop_contaminated,
    find_contamination,
    winnow,
)
from millrace.llm.expected_sql import BENCHMARK_CONTAMINATION
from tests.helpers import (
    assert_same,
    row_multiset,
    run_duckdb,
    make_df,
    records,
    settings,
)
from tests.llm.corpus import (
    data_folder,
    documents,
    generate_text,
    read_stored_rows,
    with_edge_case_rows,
)

ITEM_COLUMNS = "item_id bigint, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = split_words(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                len(matched_ids),
                digest,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results


def test_full_table_matches_reference(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    expected = reference_contamination(rows, items)
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_contamination(spark, data_dir).toArrow()
    assert row_multiset(actual) == row_multiset(expected)
    assert_same(actual, run_duckdb(BENCHMARK_CONTAMINATION, data_dir))


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_matches_variable_length_items_in_repetitive_and_edge_case_texts(
    spark, tmp_path, broadcast_bytes
):
    rng = random.Random(3)

    def generate_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices(["aa", "Bb,"], k=n_words))

    passage = generate_text(9, 13)
    long_item = generate_text(10, SEGMENT_WORDS + 50)
    items = [(length, generate_repetitive_text(length)) for length in range(5, 30)] + [
        (30, "aa " * 20),
        (31, passage),
        (31, passage),
    ]
    items += [
        (32, None),
        (33, "?!"),
        (34, "日本語"),
        (35, "İstanbul ΟΔΟΣ"),
        (36, "οδος"),
        (37, "k"),
        (38, "END"),
    ]
    items += [(None, generate_text(2, 14)), (39, generate_text(3, 3)), (40, long_item)]
    texts = [generate_repetitive_text(rng.randint(0, 120)) for _ in range(150)] + [
        "aa " * 5000,
        passage.rpartition(" ")[0],
    ]
    texts += [
        f"{generate_text(11, SEGMENT_WORDS + offset)} {passage}"
        for offset in range(-14, 2)
    ]
    texts += [
        " ".join(long_item.split()[SEGMENT_WORDS - offset :][:13])
        for offset in range(14)
    ]
    rows = with_edge_case_rows(texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        actual = row_multiset(
            queries.benchmark_contamination(
                spark, data_folder(spark, tmp_path, rows, items)
            )
        )
    assert actual == row_multiset(reference_contamination(rows, items))


def test_reports_spans_and_applies_contamination_threshold(spark):
    item = generate_text(12, 5)
    rows = with_edge_case_rows(
        [
            f"{generate_text(13, 95)} {item}",
            f"{generate_text(13, 96)} {item}",
            f"{item} gap {item}",
        ]
    )
    docs = documents(spark, rows)
    benchmark = make_df(spark, [(7, item), (8, generate_text(4, 30))], ITEM_COLUMNS)
    actual = find_contamination(docs, benchmark, window=5).filter("doc_id = 2").first()
    assert (actual.item_ids, list(map(tuple, actual.spans))) == ([7], [(0, 5), (6, 11)])
    clean_df = drop_contaminated(docs, benchmark, window=5)
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df.select(docs.columns[:4])) == row_multiset(
        [r for r in rows if r[0] not in (0, 2) and r[1] != generate_text(4, 30)]
    )


def test_empty_tables(spark):
    docs = documents(spark, with_edge_case_rows([]))
    benchmark = make_df(spark, [(1, "some words")], ITEM_COLUMNS)
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
    assert (
        records(find_contamination(docs, benchmark.limit(0)).select("n_hit"))
        == [(0,)] * docs.count()
    )


def test_winnowing_keeps_about_two_in_seven_hashes(spark):
    (n_fingerprints,) = (
        spark.range(1)
        .select(F.size(winnow(F.split(F.lit(generate_text(14, 2000)), " "), 13)))
        .first()
    )
    assert 0.25 < n_fingerprints / 2000 < 0.32
