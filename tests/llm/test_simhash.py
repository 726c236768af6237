"""Test SimHash fingerprints and near-duplicate groups against a pure Python reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from millrace.llm import queries, simhash
from millrace.llm.simhash import (
    ProbePlan,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicates,
)
from tests.helpers import row_multiset, make_df, records, settings
from tests.llm.corpus import (
    documents,
    connected_components,
    nulls_last,
    generate_text,
    read_stored_rows,
    with_edge_case_rows,
)

ORIGINAL = generate_text(7, 2000)
ROWS = with_edge_case_rows(
    [
        ORIGINAL.upper(),
        ORIGINAL,
        f"{ORIGINAL} more",
        generate_text(8, 2000),
        "one",
        "One  two",
        "one\ttwo",
    ]
)


def reference_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_words]).encode(), 42)
        for start in starts
    ]
    bits = [f"{value:064b}" for value in hashes]
    return int(
        "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
        or "0",
        2,
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_simhash_groups(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=nulls_last)
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = connected_components(len(rows), find_near_duplicate_pairs(fingerprints, 3))
    return [
        (row[0], f"{value:016x}", rows[root][0])
        for row, value, root in zip(rows, fingerprints, roots)
    ]


def test_full_table_matches_reference(spark, data_dir):
    expected = reference_simhash_groups(
        read_stored_rows(data_dir, "documents", "doc_id", "text")
    )
    assert row_multiset(
        queries.simhash_duplicates(spark, data_dir).drop("kept")
    ) == row_multiset(expected)


def test_edge_case_rows(spark):
    assert row_multiset(
        near_duplicates(documents(spark, ROWS)).drop("kept")
    ) == row_multiset(reference_simhash_groups(ROWS))


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df.select("doc_id")) == row_multiset(
        [(id_,) for id_ in (0, 3, 4, 5, 900, 903, 904, 905, 906, 906, 907, None)]
    )


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


@given(st.text("aB é\n\x0b\x1c", max_size=60), st.integers(1, 5), st.integers(1, 20))
def test_fingerprint_is_independent_of_chunk_size(text, shingle_words, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "STRETCH_BYTES", chunk_bytes)
        assert simhash.fingerprint(
            text.encode(), shingle_words
        ) == reference_fingerprint(text, shingle_words)


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (1, 3), (2, 4), (3, 4), (3, 5), (3, 8)]
)
def test_probe_plan_accepts_exactly_the_pairs_within_hamming_distance(
    distance, segments
):
    probe_plan = ProbePlan(distance, segments)
    bit_flips = (
        bits for count in range(distance + 2) for bits in combinations(range(64), count)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    is_accepted = np.zeros(len(differences), bool)
    for probe, mask in enumerate(probe_plan.masks):
        candidates = np.flatnonzero(differences & mask == 0)
        is_accepted[
            candidates[
                probe_plan.survivors(
                    differences[candidates], np.full(len(candidates), probe)
                )
            ]
        ] = True
    assert (is_accepted == (np.bitwise_count(differences) <= distance)).all()


def test_splitting_skewed_bucket_preserves_connected_components(spark):
    rng = random.Random(1)
    fingerprints = list(
        {rng.getrandbits(22) for _ in range(1200)}
        | {(1 << 62) + low_bits for low_bits in range(200)}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = records(
            fingerprint_links(
                make_df(spark, [(value,) for value in fingerprints], "node bigint"),
                ProbePlan(3, 5),
                100,
            )
        )
    node_index = {value: i for i, value in enumerate(fingerprints)}
    expected_pairs = find_near_duplicate_pairs(fingerprints, 3)
    actual_pairs = [(node_index[a], node_index[b]) for a, b in edges]
    assert connected_components(
        len(fingerprints), actual_pairs
    ) == connected_components(len(fingerprints), expected_pairs)
