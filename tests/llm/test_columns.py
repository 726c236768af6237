"""Tests for shared array expressions, tiling and row keys."""

from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm.columns import prefix_sums, sliding_reduce
from millrace.llm.documents import filter_by_keys, apply_text_udf, row_key, text_slices
from millrace.llm.groups import UnionFind
from millrace.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from millrace.workspace import materialize
from tests.helpers import row_multiset, make_df, records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, connected_components


def test_prefix_sums(spark):
    arrays = [list(range(3, 3 + size)) for size in (1, 2, 3, 4, 7, 8, 9, 64, 1000)]
    df = make_df(spark, [(numbers,) for numbers in arrays], "numbers array<int>")
    assert records(df.select(prefix_sums(F.col("numbers")))) == [
        (list(accumulate(numbers)),) for numbers in arrays
    ]


def test_sliding_reduce_handles_every_window_width(spark):
    numbers = [5, 9, 3, 8, 8, 7, 1, 6, 4, 9, 2]
    widths = range(1, len(numbers) + 1)
    minima = (
        spark.range(1)
        .select(*(sliding_reduce(F.lit(numbers), width, F.least) for width in widths))
        .first()
    )
    assert list(minima) == [
        [min(numbers[i : i + w]) for i in range(len(numbers))] for w in widths
    ]


def test_text_slices_split_at_size_threshold_and_cover_all_texts():
    texts = pa.array(["abc", "", "defgh", "i" * 20, "j", "k"])
    assert list(text_slices(texts, 8)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_text_udf_receives_invalid_utf8_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    assert records(
        invalid_df.select(
            apply_text_udf(spark, lambda texts: texts.to_pylist(), "string")
        )
    ) == [("a�b",)]


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=12),
        max_size=4,
    )
)
def test_union_find_root_is_smallest_node_in_component(edge_batches):
    union_find = UnionFind(20)
    for edges in edge_batches:
        union_find.link(*np.array(edges, int).reshape(-1, 2).T)
    assert union_find.roots.tolist() == connected_components(20, sum(edge_batches, []))


def test_each_pair_is_compared_in_exactly_one_bounded_tile(spark):
    members = [
        (node, "hot" if node < 90 else "cold", node % 3 == 0) for node in range(96)
    ]
    df = make_df(spark, members, "node int, name string, visitor boolean")
    tiles = replicate_to_tiles(df, ["name"], F.lit(10), F.col("visitor")).groupBy(
        "name", *TILE_COLUMNS
    )
    pair_counts = Counter()
    for _, left_block, right_block, tile in tiles.agg(
        F.collect_list(F.struct("node", "on_right"))
    ).collect():
        assert len(tile) < 40
        for (a, a_right), (b, b_right) in combinations(sorted(tile), 2):
            pair_counts[a, b] += a_right != b_right or (
                left_block == right_block and not a_right
            )
    assert +pair_counts == Counter(
        (a[0], b[0])
        for a, b in combinations(members, 2)
        if a[1] == b[1] and not (a[2] and b[2])
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_row_keys_distinguish_rows_with_duplicate_and_null_ids(spark, broadcast_keys):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    excluded_df = documents(spark, [EDGE_CASE_ROWS[7], EDGE_CASE_ROWS[10]])
    keys_df = materialize(excluded_df.select(row_key(excluded_df).alias("key")), "keys")
    remaining_df = filter_by_keys(docs_df, keys_df, "left_anti", broadcast_keys)
    assert remaining_df.columns == docs_df.columns
    assert row_multiset(remaining_df.select(docs_df.columns[:4])) == row_multiset(
        EDGE_CASE_ROWS[:7] + EDGE_CASE_ROWS[8:10] + EDGE_CASE_ROWS[11:]
    )
