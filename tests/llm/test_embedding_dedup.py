"""Test the embedding range join against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.embedding_dedup import assign_cells, near_duplicate_vectors
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import connected_components, nulls_last, read_stored_rows

COLUMNS = "vec_id bigint, embedding array<float>, label int"


def reference_embedding_dedup(rows: list[tuple], min_cosine: float) -> list[tuple]:
    def normalize(vector):
        is_valid = (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    rows = sorted(rows, key=nulls_last)
    points = [
        (label, None if label is None else normalize(vector))
        for _, vector, label in rows
    ]
    pairs = [
        (i, j)
        for i, (label, a) in enumerate(points)
        for j, (other_label, b) in enumerate(points[:i])
        if label == other_label
        and a is not None
        and b is not None
        and len(a) == len(b)
        and a @ b >= min_cosine
    ]
    degrees = np.bincount(np.array(pairs, int).ravel(), minlength=len(rows))
    component_ids = [rows[root][0] for root in connected_components(len(rows), pairs)]
    return [
        (id_, n, component_id, id_ is not None and id_ == component_id)
        for (id_, *_), n, component_id in zip(rows, degrees, component_ids)
    ]


def random_vectors(count: int, dim: int) -> np.ndarray:
    return np.random.default_rng(dim).normal(size=(count, dim)).astype(np.float32)


def test_full_table_matches_reference(spark, data_dir):
    rows = read_stored_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    assert row_multiset(queries.embedding_duplicates(spark, data_dir)) == row_multiset(
        reference_embedding_dedup(rows, 0.93)
    )


@pytest.mark.parametrize(("pivot_density", "block_rows"), [(3, 1000), (0.4, 16)])
def test_finds_duplicates_across_cells_and_tiles(spark, pivot_density, block_rows):
    cluster = np.float32(1 + 0.25 * random_vectors(300, 16))
    vectors = [
        *random_vectors(300, 5).tolist(),
        *cluster.tolist(),
        *[cluster[0].tolist()] * 200,
    ]
    rows = [(i * 7 % 809, vector, int(i % 7 == 0)) for i, vector in enumerate(vectors)]
    expected = reference_embedding_dedup(rows, 0.93)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 400
    assert row_multiset(
        near_duplicate_vectors(
            make_df(spark, rows, COLUMNS), 0.93, pivot_density, block_rows
        )
    ) == row_multiset(expected)


def test_dense_cluster_spanning_multiple_chunks(spark):
    cluster = np.float32(1 + 0.2 * random_vectors(3000, 32))
    points = cluster / np.linalg.norm(cluster.astype(float), axis=1, keepdims=True)
    embeddings_df = make_df(
        spark,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(cluster.tolist())],
        COLUMNS,
    )
    actual = (
        near_duplicate_vectors(embeddings_df, pivot_density=0)
        .orderBy("vec_id")
        .collect()
    )
    assert [row.n_links for row in actual] == (
        (points @ points.T >= 0.93).sum(axis=1) - 1
    ).tolist()
    assert {row.component_id for row in actual} == {0}


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1.0, -0.0], 1),
        (32, [2.0**120, 0.0], 1),
    ]
    rows += [
        (33, [2.0**-140, 0.0], 1),
        (None, [4.0, 0.5], 1),
        (None, [-1.0, 0.0], 1),
        (31, [0.0, 1.0], 1),
    ]
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("node", "space", "cell", "n_links", "component_id", "copies")
    }
    actual = near_duplicate_vectors(
        make_df(spark, rows, COLUMNS).withColumns(conflicting_columns), pivot_density=9
    )
    assert row_multiset(actual) == row_multiset(reference_embedding_dedup(rows, 0.93))


def test_empty_table(spark):
    assert near_duplicate_vectors(make_df(spark, [], COLUMNS)).isEmpty()


def test_only_vectors_near_a_boundary_are_replicated():
    points = random_vectors(2000, 3).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    row_indices, _, is_replica = assign_cells(points, points[:40], radius=0.05)
    assert row_indices[~is_replica].tolist() == list(range(2000))
    assert 0 < is_replica.sum() < 600
