"""Compare operators against brute-force references, using small blocks and tiles to cover boundary cases."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import inspection, ordered
from millrace.operators.components import connected_components, distinct_links
from millrace.operators.nearest import nearest_documents
from millrace.operators.regression import fit_least_squares
from millrace.operators.vector_index import VectorIndex
from tests.helpers import row_multiset, make_df, records, settings


@pytest.fixture(scope="module")
def events(spark):
    """Return events skewed towards one hot key, with sparse positions that include negative and 64-bit values."""
    rng = random.Random(1)
    row_counts = {"hot": 300, "small": 12, "single": 1}
    rows = [
        (
            key,
            position + (2**40 if position > 400 else 0),
            rng.choice([None, *range(50)]),
        )
        for key, count in row_counts.items()
        for position in rng.sample(range(-50, 500), count)
    ]
    return make_df(spark, rows, "key string, position bigint, value int").repartition(3)


def running_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_running_max_matches_window_function(events, width):
    actual_df = ordered.with_running_max(
        events, ["key"], "position", "value", "top", width
    )
    assert row_multiset(actual_df) == row_multiset(
        events.withColumn("top", F.max("value").over(running_window()))
    )


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_session_aggregation_matches_window_function(events, width):
    is_session_start = F.col("value") < 3
    aggregations = [F.min("position"), F.count("*")]
    actual_df = ordered.aggregate_sessions(
        events.union(events), ["key"], "position", is_session_start, aggregations, width
    )
    sessions_df = events.withColumn(
        "stretch", F.count_if(is_session_start).over(running_window())
    )
    assert row_multiset(actual_df) == row_multiset(
        sessions_df.groupBy("key", "stretch").agg(*aggregations).drop("stretch")
    )


def test_ranks_are_contiguous_across_range_partitions(spark, events):
    order_by = [F.desc("value"), "position"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = ordered.with_rank(events, ["key"], order_by, "place")
    assert row_multiset(ranked_df) == row_multiset(
        events.withColumn(
            "place", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
        )
    )


def test_row_index_is_contiguous(events):
    indexed_df, count = ordered.with_index(events, "index")
    assert sorted(row[-1] for row in records(indexed_df)) == list(range(count))
    assert row_multiset(indexed_df.drop("index")) == row_multiset(events)


def test_head_and_tail_overlap_for_small_table(spark):
    df = make_df(spark, [("é", 1), (None, 1), ("z", 1), ("z", 1)], "name string, n int")
    assert row_multiset(
        inspection.head_and_tail(df, ["n", "name"], 10, 2).drop("n")
    ) == row_multiset(
        [
            ("head", 1, None),
            ("head", 2, "z"),
            ("head", 3, "z"),
            ("head", 4, "é"),
            ("tail", 3, "z"),
            ("tail", 4, "é"),
        ]
    )


def test_profile_handles_arbitrary_column_names_and_types(spark):
    df = make_df(
        spark,
        [("", None, [1]), ("🙂é", None, None)],
        "`a.b` string, `no values` string, c array<int>",
    )
    assert records(inspection.profile(df)) == [
        ("a.b", 1, "string", 2, 2, 1, 2),
        ("no values", 2, "string", 2, 0, 0, None),
        ("c", 3, "array<int>", 2, 1, 0, None),
    ]


@pytest.mark.parametrize("last_links", [0, 1000])
def test_connected_components_of_chain_star_and_self_loop(spark, last_links):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, 1000 + n) for n in range(1, 100)]
    edges_df = make_df(
        spark, [*chain, *star, (5000, 5000), (6001, 6000), (6000, 6001)], "a int, b int"
    )
    labelled_df = connected_components(distinct_links(edges_df, "a", "b"), last_links)
    components_df = (
        labelled_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert row_multiset(components_df) == row_multiset(
        [(0, 200, 201), (1000, 1099, 100), (5000, 5000, 1), (6000, 6001, 2)]
    )


def test_least_squares_with_collinear_and_constant_features(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(50_000, 10, (2, 60))
    data = np.column_stack(
        [a, b, a + 2 * b, np.full(60, 0.1), 3 * a - b + rng.normal(size=60)]
    )
    df = make_df(
        spark,
        [*map(tuple, data), (1, 1, 1, 1, None)],
        "a double, b double, c double, d double, y double",
    )
    model = fit_least_squares(df, "y", ["a", "b", "c", "d"])
    design = np.column_stack([a - a.mean(), b - b.mean(), np.ones(60)])
    expected = design @ np.linalg.lstsq(design, data[:, -1])[0]
    assert model.training_rows == 60
    assert [
        value for (value,) in records(df.dropna().select(model.estimate()))
    ] == pytest.approx(expected, abs=1e-5)


def cosine_ranking(
    queries: list[tuple], documents: list[tuple], top_k: int
) -> dict[tuple, tuple]:
    def normalise_valid_vectors(rows):
        non_null_vectors = (
            (key, np.array(vector, "float32").astype(float))
            for key, vector in rows
            if vector and None not in vector
        )
        return [
            (key, vector / np.linalg.norm(vector))
            for key, vector in non_null_vectors
            if np.isfinite(vector).all() and vector.any()
        ]

    ranking = {}
    doc_vectors = normalise_valid_vectors(documents)
    for query_id, query_vector in normalise_valid_vectors(queries):
        scored = sorted(
            (-round(float(query_vector @ vector), 12), key)
            for key, vector in doc_vectors
            if len(vector) == len(query_vector)
        )
        ranking |= {
            (query_id, rank): (key, -score)
            for rank, (score, key) in enumerate(scored[:top_k], start=1)
        }
    return ranking


@pytest.fixture(scope="module")
def vectors():
    """Return query and document vectors, some invalid or of a different dimension. A third of the documents are identical."""
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(12, 8))
    points = (
        centroids[rng.integers(12, size=440)] + rng.normal(scale=0.4, size=(440, 8))
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [float("nan")] * 8,
        [float("-inf")] + [1.0] * 7,
        [None] + [1.0] * 7,
        [1.0, 2.0],
    ]
    documents = [
        (f"doc{n}", vector)
        for n, vector in enumerate(
            points[40:] + [points[0]] * 200 + edge_cases + [[3e38, 0.0]]
        )
    ]
    return list(enumerate(points[:40] + edge_cases + [[1.0, 2.0, 3.0]])), documents


def make_vector_dfs(spark, vectors):
    queries, documents = vectors
    return (
        make_df(spark, queries, "query_id bigint, embedding array<float>"),
        make_df(spark, documents, "key string, embedding array<float>").repartition(3),
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_broadcast_values": 0, "tile_values": 200}],
    ids=["broadcast", "tiled"],
)
def test_nearest_documents_match_brute_force(spark, vectors, limits):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = records(
            nearest_documents(*make_vector_dfs(spark, vectors), ["key"], 5, **limits)
        )
    expected = cosine_ranking(*vectors, 5)
    assert len(actual) == len(expected)
    for query_id, rank, key, similarity in actual:
        assert (key, pytest.approx(similarity, abs=1e-9)) == expected[query_id, rank]


def test_vector_index_is_deterministic_and_reloadable_with_high_recall(
    spark, vectors, tmp_path
):
    queries_df, documents_df = make_vector_dfs(spark, vectors)
    VectorIndex(spark, str(tmp_path / "a")).build(documents_df, ["key"])
    actual = records(VectorIndex(spark, str(tmp_path / "a")).search(queries_df, 5))
    expected = cosine_ranking(*vectors, 5)
    assert {row[:2] for row in actual} == set(expected)
    assert (
        np.mean(
            [
                similarity >= expected[query_id, rank][1] - 1e-6
                for query_id, rank, _, similarity in actual
            ]
        )
        > 0.9
    )
    rebuilt_index = VectorIndex(spark, str(tmp_path / "b")).build(
        documents_df.repartition(5), ["key"]
    )
    assert row_multiset(rebuilt_index.search(queries_df, 5)) == row_multiset(actual)
    assert rebuilt_index.search(queries_df, 5, probes=0).count() == len(expected)


def test_multilevel_index_has_high_recall_and_is_unaffected_by_high_dimensional_outlier(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 12))
    points = (
        centroids[rng.integers(40, size=3030)] + rng.normal(scale=0.3, size=(3030, 12))
    ).tolist()
    vectors = list(enumerate(points[:30])), [
        (f"doc{n}", vector) for n, vector in enumerate(points[30:])
    ]
    with_outlier = [*vectors[0], (99, [1.0] * 300_000)], [
        *vectors[1],
        ("stray", [1.0] * 300_000),
    ]
    results = []
    for name, (queries_df, documents_df) in (
        ("plain", make_vector_dfs(spark, vectors)),
        ("stray", make_vector_dfs(spark, with_outlier)),
    ):
        index = VectorIndex(spark, str(tmp_path / name)).build(
            documents_df, ["key"], shard_rows=400, top_centres=60
        )
        results.append(sorted(records(index.search(queries_df, 5))))
    assert (tmp_path / "plain/build_1/level_2").exists()
    assert results[1] == [*results[0], (99, 1, "stray", pytest.approx(1))]
    expected = cosine_ranking(*vectors, 5)
    assert len(results[0]) == len(expected)
    assert (
        np.mean(
            [
                similarity >= expected[query_id, rank][1] - 1e-6
                for query_id, rank, _, similarity in results[0]
            ]
        )
        > 0.9
    )
