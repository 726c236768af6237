"""Nearest-neighbour document search by cosine similarity.

Queries have ``query_id`` and ``embedding``; documents have key columns and ``embedding``. Only vectors of the same
dimension are compared. Tasks score blocks by matrix multiplication and emit only their top-k matches per query, so the
cross join is never materialized.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.aggregates import total
from millrace.operators.ordered import top_n_per_key
from millrace.session import ship_package
from millrace.workspace import materialize

# Broadcast the queries only if their vectors contain at most this many values in total (16 MB).
MAX_BROADCAST_VALUES = 2_000_000

# Approximate number of vector values on each side of a tile (queries and documents).
TILE_VALUES = 2_000_000

# Maximum number of similarity scores a task holds in memory at once.
MAX_SCORES = 4_000_000


def usable_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is a finite, non-zero vector, and add its dimension as ``width``."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    # array_contains returns null if the array contains a null, so the filter drops those rows too.
    is_complete = ~F.array_contains("embedding", F.lit(float("nan")).cast("float"))
    return df.filter(is_complete & (max_abs > 0) & (max_abs < float("inf"))).withColumn(
        "width", F.size("embedding")
    )


def to_normalized_matrix(table: pa.Table) -> np.ndarray:
    """Convert embeddings of the same dimension to a matrix with L2-normalized rows."""
    matrix = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def group_by_width(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield each distinct ``width`` with its rows."""
    for width in pc.unique(table["width"]).to_pylist():
        yield width, table.filter(pc.equal(table["width"], width))


def score_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute ``left @ right.T`` in row blocks, yielding each block's start index and scores."""
    block_size = max(1, MAX_SCORES // len(right))
    for start in range(0, len(left), block_size):
        yield start, left[start : start + block_size] @ right.T


def nearest_documents(
    queries: DataFrame,
    documents: DataFrame,
    keys: Sequence[str],
    count: int,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the exact top ``count`` documents per query: ``query_id``, ``rank_no``, the keys and ``similarity``.

    Ties are broken by ascending keys. Small query sets are broadcast to avoid shuffling the documents;
    large ones are compared with the documents in tiles.
    """
    queries = usable_vectors(queries.select("query_id", "embedding"))
    documents = usable_vectors(documents.select(*keys, "embedding"))
    if queries.agg(total("width")).first()[0] <= max_broadcast_values:
        return _rank_matches(_scan(queries, documents, keys, count), keys, count)
    inputs_with_cells = (
        df.withColumn("cell", F.col("width")) for df in (queries, documents)
    )
    return nearest_within_cells(*inputs_with_cells, keys, count, tile_values)


def nearest_within_cells(
    queries: DataFrame,
    documents: DataFrame,
    keys: Sequence[str],
    count: int,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Like ``nearest_documents``, but compare only rows in the same ``cell``. Large cells are split into tiles."""

    def count_shards(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.sum("width") / tile_values).alias(output_col)
        )

    def assign_tiles(
        df: DataFrame, id_cols: Sequence[str], shard_col: str, other_col: str
    ) -> DataFrame:
        sharded = df.join(shard_counts, "cell").withColumn(
            shard_col, F.pmod(F.xxhash64(*id_cols), F.col(shard_col))
        )
        return sharded.withColumn(
            other_col,
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_col) - 1)),
        )

    def search_tile(tile_queries: pa.Table, tile_documents: pa.Table) -> pa.Table:
        return _best_matches(tile_queries, tile_documents, keys, count)[0]

    ship_package(documents.sparkSession)
    joined_counts = count_shards(queries, "query_shard").join(
        count_shards(documents, "document_shard"), "cell"
    )
    shard_counts = materialize(joined_counts, "tiles")
    tile_keys = ("cell", "query_shard", "document_shard")
    query_tiles = assign_tiles(
        queries, ["query_id"], "query_shard", "document_shard"
    ).groupBy(*tile_keys)
    document_tiles = assign_tiles(
        documents, keys, "document_shard", "query_shard"
    ).groupBy(*tile_keys)
    matches = query_tiles.cogroup(document_tiles).applyInArrow(
        search_tile, _match_schema(queries, documents, keys)
    )
    return _rank_matches(matches, keys, count)


def _scan(
    queries: DataFrame, documents: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    ship_package(documents.sparkSession)
    queries_bc = documents.sparkSession.sparkContext.broadcast(
        dict(group_by_width(queries.toArrow()))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches, candidates = {}, {}
        for batch in batches:
            for width, table in group_by_width(pa.table(batch)):
                if width in queries_bc.value:
                    table = (
                        pa.concat_tables([candidates[width], table])
                        if width in candidates
                        else table
                    )
                    matches[width], candidates[width] = _best_matches(
                        queries_bc.value[width], table, keys, count
                    )
        for top_matches in matches.values():
            yield from top_matches.to_batches()

    return documents.mapInArrow(
        search_partition, _match_schema(queries, documents, keys)
    )


def _best_matches(
    queries: pa.Table, documents: pa.Table, keys: Sequence[str], count: int
) -> tuple[pa.Table, pa.Table]:
    """Return the top ``count`` matches per query and the distinct documents in those matches."""
    documents = documents.sort_by([(key, "ascending") for key in keys])
    count = min(count, documents.num_rows)
    indices = np.empty((queries.num_rows, count), dtype=np.int64)
    similarity = np.empty((queries.num_rows, count))
    if indices.size:
        query_matrix = to_normalized_matrix(queries)
        document_matrix = to_normalized_matrix(documents)
        for start, scores in score_blocks(query_matrix, document_matrix):
            # Matrix multiplication may round duplicate vectors differently, so rescore the candidates consistently.
            candidate_masks = (
                scores >= np.partition(scores, -count, axis=1)[:, [-count]] - 1e-12
            )
            for query_index, mask in enumerate(candidate_masks, start):
                candidates = np.flatnonzero(mask)
                exact_scores = (
                    document_matrix[candidates] * query_matrix[query_index]
                ).sum(axis=1)
                top_k = np.argsort(-exact_scores, kind="stable")[:count]
                indices[query_index], similarity[query_index] = (
                    candidates[top_k],
                    exact_scores[top_k],
                )
    matches = documents.select(keys).take(indices.ravel())
    matches = matches.append_column(
        "query_id", queries["query_id"].take(np.arange(queries.num_rows).repeat(count))
    )
    return matches.append_column(
        "similarity", pa.array(similarity.ravel())
    ), documents.take(np.unique(indices))


def _match_schema(
    queries: DataFrame, documents: DataFrame, keys: Sequence[str]
) -> StructType:
    fields = [*(documents.schema[key] for key in keys), queries.schema["query_id"]]
    return StructType(fields).add("similarity", "double").toNullable()


def _rank_matches(matches: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    top_matches = top_n_per_key(
        matches, ["query_id"], [F.desc("similarity"), *keys], count
    )
    return top_matches.select("query_id", "rank_no", *keys, "similarity")
