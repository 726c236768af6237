"""Near-duplicate detection for embeddings using an exact metric range join (Das Sarma, He and Chaudhuri, VLDB 2014).

For unit vectors, a cosine threshold is a bound on Euclidean distance. Each vector is assigned to its nearest pivot's
cell and replicated to other cells that the triangle inequality cannot rule out. Cells are then joined independently.

Pivots affect only performance. Pruning depends on the data: vectors spread uniformly over many dimensions lie near
every cell boundary, in which case the cost within a label approaches that of a tiled all-pairs comparison.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.groups import UnionFind, with_component_min
from millrace.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from millrace.operators.joins import join_summary
from millrace.session import ship_package
from millrace.workspace import materialize

# Limit the size of the pivot broadcast. A space with too few pivots has larger cells, which are split into more tiles.
MAX_PIVOTS = 2048
MAX_PIVOT_WIDTH = 4096

# Approximate size of a tile block, in vectors or in total elements, whichever gives fewer vectors.
BLOCK_ROWS = 1 << 14
BLOCK_VALUES = 1 << 21

# Batch sizes: vectors per cell assignment step, and pairs per cosine similarity matrix.
STRIP_ROWS = 256
STRIP_PAIRS = 1 << 21

# Margin added to cell boundaries to absorb floating-point error.
TOLERANCE = 1e-6


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.93,
    pivot_density: float = 1 / 16,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (minimum reachable id) and ``kept``.

    A row matches nothing if its label is null, or its vector is null, empty, zero or has null or non-finite elements.
    Vectors of different dimensions never match. Exact duplicate rows match each other. A row with a null id matches
    like any other but is never kept. Other columns are ignored, and empty input returns no rows.

    A label with n distinct vectors gets about ``1 + pivot_density * sqrt(n)`` pivots.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least -1 and below 1.")
    ship_package(df.sparkSession)
    keyed_df = df.select(
        "vec_id",
        "embedding",
        _digest("label", F.size("embedding")).alias("space"),
        F.when(_is_comparable(), _digest("label", "embedding")).alias("node"),
    )
    distinct_df = (
        keyed_df.dropna(subset="node")
        .groupBy("node", "space", "embedding")
        .agg(F.count("*").alias("copies"))
    )
    distinct_df = materialize(distinct_df, "vectors")

    assigned_df = _with_cell_assignments(
        distinct_df,
        _choose_pivots(distinct_df, pivot_density),
        math.sqrt(2 - 2 * min_cosine),
    )
    block_size = F.least(F.ceil(BLOCK_VALUES / F.size("embedding")), F.lit(block_rows))
    tiles = replicate_to_tiles(
        assigned_df, ["space", "cell"], block_size, F.col("visitor")
    ).groupBy("space", "cell", *TILE_COLUMNS)
    matches_df = tiles.applyInArrow(
        lambda tile: _join_tile(tile, min_cosine),
        "node string, root string, n_links bigint",
    )
    matches_df = materialize(matches_df, "found")

    duplicates_df = distinct_df.filter("copies > 1").select(
        "node", (F.col("copies") - 1).alias("n_links")
    )
    degrees_df = (
        matches_df.drop("root")
        .unionByName(duplicates_df)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    members_df = materialize(
        join_summary(keyed_df.select("vec_id", "node"), degrees_df, ["node"], "left"),
        "members",
    )
    return with_component_min(members_df, matches_df, "vec_id", "component_id").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias(
            "kept"
        ),
    )


def _digest(*cols: Column | str) -> Column:
    """Hash the columns to 128 bits, so collisions are negligible even across trillions of values."""
    return F.format_string(
        "%016x%016x", *(F.xxhash64(F.lit(seed), *cols) for seed in (0, 1))
    )


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of the same dimension in double precision, avoiding overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rows_by_space(spaces: pa.Array) -> dict[str, list[int]]:
    indices = defaultdict(list)
    for i, space in enumerate(spaces.to_pylist()):
        indices[space].append(i)
    return indices


def _choose_pivots(distinct_df: DataFrame, density: float) -> dict[str, np.ndarray]:
    """Sample pivots deterministically from each space, so dense regions get more cells."""
    rates_df = distinct_df.groupBy("space").agg(
        ((1 + density * F.sqrt(F.count("*"))) / F.count("*")).alias("chance")
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("node"), 11) / 2**53
    sampled_df = join_summary(distinct_df, rates_df, ["space"]).filter(
        sample_key < F.col("chance")
    )
    sample = (
        sampled_df.filter(F.size("embedding") <= MAX_PIVOT_WIDTH)
        .orderBy(sample_key, "node")
        .limit(MAX_PIVOTS)
        .toArrow()
    )
    embeddings = sample["embedding"].combine_chunks()
    return {
        space: _normalize_embeddings(embeddings.take(rows))
        for space, rows in _rows_by_space(sample["space"]).items()
    }


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign unit vectors to cells, returning row indices, cell ids and whether each assignment is a replica."""
    cosines = points @ pivots.T
    home_cell = cosines.argmax(axis=1)[:, None]
    max_cosine = cosines.max(axis=1)[:, None]
    # By the triangle inequality, a neighbour's pivot is at most two radii further away than the point's own.
    in_range = (
        _chord_distance(cosines) - _chord_distance(max_cosine) <= 2 * radius + TOLERANCE
    )
    # The point must also be within one radius of the hyperplane bisecting the two pivots.
    in_range &= (
        max_cosine - cosines
        <= radius * _chord_distance(pivots[home_cell[:, 0]] @ pivots.T) + TOLERANCE
    )
    # Replicate in only one direction per pair of cells, chosen by parity to balance the load.
    cells = np.arange(len(pivots))
    can_replicate = ((home_cell + cells) % 2 == 1) == (home_cell < cells)
    rows, target_cells = np.nonzero((in_range & can_replicate) | (home_cell == cells))
    return rows, target_cells, target_cells != home_cell[rows, 0]


def _with_cell_assignments(
    distinct_df: DataFrame, pivots: dict[str, np.ndarray], radius: float
) -> DataFrame:
    pivots_bc = distinct_df.sparkSession.sparkContext.broadcast(pivots)

    def with_cells(
        batch: pa.RecordBatch, cells: np.ndarray, is_replica: np.ndarray
    ) -> pa.RecordBatch:
        return batch.append_column("cell", pa.array(cells, pa.int32())).append_column(
            "visitor", pa.array(is_replica)
        )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            no_pivot_rows = []
            for space, space_rows in _rows_by_space(batch["space"]).items():
                if space not in pivots_bc.value:
                    no_pivot_rows += space_rows
                    continue
                for start in range(0, len(space_rows), STRIP_ROWS):
                    chunk = batch.take(space_rows[start : start + STRIP_ROWS])
                    rows, cells, is_replica = assign_cells(
                        _normalize_embeddings(chunk["embedding"]),
                        pivots_bc.value[space],
                        radius,
                    )
                    for indices in np.array_split(
                        np.arange(len(rows)), 1 + len(rows) // (16 * STRIP_ROWS)
                    ):
                        yield with_cells(
                            chunk.take(rows[indices]),
                            cells[indices],
                            is_replica[indices],
                        )
            if no_pivot_rows:
                yield with_cells(
                    batch.take(no_pivot_rows),
                    np.zeros(len(no_pivot_rows), int),
                    np.zeros(len(no_pivot_rows), bool),
                )

    return distinct_df.mapInArrow(
        assign_batches, f"{distinct_df.schema.toDDL()}, cell int, visitor boolean"
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the matching row count and union-find root for each vector that has a match in the tile."""
    tile = tile.sort_by("on_right")
    points = _normalize_embeddings(tile["embedding"].combine_chunks())
    copies = tile["copies"].to_numpy()
    n_left = len(tile) - int(tile["on_right"].to_numpy().sum())
    on_diagonal = tile["left_block"][0] == tile["right_block"][0]
    union_find = UnionFind(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    step = max(STRIP_PAIRS // len(tile), 1)
    for start in range(0, n_left, step):
        right_start = start if on_diagonal else n_left
        matches = (
            points[start : min(start + step, n_left)] @ points[right_start:].T
            >= min_cosine
        )
        if on_diagonal:
            matches[:, : len(matches)] = np.triu(matches[:, : len(matches)], 1)
        rows = np.flatnonzero(matches.any(axis=1))
        columns = np.flatnonzero(matches.any(axis=0))
        matches = matches[rows][:, columns]
        rows = rows + start
        columns = columns + right_start
        n_links[rows] += matches @ copies[columns]
        n_links[columns] += copies[rows] @ matches
        # Skip pairs that are already connected, which is nearly all of them in a dense component.
        src, dst = np.nonzero(
            matches & (union_find.roots[rows, None] != union_find.roots[columns])
        )
        union_find.link(rows[src], columns[dst])
    nodes = tile["node"]
    return pa.table(
        {"node": nodes, "root": nodes.take(union_find.roots), "n_links": n_links}
    ).filter(n_links > 0)
