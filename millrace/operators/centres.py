"""Linear-time clustering of embeddings into cells around centroids.

Locality-sensitive hashing (LSH) partitions the vectors of each dimension into shards of bounded size, and each shard
is clustered by spherical k-means in its own task. Centroids are never broadcast, so their number is unbounded, and
vectors of different dimensions are clustered independently.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from millrace.operators.joins import join_summary
from millrace.operators.nearest import to_normalized_matrix
from millrace.session import ship_package

KMEANS_ITERATIONS = 3


def with_cells(
    vectors: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> DataFrame:
    """Assign a ``cell`` to each row from ``usable_vectors``, storing the centroid as ``centre`` on one row per cell.

    Cell ids have the form ``shard/number``. Assignments do not depend on the input partitioning.
    """
    ship_package(vectors.sparkSession)
    num_shards = F.ceil(F.count("*") / rows_per_shard)
    bit_counts = vectors.groupBy("width").agg(
        F.ceil(F.log2(num_shards)).cast("int").alias("_bits")
    )
    hashed = join_summary(vectors, bit_counts, ["width"]).withColumns(
        {"_region": _region(), "_lot": F.xxhash64(*keys)}
    )
    shard_counts = hashed.groupBy("width", "_region").agg(num_shards.alias("_shards"))
    shard = F.concat_ws("-", "width", "_region", F.pmod("_lot", "_shards"))
    sharded = join_summary(hashed, shard_counts, ["width", "_region"]).select(
        *vectors.columns, "_lot", shard.alias("_shard")
    )
    schema = (
        StructType(list(vectors.schema))
        .add("cell", "string")
        .add("centre", ArrayType(FloatType()))
    )
    return sharded.groupBy("_shard").applyInArrow(_cluster_shard, schema.toNullable())


def shard_of(cell_col: str) -> Column:
    """Extract the shard id from a cell id."""
    return F.substring_index(cell_col, "/", 1)


def _region() -> Column:
    """Compute an LSH signature by comparing ``_bits`` pairs of coordinates. Similar vectors tend to collide."""

    def get_coordinate(bit: Column, side: int) -> Column:
        return F.col("embedding")[F.pmod(F.hash(bit, F.lit(side)), F.col("width"))]

    signs = F.transform(
        F.array_repeat(F.lit(0), "_bits"),
        lambda _, bit: get_coordinate(bit, 0) > get_coordinate(bit, 1),
    )
    return F.aggregate(
        signs, F.lit(0).cast("bigint"), lambda acc, sign: 2 * acc + sign.cast("int")
    )


def _cluster_shard(shard: pa.Table) -> pa.Table:
    """Run spherical k-means with k = 2 * sqrt(shard size), seeded from the vectors with the lowest key hashes."""
    shard = shard.sort_by("_lot")
    points = to_normalized_matrix(shard)
    centroids = points[: math.ceil(2 * math.sqrt(len(points)))].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = (points @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        # Leave a centroid unchanged if its vectors sum to zero.
        np.divide(sums, norms, out=centroids, where=norms > 0)
    centroid_by_row = {
        row: centroids[cluster]
        for cluster, row in zip(*np.unique(assignments, return_index=True))
    }
    shard_id = shard["_shard"][0].as_py()
    return (
        shard.drop_columns(["_lot", "_shard"])
        .append_column(
            "cell", pa.array([f"{shard_id}/{cluster}" for cluster in assignments])
        )
        .append_column(
            "centre",
            pa.array(map(centroid_by_row.get, range(len(shard)))).cast(
                pa.list_(pa.float32())
            ),
        )
    )
