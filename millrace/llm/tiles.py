"""Split each group's pairwise comparisons into tiles of bounded size, so that skewed groups cannot overload a task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_summary

TILE_COLUMNS = ("left_block", "right_block")


def replicate_to_tiles(
    df: DataFrame, group_cols: Sequence[str], block_rows: Column, visitor: Column
) -> DataFrame:
    """Replicate each row, identified by ``node``, to the tiles that need it, adding ``TILE_COLUMNS`` and ``on_right``.

    Within a tile, callers should compare left rows with right rows and, on diagonal tiles (equal block numbers), left
    rows with each other. This compares every pair in a group exactly once, except that rows matching ``visitor`` are
    probe-only and are never compared with each other.

    A group of up to ``block_rows`` rows is a single tile. Larger groups are hash-partitioned into blocks of about that
    size. ``block_rows`` must be constant within a group.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / F.max(block_rows)).cast("int")

    oversized_groups = (
        df.groupBy(*group_cols)
        .agg(
            F.greatest(count_blocks(~visitor), F.lit(1)).alias("resident_blocks"),
            count_blocks(visitor).alias("visitor_blocks"),
            (F.count("*") > F.max(block_rows)).alias("crowded"),
        )
        .filter("crowded")
    )
    resident_blocks = F.col("resident_blocks")
    visitor_blocks = F.col("visitor_blocks")
    is_single_tile = resident_blocks.isNull()
    node_hash = F.hash("node")
    block = F.when(is_single_tile, 0).when(
        visitor, resident_blocks + F.pmod(node_hash, visitor_blocks)
    )
    n_replicas = (
        F.when(is_single_tile, 1)
        .when(visitor, resident_blocks)
        .otherwise(resident_blocks + visitor_blocks)
    )
    return (
        join_summary(df, oversized_groups, group_cols, "left")
        .withColumn("block", block.otherwise(F.pmod(node_hash, resident_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .select(
            *df.columns,
            F.least("block", "partner").alias("left_block"),
            F.greatest("block", "partner").alias("right_block"),
            (visitor | (F.col("block") > F.col("partner"))).alias("on_right"),
        )
    )
