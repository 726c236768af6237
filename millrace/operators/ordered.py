"""Order-dependent operators that stay parallel on skewed keys.

A window partitioned by key sorts all rows of that key in one task. These operators split each key into blocks, apply
the window within each block, and propagate state from preceding blocks through a summary table with one row per block.
Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.joins import join_summary
from millrace.operators.reports import create_report_df
from millrace.workspace import materialize

# Number of consecutive positions per block.
BLOCK_WIDTH = 1 << 16


def block_of(position_col: str, block_width: int = BLOCK_WIDTH) -> Column:
    """Return the block ID for an integer position, such as an offset or a line number."""
    return F.expr(f"{position_col} div {block_width:d}")


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_block_window(keys: Sequence[str], position_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add the running maximum of ``value_col`` per key, ordered by ``position_col``, which must be unique per key."""
    blocked_df = df.withColumn("_block", block_of(position_col, block_width))
    preceding_max_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.max(value_col).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(_preceding_blocks_window(keys)))
        .filter("_carried IS NOT NULL")
    )
    joined_df = join_summary(blocked_df, preceding_max_df, [*keys, "_block"], "left")
    running_max = F.greatest(
        "_carried", F.max(value_col).over(_running_block_window(keys, position_col))
    )
    return joined_df.select(*df.columns, running_max.alias(output_col))


def aggregate_sessions(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    is_start: Column,
    aggregates: Sequence[Column],
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Sessionize each key's rows and aggregate per session. A session starts at each row where ``is_start`` is true.

    Rows before a key's first session start form their own session. Exact duplicates are dropped, and the remaining
    rows must have unique positions within their key.
    """
    blocked_df = df.withColumns(
        {
            "_block": block_of(position_col, block_width),
            "_opening": F.when(is_start, F.col(position_col)),
        }
    )
    # A block's leading rows may continue an earlier session. Reassign them to the block where that session started.
    preceding_blocks = _preceding_blocks_window(keys)
    last_start_block = F.max(F.when(F.isnotnull("_first"), F.col("_block"))).over(
        preceding_blocks
    )
    session_start_block = F.coalesce(
        last_start_block, F.min("_block").over(preceding_blocks)
    )
    boundaries_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.min("_opening").alias("_first"))
        .withColumn("_began_in", session_start_block)
        .filter("_began_in IS NOT NULL")
    )
    stays_in_block = F.isnull("_began_in") | (F.col(position_col) >= F.col("_first"))
    return (
        join_summary(blocked_df.distinct(), boundaries_df, [*keys, "_block"], "left")
        .withColumn(
            "_block",
            F.when(stays_in_block, F.col("_block")).otherwise(F.col("_began_in")),
        )
        .withColumn(
            "_opening",
            F.max("_opening").over(_running_block_window(keys, position_col)),
        )
        .groupBy(*keys, "_block", "_opening")
        .agg(*aggregates)
        .drop("_block", "_opening")
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by columns of any type. Each range partition acts as a block."""
    indexed_df = _with_partition_positions(
        df.repartitionByRange(*keys, *order_by).sortWithinPartitions(*keys, *order_by)
    )
    preceding_count = F.zeroifnull(F.sum("_size").over(_preceding_blocks_window(keys)))
    offsets_df = _block_sizes(indexed_df, keys).select(
        *keys, "_block", (preceding_count + 1 - F.col("_first")).alias("_shift")
    )
    return join_summary(indexed_df, offsets_df, [*keys, "_block"]).select(
        *df.columns, F.expr("_place + _shift").alias(output_col)
    )


def with_index(df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Add a contiguous 0-based index in arbitrary order, without sorting. Return the result and its row count."""
    indexed_df = _with_partition_positions(df)
    offsets, row_count = [], 0
    for block_id, block_size, first_id in sorted(
        _block_sizes(indexed_df, []).collect()
    ):
        offsets.append((block_id, row_count - first_id))
        row_count += block_size
    offsets_df = create_report_df(df.sparkSession, offsets, "_block int, _shift bigint")
    joined_df = indexed_df.join(F.broadcast(offsets_df), "_block")
    return (
        joined_df.select(*df.columns, F.expr("_place + _shift").alias(output_col)),
        row_count,
    )


def _with_partition_positions(df: DataFrame) -> DataFrame:
    """Add partition IDs and consecutive per-partition row IDs. Materialize them, as recomputation could change them."""
    id_cols = {
        "_block": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(df.withColumns(id_cols), "placed")


def _block_sizes(indexed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return indexed_df.groupBy(*keys, "_block").agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task keeps only its local top rows
    per key before the shuffle, which limits the data shuffled for a hot key.
    """
    ranked_df = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(output_col) <= n)
