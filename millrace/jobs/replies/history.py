"""Build the chat history for each user turn in a conversation.

A typical conversation fits in one window partition. Very large ones are split into blocks of turns, and oversized
blocks into shards. The few boundary rows that a shard's histories need are replicated into it, so the same window
handles conversations of any size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import join_before_grouping
from millrace.operators.ordered import block_of, top_n_per_key
from millrace.workspace import materialize

TURNS_PER_BLOCK = 1024
ROWS_PER_SHARD = 100_000

_TURN_COLUMNS = ("turn", "role", "text")
_BLOCK_KEY = ("conv_id", "block")
_SHARD_KEY = (*_BLOCK_KEY, "shard")


def build_user_turn_history(
    conversations: DataFrame,
    history_size: int = 6,
    turns_per_block: int = TURNS_PER_BLOCK,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return one row per user turn, with the last ``history_size`` rows from strictly earlier turns.

    The history is formatted as ``role: text`` lines. Rows with nulls and duplicate rows are dropped.
    """
    if history_size < 1:
        raise ValueError("A history must keep at least one row.")
    valid_rows = (
        conversations.select("conv_id", *_TURN_COLUMNS)
        .dropna()
        .withColumn("block", block_of("turn", turns_per_block))
    )
    shard_plan = materialize(
        _plan_block_shards(valid_rows, history_size, rows_per_shard),
        "cut_conversations",
    )
    window_rows = valid_rows.distinct().withColumns(
        {"shard": F.lit(0), "own": F.lit(True)}
    )
    if not shard_plan.isEmpty():
        sharded = window_rows.join(shard_plan, list(_BLOCK_KEY), "left").withColumn(
            "shard", F.zeroifnull(_assign_shard())
        )
        window_rows = sharded.select(*window_rows.columns).unionByName(
            _replicate_boundary_rows(valid_rows, shard_plan, history_size)
        )

    history_window = (
        Window.partitionBy(*_SHARD_KEY)
        .orderBy(*_TURN_COLUMNS)
        .rowsBetween(-history_size, -1)
    )
    turn_window = (
        Window.partitionBy(*_SHARD_KEY, "turn")
        .orderBy("role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        window_rows.withColumn(
            "earlier",
            F.collect_list(F.concat_ws(": ", "role", "text")).over(history_window),
        )
        .withColumn("earlier", F.first("earlier").over(turn_window))
        .filter("own AND role = 'user'")
        .select(
            "conv_id",
            "turn",
            F.col("text").alias("query_text"),
            F.size("earlier").alias("history_turns"),
            F.array_join("earlier", "\n").alias("chat_history"),
        )
    )


def _assign_shard() -> Column:
    return F.pmod(F.xxhash64(*_TURN_COLUMNS), F.col("shards"))


def _plan_block_shards(
    df: DataFrame, history_size: int, rows_per_shard: int
) -> DataFrame:
    """Return blocks that are sharded or follow others, with shard count (``shards``) and source blocks (``lenders``)."""
    lookback_window = (
        Window.partitionBy("conv_id").orderBy("block").rowsBetween(-history_size, 0)
    )
    blocks = df.groupBy(*_BLOCK_KEY).agg(
        F.ceil(F.count("*") / rows_per_shard).alias("shards")
    )
    return blocks.withColumn(
        "lenders", F.collect_list("block").over(lookback_window)
    ).filter("shards > 1 OR size(lenders) > 1")


def _replicate_boundary_rows(
    df: DataFrame, shard_plan: DataFrame, history_size: int
) -> DataFrame:
    """Copy into each planned shard the last rows of every turn in its block and the last rows of earlier blocks."""
    block_pairs = shard_plan.selectExpr(
        "conv_id", "explode(lenders) AS block", "block AS borrower", "shards"
    )
    newest_first = [F.desc(name) for name in _TURN_COLUMNS]
    source_blocks = materialize(block_pairs.select(*_BLOCK_KEY).distinct(), "lenders")
    last_rows_per_turn = top_n_per_key(
        join_before_grouping(df, source_blocks, _BLOCK_KEY).distinct(),
        [*_BLOCK_KEY, "turn"],
        newest_first,
        history_size,
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*_BLOCK_KEY).orderBy(*newest_first)
    )
    is_source_shard = F.expr("block = borrower") & (F.col("shard") == _assign_shard())
    return (
        last_rows_per_turn.withColumn("rank_no", rank_in_block)
        .join(block_pairs, list(_BLOCK_KEY))
        .filter(F.expr("block = borrower") | (F.col("rank_no") <= history_size))
        .withColumn("shard", F.explode(F.expr("sequence(0, shards - 1)")))
        .filter(~is_source_shard)
        .select(
            "conv_id",
            F.col("borrower").alias("block"),
            "shard",
            *_TURN_COLUMNS,
            F.lit(False).alias("own"),
        )
    )
