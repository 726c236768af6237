"""Helpers for joining per-key aggregates back to rows whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.workspace import materialize


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with at most one row per key, without sending a hot key to a single task.

    The summary is materialized first so the planner knows its actual size. Below
    ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast and ``df`` is not shuffled. Above it, both sides are plain
    shuffles, so AQE can split skewed partitions, which it cannot do when one side ends in an aggregate.
    """
    return df.join(materialize(summary_df, "summary"), list(keys), how)


def join_before_grouping(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to a materialized table before grouping or ranking by the same keys.

    AQE does not split skewed partitions if the next step would reuse the join's partitioning. Deriving the output
    keys from both sides hides that partitioning from the planner, so skew join optimization still applies.
    """
    aliases = {key: f"_{key}_twin" for key in keys}
    joined = df.join(
        stored_df.withColumnsRenamed(aliases),
        [F.col(key) == F.col(alias) for key, alias in aliases.items()],
    )
    return joined.withColumns(
        {key: F.greatest(key, alias) for key, alias in aliases.items()}
    ).drop(*aliases.values())
