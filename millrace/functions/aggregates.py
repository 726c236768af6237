"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def concat_ordered(text_col: str, order_col: str, separator: str) -> Column:
    """Concatenate a group's strings in ascending ``order_col`` order, skipping nulls."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], separator
    )


def build_hll_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values: at most 8 KB, with a standard error of 0.8%.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(col_name), F.xxhash64(col_name)), 14)
