"""Group near-duplicates into connected components without enumerating every edge of a dense component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.components import connected_components, distinct_links
from millrace.operators.joins import join_summary
from millrace.workspace import materialize


class UnionFind:
    """Union-find over one task's rows. Emitting ``roots`` takes one edge per row, regardless of the match count."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Merge the sets containing rows ``src[i]`` and ``dst[i]`` for each i."""
        while (disjoint := self.roots[src] != self.roots[dst]).any():
            src = self.roots[src[disjoint]]
            dst = self.roots[dst[disjoint]]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_min(
    members_df: DataFrame, edges_df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum ``value_col`` in each row's connected component, including the row itself.

    Rows with the same ``node`` are connected, as are the ``node`` and ``root`` of each edge. A row with a null node
    forms its own component.
    """
    components_df = connected_components(
        materialize(
            distinct_links(edges_df.filter("node != root"), "node", "root"), "links"
        )
    )
    assigned_df = join_summary(members_df, components_df, ["node"], "left")
    assigned_df = assigned_df.withColumn("component", F.coalesce("component", "node"))
    minimums_df = assigned_df.groupBy("component").agg(
        F.min(value_col).alias(output_col), F.count("*").alias("members")
    )
    multi_member_df = minimums_df.filter("members > 1").drop("members")
    return join_summary(assigned_df, multi_member_df, ["component"], "left").select(
        *members_df.columns, F.coalesce(output_col, value_col).alias(output_col)
    )
