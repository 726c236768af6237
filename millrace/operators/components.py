"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-hash node among itself and its neighbours as its leader, and the graph
is contracted onto the leaders. It shrinks by a constant factor per iteration regardless of topology, so a chain needs
a logarithmic number of iterations. No step collects adjacency lists, so high-degree nodes are not a bottleneck.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.tasks import map_records
from millrace.workspace import materialize

# At or below this many edges, union-find in a single task is faster than further contraction.
MAX_UNION_FIND_LINKS = 200_000


def distinct_links(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return deduplicated undirected edges as ``low`` and ``high``."""
    return pairs.select(
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    ).distinct()


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour``."""
    return links.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")


def connected_components(
    links: DataFrame, max_union_find_links: int = MAX_UNION_FIND_LINKS
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the output of ``distinct_links``, identified by a member node."""
    levels = []
    for salt in count():
        leader = F.min_by(
            F.when(
                _hash("neighbour", salt) < _hash("node", salt), F.col("neighbour")
            ).otherwise(F.col("node")),
            F.least(_hash("neighbour", salt), _hash("node", salt)),
        )
        levels.append(
            materialize(
                symmetrize_links(links).groupBy("node").agg(leader.alias("leader")),
                "leaders",
            )
        )
        links = materialize(_contract(links, levels[-1]), "links")
        if links.count() <= max_union_find_links:
            break

    node_type = links.schema["low"].dataType.simpleString()
    labels = map_records(
        links.coalesce(1), _union_find, f"node {node_type}, component {node_type}"
    )
    for leaders in reversed(levels):
        leader_labels = materialize(
            labels.withColumnRenamed("node", "leader"), "labels"
        )
        joined = leaders.join(leader_labels, "leader", "left")
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _hash(node_col: str, salt: int) -> Column:
    return F.xxhash64(F.lit(salt), node_col)


def _contract(links: DataFrame, leaders: DataFrame) -> DataFrame:
    for node_col in ("low", "high"):
        links = links.join(leaders.toDF(node_col, f"{node_col}_leader"), node_col)
    return distinct_links(
        links.filter("low_leader != high_leader"), "low_leader", "high_leader"
    )


def _union_find(links: Iterator[dict]) -> Iterator[tuple]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for link in links:
        parent[find_root(link["low"])] = find_root(link["high"])
    return ((node, find_root(node)) for node in list(parent))
