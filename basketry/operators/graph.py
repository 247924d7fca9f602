"""Connected components of the co-purchase graph.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
few aggregations and joins over the edge list, the number of rounds grows
with the logarithm of the graph size, and the edges converge to one star per
component centred on its smallest node. Each round's edges are
checkpointed to the session's checkpoint folder, which cuts the lineage
and lets a lost executor recover from the last round instead of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpoint_root


def _normalized(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges as ``hi > lo``, self-loops and repeats removed."""
    return (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
            .where(F.col("hi") != F.col("lo"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    # Every neighbour larger than u links to the smallest node around u.
    adj = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = adj.where(F.col("v") > F.col("u")).join(low, "u").select("v", "m")
    return _normalized(linked, "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    low = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = (edges.join(low, "hi").select(F.col("lo").alias("v"), "m")
              .unionByName(low.select(F.col("hi").alias("v"), "m")))
    return _normalized(linked, "v", "m")


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.count() == b.count() and a.join(b, ["hi", "lo"], "left_anti").isEmpty()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component_id`` for every node of an undirected edge list.

    ``component_id`` is the smallest node reachable from the node, itself
    included. Nodes are compared in their type's order (binary for strings).
    Rounds go on until the edges stop changing.
    """
    checkpoint_root(edges.sparkSession)
    # An edge with one end missing becomes a loop, which keeps its node.
    given = (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where(F.col("hi").isNotNull()).distinct().checkpoint())
    nodes = given.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
    current, changed = given.where(F.col("hi") != F.col("lo")), True
    while changed:
        following = _small_star(_large_star(current)).checkpoint()
        changed = not _same(current, following)
        current = following
    centre = current.groupBy("hi").agg(F.min("lo").alias("m"))
    return (nodes.join(centre, nodes["node"] == centre["hi"], "left")
            .select("node", F.coalesce(F.col("m"), F.col("node")).alias("component_id")))
