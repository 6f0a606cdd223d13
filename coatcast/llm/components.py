"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coatcast.operators.checkpoints import checkpoint_and_sum
from coatcast.operators.partitioning import skew_aware_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no output row. Every edge is directed from the larger node to the smaller, and a
    node's smallest target is its parent. Each iteration points a node at its grandparent (pointer
    jumping) and moves its other edges to its parent, until every component is a star. The edge count
    never grows, and tree depth halves with each iteration.
    """
    edges, pending_count = checkpoint_and_sum(_orient_edges(input_edges).distinct())
    while pending_count:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = skew_aware_join(edges, parents, ["node"], spread_by="root")
        joined = skew_aware_join(
            joined,
            parents.toDF("root", "above"),
            ["root"],
            spread_by="node",
            how="left",
        )
        rewired = joined.selectExpr(
            "if(root = parent, node, parent) AS a",
            "ifnull(above, root) AS b",
            "above IS NOT NULL OR root != parent AS moved",
        )
        deduplicated = (
            _orient_edges(rewired, "moved")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges, pending_count = checkpoint_and_sum(deduplicated, col("moved"))
    return edges.select("node", "root")


def _orient_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root", *extra_cols
    )
