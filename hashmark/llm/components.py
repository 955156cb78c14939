"""Distributed connected components for graphs that may not fit on one machine."""

from pyspark.sql import DataFrame

from hashmark.operators.frames import aggregate
from hashmark.operators.joins import join_lookup
from hashmark.workspace import Stage, stage


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("a", "b").filter("a != b")
    return edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS lower").distinct()


def connected_components(pairs: DataFrame, materialize: Stage = stage) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, omitting that root itself.

    `pairs` is a two-column edge list. A node's parent is its smallest neighbour with a lower id.
    Each iteration redirects parent edges to the grandparent (pointer jumping) and moves every other
    edge to the parents of its endpoints. This halves chains without increasing the edge count, and
    stops once every component is a star. Each iteration is checkpointed with `materialize`, so
    losing an executor does not recompute earlier iterations.
    """
    edges = materialize(_canonicalize_edges(pairs))
    while True:
        endpoints = edges.selectExpr(
            "stack(2, node, lower, lower, NULL) AS (node, lower)"
        )
        nodes = aggregate(endpoints, ["node"], parent="min(lower)", degree="count(*)")
        internal_nodes = materialize(
            nodes.filter("parent IS NOT NULL AND degree > 1").drop("degree")
        )
        if internal_nodes.isEmpty():
            return edges.toDF("node", "component")
        joined = join_lookup(edges, internal_nodes, ["node"], ["lower"], "left")
        joined = join_lookup(
            joined, internal_nodes.toDF("lower", "beyond"), ["lower"], ["node"], "left"
        )
        endpoint_exprs = (
            "if(parent != lower, parent, node)",
            "coalesce(beyond, lower)",
        )
        edges = materialize(_canonicalize_edges(joined.selectExpr(*endpoint_exprs)))
