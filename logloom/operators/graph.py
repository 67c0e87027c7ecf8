"""Connected components of large graphs, and of the user-host graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edge list ``a, b``.

    ``component`` is the smallest node reachable, the node itself included. An edge from a node
    to itself makes it a component of its own; edges with a null end are ignored.

    Each round links the larger neighbours of every node to its smallest neighbour, then the
    smaller ones likewise, until every node hangs directly from its component's smallest node.
    Path lengths shrink by a factor each round, so rounds grow with the logarithm of the longest
    path and run until nothing changes. A hub is only ever aggregated or joined on, never
    gathered, and each round's links are written to the shared folder.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    links = materialize(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(), "graph-links")
    nodes = links
    links = links.where("node != root")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"),
                                              F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (both.join(lowest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "low").alias("root")))
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (larger.join(lowest, "node").where("root != low")
                   .select(F.col("root").alias("node"), F.col("low").alias("root")))
        links = materialize(
            lowest.withColumnRenamed("low", "root").unionByName(smaller).distinct(),
            "graph-links")
        before, state = state, _state(links)
        if state == before:
            break
    rooted = links.select("node", F.col("root").alias("component"))
    roots = (nodes.select("node").unionByName(nodes.select(F.col("root").alias("node")))
             .distinct().join(links, "node", "left_anti"))
    return rooted.unionByName(roots.select("node", F.col("node").alias("component")))


def _state(links: DataFrame) -> tuple[int, int | None]:
    """Number of links and an order-free hash of them."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def user_host_components(pairs: DataFrame) -> DataFrame:
    """``kind, name, component`` for every user and host linked by ``user_name, host`` pairs.

    ``component`` is the byte-wise smallest host label reachable from the node.
    """
    node = "named_struct('kind', '{}', 'name', {})"
    edges = pairs.select(F.expr(node.format("host", "host")).alias("a"),
                         F.expr(node.format("user", "user_name")).alias("b"))
    return connected_components(edges).select(
        "node.kind", "node.name", F.col("component.name").alias("component"))
