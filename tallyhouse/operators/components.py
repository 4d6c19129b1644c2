"""Connected components of a graph given by its links.

A round works on whole components, not on single nodes:

1. every component finds its smallest neighbouring component and, if that is
   smaller than itself, hooks onto it;
2. the hooks form trees, and pointer jumping (each step doubles the distance
   covered) takes every component to the root of its tree;
3. links inside one component are dropped and the rest go to the next round.

The graph left over shrinks in every round, and the search ends when no link
joins two components, however long the chains are. Each step's small table is
written to the shared folder, so the plan stays short and a lost executor
costs no more than the step it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node named in ``links``, whose first two columns are the linked nodes.

    ``component`` is the smallest node reachable, the node itself included.
    Links with a null end say nothing and are left out; a node linked only to
    itself is its own component.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = written(
        links.where(a.isNotNull() & b.isNotNull())
        .select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .distinct(),
        "links",
    )
    labels = None
    while True:
        roots = _follow(_hooks(links))
        if labels is None:
            labels = roots.select("node", F.col("up").alias("component"))
        else:
            moved = roots.select(F.col("node").alias("component"), "up")
            labels = written(
                labels.join(moved, "component", "left").select("node", F.coalesce("up", "component").alias("component")),
                "labels",
            )
        lo = roots.select(F.col("node").alias("lo"), F.col("up").alias("lo_root"))
        hi = roots.select(F.col("node").alias("hi"), F.col("up").alias("hi_root"))
        links = written(
            links.where("lo <> hi")
            .join(lo, "lo")
            .join(hi, "hi")
            .where("lo_root <> hi_root")
            .select(F.least("lo_root", "hi_root").alias("lo"), F.greatest("lo_root", "hi_root").alias("hi"))
            .distinct(),
            "links",
        )
        if links.isEmpty():
            return labels


def _hooks(links: DataFrame) -> DataFrame:
    """(node, up): every node's smallest neighbour, or the node itself if that is smaller."""
    both = links.unionByName(links.select(F.col("hi").alias("lo"), F.col("lo").alias("hi")))
    nearest = both.groupBy(F.col("lo").alias("node")).agg(F.min("hi").alias("up"))
    return written(nearest.select("node", F.least("node", "up").alias("up")), "hooks")


def _follow(hooks: DataFrame) -> DataFrame:
    """(node, up) with every pointer taken to the end of its chain."""
    while True:
        nxt = hooks.select(F.col("node").alias("up"), F.col("up").alias("next"))
        jumped = written(
            hooks.join(nxt, "up").select("node", F.col("next").alias("up"), (F.col("next") < F.col("up")).alias("moved")),
            "jumps",
        )
        hooks = jumped.select("node", "up")
        if jumped.where("moved").isEmpty():
            return hooks


def components_through_keys(nodes: DataFrame, edges: DataFrame, node: str, key: str) -> DataFrame:
    """(node, component) for nodes that belong together when they share a key.

    ``nodes`` has one row per node id and ``edges`` has (node, key) rows. A
    key links each of its nodes to the smallest one, so a key shared by
    millions of nodes gives millions of links, not pairs. Nodes without a
    shared key are their own component.
    """
    first = edges.groupBy(key).agg(F.min(node).alias("first"))
    links = edges.join(first, key).select(F.col(node).alias("node"), "first").where("node <> first")
    found = connected_components(links).withColumnRenamed("node", node)
    return nodes.join(found, node, "left").select(node, F.coalesce("component", F.col(node)).alias("component"))
