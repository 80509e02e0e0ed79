"""Parent-pointer hierarchies (such as who reports to whom) walked with pointer jumping.

Chains may be arbitrarily deep, so walking one level per step would take as
many Spark jobs as the deepest chain. Pointer jumping doubles the distance
covered at every step: after k steps each node knows its ancestor 2^k levels
up, so any chain is resolved in about log2(depth) joins. Each step is one
join of the node table with itself; lineage is cut between steps.

A node that is still walking after 2^k >= (number of nodes) steps can never
reach a top: it is on a cycle or below one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.sources.workspace import cut_lineage


def _parents(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """node, parent pointer (NULL when the parent is missing or names no node), and flags."""
    ids = nodes.select(F.col(node).alias("_pid")).distinct()
    linked = nodes.select(F.col(node).alias("node"), F.col(parent).alias("_raw")).join(
        ids, F.col("_raw") == F.col("_pid"), "left")
    return linked.select("node", F.col("_pid").alias("parent"),
                         (F.col("_raw").isNotNull() & F.col("_pid").isNull()).alias("dangling"))


def resolve_chains(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """For each node: depth, the top node where its chain ends, whether that end is a
    dangling pointer, and whether the node is on or below a cycle.

    Columns: node, depth, root, broken, in_cycle (depth, root and broken are
    NULL for nodes on or below a cycle).
    """
    links = cut_lineage(_parents(nodes, node, parent))
    n = links.count()
    # jump: node reached so far; dist: steps taken; done: jump is the end of the chain.
    state = links.select(
        "node",
        F.coalesce("parent", "node").alias("jump"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done"),
        F.when(F.col("parent").isNull(), F.col("dangling")).alias("broken"))
    state = cut_lineage(state)
    steps_needed = max(1, math.ceil(math.log2(max(n, 2))) + 1)
    for _ in range(steps_needed):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        ahead = state.select(F.col("node").alias("_j"), F.col("jump").alias("_jj"),
                             F.col("dist").alias("_jd"), F.col("done").alias("_jdone"),
                             F.col("broken").alias("_jbroken"))
        walking = state.where(~F.col("done")).join(ahead, F.col("jump") == F.col("_j"))
        moved = walking.select(
            "node", F.col("_jj").alias("jump"), (F.col("dist") + F.col("_jd")).alias("dist"),
            F.col("_jdone").alias("done"), F.col("_jbroken").alias("broken"))
        state = cut_lineage(state.where(F.col("done")).unionByName(moved))
    return state.select(
        "node",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("jump")).alias("root"),
        F.when(F.col("done"), F.col("broken")).alias("broken"),
        (~F.col("done")).alias("in_cycle"),
        F.when(~F.col("done"), F.col("jump")).alias("_cycle_entry"))


def _cycle_ids(chains: DataFrame, links: DataFrame) -> DataFrame:
    """node -> cycle id (smallest node on its cycle), for nodes that lie on a cycle."""
    on_cycle = chains.where(F.col("in_cycle")).select(F.col("_cycle_entry").alias("node")).distinct()
    cyc = on_cycle.join(links.select("node", "parent"), "node")
    m = cyc.count()
    state = cut_lineage(cyc.select("node", F.col("parent").alias("jump"),
                                   F.least("node", "parent").alias("low")))
    for _ in range(max(1, math.ceil(math.log2(max(m, 2))) + 1)):
        ahead = state.select(F.col("node").alias("_j"), F.col("jump").alias("_jj"),
                             F.col("low").alias("_jl"))
        state = cut_lineage(state.join(ahead, F.col("jump") == F.col("_j")).select(
            "node", F.col("_jj").alias("jump"), F.least("low", "_jl").alias("low")))
    return state.select("node", F.col("low").alias("cycle_id"))


def subtree_totals(nodes: DataFrame, node: str, parent: str, weights: DataFrame,
                   value: str) -> DataFrame:
    """For each node: team size and team total of ``value``.

    A node's team is itself plus every node whose chain, followed upward,
    passes through it; nodes of one cycle share one team (the cycle and all
    that hangs below it). ``weights`` holds (node, value) with at most one row
    per node; missing nodes count 0.

    Cycles are contracted into one node each, giving a forest. Subtree sums on
    the forest use doubling: with D_j(v) the descendants within 2^j levels,
    D_{j+1}(v) = D_j(v) plus D_j(w) for every w whose 2^j-th ancestor is v.
    Each step is one aggregation by ancestor and one pointer-jumping join.
    """
    links = cut_lineage(_parents(nodes, node, parent))
    chains = resolve_chains(nodes, node, parent)
    cycles = _cycle_ids(chains, links)
    vals = weights.select(F.col(node).alias("node"), F.col(value).alias("_v"))
    # Cycle members map to their cycle id, which becomes a root.
    mapped = (links.join(cycles, "node", "left")
              .join(cycles.select(F.col("node").alias("parent"), F.col("cycle_id").alias("_pc")),
                    "parent", "left")
              .join(vals, "node", "left"))
    forest_members = mapped.select(
        F.coalesce("cycle_id", "node").alias("fnode"),
        F.when(F.col("cycle_id").isNotNull(), F.lit(None)).otherwise(
            F.coalesce("_pc", "parent")).alias("fparent"),
        F.coalesce("_v", F.lit(0)).alias("_v"), "node")
    forest = forest_members.groupBy("fnode").agg(
        F.first("fparent", ignorenulls=True).alias("anc"),
        F.count(F.lit(1)).alias("size"), F.sum("_v").alias("total"))
    forest = cut_lineage(forest)
    n = forest.count()
    for _ in range(max(1, math.ceil(math.log2(max(n, 2))) + 1)):
        if forest.where(F.col("anc").isNotNull()).limit(1).count() == 0:
            break
        pushed = (forest.where(F.col("anc").isNotNull())
                  .groupBy(F.col("anc").alias("fnode"))
                  .agg(F.sum("size").alias("_ps"), F.sum("total").alias("_pt")))
        up = forest.select(F.col("fnode").alias("anc"), F.col("anc").alias("_next"))
        forest = cut_lineage(
            forest.join(pushed, "fnode", "left").join(up, "anc", "left").select(
                "fnode", F.col("_next").alias("anc"),
                (F.col("size") + F.coalesce("_ps", F.lit(0))).alias("size"),
                (F.col("total") + F.coalesce("_pt", F.lit(0))).alias("total")))
    return (forest_members.select("node", "fnode")
            .join(forest.select("fnode", "size", "total"), "fnode")
            .select(F.col("node").alias(node), F.col("size").cast("bigint").alias("team_size"),
                    F.col("total").alias("team_total")))
