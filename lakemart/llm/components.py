"""Connected components of a large graph, without gathering any group."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.llm.shipping import ship_package
from lakemart.sources.workspace import new_run_dir

#: Links that one task joins at once. Rounds over all partitions go on until no more are left.
FEW = 1 << 14


def materialised(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read back.

    Unlike a checkpoint, a table has its true size. Checkpoints inherit estimates, which joins multiply: after some
    rounds of a loop, planning with these numbers takes longer than the work.
    """
    path = new_run_dir(rows.sparkSession, "groups")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``label, next`` for the ids of a few links ``a, b``: each id and the smallest one it can reach."""
    above: dict = {}

    def top(x):
        while (higher := above.setdefault(x, x)) != x:
            above[x] = above[higher]
            x = higher
        return x

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            first, last = sorted((top(a), top(b)))
            above[last] = first
    if above:
        yield pd.DataFrame([(x, top(x)) for x in above], columns=["label", "next"])


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id, component`` for links ``a, b``.

    In each round every id joins the neighbour that comes first in an arbitrary but
    fixed order, and the links are redrawn between what remains. Chains shrink by a
    constant share too, as the order has nothing to do with the ids. The last few links
    are joined by one task, which saves the rounds in which hardly anything is left to do.
    """
    ship_package(links.sparkSession)
    edges = materialised(links.select("a", "b").where("a <> b").distinct())
    kind = edges.schema["a"].dataType
    members = None
    while edges.count() > FEW:
        if members is None:
            ids = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
            members = materialised(ids.select("id", F.col("id").alias("label")))
        both = edges.union(edges.select("b", "a"))
        joined = materialised(both.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b")).select(
            F.col("a").alias("label"),
            F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b")).otherwise(F.col("a")).alias("next")))
        members = materialised(members.join(joined, "label", "left").select("id", F.coalesce("next", "label").alias("label")))
        edges = materialised(
            edges.join(joined.select(F.col("label").alias("a"), F.col("next").alias("c")), "a")
            .join(joined.select(F.col("label").alias("b"), F.col("next").alias("d")), "b")
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).where("a <> b").distinct())
    last = materialised(edges.coalesce(1).mapInPandas(_smallest, T.StructType([T.StructField("label", kind), T.StructField("next", kind)])))
    if members is None:
        return last.select(F.col("label").alias("id"), F.col("next").alias("component"))
    members = materialised(members.join(last, "label", "left").select("id", F.coalesce("next", "label").alias("label")))
    smallest = members.groupBy("label").agg(F.min("id").alias("component"))
    return materialised(members.join(smallest, "label").select("id", "component"))
