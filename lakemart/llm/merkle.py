"""A dataset manifest as a Merkle tree, with a proof for every record.

Records of a group are leaves in the order of their keys. Two neighbours hash to their
parent, level by level, until one digest stands for the group, and the groups' digests
hash to the root in the same way. What is stored is content-addressed: each digest
names its descendants a few levels below. A proof holds the digests that lead from a
record's own to the root. To collect them, requests descend from the root: the digits
of a record's place tell which child to follow, and the others are kept.

STEP levels are hashed and stored at once. A task thus holds 2**STEP digests however
large a group is, and ten billion records take five steps.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.llm.shipping import ship_package
from lakemart.operators.windows import numbered
from lakemart.sources.tables import join_path
from lakemart.sources.workspace import cut_lineage, new_run_dir

#: Levels of the tree from a stored digest to its descendants.
STEP = 8
#: Groups that are sent to all tasks at most; more of them are joined by a shuffle.
SENT_GROUPS = 100_000


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a record: for each value its length in UTF-8 bytes, a colon and itself, or ``-`` if it is null."""
    texts = [x.cast("string") for x in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def hashed_levels(digests: list[str], levels: int) -> list[list[str]]:
    """The digests and so many levels above them; a last one without neighbour is hashed alone."""
    found = [list(digests)]
    for _ in range(levels):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return found


def siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node and its ancestors, from below to under the top; nothing is an empty text."""
    before, after = [], []
    for level in levels[:-1]:
        before.append(level[place - 1] if place % 2 else "")
        after.append("" if place % 2 or place + 1 == len(level) else level[place + 1])
        place //= 2
    return before, after


@dataclass(frozen=True)
class Manifest:
    """A stored tree. ``leaves`` has the records with their ``branch`` (group) and ``place`` in it."""

    root: str | None
    leaves: DataFrame
    #: ``branch, digest`` of every group.
    subroots: DataFrame
    #: Folders of ``digest, levels, children``, from the root to the groups and from there to the leaves.
    upper: tuple[str, ...]
    lower: tuple[str, ...]


def _climb(nodes: DataFrame, largest: int, folder: str) -> tuple[DataFrame, tuple[str, ...]]:
    """Hash ``branch, place, size, digest`` up to one digest for each branch, and store the records of each step."""
    stored = []

    @F.pandas_udf("string")
    def top(children: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series([hashed_levels(x, n)[-1][0] for x, n in zip(children, levels)], dtype=object)

    while largest > 1 or not stored:
        levels = F.when(F.col("size") > 1, F.least(F.lit(STEP), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
        blocks = (nodes.groupBy("branch", F.shiftright("place", STEP).alias("place"))
                  .agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"))
                  .withColumn("levels", levels))
        nodes = cut_lineage(blocks.select("branch", "place", F.ceil(F.col("size") / 2**STEP).alias("size"),
                                          top("children", "levels").alias("digest"), "levels", "children"))
        stored.append(join_path(folder, f"step-{len(stored) + 1}"))
        nodes.select("digest", "levels", "children").dropDuplicates(["digest"]).write.parquet(stored[-1])
        largest = -(-largest // 2**STEP)
    return nodes.select("branch", "digest"), tuple(reversed(stored))


def build(records: DataFrame, group: str, key: str, digest: str = "leaf", folder: str | None = None) -> Manifest:
    """Build and store the tree over records that have their ``digest``.

    Groups are in order of their value, null first, and records in order of the key,
    null first; those that repeat a key follow each other by digest. A table without rows has no root.
    ``folder`` is where the tree is stored, a new shared folder by default.
    """
    ship_package(records.sparkSession)
    folder = folder or new_run_dir(records.sparkSession, "manifest")
    placed = numbered(records, F.col(f"`{group}`").asc_nulls_first(), F.col(f"`{key}`").asc_nulls_first(), F.col(f"`{digest}`"), position="_position")
    groups = placed.groupBy(F.col(f"`{group}`").alias("_group")).agg(F.count("*").alias("_size"), F.min("_position").alias("_first"))
    groups = cut_lineage(numbered(groups, F.col("_first"), position="branch"))
    number, largest = groups.agg(F.count("*"), F.coalesce(F.max("_size"), F.lit(0))).first()
    known = F.broadcast(groups) if number <= SENT_GROUPS else groups
    leaves = placed.drop("branch", "place").join(known, placed[group].eqNullSafe(F.col("_group")))
    leaves = leaves.withColumn("place", F.col("_position") - F.col("_first"))
    nodes = leaves.select("branch", "place", F.col("_size").alias("size"), F.col(f"`{digest}`").alias("digest"))
    subroots, lower = _climb(nodes, largest, join_path(folder, "groups"))
    joined, upper = _climb(subroots.select(F.lit(0).cast("long").alias("branch"), F.col("branch").alias("place"),
                                           F.lit(number).alias("size"), "digest"), number, join_path(folder, "root"))
    root = joined.first()
    return Manifest(root and root["digest"], leaves.drop("_position", "_group", "_size", "_first"), subroots, upper, lower)


def _follow(asked: DataFrame, reached: DataFrame, records: DataFrame) -> DataFrame:
    """From the digests that were reached, go to the asked places below; add their digest to the rows and extend the path."""
    names = T.ArrayType(T.StringType())
    schema = T.StructType([*asked.schema.fields, T.StructField("_digest", T.StringType()), T.StructField("before", names), T.StructField("after", names)])

    def select(asked: pa.Table, opened: pa.Table) -> pa.Table:
        if not (asked.num_rows and opened.num_rows):
            return pa.Table.from_pylist([], schema=pa.schema([*asked.schema, ("_digest", pa.string()), ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])).drop_columns("_block")
        node = opened.to_pylist()[0]
        levels = hashed_levels(node["children"], node["levels"])
        places = [x % 2**STEP for x in asked["place"].to_pylist()]
        paths = [siblings(levels, x) for x in places]
        return (asked.drop_columns("_block").append_column("_digest", pa.array([levels[0][x] for x in places], pa.string()))
                .append_column("before", pa.array([x + node["before"] for x, _ in paths], pa.list_(pa.string())))
                .append_column("after", pa.array([x + node["after"] for _, x in paths], pa.list_(pa.string()))))

    opened = reached.join(records, "digest")
    return (asked.withColumn("_block", F.shiftright("place", STEP)).groupBy("branch", "_block")
            .cogroup(opened.groupBy("branch", "place")).applyInArrow(select, schema))


def proofs(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Add to some of the manifest's leaves, all by default, what stands ``before`` and ``after`` them on the way to the root.

    Both are arrays with a digest or an empty text for each level, from the leaf up. Only
    branches that lead to a request are opened, each once, so that the root isn't joined with every request.
    """
    spark = manifest.leaves.sparkSession
    requests = (manifest.leaves if requests is None else requests).drop("_digest", "before", "after")
    none = F.array().cast("array<string>")
    start = spark.range(1).select(F.lit(0).cast("long").alias("branch"), F.lit(0).cast("long").alias("place"),
                                  F.lit(manifest.root).alias("digest"), none.alias("before"), none.alias("after"))

    def descend(reached: DataFrame, asked: DataFrame, folders: tuple[str, ...]) -> DataFrame:
        for below, folder in zip(reversed(range(len(folders))), folders):
            here = asked if below == 0 else asked.select("branch", F.shiftright("place", STEP * below).alias("place")).distinct()
            reached = _follow(here, reached, spark.read.parquet(folder))
            if below:
                reached = cut_lineage(reached.withColumnRenamed("_digest", "digest"))
        return reached

    branches = requests.select(F.lit(0).cast("long").alias("branch"), F.col("branch").alias("place")).distinct()
    groups = cut_lineage(descend(start, branches, manifest.upper).select(
        F.col("place").alias("branch"), F.lit(0).cast("long").alias("place"), F.col("_digest").alias("digest"), "before", "after"))
    return descend(groups, requests, manifest.lower).drop("_digest")


def path_digest(before: str = "before", after: str = "after") -> Column:
    """SHA-256 of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda x, y: F.concat(x, y)), ""), 256)


def folded(digest: Column, before: str = "before", after: str = "after") -> Column:
    """The root that a leaf's digest and its proof lead to."""
    pairs = F.zip_with(before, after, lambda x, y: F.struct(x.alias("before"), y.alias("after")))
    return F.aggregate(pairs, digest, lambda found, x: F.sha2(F.concat(x["before"], found, x["after"]), 256))
