"""Near duplicates by bottom-k sketches from one hash function.

A document's sketch holds the smallest hashes of its word shingles. Documents that
retain the same three neighbouring values meet in an inverted list. There the union of
two sketches gives an estimate of the similarity, and those that may be similar form a
cloud. Inside each cloud, full sets decide.

Both steps compare documents in blocks of bounded size. A block passes on only links
that join what was still apart, so that a group of n documents gives about n links, not
all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.llm.components import components, materialised
from lakemart.llm.memo import used_by
from lakemart.llm.prefilter import likely
from lakemart.llm.shingles import shingle_set
from lakemart.llm.shipping import ship_package

#: Values in a sketch. Two sets of similarity 0.8 share no three neighbouring ones about once in a million
#: times; sets that fit into a sketch as a whole always share some.
SKETCH = 40
#: Percent by which estimates may be too low; about four standard errors.
MARGIN = 25
#: Lists in which a document is compared first. Most similar ones meet there; further lists are for what these leave apart.
FIRST_LISTS = 4
#: Hashes, of sketches or full sets, that one block holds; a single larger set is a block by itself.
BLOCK = 1 << 18


def sketches(docs: DataFrame, length: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id, mark, size, node, sketch`` of every document: its text's hash, its set's size, fingerprint and smallest hashes."""
    ship_package(docs.sparkSession)
    schema = T.StructType([T.StructField("id", docs.schema[key].dataType), T.StructField("mark", T.LongType()), T.StructField("size", T.LongType()),
                           T.StructField("node", T.BinaryType()), T.StructField("sketch", T.ArrayType(T.LongType()))])

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used_by("near duplicates")
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, length)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), found[:SKETCH]))
            out = pd.DataFrame(rows, columns=["size", "node", "sketch"])
            out.insert(0, "id", batch["id"].to_numpy())
            out.insert(1, "mark", batch["mark"].to_numpy())
            yield out

    return _texts(docs, text, key).mapInPandas(sketch, schema)


def _texts(docs: DataFrame, text: str, key: str) -> DataFrame:
    return docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).withColumn("mark", F.xxhash64("text"))


def _keys(sketch: str) -> Column:
    """Hashes of three neighbouring values, or of two in sets too small for three to be sure to remain."""
    value = F.col(sketch)
    few, many = F.size(value) - 1, F.size(value) - 2
    pairs = F.transform(F.sequence(F.lit(0), few - 1), lambda i: F.xxhash64(value[i], value[i + 1]))
    triples = F.transform(F.sequence(F.lit(0), many - 1), lambda i: F.xxhash64(value[i], value[i + 1], value[i + 2]))
    none = F.array().cast("array<bigint>")
    return F.concat(F.when(F.size(value).between(2, 5), pairs).otherwise(none), F.when(F.size(value) >= 5, triples).otherwise(none))


def joining_pairs(sets: list[np.ndarray], sizes: np.ndarray, parts: np.ndarray, percent: int, least: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that join different ``parts``, which are updated.

    The sets are ascending and hold the smallest values of sets of these ``sizes``. Their similarity is taken among
    the values up to which both are complete and has to reach ``least`` percent; the sizes have to allow for ``percent``.
    """
    lengths = np.array([len(x) for x in sets])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    distinct, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    last = np.where(lengths < sizes, ranks[starts[1:] - 1], len(distinct))
    held, found = np.zeros(len(distinct), bool), []
    for i in range(len(sets) - 1):
        apart = parts[i + 1:] != parts[i]
        if not apart.any():
            if (parts == parts[i]).all():
                break
            continue
        own, others, at = ranks[starts[i]:starts[i + 1]], ranks[starts[i + 1]:], starts[i + 1:-1] - starts[i + 1]
        held[own] = True
        common = np.add.reduceat(held[others], at, dtype=np.int64)
        held[own] = False
        theirs = lengths[i + 1:] if last[i] == len(distinct) else np.add.reduceat(others <= last[i], at, dtype=np.int64)
        together = theirs + np.searchsorted(own, last[i + 1:], "right") - common
        size = sizes[i + 1:]
        good = apart & (100 * common >= least * together) & (100 * np.minimum(size, sizes[i]) >= percent * np.maximum(size, sizes[i]))
        for j in np.flatnonzero(good) + i + 1:
            if parts[j] != parts[i]:
                found.append((i, int(j)))
                parts[parts == parts[j]] = parts[i]
    return found


def _compare(batches: Iterator[pd.DataFrame], values: Callable, percent: int, least: int) -> Iterator[pd.DataFrame]:
    """Links ``a, b`` that join documents of the same block; blocks follow each other in the rows."""
    used_by("near duplicates")
    joined: dict[bytes, bytes] = {}  # what this task has joined, or was joined before

    def first(node: bytes) -> bytes:
        while (above := joined.get(node, node)) != node:
            joined[node] = joined.get(above, above)
            node = above
        return node

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[["list", "block"]].to_numpy()
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(rows)]
        nodes, wholes, sizes, held = (rows[x].to_numpy() for x in ("node", "part", "size", "held"))
        found = []
        for start, end in zip(edges, edges[1:]):
            tops = [first(x) for x in wholes[start:end]]
            numbers = {x: i for i, x in enumerate(dict.fromkeys(tops))}
            if len(numbers) == 1:
                continue
            pairs = joining_pairs([values(x) for x in held[start:end]], sizes[start:end], np.array([numbers[x] for x in tops]), percent, least)
            for i, j in pairs:
                found.append((nodes[start + i], nodes[start + j]))
                joined[first(tops[i])] = first(tops[j])
        return pd.DataFrame(found, columns=["a", "b"])

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        open_block = ((rows["list"] == rows["list"].iloc[-1]) & (rows["block"] == rows["block"].iloc[-1])).to_numpy()
        rest = rows[open_block]
        if not open_block.all():
            yield links(rows[~open_block])
    if rest is not None:
        yield links(rest)


def with_parts(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``part``, which is equal for nodes that links join."""
    parts = components(links).select(F.col("id").alias("node"), F.col("component").alias("part"))
    joined = likely(rows, ["node"], parts).join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    return joined.unionByName(likely(rows, ["node"], parts, others=True).withColumn("part", F.col("node")))


def links_in_lists(entries: DataFrame, held: DataFrame, values: Callable, percent: int, least: int,
                   known: DataFrame | None = None) -> DataFrame:
    """Links ``a, b`` that join all similar documents which share a list, directly or through others.

    ``entries`` has ``list, node, part, size, weight, central``, and ``held`` what ``values`` turns into each node's set,
    with the columns by which entries find theirs. Nodes of equal ``part`` are joined by ``known`` links, and lists that
    hold one part only are left out. The others are dealt into blocks by weight, with the list's most central document in
    each. What blocks leave apart is then compared across them: the largest part of a list with the rest, and the rest
    with itself.
    """

    keys = [x for x in held.columns if x != "held"]

    def compared(rows: DataFrame) -> DataFrame:
        own = likely(held, keys, rows).groupBy(*keys).agg(F.first("held").alias("held"))
        placed = rows.join(own, keys).repartition("list", "block").sortWithinPartitions("list", "block", F.desc("central"), "node")
        return materialised(placed.select("list", "block", "node", "part", "size", "held").mapInPandas(
            lambda batches: _compare(batches, values, percent, least), "a binary, b binary"))

    part = F.xxhash64("part")
    lists = materialised(entries.groupBy("list").agg(F.ceil(F.sum("weight") / BLOCK).alias("blocks"), F.min(part).alias("one"), F.max(part).alias("other"))
                         .where("one <> other").drop("one", "other"))
    # Most lists hold one document; their entries need not move again.
    dealt = materialised(likely(entries, ["list"], lists).join(lists, "list"))
    drawn = lambda blocks: F.pmod(F.xxhash64("node", "list"), blocks)
    long = dealt.where("blocks > 1")
    if long.isEmpty():
        return compared(dealt.withColumn("block", F.lit(0).cast("long")))
    centres = materialised(long.groupBy("list").agg(F.max_by("node", "central").alias("centre")))
    blocks = F.when(F.col("node") == F.col("centre"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(drawn(F.col("blocks"))))
    links = compared(dealt.join(centres, "list", "left").withColumn("block", F.explode(blocks)))
    long = long.drop("blocks", "part")
    long = materialised(with_parts(long, links if known is None else links.union(known)))
    sums = long.groupBy("list", "part").agg(F.sum("weight").alias("weight"))
    apart = (sums.groupBy("list").agg(F.max_by("part", "weight").alias("main"), F.max("weight").alias("most"), F.sum("weight").alias("all"))
             .where("all > most").select("list", "main", F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("rests"), F.ceil(F.col("most") / BLOCK).alias("mains")))
    in_rest = F.col("part") != F.col("main")
    own = F.when(in_rest, drawn(F.col("rests"))).otherwise(F.col("rests") + drawn(F.col("mains")))
    others = F.sequence(F.lit(0).cast("long"), F.when(in_rest, F.col("rests") + F.col("mains")).otherwise(F.col("rests")) - 1)
    pairs = (long.join(apart, "list").withColumn("own", own).withColumn("other", F.explode(others))
             .withColumn("block", F.least("own", "other") * (F.col("rests") + F.col("mains")) + F.greatest("own", "other")))
    return links.union(compared(pairs))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each document: its key, ``n_shingles`` and ``component_id``.

    Documents are linked if their shingle sets of ``length`` words overlap by
    ``percent``; the component is the smallest key that links lead to. A document
    without words or key is linked with nothing. Rows that repeat a key are judged
    each by its own text.
    """
    found = materialised(sketches(docs, length, text, key))
    usable = F.col("id").isNotNull() & (F.col("size") > 0)
    # Equal sets are one: large groups of copies take part once.
    sets = materialised(found.where(usable).groupBy("node").agg(
        F.min(F.struct("id", "mark")).alias("row"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    held = sets.select("node", F.col("sketch").alias("held"))

    def listed(rows: DataFrame, lists: Column) -> DataFrame:
        return rows.select(F.explode(lists).alias("list"), "node", "part", "size", F.size("sketch").alias("weight"), F.lit(0).alias("central"))

    few = F.slice(F.array_sort(_keys("sketch")), 1, FIRST_LISTS)
    early = links_in_lists(listed(sets.withColumn("part", F.col("node")), few), held, lambda x: x, percent, percent - MARGIN)
    maybe = early.union(links_in_lists(listed(with_parts(sets, early), _keys("sketch")), held, lambda x: x, percent, percent - MARGIN, early))
    # What others were copied from has the most links.
    degrees = maybe.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("central"))
    clouds = components(maybe).select(F.col("id").alias("node"), F.xxhash64("component").alias("list"))
    members = materialised(clouds.join(degrees, "node").join(sets.drop("sketch"), "node").select(
        "list", "node", F.col("node").alias("part"), "size", F.col("size").alias("weight"), "central", "row.id", "row.mark"))
    texts = _texts(docs, text, key).withColumnRenamed("text", "held")
    links = links_in_lists(members, texts, lambda x: shingle_set(x, length), percent, percent)
    joined = components(links).select(F.col("id").alias("node"), "component")
    whole = materialised(sets.select("node", "row.id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    labels = whole.join(whole.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("node", "component_id")
    return (found.join(labels, "node", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.when(usable, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
