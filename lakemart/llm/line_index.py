"""Remove lines that many documents share, with an index that can be undone.

The index is an exact table of references: which line occurs in which document.
Documents can be added and deleted, and a line is common as long as enough of them
hold it. Cuckoo filters, one for each shard of the common lines' hashes, tell most
lines apart in memory, so that only likely ones are looked up in the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.llm.memo import used_by
from lakemart.llm.shipping import ship_package
from lakemart.sources.workspace import cut_lineage

SPACE = b" \t\n\r\x0b\x0c"
#: Fixed size of all filters: SHARDS x BUCKETS x SLOTS fingerprints of two bytes, 8 MB.
SHARDS, BUCKETS, SLOTS = 256, 4096, 4
#: Moves that an insertion may take before a shard counts as full.
MOVES = 500


class CuckooFilter:
    """Set of hashes with insertion and deletion; never misses a member, rarely takes another hash for one."""

    def __init__(self, table: bytes | None = None, full: bool = False):
        self.table = (np.frombuffer(table, np.uint16).copy() if table else np.zeros(BUCKETS * SLOTS, np.uint16)).reshape(BUCKETS, SLOTS)
        self.full = full  # then everything counts as a member

    @staticmethod
    def place(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each hash; the second follows from the first and the fingerprint."""
        prints = ((hashes >> np.uint64(20)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
        return prints, first, first ^ CuckooFilter.turn(prints)

    @staticmethod
    def turn(prints: np.ndarray) -> np.ndarray:
        return ((prints.astype(np.int64) * 0x5BD1E995) >> 7) & (BUCKETS - 1)

    def insert(self, value: int) -> None:
        prints, first, second = self.place(np.array([value], np.uint64))
        mark, at = prints[0], int(first[0])
        for bucket in (at, int(second[0])):
            if len(free := np.flatnonzero(self.table[bucket] == 0)):
                self.table[bucket, free[0]] = mark
                return
        for move in range(MOVES):  # push out one fingerprint after the other
            slot = (move + int(mark)) % SLOTS
            mark, self.table[at, slot] = self.table[at, slot], mark
            at ^= int(self.turn(np.array([mark]))[0])
            if len(free := np.flatnonzero(self.table[at] == 0)):
                self.table[at, free[0]] = mark
                return
        self.full = True

    def delete(self, value: int) -> None:
        """Take out one insertion of a member."""
        prints, first, second = self.place(np.array([value], np.uint64))
        for bucket in (int(first[0]), int(second[0])):
            if len(there := np.flatnonzero(self.table[bucket] == prints[0])):
                self.table[bucket, there[0]] = 0
                return

    def __contains__(self, value: int) -> bool:
        prints, first, second = self.place(np.array([value], np.uint64))
        return self.full or bool((self.table[[first[0], second[0]]] == prints[0]).any())


@dataclass
class FilterShards:
    """All shards' filters side by side, for many lookups at once."""

    tables: np.ndarray
    full: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        shard = (hashes >> np.uint64(56)).astype(np.int64)
        prints, first, second = CuckooFilter.place(hashes)
        marks = prints[:, None]
        return (self.full[shard] | (self.tables[shard, first] == marks).any(1) | (self.tables[shard, second] == marks).any(1))


def line_keys(text: str | None, shortest: int) -> list[bytes | None]:
    """Fingerprint of each line without outer white space and with A-Z in lower case; None for short lines."""
    keys = []
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        line = line.strip(SPACE).lower()
        long = len(line) >= shortest and (len(line) >= 4 * shortest or line.isascii() or len(line.decode()) >= shortest)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), ">u8")[::2].astype(np.uint64)


def references(docs: DataFrame, shortest: int = 20, text: str = "text", key: str = "doc_id",
               only: FilterShards | None = None) -> DataFrame:
    """``line, doc``: each document's distinct lines of at least ``shortest`` characters, or those a filter may hold."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(only)
    schema = T.StructType([T.StructField("line", T.BinaryType()), T.StructField("doc", docs.schema[key].dataType)])

    def refer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used_by("common lines")
        for batch in batches:
            found = [list({x for x in line_keys(text, shortest) if x}) for text in batch["text"]]
            lines = [x for own in found for x in own]
            owners = np.repeat(np.arange(len(batch)), [len(own) for own in found])
            if shared.value is not None and lines:
                keep = shared.value.may_hold(_hashes(lines))
                lines, owners = [x for x, kept in zip(lines, keep) if kept], owners[keep]
            yield pd.DataFrame({"line": pd.Series(lines, dtype=object), "doc": batch["doc"].to_numpy()[owners]})

    return (docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").cast("string").alias("text")).where("doc is not null")
            .mapInPandas(refer, schema))


def add_documents(index: DataFrame, docs: DataFrame, **how) -> DataFrame:
    """The references with those of more documents; a document that is there already counts once."""
    return index.unionByName(references(docs, **how)).distinct()


def delete_documents(index: DataFrame, documents: DataFrame) -> DataFrame:
    """The references without those of the given ``doc``s: as if these had never been added."""
    return index.join(documents.select("doc").distinct(), "doc", "left_anti").select("line", "doc")


def common_lines(index: DataFrame, documents: int = 3) -> DataFrame:
    """Lines that at least so many documents hold: ``line, documents, last`` (the largest of their keys)."""
    return (index.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc").alias("last"))
            .where(F.col("documents") >= documents))


def build_filters(added: DataFrame, filters: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """One row for each shard that has common lines: ``shard, table, full``.

    Given earlier ``filters``, only lines that became common (``added``) or ceased to
    be (``removed``) are put in or taken out.
    """
    ship_package(added.sparkSession)
    shard = F.conv(F.hex(F.substring("line", 1, 1)), 16, 10).cast("int").alias("shard")
    empty = F.lit(None).cast("binary")
    changes = added.select(shard, "line", F.lit(1).alias("change"), empty.alias("table"), F.lit(False).alias("full"))
    if removed is not None:
        changes = changes.union(removed.select(shard, "line", F.lit(-1), empty, F.lit(False)))
    if filters is not None:
        changes = changes.union(filters.select("shard", empty, F.lit(0), "table", "full"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        old = rows[rows["change"] == 0]
        made = CuckooFilter(old["table"].iloc[0], bool(old["full"].iloc[0])) if len(old) else CuckooFilter()
        for change, act in ((-1, made.delete), (1, made.insert)):
            lines = sorted(rows.loc[rows["change"] == change, "line"])
            for value in _hashes(lines) if lines and not made.full else ():
                act(int(value))
                if made.full:
                    break
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "table": [made.table.tobytes()], "full": [made.full]})

    return changes.groupBy("shard").applyInPandas(build, "shard int, table binary, full boolean")


def load_filters(filters: DataFrame) -> FilterShards:
    """Put the shards' filters together; their size is fixed, however many lines they stand for."""
    loaded = FilterShards(np.zeros((SHARDS, BUCKETS, SLOTS), np.uint16), np.zeros(SHARDS, bool))
    for row in filters.toLocalIterator():
        loaded.tables[row["shard"]] = np.frombuffer(row["table"], np.uint16).reshape(BUCKETS, SLOTS)
        loaded.full[row["shard"]] = row["full"]
    return loaded


def drop_common_lines(docs: DataFrame, common: DataFrame, shortest: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Take common lines out of all documents but the last that holds them.

    ``text`` is replaced and ``n_lines`` (before) and ``n_dropped`` are added; other
    columns stay. A null or empty text is one empty line and becomes empty. Documents
    without a key lose nothing. Rows that repeat a key count as one document.
    """
    common = cut_lineage(common)
    likely = references(docs, shortest, text, key, only=load_filters(build_filters(common)))
    # Dealt anew by document, so that a line of very many documents can be joined by several tasks.
    lost = (likely.join(common, "line").where("doc <> last")
            .groupBy("doc").agg(F.collect_set("line").alias("_lost")))  # a document's own lines

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, lost):
            lines = (text or "").split("\n")
            if drop is None or not len(drop):
                rows.append((text or "", len(lines), 0))
                continue
            drop = set(drop)
            kept = [line for line, own in zip(lines, line_keys(text, shortest)) if own not in drop]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    rewrite = rewrite.asNondeterministic()  # else a filter on the new text has every text rewritten twice, by two workers for each task
    joined = docs.join(lost, docs[f"`{key}`"] == lost["doc"], "left").drop(lost["doc"])
    done = joined.withColumn("_new", rewrite(F.col(f"`{text}`").cast("string"), F.col("_lost"))).drop("_lost")
    return done.withColumns({text: F.col("_new.text"), "n_lines": F.col("_new.n_lines"), "n_dropped": F.col("_new.n_dropped")}).drop("_new")
