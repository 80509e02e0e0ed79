"""Draw the documents that are most like a target collection, by importance resampling.

Words are hashed into a fixed number of buckets. A bucket gains by how much more often
the target uses it than the corpus does, and a document's weight is the sum over its
words, looked up in one array of gains. Noise of each document's own turns the highest
scores into a random draw without replacement. The lowest score drawn is found by
distributed quickselect: random rows part the remaining ones until its place is known
exactly, so that only the winners are ever sorted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakemart.llm.shipping import ship_package
from lakemart.operators.windows import numbered
from lakemart.sources.workspace import cut_lineage

BUCKETS = 10_000
#: Random rows that part the remaining ones in each round of the selection.
PIVOTS = 15
#: Bytes of text that are hashed at once.
_CHUNK = 1 << 20
#: Longer words are hashed one by one.
_LONGEST = 64

#: Words consist of 0-9, a-z and everything beyond ASCII, once A-Z are in lower case.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def _pieces(texts: Iterable[bytes | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in groups of about a chunk; long ones are cut between words."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            gap = _GAP.search(text, start + _CHUNK)
            end = gap.start() if gap else len(text)
            rows.append(row)
            parts.append(text[start:end])
            size += end - start
            start = end
            if size >= _CHUNK:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def word_buckets(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts after others: the text that each word is from, and the word's bucket.

    A bucket is the CRC-32 of the word's UTF-8 bytes modulo BUCKETS. All words of a
    group are hashed together, byte by byte.
    """
    for rows, parts in _pieces(texts):
        data = _LOWER[np.frombuffer(b" ".join(parts), np.uint8)]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IN_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        lengths = np.minimum(ends - starts, _LONGEST + 1)
        order = np.argsort((_LONGEST + 1 - lengths).astype(np.uint8), kind="stable")  # longest first
        starts, ends, lengths = starts[order], ends[order], lengths[order]
        longer = len(lengths) - np.cumsum(np.bincount(lengths, minlength=_LONGEST + 2))  # than each length
        crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
        for i in range(_LONGEST):
            n = longer[i]
            if not n:
                break
            crc[:n] = _CRC[(crc[:n] ^ data[starts[:n] + i]) & np.uint32(255)] ^ (crc[:n] >> np.uint32(8))
        crc ^= np.uint32(0xFFFFFFFF)
        for i in range(longer[_LONGEST]):
            crc[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes())
        begins = np.cumsum([0, *[len(part) + 1 for part in parts[:-1]]])
        yield np.array(rows)[np.searchsorted(begins, starts, "right") - 1], crc % np.uint32(BUCKETS)


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket; every task sends at most one row for each."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets in word_buckets(batch["text"]):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = (docs.select(F.col(f"`{text}`").cast("string").cast("binary").alias("text"))
            .mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(BUCKETS, np.int64)  # BUCKETS rows at most
    for row in rows:
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth of the log ratio of each bucket's smoothed shares in the target and the corpus, rounded down."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_features``, the words of each text, and ``weight``, the sum of their gains."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket

    @F.pandas_udf("n long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            n, weight = np.zeros((2, len(texts)))
            for rows, buckets in word_buckets(texts):
                n += np.bincount(rows, minlength=len(texts))
                weight += np.bincount(rows, shared.value[buckets], len(texts))
            yield pd.DataFrame({"n": n.astype(np.int64), "weight": weight.astype(np.int64)})

    return (docs.withColumn("_weighed", weigh(F.col(f"`{text}`").cast("string").cast("binary")))
            .withColumns({"n_features": F.col("_weighed.n"), "weight": F.col("_weighed.weight")}).drop("_weighed"))


def noise(key: str, seed: int) -> Column:
    """A draw from the standard Gumbel distribution in thousandths, fixed by seed and key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"`{key}`").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _before(row: Row) -> Column:
    """Whether rows come before this one: higher scores first, then smaller keys."""
    return (F.col("score") > row["score"]) | ((F.col("score") == row["score"]) & (F.col("key") < F.lit(row["key"])))


def _same(row: Row) -> Column:
    return (F.col("score") == row["score"]) & (F.col("key") == F.lit(row["key"]))


def select_place(rows: DataFrame, place: int) -> Row:
    """The ``score, key`` in the given place, from 1, of rows in descending order of score, ties by key.

    Each round counts, in one pass over the rows that are left, how many come before
    each of a few random rows and how many equal it. Equal rows leave together, however
    many there are.
    """
    low = high = None
    passed = 0  # rows before those that are left
    for turn in count():
        left = rows
        if low is not None:
            left = left.where(~_before(low) & ~_same(low))
        if high is not None:
            left = left.where(_before(high))
        drawn = left.orderBy(F.xxhash64("key", "score", F.lit(turn))).limit(PIVOTS).distinct().collect()
        pivots = sorted(sorted(drawn, key=lambda x: x["key"]), key=lambda x: -x["score"])
        # An even part lies before the pivot of half its number, the odd part after it equals that pivot.
        part = sum((F.when(_before(x), 0).when(_same(x), 1).otherwise(2) for x in pivots), F.lit(0))
        counts = {x["part"]: x["count"] for x in left.groupBy(part.alias("part")).count().collect()}
        for i, pivot in enumerate(pivots):
            if place <= passed + counts.get(2 * i, 0):
                high = pivot
                break
            passed += counts.get(2 * i, 0) + counts.get(2 * i + 1, 0)
            if place <= passed:
                return pivot
            low = pivot


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 0, least_words: int = 20,
             text: str = "text", key: str = "doc_id") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words``: the key, ``n_features``, ``weight``, ``score`` and ``rank``.

    Every row of ``docs`` comes back; the rank, from 1, is null for those not drawn.
    Equal scores go by the smaller key. Of rows that repeat a key and its text, as many are drawn
    as there are places. A text that is null or empty has no words and weight 0. Rows
    without key have no score and aren't drawn.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    whole = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    scored = cut_lineage(weighted(whole, gains).select(
        "key", "n_features", "weight", (F.col("weight") + noise("key", seed)).alias("score")))
    able = (F.col("n_features") >= least_words) & F.col("key").isNotNull()
    places = scored.where(able).count() * percent // 100
    rank = F.lit(None).cast("long").alias("rank")
    if places == 0:
        return scored.select(F.col("key").alias(key), "n_features", "weight", "score", rank)
    last = select_place(scored.where(able).select("score", "key"), places)
    wins = able & (_before(last) | _same(last))
    ranked = numbered(scored.where(wins), F.col("score").desc(), F.col("key"), position="place")
    ranked = ranked.withColumn("rank", F.when(F.col("place") < places, F.col("place") + 1)).drop("place")
    return (ranked.union(scored.where(~wins).select("*", rank)).select(F.col("key").alias(key), "n_features", "weight", "score", "rank"))
