"""Passages that occur in several documents, found by all their windows of LONG words.

Windows in a row are taken together as a stretch while the least hash of SEED words in
them stays the same. Equal windows have the same least hash, so only stretches that
share it with another document are looked at. Equal stretches are compared as a whole;
what is left is one of each, and these are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.components import materialised
from lakemart.llm.memo import used_by
from lakemart.llm.prefilter import likely
from lakemart.llm.shingles import window_hashes, words
from lakemart.llm.shipping import ship_package
from lakemart.sources.workspace import cut_lineage

#: Words of a passage that counts as repeated.
LONG = 50
#: Words hashed at once. A window holds WINDOW such runs; its first and last one cover it.
SEED = 26
WINDOW = LONG - SEED + 1


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """The best (np.minimum or np.maximum) of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, in this order."""
    return first * np.int64(0x1E3779B97F4A7C15) + last * np.int64(0x56E8FEB86659FD93)


def window_and_least_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each LONG words in a row their hash, and the least hash of SEED words among them."""
    seeds = window_hashes(words(text)[0], SEED)
    if len(seeds) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return _joined(seeds[:len(seeds) - WINDOW + 1], seeds[WINDOW - 1:]), sliding(seeds, WINDOW, np.minimum)


def stretches(docs: DataFrame) -> DataFrame:
    """``seed, whole, size, doc, at`` of each stretch of ``id, text``: least hash, hash, windows and first word."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used_by("repeated passages")
        for batch in batches:
            parts = [(np.zeros(0, np.int64),) * 5]
            for doc, text in zip(batch["id"], batch["text"]):
                windows, least = window_and_least_hashes(text)
                if not len(windows):
                    continue
                starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                sizes = np.diff(starts, append=len(windows))
                if sizes.max() > WINDOW:  # the text repeats itself; the first and last window must cover a stretch
                    starts = np.concatenate([np.arange(x, x + size, WINDOW) for x, size in zip(starts, sizes)])
                    sizes = np.diff(starts, append=len(windows))
                parts.append((least[starts], _joined(windows[starts], windows[starts + sizes - 1]), sizes, np.full(len(starts), doc), starts))
            yield pd.DataFrame(dict(zip(("seed", "whole", "size", "doc", "at"), map(np.concatenate, zip(*parts)))))

    return docs.mapInPandas(cut, "seed long, whole long, size int, doc long, at int")


def windows_of(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """``window, doc, at`` of all windows in the ``asked`` stretches."""
    asks = asked.groupBy(F.col("doc").alias("id")).agg(F.collect_list(F.struct("at", "size", "whole")).alias("asks"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used_by("repeated passages")
        for batch in batches:
            parts = [(np.zeros(0, np.int64),) * 3]
            for doc, text, asks in zip(batch["id"], batch["text"], batch["asks"]):
                windows = window_and_least_hashes(text)[0]
                at, size, whole = (np.array([ask[x] for ask in asks], np.int64) for x in ("at", "size", "whole"))
                # Another text of the same key may be shorter or differ there.
                inside = at + size <= len(windows)
                at, size, whole = at[inside], size[inside], whole[inside]
                same = _joined(windows[at], windows[at + size - 1]) == whole
                at, size = at[same], size[same]
                places = np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())
                parts.append((windows[places], np.full(len(places), doc), places))
            yield pd.DataFrame(dict(zip(("window", "doc", "at"), map(np.concatenate, zip(*parts)))))

    return likely(texts, ["id"], asked.select(F.col("doc").alias("id"))).join(asks, "id").mapInPandas(read, "window long, doc long, at int")


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Passages of at least LONG words that an earlier document holds too.

    One row for each: the key, ``start_word`` and ``n_words``, ``earlier`` (the key of
    the first document that has it) and ``earlier_word``. Passages may overlap, as parts
    of one may have been in other documents before; together they hold every repeated
    word. Keys are integers; earlier means a smaller one. Words are compared without
    regard to the case of A-Z and to white space. Repetition inside one document doesn't
    count. Rows without key or text are left out, and rows that repeat a key count as one
    document.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).where(
        "id is not null and text is not null")
    # Written out, as only joins of two plain inputs split the rows of a frequent key.
    in_several = lambda rows, doc: cut_lineage(
        rows.groupBy("seed").agg(F.min(doc).alias("least"), F.max(doc).alias("most")).where("least < most").select("seed"))
    found = materialised(stretches(texts))
    seeds = in_several(found, "doc")
    shared = cut_lineage(likely(found, ["seed"], seeds).join(seeds, "seed", "left_semi"))
    first = F.min(F.struct("doc", "at")).alias("first")
    same = ["seed", "whole", "size"]
    kinds = cut_lineage(shared.groupBy(*same).agg(first, F.max("doc").alias("last")))
    match = ["doc", "at", "size", F.col("first.doc").alias("other"), (F.col("at") - F.col("first.at")).alias("shift")]
    whole = shared.join(kinds.where("first.doc < last"), same).where("first.doc < doc").select(*match)
    # The first document of a stretch may share some of its windows with others before it.
    asked = cut_lineage(kinds.join(in_several(kinds, "first.doc"), "seed", "left_semi").select("first.*", "size", "whole"))
    windows = cut_lineage(windows_of(texts, asked))
    firsts = cut_lineage(windows.groupBy("window").agg(first, F.max("doc").alias("last")).where("first.doc < last"))
    single = windows.join(firsts, "window").where("first.doc < doc").withColumn("size", F.lit(1)).select(*match)
    # Matches that go on from one stretch or window to the next are one.
    line = Window.partitionBy("doc", "other", "shift").orderBy("at", "size")
    end = F.col("at") + F.col("size")
    parts = F.sum(F.when(F.col("at") <= F.lag(end).over(line), 0).otherwise(1)).over(line)
    return (whole.union(single).distinct().withColumn("part", parts).groupBy("doc", "other", "shift", "part")
            .agg(F.min("at").alias("start"), F.max(end).alias("end"))
            .select(F.col("doc").alias(key), F.col("start").alias("start_word"), (F.col("end") - F.col("start") + LONG - 1).alias("n_words"),
                    F.col("other").alias("earlier"), (F.col("start") - F.col("shift")).alias("earlier_word")))


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans (first word, number of words), which may overlap."""
    data = text.encode("utf-8", "replace")
    _, starts, ends = words(text)
    drop = np.zeros(len(starts) + 1, bool)
    for first, count in spans:
        drop[first:first + count] = True
    drop[-1] = False
    changes = np.flatnonzero(np.diff(drop[:-1].astype(np.int8), prepend=0, append=0))
    kept, at = [], 0
    for first, after in zip(changes[::2], changes[1::2]):
        kept.append(data[at:starts[first]])
        at = starts[after] if after < len(starts) else ends[-1]
    return b"".join([*kept, data[at:]]).decode()


def drop_repeats(docs: DataFrame, passages: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Take each passage out of all documents but the first that holds it; other columns and rows stay."""
    spans = materialised(passages.groupBy(F.col(f"`{key}`").cast("long").alias("_key")).agg(F.collect_list(F.struct("start_word", "n_words")).alias("_spans")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([x if x is None or s is None else without_words(x, [(i["start_word"], i["n_words"]) for i in s])
                          for x, s in zip(texts, spans)], dtype=object)

    cut = cut.asNondeterministic()  # else a filter on the new text has every text cut twice, by two workers for each task
    keyed = docs.withColumn("_key", F.col(f"`{key}`").cast("long"))
    changed = likely(keyed, ["_key"], spans).join(spans, "_key", "left").withColumn(text, cut(F.col(f"`{text}`"), F.col("_spans")))
    # Documents that lose nothing need not move.
    return changed.drop("_key", "_spans").union(likely(keyed, ["_key"], spans, others=True).drop("_key"))
