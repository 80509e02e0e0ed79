"""Pack tokenised documents into training sequences of a fixed size with little padding.

Each partition packs its documents as they come, in bounded space: it keeps a
fixed number of open windows and puts a document where it leaves the least room.
If it fits nowhere, the fullest window is topped up with the document's head and
emitted. What stays open at a partition's end is merged there, and the one
unfinished window that each partition may leave is merged with others at last.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakemart.llm.memo import keeps_between_tasks, used_by
from lakemart.llm.shipping import ship_package
from lakemart.sources.workspace import cut_lineage

#: Stretches of text whose ids a worker keeps, at most.
KNOWN_CHUNKS = 700_000
#: Windows that a partition keeps open.
OPEN_WINDOWS = 64
#: A document isn't cut to fill less room than this many tokens; that room is padded.
SMALLEST_CUT = 16
#: Partitions whose unfinished windows are merged by one task.
MERGED_PARTITIONS = 256


#: A word of composed Latin letters and the marks after it.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch

_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)
_BREAK = _BYTES.pre_tokenize_str("\n")[0][0]


class ChunkTokenizer:
    """Encodes whole texts for a tokenizer that drops white space.

    Its tokens never reach over a space or a line break, so each stretch between them
    is encoded on its own, and common ones only once.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        # Put between stretches, a special token lets many be encoded in one call.
        self.mark = next(((i, x.content) for i, x in self.tokenizer.get_added_tokens_decoder().items() if x.special), None)
        self.known: dict[str, bytes] = {}
        # Whether words are told apart from marks and don't depend on case.
        self.parts = self._ids("Éab.,") == [x.id for part in ("Ã©ab", ".,") for x in self.tokenizer.model.tokenize(part)]

    def encode(self, text: str) -> bytes:
        """Ids as packed little-endian 32-bit integers."""
        chunks = text.replace("\n", " ").split(" ")
        new = list(set(chunks).difference(self.known))
        if new:
            if len(self.known) + len(new) > KNOWN_CHUNKS:
                self.known.clear()
                new = list(set(chunks))
            self.learn(new)
        return b"".join(map(self.known.__getitem__, chunks))

    def learn(self, chunks: list[str]) -> None:
        """Encode stretches that are new; most are a known word with other marks or in other case."""
        known, split, whole = self.known, [], []
        for chunk in chunks:
            found = _WORD(chunk) if self.parts else None
            if found:
                split.append((chunk, found[1].lower(), found[2]))
            else:
                whole.append(chunk)
        whole += {marks for _, _, marks in split}.difference(known, whole)
        known.update(zip(whole, self.encode_each(whole)))
        words = {word for _, word, _ in split}.difference(known)
        if words:
            # The model alone is faster than all steps around it; it takes a byte for a character.
            (as_bytes, _), = _BYTES.pre_tokenize_str("\n".join(words))
            tokenize = self.tokenizer.model.tokenize
            for word, spelt in zip(words, as_bytes.split(_BREAK)):
                ids = [token.id for token in tokenize(spelt)]
                known[word] = struct.pack(f"<{len(ids)}I", *ids)
        known.update((chunk, known[word] + known[marks]) for chunk, word, marks in split)

    def encode_each(self, chunks: list[str]) -> list[bytes]:
        if self.mark and not any(self.mark[1] in chunk for chunk in chunks):
            ids = np.array(self._ids(self.mark[1].join(chunks)), "<u4")
            ends = [*np.flatnonzero(ids == self.mark[0]).tolist(), len(ids)]
            packed = ids.tobytes()
            return [packed[4 * start:4 * end] for start, end in zip([0, *(x + 1 for x in ends)], ends)]
        return [np.array(self._ids(chunk), "<u4").tobytes() for chunk in chunks]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def chunk_tokenizer(tokenizer_json: bytes) -> ChunkTokenizer:
    """A worker builds it once and keeps what it knows between tasks."""
    keeps_between_tasks("packing", chunk_tokenizer.cache_clear)
    return ChunkTokenizer(tokenizer_json)


class Packer:
    """Bounded-space best-fit packing of one stream of items; ``add`` and ``finish`` give closed windows.

    A window is a list of pieces ``(item, start, length)``.
    """

    def __init__(self, size: int, open_windows: int = OPEN_WINDOWS, smallest_cut: int = SMALLEST_CUT):
        self.size, self.limit, self.smallest_cut = size, open_windows, smallest_cut
        self.rooms: list[tuple[int, int]] = []  # (room, window), least room first
        self.windows: dict[int, list] = {}
        self.opened = 0

    def add(self, item, length: int) -> Iterator[list]:
        start = 0
        while length - start >= self.size:
            yield [(item, start, self.size)]
            start += self.size
        while start < length:
            need = length - start
            fit = bisect_left(self.rooms, (need, -1))
            if fit < len(self.rooms):
                room, window = self.rooms.pop(fit)
            elif len(self.rooms) < self.limit:
                room, window = self.size, self.opened
                self.windows[window] = []
                self.opened += 1
            else:
                room, window = self.rooms.pop(0)
                if room < self.smallest_cut:
                    yield self.windows.pop(window)
                    continue
                need = room
            self.windows[window].append((item, start, need))
            start += need
            if room == need:
                yield self.windows.pop(window)
            else:
                insort(self.rooms, (room - need, window))

    def finish(self) -> Iterator[list]:
        """Merge the open windows: all but the last come out full."""
        window, room = [], self.size
        for _, at in self.rooms:
            for item, start, length in self.windows[at]:
                while length:
                    part = min(length, room)
                    window.append((item, start, part))
                    start, length, room = start + part, length - part, room - part
                    if not room:
                        yield window
                        window, room = [], self.size
        if window:
            yield window


def pack(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 2,
         text: str = "text", key: str = "doc_id") -> DataFrame:
    """Where each piece of each document lies: one row for each piece.

    A document is its ids and then ``end_id``; a null or empty text is that one id.
    Documents may be cut; each id lies in exactly one piece. Columns: the key (may
    be null or repeated), ``start`` and ``length`` of the piece in the document,
    ``ids_crc32`` of its packed ids, ``doc_tokens``, ``sequence_id`` and ``offset``
    there. No document gives no row. Sequences hold at most ``size`` ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(os.fspath(tokenizer_file), "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("room", T.LongType())])
    names = schema.fieldNames()

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used_by("packing")
        packer, encode = Packer(size), chunk_tokenizer(vocabulary.value).encode
        first = TaskContext.get().partitionId() << 33
        made = 0

        def rows(windows: Iterator[list]) -> Iterator[tuple]:
            nonlocal made
            for window in windows:
                offset, room = 0, size - sum(piece[2] for piece in window)
                for (doc, ids), start, length in window:
                    crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                    yield doc, start, length, crc, len(ids) // 4, first + made, offset, room
                    offset += length
                made += 1

        for batch in batches:
            out = []
            for doc, words in zip(batch["key"].astype(object), batch["text"]):
                ids = encode(words or "") + end
                out += rows(packer.add((None if pd.isna(doc) else doc, ids), len(ids) // 4))
            yield pd.DataFrame(out, columns=names)
        yield pd.DataFrame(list(rows(packer.finish())), columns=names)

    placed = cut_lineage(
        docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
        .mapInPandas(pack_partition, schema))
    # Full windows stay as they are; unfinished ones are merged whole.
    merged = (placed.where(F.col("room") >= SMALLEST_CUT)
              .groupBy(F.shiftright("sequence_id", 33 + 8).alias("group"))
              .applyInPandas(lambda rows: _merge_windows(rows, size), schema))
    return (placed.where(F.col("room") < SMALLEST_CUT).unionByName(merged)
            .select(F.col("key").alias(key), *[x for x in names if x not in ("key", "room")]))


def _merge_windows(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Put the unfinished windows of at most ``MERGED_PARTITIONS`` partitions together, largest first, where they fit best."""
    rows = rows.sort_values(["sequence_id", "offset"], kind="stable")
    fills = rows.groupby("sequence_id")["length"].sum().sort_values(ascending=False, kind="stable")
    rooms: list[tuple[int, int]] = []
    place: dict[int, tuple[int, int]] = {}
    for window, fill in fills.items():
        fit = bisect_left(rooms, (fill, -1))
        room, target = rooms.pop(fit) if fit < len(rooms) else (size, window)
        place[window] = target, size - room
        insort(rooms, (room - fill, target))
    rows["offset"] += rows["sequence_id"].map(lambda x: place[x][1])
    rows["sequence_id"] = rows["sequence_id"].map(lambda x: place[x][0])
    return rows
