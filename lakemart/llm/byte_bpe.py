"""Byte-level BPE: exact token ids for whole texts, in time linear in their length.

A text is cut by the split pattern and every piece is encoded on its own. The
merges of BPE need not be replayed: a token sequence is the BPE encoding of a
piece exactly if every two neighbouring tokens are the encoding of their own
joined bytes. So a piece is covered from the left with the longest tokens that an
Aho-Corasick automaton finds in it, and a token that can't follow its left
neighbour gives way to the next shorter one. Where none can follow, the boundary
before it is wrong for good, and the token on its left is shortened instead; each
match is thus tried once at most.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.memo import Memo
from lakemart.llm.shipping import ship_package

#: How the published rank files of this vocabulary family cut a text into pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces_of = regex.compile(pattern).findall
        # pyahocorasick searches text, so each byte is given as the Latin-1 character of its value.
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.encoded = Memo(self._pack_piece)
        self.follows = Memo(self._is_encoding)
        self.merged_from = Memo(self._last_merge)
        self.shorter = Memo(self._longest_start)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.encoded.__getitem__, self.pieces_of(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        # The longest token from each place on. Matches come by their end, so later ones are longer.
        longest = {end - before: rank for end, (before, rank) in self.automaton.iter(piece.decode("latin-1"))}
        chosen: list[int] = []
        at, end, follows, tokens = 0, len(piece), self.follows, self.tokens
        while at < end:
            rank = longest.get(at)
            while rank is not None and chosen and not follows[chosen[-1], rank]:
                rank = self.shorter[rank]
            if rank is not None:
                chosen.append(rank)
                at += len(tokens[rank])
            elif chosen:
                longest[at] = None
                last = chosen.pop()
                at -= len(self.tokens[last])
                longest[at] = self.shorter[last]
            else:
                raise ValueError("the vocabulary has no tokens for some byte of the text")
        return chosen

    def merge(self, piece: bytes, parts_left: int = 1) -> list[int]:
        """BPE by its definition, for short byte strings: join the pair of lowest rank, again and again."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > parts_left:
            joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            if (rank := min(joined)) == len(self.ranks):
                break
            i = joined.index(rank)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def _last_merge(self, rank: int) -> list[int]:
        """The two tokens that a token is merged from; none for a single byte."""
        token = self.tokens[rank]
        return self.merge(token, 2) if len(token) > 1 else []

    def _is_encoding(self, pair: tuple[int, int]) -> bool:
        """Whether BPE leaves the two tokens apart in their joined bytes.

        Merges are undone from the last on, those next to the boundary only. A merge
        across it would have come first if its rank is lower than the one undone; among
        equal ranks the left one comes first.
        """
        left, right = pair
        limit = len(self.ranks)
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], limit) < limit:
                return False
            in_left, in_right = self.merged_from[left], self.merged_from[right]
            if in_left and (left > right or not in_right):
                limit, left = left, in_left[1]
            elif in_right:
                limit, right = right + 1, in_right[0]
            else:
                return True

    def _longest_start(self, rank: int) -> int | None:
        """The longest token that the given one starts with, besides itself."""
        token = self.tokens[rank]
        return next((self.ranks[token[:i]] for i in range(len(token) - 1, 0, -1) if token[:i] in self.ranks), None)

    def _pack_piece(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def coder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The coder for a rank file's content; a worker builds it once and keeps its memos between tasks."""
    lines = map(bytes.split, rank_file.splitlines())
    return ByteBpe({base64.b64decode(x[0]): int(x[1]) for x in lines if x}, pattern)


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def with_token_ids(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as packed little-endian 32-bit integers.

    ``rank_file`` is read here and sent to the executors; a vocabulary's size is
    fixed. A null text counts as empty and gets no ids. All other columns stay;
    one that is already named ``ids`` is replaced.
    """
    vocabulary = _shared_vocabulary(docs.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(coder(vocabulary.value).encode)

    return docs.withColumn(ids, encode(_column(docs, text)))


def with_decoded_bytes(docs: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids stand for none."""
    vocabulary = _shared_vocabulary(docs.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: coder(vocabulary.value).decode(x or b""))

    return docs.withColumn(decoded, decode(_column(docs, ids)))


def _shared_vocabulary(spark: SparkSession, rank_file: str):
    ship_package(spark)
    return spark.sparkContext.broadcast(read_rank_file(os.fspath(rank_file)))


def _column(docs: DataFrame, name: str) -> Column:
    return docs[f"`{name}`"]
