import base64
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakemart.llm import byte_bpe, packing
from tests.llm.rows import ODD_TEXTS, documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def known():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(st.one_of(st.text(), st.text("ab '-\n"), st.text("the in")))
def test_encoding_equals_merging(known, text):
    coder = byte_bpe.coder(byte_bpe.read_rank_file(RANKS))
    ids = coder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
    assert coder.decode(ids) == text.encode()


def test_documents_come_back_from_their_ids(spark, known):
    texts = [*ODD_TEXTS, prose(1, 500), prose(1, 500)]
    coded = byte_bpe.with_decoded_bytes(byte_bpe.with_token_ids(documents(spark, texts), RANKS), RANKS)
    for row in coded.collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_every_token_is_packed_once(spark):
    texts = [*ODD_TEXTS, *[prose(i, 10 + 37 * i % 900) for i in range(60)]]
    tokenizer = Tokenizer.from_file(WORDS)
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    pieces = packing.pack(documents(spark, texts).repartition(3), WORDS, size=256).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        found[piece["doc_id"]].append((piece["start"], piece["length"]))
        part = np.array(ids[piece["doc_id"]][piece["start"]:piece["start"] + piece["length"]], "<u4")
        assert piece["ids_crc32"] == zlib.crc32(part.tobytes()) and piece["doc_tokens"] == len(ids[piece["doc_id"]])
    for spans, total in [*((x, None) for x in sequences.values()), *((found[i], len(x)) for i, x in enumerate(ids))]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at <= 256 if total is None else at == total
    assert sum(map(len, ids)) > 0.97 * 256 * len(sequences)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("aBÉß'._ \n1\u030c"), st.text("the cat, THE.")))
def test_stretches_encode_like_whole_texts(text):
    with open(WORDS, "rb") as file:
        coder = packing.chunk_tokenizer(file.read())
    whole = coder.tokenizer.encode(text, add_special_tokens=False).ids
    assert coder.parts and np.frombuffer(coder.encode(text), "<u4").tolist() == whole


def test_no_documents_give_no_sequences(spark):
    assert packing.pack(documents(spark, ["a"]).where("false"), WORDS).count() == 0
