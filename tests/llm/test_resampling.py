import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lakemart.llm import resampling
from tests.llm.rows import ODD_TEXTS, documents, prose


def buckets(text):
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return [zlib.crc32(x.encode()) % resampling.BUCKETS for x in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def drawn(docs, target, percent, seed, least):
    """The same draw, worked out row by row."""
    s, t = (Counter(x for text in texts for x in buckets(text)) for texts in (docs.values(), target))
    n = resampling.BUCKETS
    gain = lambda x: math.floor(1000 * math.log((t[x] + 1) * (s.total() + n) / ((s[x] + 1) * (t.total() + n))))
    rows = {}
    for key, text in docs.items():
        found = buckets(text)
        uniform = (int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, found))
        rows[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    able = sorted((x for x in rows if rows[x][0] >= least), key=lambda x: (-rows[x][2], x))
    for rank, key in enumerate(able[:percent * len(able) // 100], 1):
        rows[key][3] = rank
    return {key: tuple(row) for key, row in rows.items()}


def test_draw_equals_the_one_worked_out_row_by_row(spark):
    texts = [*ODD_TEXTS, "Straße ÀB x_y 1.5", *[prose(i, 5 + i, 300) for i in range(150)]]
    target = [None, "", prose(1000, 400, 50)]
    docs = documents(spark, texts).withColumn("score", F.lit("a column of the same name"))
    found = resampling.resample(docs, documents(spark, target), percent=30, seed=7).collect()
    expected = drawn(dict(enumerate(texts)), target, 30, 7, 20)
    assert len(found) == len(texts) and {x[0]: tuple(x)[1:] for x in found} == expected


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    monkeypatch.setattr(resampling, "_CHUNK", 50)
    texts = [prose(1, 300).encode(), None, b"", ("ß" * 200 + " end").encode(), b"x" * 64 + b" " + b"y" * 65]
    found = [[] for _ in texts]
    for rows, numbers in resampling.word_buckets(texts):
        for row, number in zip(rows, numbers):
            found[row].append(number)
    assert [sorted(x) for x in found] == [sorted(buckets(x and x.decode())) for x in texts]


def test_place_among_ties_and_copies(spark):
    rows = [(int(x), int(y)) for x, y in np.random.default_rng(3).integers(0, 6, (400, 2))] + [(3, 3)] * 200
    table = spark.createDataFrame(rows, "score long, key long").repartition(5)
    ordered = sorted(rows, key=lambda x: (-x[0], x[1]))
    for place in (1, 2, 250, 301, 600):
        assert tuple(resampling.select_place(table, place)) == ordered[place - 1]


def test_copies_of_one_row_fill_only_the_places_there_are(spark):
    text = prose(1, 30)
    docs = spark.createDataFrame([(1, text)] * 50 + [(None, text)] * 3, "doc_id long, text string")
    ranks = [x["rank"] for x in resampling.resample(docs, docs, percent=10).collect()]
    assert len(ranks) == 53 and sorted(x for x in ranks if x) == [1, 2, 3, 4, 5]


def test_nothing_to_draw(spark):
    docs = documents(spark, ["short", None])
    assert [x["rank"] for x in resampling.resample(docs, docs).collect()] == [None, None]
    assert resampling.resample(docs.limit(0), docs.limit(0)).collect() == []
