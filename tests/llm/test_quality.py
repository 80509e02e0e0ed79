import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lakemart.llm import quality
from lakemart.sources.tables import read_source
from tests.llm.rows import ODD_TEXTS, documents, prose


def counted(text):
    """The first five measures, by plain string operations."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts():
    texts = [*ODD_TEXTS, "a b c A B C a b c a b", "a\nb\na\n a\n\n\na", "x | y <b> 5% #    &amp;", "one two " * 50, prose(1, 500, 20)]
    assert [quality.measure(x)[:5] for x in texts] == [counted(x) for x in texts]


def test_votes_recover_two_groups_and_the_rules_accuracies():
    # Made-up votes: 20 % of documents are bad; rules differ in how often they abstain and err.
    draw = np.random.default_rng(1)
    good = draw.random(20000) < 0.8
    votes = []
    for right, silent in ((0.95, 0.1), (0.9, 0.3), (0.8, 0.0), (0.7, 0.5), (0.5, 0.2)):
        said = np.where(draw.random(len(good)) < right, good, ~good).astype(int)
        votes.append(np.where(draw.random(len(good)) < silent, 2, said))
    kinds, number = np.unique(np.array(votes).T, axis=0, return_counts=True)
    model = quality.fit_votes(kinds, number.astype(float))
    assert abs(model.good_share - 0.8) < 0.03
    assert abs(model.rates[0, 1, 1] - 0.95 * 0.9) < 0.03 and abs(model.rates[3, 0, 0] - 0.7 * 0.5) < 0.05
    assert ((model.log_odds(np.array(votes).T) > 0) == good).mean() > 0.93


def test_verdicts_agree_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    judged = quality.judge(read_source(spark, folder, "documents")).where("n_words >= 50 and 2 * n_repeat_words <= n_words")
    labels = read_source(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    found = {(x["label"], x["kept"]): x["count"] for x in judged.join(labels, "doc_id").groupBy("label", (F.col("quality") >= 0.5).alias("kept")).count().collect()}
    good, bad = [found.get((1, x), 0) for x in (True, False)], [found.get((0, x), 0) for x in (True, False)]
    assert good[1] <= 0.01 * sum(good) and bad[0] <= 0.05 * sum(bad)


def test_odd_tables(spark):
    docs = documents(spark, [*ODD_TEXTS, "same words", "same words"]).withColumn("n_words", F.lit("a column of the same name"))
    found = {x["doc_id"]: x for x in quality.judge(docs).collect()}
    assert len(found) == len(ODD_TEXTS) + 2
    assert all(0 <= x["quality"] <= 1 and (x["n_words"] > 0 or x["quality"] == 0) for x in found.values())
    assert quality.judge(docs.limit(0)).collect() == []
