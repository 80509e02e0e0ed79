import hashlib

import pytest
from pyspark.sql import functions as F

from lakemart.llm import merkle


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def top(digests):
    while len(digests) > 1:
        digests = [digest(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


def records(spark, rows):
    docs = spark.createDataFrame(rows, "id long, kind string, place string")
    return docs.repartition(4).withColumn("leaf", merkle.leaf_digest(F.col("id"), F.col("kind")))


def expected_root(rows):
    text = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = {}
    for key, kind, _ in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0)):
        groups.setdefault(kind, []).append(digest(text(key), text(kind)))
    return top([top(groups[x]) for x in sorted(groups, key=lambda x: (x is not None, (x or "").encode()))])


@pytest.mark.parametrize("step", [3, 8])
def test_proofs_of_all_records_lead_to_the_root(spark, monkeypatch, step):
    monkeypatch.setattr(merkle, "STEP", step)
    rows = [(i, (None, "ß", "Z", "a")[min(i % 7, 3)], "x") for i in range(37)] + [(None, "a", "x"), (100, "alone", "x")]
    manifest = merkle.build(records(spark, rows), "kind", "id")
    assert manifest.root == expected_root(rows)
    found = merkle.proofs(manifest).select("id", "place", merkle.folded(F.col("leaf")).alias("root"),
                                           merkle.folded(F.sha2(F.lit("changed"), 256)).alias("other")).collect()
    assert len(found) == len(rows) and all(x["root"] == manifest.root != x["other"] for x in found)


def test_some_records_repeated_rows_and_lone_groups(spark):
    rows = [(5, "a", "x")] * 600 + [(i, "b", "x") for i in range(3)]
    manifest = merkle.build(records(spark, rows), "kind", "id")
    assert manifest.root == expected_root(rows)
    asked = merkle.proofs(manifest, manifest.leaves.where("id = 2 or place = 599")).select("id", merkle.folded(F.col("leaf")).alias("root"))
    assert sorted(map(tuple, asked.collect())) == [(2, manifest.root), (5, manifest.root)]


def test_one_record_and_none(spark):
    manifest = merkle.build(records(spark, [(1, None, "x")]), "kind", "id")
    proof = merkle.proofs(manifest).first()
    assert manifest.root == proof["leaf"] == digest("1:1", "-") and proof["before"] == proof["after"] == []
    empty = merkle.build(records(spark, [(1, None, "x")]).limit(0), "kind", "id")
    assert empty.root is None and merkle.proofs(empty).collect() == []
