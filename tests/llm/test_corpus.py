from mmap import PAGESIZE
from pathlib import Path

import corpus_pipeline
from lakemart.llm import memo
from tests.llm.rows import prose


def test_rows_without_id_or_with_a_repeated_one_are_documents_of_their_own(spark, tmp_path):
    copied = prose(1, 200)
    rows = [(1, copied), (1, copied), (2, prose(2, 200)), (2, prose(3, 200)), (None, prose(4, 200)), (None, copied), (None, prose(5, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    corpus_pipeline.numbered(docs).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_repeated_passages):
        docs = stage(spark, docs, "")
    left = [(x["doc_id"], x["text"]) for x in docs.collect()]
    assert sorted(left, key=str) == sorted([rows[0], *rows[2:5], rows[6]], key=str)


def test_stages_keep_columns_that_operators_use_and_unlabelled_documents(spark, tmp_path):
    text = "A line that is common to all of the documents\n"
    rows = [(i, text + prose(i, 80), None, "kept", i) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _row string, n_lines long")
    corpus_pipeline.keep_known_languages(spark, docs, "").write.parquet(str(tmp_path / "docs"))
    left = corpus_pipeline.drop_common_lines(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert sorted((x["doc_id"], x["n_lines"]) for x in left) == [(i, i) for i in range(4)]
    assert sorted(text in x["text"] for x in left) == [False, False, False, True]


def test_pieces_tell_apart_documents_that_share_an_id(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words"), (1, "some other words"), (None, "more")], "doc_id long, text string")
    corpus_pipeline.numbered(docs).write.parquet(str(tmp_path / "docs"))
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert len({x[corpus_pipeline.ROW] for x in pieces}) == 3 and sorted(str(x["doc_id"]) for x in pieces) == ["1", "1", "None"]


def test_stages_change_each_text_once(spark, tmp_path):
    text = "A line that is common to all of the documents\n"
    docs = spark.createDataFrame([(i, text + prose(7, 80), 1) for i in range(4)], "doc_id long, text string, n_chars long")
    corpus_pipeline.numbered(docs).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for stage in (corpus_pipeline.drop_common_lines, corpus_pipeline.drop_repeated_passages):
        plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_workers_free_what_other_operators_keep():
    freed = []
    for name in ("a", "b"):
        memo.keeps_between_tasks(name, lambda name=name: freed.append(name))
    memo.used_by("a")
    memo.used_by("a")
    assert freed == ["b"]
    memo.used_by("other")
    assert freed == ["b", "a"]


def test_workers_return_freed_memory():
    def resident():
        return int(Path("/proc/self/statm").read_text().split()[1]) * PAGESIZE

    held = [b"%d" % i * 20_000 for i in range(1000, 3000)]  # 160 MB in pieces that the C library keeps when they are freed
    last = held.pop()
    held.clear()
    before = resident()
    memo.used_by("other")
    assert before - resident() > 100e6 and last
