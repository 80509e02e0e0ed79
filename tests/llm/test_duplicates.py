import itertools
import random

import numpy as np

from lakemart.llm import components, line_index, minhash, prefilter, repeats
from tests.llm.rows import ODD_TEXTS, documents, prose


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def smallest_reachable(texts, length):
    sets = [shingles(x, length) for x in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if x == old else x for x in group]
    return group


def edited(text, share, seed):
    draw = random.Random(seed)
    return " ".join(f"new{seed}x{i}" if draw.random() < share else x for i, x in enumerate(text.split()))


def test_groups_equal_those_of_all_pairs(spark):
    texts = list(ODD_TEXTS)
    for i in range(12):
        base = prose(i, 5 + 30 * i)
        texts += [base, base.upper() + " ", *[edited(base, share, 10 * i + j) for j, share in enumerate((0.01, 0.03, 0.05, 0.08, 0.3))]]
    texts += ["a b", "a b c", "a b c d", "a b c d e", "a b c d e f", "b c d e f", "one", "One "]
    for length in (2, 5):
        found = minhash.near_duplicates(documents(spark, texts), length=length).collect()
        assert {x["doc_id"]: x["component_id"] for x in found} == dict(enumerate(smallest_reachable(texts, length)))
        assert all(x["n_shingles"] == len(shingles(texts[x["doc_id"]], length)) for x in found)


def test_a_large_group_of_near_copies_is_one(spark):
    base = prose(99, 300)
    texts = [edited(base, 0.02, i) for i in range(150)] + [prose(i, 300) for i in range(20)]
    found = minhash.near_duplicates(documents(spark, texts), length=2).collect()
    assert [x["component_id"] for x in sorted(found, key=lambda x: x["doc_id"])] == [0] * 150 + list(range(150, 170))


def test_copies_that_are_similar_to_their_source_only_are_found(spark):
    base = prose(7, 400)
    texts = [edited(base, 0.04, i) for i in range(70)]
    texts.insert(35, base)
    want = smallest_reachable(texts, 2)
    found = minhash.near_duplicates(documents(spark, texts), length=2).collect()
    assert want.count(0) > 60 and {x["doc_id"]: x["component_id"] for x in found} == dict(enumerate(want))


def test_groups_among_documents_of_one_template_are_found(spark):
    template = prose(8, 250, 10**6)
    texts = [f"{template} {prose(100 + i, 15 + i * 7 % 60, 10**6)}" for i in range(120)]
    want = smallest_reachable(texts, 2)
    found = minhash.near_duplicates(documents(spark, texts), length=2).collect()
    assert 20 < len(set(want)) < 100 and {x["doc_id"]: x["component_id"] for x in found} == dict(enumerate(want))


def test_filled_in_forms_are_grouped_by_all_their_links(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 1000)  # as if the group were larger
    draw, form = random.Random(4), prose(9, 120, 10**6).split()
    texts = [" ".join(f"{x}{draw.choice('ny')}" if i % 5 == 0 else x for i, x in enumerate(form)) for _ in range(120)]
    want = smallest_reachable(texts, 2)
    found = minhash.near_duplicates(documents(spark, texts), length=2).collect()
    assert 20 < len(set(want)) < 115 and {x["doc_id"]: x["component_id"] for x in found} == dict(enumerate(want))


def test_a_large_group_gives_as_many_links_as_it_has_members():
    draw = random.Random(5)
    sets = [np.array(sorted(draw.sample(range(110), 100))) for _ in range(200)]
    parts = np.arange(200)
    pairs = minhash.joining_pairs(sets, np.full(200, 100), parts, 80, 80)
    assert len(pairs) == 199 and len(set(parts)) == 1
    assert all(100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j])) for i, j in pairs)


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    first, second = prose(11, 200), prose(12, 200)
    docs = spark.createDataFrame([(5, first), (5, second), (3, edited(first, 0.01, 1)), (7, edited(second, 0.01, 2)), (None, first)],
                                 "doc_id long, text string")
    found = sorted((x["doc_id"] or 0, x["component_id"]) for x in minhash.near_duplicates(docs).collect() if x["doc_id"])
    assert found == [(3, 3), (5, 3), (5, 5), (7, 5)]


def test_few_links_are_joined_without_rounds(spark, monkeypatch):
    chain = spark.createDataFrame([(i, i + 3) for i in range(300)], "a long, b long")
    want = {i: i % 3 for i in range(303)}
    spark.sparkContext.setJobGroup("few links", "")
    assert {x["id"]: x["component"] for x in components.components(chain).collect()} == want
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few links")) < 12
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    monkeypatch.setattr(components, "FEW", 20)
    assert {x["id"]: x["component"] for x in components.components(chain).collect()} == want


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    rows, wanted = spark.range(20000), spark.range(0, 20000, 100)
    passed = {x["id"] for x in prefilter.likely(rows, ["id"], wanted).collect()}
    assert passed >= set(range(0, 20000, 100)) and len(passed) < 220
    assert {x["id"] for x in prefilter.likely(rows, ["id"], wanted, others=True).collect()} == set(range(20000)) - passed


def test_repeated_passages_are_those_of_all_windows(spark):
    shared = [prose(1000 + i, n) for i, n in enumerate((49, 50, 51, 75, 300))]
    texts = [*ODD_TEXTS, *[f"{prose(i, 40)} {shared[i % 5]} {prose(i + 500, 30)}" for i in range(20)], shared[4], shared[4].upper()]
    docs = documents(spark, texts)
    passages = repeats.repeated_passages(docs)
    found = {i: set() for i in range(len(texts))}
    for row in passages.collect():
        found[row["doc_id"]] |= set(range(row["start_word"], row["start_word"] + row["n_words"]))
        assert row["earlier"] < row["doc_id"]
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        windows = [tuple(words[j:j + 50]) for j in range(len(words) - 49)]
        assert found[i] == {k for j, x in enumerate(windows) if x in seen for k in range(j, j + 50)}
        seen |= set(windows)
    left = {x["doc_id"]: x for x in repeats.drop_repeats(docs, passages).collect()}
    assert len(left) == len(texts) and left[0]["text"] is None and left[0]["id"] == "x"
    for i, text in enumerate(texts):
        if text is not None:
            assert left[i]["text"].split() == [x for j, x in enumerate(text.split()) if j not in found[i]] or not text.isascii()


def test_a_short_quote_between_two_holders_of_a_passage_hides_nothing(spark):
    texts = []
    for i in range(20):
        passage = prose(2000 + i, 60)
        quote = " ".join(passage.split()[7:52])
        texts += [f"{prose(3 * i, 20)} {passage}", f"{quote} {prose(3 * i + 1, 40)}", f"{passage} {prose(3 * i + 2, 20)}"]
    found = {x["doc_id"]: x for x in repeats.repeated_passages(documents(spark, texts)).collect()}
    assert {i: (x["start_word"], x["n_words"], x["earlier"], x["earlier_word"]) for i, x in found.items()} == {
        3 * i + 2: (0, 60, 3 * i, 20) for i in range(20)}


def test_common_lines_stay_in_the_last_document_only(spark):
    common, rare, short = "This line is in many documents", "This line is in two documents", "short line"
    texts = [*ODD_TEXTS, f"{common}\n{short}\n{rare}", f"a\n  {common.upper()} \n{common}\n{short}", f"{rare}\n{common}\r", f"{short}\n{common}\nlast"]
    docs = documents(spark, texts)
    result = line_index.drop_common_lines(docs, line_index.common_lines(line_index.references(docs)))
    rows = {x["doc_id"]: x for x in result.collect()}
    n = len(ODD_TEXTS)
    assert [rows[i]["text"] for i in range(n)] == [x or "" for x in ODD_TEXTS]
    assert [rows[n + i]["text"] for i in range(4)] == [f"{short}\n{rare}", f"a\n{short}", rare, texts[-1]]
    assert [rows[n + i]["n_dropped"] for i in range(4)] == [1, 2, 1, 0] and rows[0]["n_lines"] == 1


def test_deleted_documents_leave_no_trace(spark):
    texts = [f"{'a line that is shared by all'}\nand a line of its own, number {i}" for i in range(4)]
    docs = documents(spark, texts)
    index = line_index.references(docs.where("doc_id < 2"))
    more = line_index.add_documents(index, docs)
    assert line_index.common_lines(more).first()["documents"] == 4
    less = line_index.delete_documents(more, docs.where("doc_id >= 2").select(docs["doc_id"].alias("doc")))
    assert {(bytes(x[0]), x[1]) for x in less.collect()} == {(bytes(x[0]), x[1]) for x in index.collect()}
    assert line_index.common_lines(less).count() == 0
    filters = line_index.build_filters(line_index.common_lines(more))
    emptied = line_index.build_filters(line_index.common_lines(less), filters, line_index.common_lines(more))
    assert line_index.load_filters(filters).tables.any() and not line_index.load_filters(emptied).tables.any()


def test_a_filter_never_misses_a_member():
    draw = random.Random(3)
    values = [draw.getrandbits(56) for _ in range(12000)]
    made = line_index.CuckooFilter()
    for value in values:
        made.insert(value)
    assert not made.full and all(value in made for value in values)
    for value in values[:6000]:
        made.delete(value)
    assert all(value in made for value in values[6000:])
    assert sum(draw.getrandbits(56) in made for _ in range(2000)) < 10


def test_empty_tables(spark):
    none = documents(spark, ["a"]).where("false")
    assert minhash.near_duplicates(none).count() == 0
    assert repeats.repeated_passages(none).count() == 0
    assert line_index.drop_common_lines(none, line_index.common_lines(line_index.references(none))).count() == 0
