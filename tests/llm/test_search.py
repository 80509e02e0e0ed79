import numpy as np

from lakemart.llm import curve_search, exact_search


def vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<double>")


def best(table, query, k):
    others = [(-float(np.dot(table[query], x)), i) for i, x in table.items() if i != query]
    return [i for _, i in sorted(others)[:k]]


def test_exact_search_equals_brute_force_with_ties(spark):
    draw = np.random.default_rng(0)
    table = {i: draw.integers(-3, 4, 6) * (draw.random(6) < 0.6) for i in range(400)}
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in table.items()], "id long, vector array<long>")
    found = exact_search.search(rows.where("id % 50 = 0"), rows, 5).orderBy("query_id", "rank").collect()
    for query in range(0, 400, 50):
        own = [x for x in found if x["query_id"] == query]
        assert [x["id"] for x in own] == best(table, query, 5)
        assert [x["score"] for x in own] == [int(table[query] @ table[x["id"]]) for x in own]


def test_exact_search_returns_all_of_few_rows(spark):
    rows = spark.createDataFrame([(1, [1]), (2, [2, 5]), (3, [])], "id long, vector array<long>")
    assert exact_search.search(rows, rows, 5).count() == 6
    assert exact_search.search(rows.where("false"), rows.where("false"), 5).count() == 0


def test_curves_find_nine_of_ten_neighbours(spark):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(3000, 64))
    points[1000:2000] = points[:1000] + 0.05 * draw.normal(size=(1000, 64))
    table = {i: x / np.linalg.norm(x) for i, x in enumerate(points)}
    rows = vectors(spark, [(i, x.tolist()) for i, x in table.items()])
    found = curve_search.search(rows.where("id % 50 = 0"), rows, 20).collect()
    hits = sum(x["id"] in best(table, x["query_id"], 20) for x in found)
    assert hits >= 0.9 * 60 * 20 and len(found) == 60 * 20


def test_curves_deal_many_queries_to_several_tasks(spark, monkeypatch):
    draw = np.random.default_rng(2)
    rows = vectors(spark, [(i, x.tolist()) for i, x in enumerate(draw.normal(size=(600, 8)))])
    want = {tuple(x) for x in curve_search.search(rows, rows, 3).collect()}
    asked, compare = spark.sparkContext.accumulator(0), curve_search.best_in_range

    def counted(queries, *rest):
        asked.add(len(queries) > 150)
        return compare(queries, *rest)

    monkeypatch.setattr(curve_search, "QUERIES_PER_BLOCK", 50)
    monkeypatch.setattr(curve_search, "best_in_range", counted)
    assert {tuple(x) for x in curve_search.search(rows, rows, 3).collect()} == want and len(want) == 1800
    assert asked.value == 0


def test_curves_leave_out_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = vectors(spark, [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.5, 0.5]), (4, None), (5, [nan, 1.0]), (6, [0.0, 0.0]), (7, [inf, 0.0]), (8, [None, 1.0])])
    found = {(x["query_id"], x["rank"]): x["id"] for x in curve_search.search(rows, rows, 5).collect()}
    assert found == {(1, 1): 2, (1, 2): 3, (2, 1): 1, (2, 2): 3, (3, 1): 1, (3, 2): 2}
    assert curve_search.search(rows.where("id > 3"), rows.where("id > 3"), 5).count() == 0
