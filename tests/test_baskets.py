"""Frequent sets and pair affinity against exhaustive counting over small baskets."""

import re
from collections import Counter
from itertools import combinations

from lakemart.operators.itemsets import frequent_itemsets, pair_affinity

# (order, product); repeated lines of one product in an order count once.
LINES = [
    (1, "A"), (1, "B"), (1, "C"), (1, "A"),
    (2, "A"), (2, "B"),
    (3, "A"), (3, "C"), (3, "D"),
    (4, "B"), (4, "C"),
    (5, "A"), (5, "B"), (5, "C"), (5, "D"),
    (6, "E"),
    (7, "a"), (7, "A "),  # other case and a trailing space are other products
]


def baskets():
    out = {}
    for o, p in LINES:
        out.setdefault(o, set()).add(p)
    return out


def brute_sets(min_support):
    b = baskets()
    n = len(b)
    counts = Counter()
    for items in b.values():
        for k in range(1, len(items) + 1):
            for combo in combinations(sorted(items), k):
                counts[combo] += 1
    return {c: v for c, v in counts.items() if v >= min_support * n}, n


def test_frequent_itemsets_match_exhaustive_count(spark):
    df = spark.createDataFrame(LINES, "orderNumber bigint, productCode string")
    got = {tuple(r["items"]): (r["size"], r["baskets"], round(r["support"], 9))
           for r in frequent_itemsets(df, "orderNumber", "productCode", 0.25).collect()}
    want, n = brute_sets(0.25)
    assert got == {c: (len(c), v, round(v / n, 9)) for c, v in want.items()}
    assert ("A", "B", "C") in got


def test_pair_affinity_matches_exhaustive_count(spark):
    df = spark.createDataFrame(LINES, "orderNumber bigint, productCode string")
    b = baskets()
    n = len(b)
    single = Counter(p for items in b.values() for p in items)
    pairs = Counter(c for items in b.values() for c in combinations(sorted(items), 2))
    want = {(a, c): (t, round(t / n, 9), round(t / single[a], 9),
                     round((t / n) / ((single[a] / n) * (single[c] / n)), 9))
            for (a, c), t in pairs.items() if t >= 2}
    got = {(r.code_a, r.code_b): (r.together, round(r.support, 9), round(r.confidence_ab, 9),
                                  round(r.lift, 9))
           for r in pair_affinity(df, "orderNumber", "productCode", 2).collect()}
    assert got == want


def test_salted_large_baskets_count_each_pair_once(spark):
    # one made-up basket with 60 products plus small ones; salting forced at 7 items per task
    lines = [(1, f"P{i:02d}") for i in range(60)] + [(2, "P01"), (2, "P02"), (3, "P01"),
                                                     (3, "P02"), (3, "P03")]
    df = spark.createDataFrame(lines, "orderNumber bigint, productCode string")
    salted = {(r.code_a, r.code_b): r.together
              for r in pair_affinity(df, "orderNumber", "productCode", 1, items_per_task=7).collect()}
    plain = {(r.code_a, r.code_b): r.together
             for r in pair_affinity(df, "orderNumber", "productCode", 1, items_per_task=10**6)
             .collect()}
    assert salted == plain
    assert len(salted) == 60 * 59 // 2 and salted[("P01", "P02")] == 3


def test_pairs_are_moved_in_lists_not_one_by_one(spark):
    df = spark.createDataFrame(LINES, "orderNumber bigint, productCode string")
    plan = pair_affinity(df, "orderNumber", "productCode", 2)._jdf.queryExecution().toString()
    assert "hashpartitioning(rarer" in plan
    assert not re.search(r"hashpartitioning\((code_a|rarer)#\w+, (code_b|other)#", plan)
