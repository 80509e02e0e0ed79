"""Approximate reports meet their error bounds; the sample is repeatable and sized right."""

import math
import os

from pyspark.sql import functions as F

from lakemart.operators.sketches import heavy_hitters
from lakemart.plans import estimates


def test_heavy_hitters_bounds_with_a_hot_item(spark):
    # one item holds a third of the rows; a long tail of rare items follows
    rows = [("hot",)] * 3000 + [(f"mid{i}",) for i in range(5) for _ in range(150)] + [
        (f"rare{i}",) for i in range(5250)]
    df = spark.createDataFrame(rows, "code string").repartition(7)
    n = len(rows)
    true = {}
    for (c,) in rows:
        true[c] = true.get(c, 0) + 1
    got = {r.code: r.approx_count for r in heavy_hitters(df, "code", 0.01).collect()}
    must = {c for c, v in true.items() if v >= 0.01 * n}
    assert must <= set(got)
    assert all(true[c] >= 0.005 * n for c in got)
    assert all(abs(got[c] - true[c]) <= 0.05 * true[c] for c in got)


def test_quantiles_within_rank_error(spark, sf_mid):
    orders = spark.read.parquet(os.path.join(sf_mid, "order_headers.parquet"))
    days = orders.select("status", F.datediff("shippedDate", "orderDate").alias("d")).where(
        F.col("d").isNotNull())
    values = {}
    for r in days.collect():
        values.setdefault(r.status, []).append(r.d)
    for r in estimates.approx_fulfillment_quantiles(orders).collect():
        vals = values[r.status]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n


def test_distinct_customers_within_five_percent(spark, sf_mid):
    orders = spark.read.parquet(os.path.join(sf_mid, "order_headers.parquet"))
    exact = {r.m: r.c for r in orders.groupBy(F.date_format("orderDate", "yyyy-MM").alias("m"))
             .agg(F.countDistinct("customerNumber").alias("c")).collect()}
    got = {r.order_month: r.approx_customers
           for r in estimates.approx_distinct_customers_by_month(orders).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_stratified_sample_is_repeatable_and_sized(spark, odd_dir):
    orders = spark.read.parquet(os.path.join(odd_dir, "order_headers.parquet"))
    first = estimates.stratified_order_sample(orders, seed=7)
    again = estimates.stratified_order_sample(orders.repartition(5), seed=7)
    a = sorted(map(tuple, first.collect()), key=repr)
    assert a == sorted(map(tuple, again.collect()), key=repr)
    sizes = {r.status: r["count"] for r in orders.groupBy("status").count().collect()}
    kept = {r.status: r["count"] for r in first.groupBy("status").count().collect()}
    for status, n in sizes.items():
        f = 0.01 if status == "Shipped" else 0.2
        assert abs(kept.get(status, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    other = estimates.stratified_order_sample(orders, seed=8)
    assert sorted(map(tuple, other.collect()), key=repr) != a
