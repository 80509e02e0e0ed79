"""The distributed ordering operators give the same answers as one global window."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemart.operators import windows


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_global_positions_match_a_plain_window_and_split_ties(spark):
    # Half of the rows share one value.
    df = spark.range(0, 3000).select(
        F.col("id").alias("k"),
        F.when(F.col("id") % 11 == 0, None).when(F.col("id") % 2 == 0, 50)
        .otherwise((F.col("id") * 7919) % 101).alias("v"))
    order = Window.orderBy(F.desc_nulls_last("v"), "k")
    plain = df.withColumn("position", F.row_number().over(order)).withColumn(
        "running", F.sum("v").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    split = windows.global_positions(df, "v", descending=True, tiebreak=["k"], value="v", buckets=6)
    assert _rows(plain, "k", "position", "running") == _rows(split, "k", "position", "running")
    ranges = df.repartitionByRange(6, F.desc_nulls_last("v"), "k").where("v = 50").groupBy(F.spark_partition_id()).count()
    assert ranges.count() > 1


def test_global_positions_ascending_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 1), (4, 5), (5, None)], "k int, v int")
    out = windows.global_positions(df, "v", descending=False, tiebreak=["k"], buckets=3)
    assert _rows(out, "position", "k") == [(1, 3), (2, 2), (3, 4), (4, 1), (5, 5)]


def test_running_total_split_by_month_matches_plain_window(spark):
    # One customer holds most rows, as a large distributor would.
    rows = [(1 if i % 4 else 2, f"C{i % 37:03d}", dt.date(2024, 1 + i % 12, 1 + i % 27),
             Decimal(i % 50) - 3) for i in range(2000)]
    rows += rows[:40]  # exact repeats share one running total
    df = spark.createDataFrame(rows, "c int, chk string, d date, amt decimal(10,2)")
    split = windows.running_total(df, ["c"], ["d", "chk"], "amt", "rt", F.trunc("d", "month"))
    plain = df.withColumn("rt", F.sum("amt").over(Window.partitionBy("c").orderBy("d", "chk")))
    assert _rows(split, "c", "chk", "d", "amt", "rt") == _rows(plain, "c", "chk", "d", "amt", "rt")


def test_grouped_median_even_and_odd_counts(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 3), ("a", 10), ("b", 4), ("b", 1), ("b", 9), ("c", None)],
        "g string, v int")
    got = {r.g: (r.median, r.n) for r in windows.grouped_median(df, ["g"], "v", "median", "n")
           .collect()}
    assert got == {"a": (3.0, 4), "b": (4.0, 3)}


def test_grouped_median_of_a_hot_group_matches_sorting(spark):
    # group "hot" holds most rows; amounts repeat, take both signs and spread over many pieces
    rows = [("hot", (i * 7919) % 1000 / 4 - 60) for i in range(6001)] + [("cold", 1.0), ("cold", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in windows.grouped_median(df, ["g"], "v").collect()}
    values = sorted(v for g, v in rows if g == "hot")
    assert got == {"hot": values[3000], "cold": 1.5}
