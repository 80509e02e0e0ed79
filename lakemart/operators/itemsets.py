"""Market-basket operators: frequent item sets and product pair affinity.

A basket is the set of distinct product codes of one order. Its size is
bounded by the catalogue, not by how many lines the order has, because lines
of the same product collapse first.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.windows import numbered
from lakemart.sources.workspace import cut_lineage


def basket_items(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (basket, item) pairs."""
    return lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()


def frequent_itemsets(lines: DataFrame, basket: str, item: str, min_support: float) -> DataFrame:
    """Every item set contained in at least ``min_support`` of the baskets, of any size.

    Uses Spark's parallel FP-growth: items are counted, baskets are rewritten
    as conditional pattern bases per frequent item, and each item's FP-tree is
    mined in its own task. Columns: items (sorted), size, baskets, support.
    """
    pairs = basket_items(lines, basket, item)
    n = lines.select(basket).distinct().count()
    # Items below the threshold are in no frequent set; the rest are few and make small baskets.
    # Half an item is taken off, as the share may not be exact in binary.
    items = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_support * n - 0.5).select("item")
    baskets = cut_lineage(pairs.join(items, "item").groupBy("basket").agg(F.collect_list("item").alias("items")))
    left = baskets.count()
    if left == 0:
        return baskets.sparkSession.createDataFrame(
            [], "items array<string>, size int, baskets bigint, support double")
    partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (math.ceil(min_support * n) - 0.5) / left), minConfidence=1.0,
                     numPartitions=partitions).fit(baskets)
    sets = model.freqItemsets
    # The share is taken of the baskets that are left, for the same count.
    return sets.select(F.array_sort("items").alias("items"), F.size("items").alias("size"),
                       F.col("freq").cast("bigint").alias("baskets"),
                       (F.col("freq") / F.lit(n)).alias("support"))


# A basket with more frequent items than this forms its pairs in several tasks.
ITEMS_PER_TASK = 2_000


def pair_affinity(lines: DataFrame, basket: str, item: str, min_baskets: int,
                  items_per_task: int | None = None) -> DataFrame:
    """Item pairs found together in at least ``min_baskets`` baskets, with support,
    confidence and lift.

    Items seen in fewer than ``min_baskets`` baskets cannot be part of such a
    pair, so they are dropped before the pairs are formed (the a-priori
    property); the pair count itself is exact.

    Each basket becomes a list of item numbers, the most frequent first. Every item
    takes the part of the list before it to the task that counts the item's pairs, so
    pairs are moved as short numbers, many in a row, and a frequent item has few to count.
    A basket with m items holds m(m-1)/2 pairs however few rows it has, so a large one is
    dealt to several tasks, each with ``items_per_task`` of its items.
    """
    per_task = items_per_task or ITEMS_PER_TASK
    n = lines.select(basket).distinct().count()
    counts = basket_items(lines, basket, item).groupBy("item").agg(F.count(F.lit(1)).alias("n_item"))
    items = cut_lineage(numbered(counts.where(F.col("n_item") >= min_baskets), F.desc("n_item"), position="number")
                        .withColumn("number", F.col("number").cast("int")))
    held = (lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).where(F.col("basket").isNotNull())
            .join(items.select("item", "number"), "item").select("basket", "number").distinct())
    baskets = held.groupBy("basket").agg(F.sort_array(F.collect_list("number")).alias("items")).where(F.size("items") > 1)
    first = F.col("_part") * per_task
    dealt = (baskets.withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.size("items") - 1) / per_task).cast("int"))))
             .repartition("basket", "_part"))
    before = (dealt.select("items", first.alias("_first"), F.posexplode(F.slice("items", first + 1, F.lit(per_task))).alias("_at", "rarer"))
              .where(F.col("_first") + F.col("_at") > 0)
              .select("rarer", F.slice("items", F.lit(1), F.col("_first") + F.col("_at")).alias("others")))
    together = (before.repartition("rarer").select("rarer", F.explode("others").alias("other"))
                .groupBy("rarer", "other").agg(F.count(F.lit(1)).alias("together"))
                .where(F.col("together") >= min_baskets))
    known = lambda number, side: items.select(F.col("number").alias(number), F.struct("item", "n_item").alias(side))
    named = together.join(known("rarer", "_x"), "rarer").join(known("other", "_y"), "other").select(
        "together", F.least("_x", "_y").alias("_a"), F.greatest("_x", "_y").alias("_b"))
    total = F.lit(float(max(n, 1)))
    return named.select(
        F.col("_a.item").alias("code_a"), F.col("_b.item").alias("code_b"), F.col("together").cast("bigint").alias("together"),
        (F.col("together") / total).alias("support"),
        (F.col("together") / F.col("_a.n_item")).alias("confidence_ab"),
        ((F.col("together") / total) / ((F.col("_a.n_item") / total) * (F.col("_b.n_item") / total)))
        .alias("lift"))
