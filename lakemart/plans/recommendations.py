"""Products that a customer hasn't ordered yet but is likely to, from what all customers order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.operators.windows import numbered
from lakemart.sources.tables import read_source
from lakemart.sources.workspace import cut_lineage

CUT = dt.date(2024, 12, 31)
#: Purchases at the overall mix of product lines that are added to a customer's own, so that a few don't say too much.
PRIOR = 20


def product_recommendations(order_headers: DataFrame, orderdetails: DataFrame, products: DataFrame,
                            cut: dt.date = CUT, number: int = 5) -> DataFrame:
    """The ``number`` best products for each customer that it never ordered up to ``cut``.

    A product scores by the share of customers who bought it, times how much more than others
    this customer buys of its product line. Within a line the order is thus the same for
    all. A customer who has bought k products of a line finds its best new ones among the line's
    first k + ``number``, so that candidates number no more than purchases and a few rows per
    customer and line. No customer meets all products.
    """
    lines = products.groupBy("productCode").agg(F.min("productLine").alias("productLine"))
    orders = order_headers.where(F.col("orderDate") <= F.lit(cut)).select("orderNumber", "customerNumber").dropDuplicates(["orderNumber"])
    bought = cut_lineage(orderdetails.select("orderNumber", "productCode").distinct().join(orders, "orderNumber")
                         .select("customerNumber", "productCode").distinct().join(lines, "productCode"))
    liked = bought.groupBy("productLine", "productCode").agg(F.count(F.lit(1)).alias("_buyers"))
    ranked = numbered(liked, F.col("productLine"), F.desc("_buyers"), F.col("productCode"), position="_position")
    mix = ranked.groupBy("productLine").agg(F.sum("_buyers").alias("_sales"), F.count(F.lit(1)).alias("_products"), F.min("_position").alias("_first"))
    # One row per product line from here on.
    mix = cut_lineage(mix.withColumn("_usual", F.col("_sales") / F.sum("_sales").over(Window.partitionBy())))
    ranked = ranked.join(mix.select("productLine", "_first"), "productLine").select(
        "productLine", "productCode", "_buyers", (F.col("_position") - F.col("_first") + 1).cast("int").alias("_place"))

    own = bought.groupBy("customerNumber", "productLine").agg(F.count(F.lit(1)).alias("_own"))
    totals = own.groupBy("customerNumber").agg(F.sum("_own").alias("_all"))
    # Each customer with each product line: a fixed few.
    every = mix.agg(F.collect_list(F.struct("productLine", "_usual", "_products")).alias("_mix"))
    pairs = (totals.join(F.broadcast(every)).select("customerNumber", "_all", F.inline("_mix"))
             .join(own, ["customerNumber", "productLine"], "left").withColumn("_own", F.coalesce("_own", F.lit(0))))
    taste = (F.col("_own") / F.col("_usual") + PRIOR) / (F.col("_all") + PRIOR)
    depth = F.least(F.col("_own") + number, F.col("_products")).cast("int")
    candidates = (pairs.select("customerNumber", "productLine", taste.alias("_taste"), F.explode(F.sequence(F.lit(1), depth)).alias("_place"))
                  .join(ranked, ["productLine", "_place"])
                  .join(bought.select("customerNumber", "productCode"), ["customerNumber", "productCode"], "left_anti"))
    scored = candidates.select("customerNumber", "productCode", (F.col("_taste") * F.col("_buyers")).alias("score"))
    position = F.row_number().over(Window.partitionBy("customerNumber").orderBy(F.desc("score"), "productCode"))
    return (scored.withColumn("position", position).where(F.col("position") <= number)
            .select("customerNumber", "position", "productCode", "score"))


def run_product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_recommendations(*[read_source(spark, source_dir, t) for t in ("order_headers", "orderdetails", "products")])
