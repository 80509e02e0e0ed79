"""What sells together: frequent product sets and product pair affinity over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators.itemsets import frequent_itemsets, pair_affinity
from lakemart.sources.tables import read_source


def frequent_product_sets(orderdetails: DataFrame, min_support: float = 0.02) -> DataFrame:
    return frequent_itemsets(orderdetails, "orderNumber", "productCode", min_support)


def product_pair_affinity(orderdetails: DataFrame, min_orders: int = 10) -> DataFrame:
    return pair_affinity(orderdetails, "orderNumber", "productCode", min_orders)


def run_frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_product_sets(read_source(spark, source_dir, "orderdetails"))


def run_product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_pair_affinity(read_source(spark, source_dir, "orderdetails"))


PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT orderNumber, productCode FROM orderdetails),
n AS (SELECT COUNT(DISTINCT orderNumber) AS n FROM b),
c AS (SELECT productCode, COUNT(*) AS k FROM b GROUP BY productCode),
p AS (SELECT x.productCode AS code_a, y.productCode AS code_b, COUNT(*) AS together
      FROM b x JOIN b y ON x.orderNumber = y.orderNumber AND x.productCode < y.productCode
      GROUP BY 1, 2 HAVING COUNT(*) >= 10)
SELECT p.code_a, p.code_b, CAST(p.together AS BIGINT) AS together,
       p.together / n.n AS support, p.together / ca.k AS confidence_ab,
       (p.together / n.n) / ((ca.k / n.n) * (cb.k / n.n)) AS lift
FROM p JOIN c ca ON ca.productCode = p.code_a JOIN c cb ON cb.productCode = p.code_b, n
"""
