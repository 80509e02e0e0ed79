"""Stock against open orders: what can ship, and what is short."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.operators.windows import running_total
from lakemart.sources.tables import read_source

#: Orders that still wait for their goods.
OPEN_STATUSES = ("In Process", "On Hold")


def stock_allocation(order_headers: DataFrame, orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    """Allot each product's stock to open orders, oldest first: one row per order and product it asks for.

    An order gets all it asks for while the stock lasts, and keeps its units even if it can't ship in full. What is
    asked for before it comes from a running total split by month, so that a product in demand
    is no single task. Lines without a product code ask for nothing; a code that no product has is out of stock.
    """
    waiting = (order_headers.where(F.col("status").isin(*OPEN_STATUSES))
               .select("orderNumber", "orderDate").dropDuplicates(["orderNumber"]))
    wanted = (orderdetails.where(F.col("productCode").isNotNull()).select("orderNumber", "productCode", "quantityOrdered")
              .join(waiting, "orderNumber").groupBy("orderNumber", "orderDate", "productCode")
              .agg(F.sum("quantityOrdered").cast("bigint").alias("units_wanted")).where("units_wanted > 0"))
    month = F.coalesce(F.trunc("orderDate", "month"), F.lit("0001-01-01").cast("date"))  # undated orders come first
    queue = running_total(wanted, ["productCode"], ["orderDate", "orderNumber"], "units_wanted", "_upto", coarse=month)
    # Copies of a product are one stock.
    stock = products.groupBy("productCode").agg(F.max("quantityInStock").cast("bigint").alias("_stock"))
    left = F.coalesce("_stock", F.lit(0)) - (F.col("_upto") - F.col("units_wanted"))
    allotted = queue.join(stock, "productCode", "left").withColumn(
        "units_allotted", F.greatest(F.least("units_wanted", left), F.lit(0)).cast("bigint"))
    met = F.bool_and(F.col("units_allotted") == F.col("units_wanted")).over(Window.partitionBy("orderNumber"))
    return allotted.select("orderNumber", "productCode", "units_wanted", "units_allotted", met.alias("ships_in_full"))


STOCK_ALLOCATION_SQL = """
WITH o AS (SELECT DISTINCT orderNumber, orderDate FROM order_headers WHERE status IN ('In Process', 'On Hold')),
w AS (SELECT orderNumber, orderDate, productCode, CAST(SUM(quantityOrdered) AS BIGINT) AS units_wanted
      FROM orderdetails JOIN o USING (orderNumber) GROUP BY ALL HAVING SUM(quantityOrdered) > 0),
b AS (SELECT *, COALESCE(SUM(units_wanted) OVER (PARTITION BY productCode ORDER BY orderDate, orderNumber
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM w),
s AS (SELECT productCode, MAX(quantityInStock) AS stock FROM products GROUP BY productCode),
a AS (SELECT b.*, CAST(GREATEST(LEAST(units_wanted, COALESCE(stock, 0) - before), 0) AS BIGINT) AS units_allotted
      FROM b LEFT JOIN s ON b.productCode = s.productCode)
SELECT orderNumber, productCode, units_wanted, units_allotted,
       BOOL_AND(units_allotted = units_wanted) OVER (PARTITION BY orderNumber) AS ships_in_full
FROM a
"""


def run_stock_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_allocation(*[read_source(spark, source_dir, t) for t in ("order_headers", "orderdetails", "products")])
