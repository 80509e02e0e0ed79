"""The five published marts, and the product ranking built on them.

Each mart is a function of DataFrames, so it runs the same on the raw source
snapshots and on the curated zone. Money is summed exactly (as cents in a
decimal) and returned as double. Joins are pre-aggregated: payments collapse
to one row per customer and order lines to one row per product code before
they meet the dimension, so a hot customer or best-selling product is reduced
map-side instead of skewing the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import days_between, line_revenue, money, month_bucket
from lakemart.operators.ranking import rank_descending
from lakemart.sources.tables import read_source


def sales_by_country(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments received per customer country (exact country text).

    Every payment joins every customers row with its number, so payments of
    missing customers drop out and a customer listed twice counts twice.
    """
    paid = payments.groupBy("customerNumber").agg(F.sum(money("amount")).alias("_paid"))
    joined = paid.join(customers.select("customerNumber", "country"), "customerNumber")
    return joined.groupBy("country").agg(F.sum("_paid").cast("double").alias("total_sales"))


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Payments per calendar month of payment (``yyyy-MM``); NULL dates form one NULL row."""
    return (payments.groupBy(month_bucket("paymentDate").alias("year_month"))
            .agg(F.sum(money("amount")).cast("double").alias("monthly_revenue")))


def clv(payments: DataFrame) -> DataFrame:
    """Customer lifetime value: the plain historical total paid per customer number."""
    return (payments.groupBy("customerNumber")
            .agg(F.sum(money("amount")).cast("double").alias("customer_lifetime_value")))


def product_revenue_exact(orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue per (productCode, productName) as an exact decimal."""
    per_code = orderdetails.groupBy("productCode").agg(
        F.sum(line_revenue("quantityOrdered", "priceEach")).alias("_rev"))
    joined = per_code.join(products.select("productCode", "productName"), "productCode")
    return joined.groupBy("productCode", "productName").agg(F.sum("_rev").alias("total_revenue"))


def product_perf(orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    """Total line revenue per product; lines whose code matches no product drop out."""
    return product_revenue_exact(orderdetails, products).withColumn(
        "total_revenue", F.col("total_revenue").cast("double"))


def order_fulfillment(orders: DataFrame) -> DataFrame:
    """Every order, all of its columns, plus days from order to shipment (NULL if unshipped)."""
    return orders.withColumn("fulfillment_days", days_between("shippedDate", "orderDate"))


def product_ranking(orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    """Every product_perf row with its revenue rank (ties share a rank, the next skips)."""
    exact = product_revenue_exact(orderdetails, products)
    ranked = rank_descending(exact, "total_revenue", "revenue_rank")
    return ranked.select("productCode", "productName",
                         F.col("total_revenue").cast("double").alias("total_revenue"),
                         "revenue_rank")


def product_top_k(orderdetails: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k best products by revenue, ties broken by productCode then productName.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge,
    so only k rows per task move. Every product with more revenue than a kept
    row is itself kept, so ranks are exact when computed on the k rows alone.
    """
    exact = product_revenue_exact(orderdetails, products)
    order = [F.col("total_revenue").desc(), F.col("productCode").asc(), F.col("productName").asc()]
    top = exact.orderBy(*order).limit(k)
    w_pos = Window.orderBy(*order)
    w_rank = Window.orderBy(F.col("total_revenue").desc())
    return top.select(
        F.row_number().over(w_pos).cast("int").alias("position"),
        "productCode", "productName",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.rank().over(w_rank).cast("bigint").alias("revenue_rank"),
    )


# Jobs over a folder of source snapshots -------------------------------------------------

def run_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_country(read_source(spark, source_dir, "payments"),
                            read_source(spark, source_dir, "customers"))


def run_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue(read_source(spark, source_dir, "payments"))


def run_clv(spark: SparkSession, source_dir: str) -> DataFrame:
    return clv(read_source(spark, source_dir, "payments"))


def run_product_perf(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_perf(read_source(spark, source_dir, "orderdetails"),
                        read_source(spark, source_dir, "products"))


def run_order_fulfillment(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_fulfillment(read_source(spark, source_dir, "order_headers"))


def run_product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_ranking(read_source(spark, source_dir, "orderdetails"),
                           read_source(spark, source_dir, "products"))


def run_product_top_k(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return product_top_k(read_source(spark, source_dir, "orderdetails"),
                         read_source(spark, source_dir, "products"), k)


# Expected-result SQL (DuckDB dialect) stating what each mart returns over the source tables.

SALES_BY_COUNTRY_SQL = """
SELECT c.country, CAST(SUM(p.amount) AS DOUBLE) AS total_sales
FROM payments p JOIN customers c ON p.customerNumber = c.customerNumber
GROUP BY c.country
"""

MONTHLY_REVENUE_SQL = """
SELECT strftime(paymentDate, '%Y-%m') AS year_month, CAST(SUM(amount) AS DOUBLE) AS monthly_revenue
FROM payments
GROUP BY 1
"""

CLV_SQL = """
SELECT customerNumber, CAST(SUM(amount) AS DOUBLE) AS customer_lifetime_value
FROM payments
GROUP BY customerNumber
"""

PRODUCT_PERF_SQL = """
SELECT d.productCode, p.productName,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DOUBLE) AS total_revenue
FROM orderdetails d JOIN products p ON d.productCode = p.productCode
GROUP BY d.productCode, p.productName
"""

ORDER_FULFILLMENT_SQL = """
SELECT orderNumber, orderDate, requiredDate, shippedDate, status, comments, customerNumber,
       CAST(shippedDate - orderDate AS INTEGER) AS fulfillment_days
FROM order_headers
"""

PRODUCT_RANKING_SQL = """
WITH perf AS (
  SELECT d.productCode, p.productName, SUM(d.quantityOrdered * d.priceEach) AS total_revenue
  FROM orderdetails d JOIN products p ON d.productCode = p.productCode
  GROUP BY d.productCode, p.productName)
SELECT productCode, productName, CAST(total_revenue AS DOUBLE) AS total_revenue,
       CAST(RANK() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank
FROM perf
"""

PRODUCT_TOP_10_SQL = """
WITH perf AS (
  SELECT d.productCode, p.productName, SUM(d.quantityOrdered * d.priceEach) AS total_revenue
  FROM orderdetails d JOIN products p ON d.productCode = p.productCode
  GROUP BY d.productCode, p.productName),
ranked AS (
  SELECT *, RANK() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
         ROW_NUMBER() OVER (ORDER BY total_revenue DESC, productCode, productName) AS position
  FROM perf)
SELECT CAST(position AS INTEGER) AS position, productCode, productName,
       CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(revenue_rank AS BIGINT) AS revenue_rank
FROM ranked WHERE position <= 10
"""
