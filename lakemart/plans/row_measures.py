"""Row-level measures and the basic join and sum, as jobs over the source tables.

These are the building blocks the marts are made of, exposed on their own:
a month bucket, a signed day count, line revenue, the fact-to-dimension join,
a named grouped sum and text carried unchanged into the curated zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.coerce import coerce_string
from lakemart.functions.measures import days_between, line_revenue, month_bucket
from lakemart.operators.relational import fact_dimension_join, grouped_sum
from lakemart.sources.tables import read_source


def run_month_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the ``yyyy-MM`` month of its order date."""
    orders = read_source(spark, source_dir, "order_headers")
    return orders.select("orderNumber", "orderDate", month_bucket("orderDate").alias("order_month"))


def run_days_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with how many days after its required date it shipped (negative: early)."""
    orders = read_source(spark, source_dir, "order_headers")
    return orders.select("orderNumber", "requiredDate", "shippedDate",
                         days_between("shippedDate", "requiredDate").alias("days_late"))


def run_line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with quantity times unit price, exact to the cent."""
    lines = read_source(spark, source_dir, "orderdetails")
    return lines.select("orderNumber", "orderLineNumber", "productCode",
                        line_revenue("quantityOrdered", "priceEach").cast("double")
                        .alias("line_revenue"))


def run_fact_dimension_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments joined to customers on customer number, the key appearing once."""
    return fact_dimension_join(read_source(spark, source_dir, "payments"),
                               read_source(spark, source_dir, "customers"), "customerNumber")


def run_grouped_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units ordered per exact product code text."""
    lines = read_source(spark, source_dir, "orderdetails")
    return grouped_sum(lines, ["productCode"], F.col("quantityOrdered").cast("bigint"),
                       "units_ordered")


def run_coerce_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order comments carried unchanged, and with NULL written as the text None."""
    orders = read_source(spark, source_dir, "order_headers")
    return orders.select("orderNumber", coerce_string("comments").alias("value"),
                         coerce_string("comments", "None").alias("value_none"))


# Expected-result SQL (DuckDB dialect) over the source tables.

MONTH_BUCKET_SQL = """
SELECT orderNumber, orderDate, strftime(orderDate, '%Y-%m') AS order_month FROM order_headers
"""

DAYS_BETWEEN_SQL = """
SELECT orderNumber, requiredDate, shippedDate,
       CAST(shippedDate - requiredDate AS INTEGER) AS days_late
FROM order_headers
"""

LINE_REVENUE_SQL = """
SELECT orderNumber, orderLineNumber, productCode,
       CAST(quantityOrdered * priceEach AS DOUBLE) AS line_revenue
FROM orderdetails
"""

FACT_DIMENSION_JOIN_SQL = """
SELECT p.customerNumber, p.checkNumber, p.paymentDate, p.amount, c.customerName,
       c.contactLastName, c.contactFirstName, c.phone, c.addressLine1, c.addressLine2, c.city,
       c.state, c.postalCode, c.country, c.salesRepEmployeeNumber, c.creditLimit
FROM payments p JOIN customers c ON p.customerNumber = c.customerNumber
"""

GROUPED_SUM_SQL = """
SELECT productCode, CAST(SUM(quantityOrdered) AS BIGINT) AS units_ordered
FROM orderdetails GROUP BY productCode
"""

COERCE_STRING_SQL = """
SELECT orderNumber, comments AS value, COALESCE(comments, 'None') AS value_none FROM order_headers
"""
