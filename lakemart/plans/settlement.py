"""How customers pay: what is still open, for how long, and how soon payments follow orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import MONEY, days_between, line_revenue, money
from lakemart.sources.tables import read_source

#: Age classes, oldest first, each with the days that its orders are older than.
AGE_CLASSES = {"open_over_90": 90, "open_61_90": 60, "open_31_60": 30, "open_0_30": None}
AS_OF = dt.date(2025, 12, 31)


def live_orders(order_headers: DataFrame) -> DataFrame:
    """One row per order that isn't cancelled: ``orderNumber, customerNumber, orderDate``."""
    return (order_headers.where(F.col("status") != "Cancelled")
            .select("orderNumber", "customerNumber", "orderDate").dropDuplicates(["orderNumber"]))


def receivables_aging(order_headers: DataFrame, orderdetails: DataFrame, payments: DataFrame,
                      as_of: dt.date = AS_OF) -> DataFrame:
    """What each customer owes by age, after its payments have settled its orders, oldest first.

    A whole age class is settled before the next younger one, so the classes' totals are
    enough: of a class stays open what the paid total, less all older classes, doesn't
    cover. No order is settled by itself, and a customer with any number of orders
    is one row after partial aggregation. Orders dated after ``as_of`` are in the youngest class.
    """
    worth = (orderdetails.groupBy("orderNumber").agg(F.sum(line_revenue("quantityOrdered", "priceEach")).alias("_value"))
             .where("_value > 0"))
    age, taken, sums = days_between(F.lit(as_of), "orderDate"), F.lit(False), []
    for name, older_than in AGE_CLASSES.items():
        inside = ~taken & (F.lit(True) if older_than is None else age > older_than)
        sums.append(F.sum(F.when(inside, F.col("_value"))).alias(name))
        taken = taken | inside
    owed = live_orders(order_headers).join(worth, "orderNumber").groupBy("customerNumber").agg(*sums)
    paid = payments.groupBy("customerNumber").agg(F.greatest(F.sum(money("amount")), F.lit(0).cast(MONEY)).alias("_paid"))

    zero = F.lit(0).cast("decimal(38,2)")
    left = F.coalesce("_paid", zero)
    columns = {}
    for name in AGE_CLASSES:
        due = F.coalesce(name, zero)
        columns[name] = F.greatest(due - left, zero)
        left = F.greatest(left - due, zero)
    total = sum(columns.values(), zero)
    return owed.join(paid, "customerNumber", "full").select(
        "customerNumber", *[columns[name].cast("double").alias(name) for name in reversed(AGE_CLASSES)],
        total.cast("double").alias("open_total"), left.cast("double").alias("credit"))


RECEIVABLES_AGING_SQL = """
WITH v AS (SELECT orderNumber, SUM(quantityOrdered * priceEach) AS v FROM orderdetails GROUP BY orderNumber HAVING v > 0),
o AS (SELECT DISTINCT orderNumber, customerNumber, orderDate FROM order_headers WHERE status <> 'Cancelled'),
p AS (SELECT customerNumber, GREATEST(SUM(amount), 0) AS paid FROM payments GROUP BY customerNumber),
s AS (SELECT o.customerNumber, DATE '2025-12-31' - orderDate AS age, v,
             SUM(v) OVER (PARTITION BY o.customerNumber ORDER BY orderDate, orderNumber ROWS UNBOUNDED PRECEDING) AS upto
      FROM o JOIN v USING (orderNumber)),
r AS (SELECT s.customerNumber, age, v, LEAST(v, GREATEST(upto - COALESCE(paid, 0), 0)) AS due FROM s LEFT JOIN p USING (customerNumber)),
a AS (SELECT customerNumber, SUM(CASE WHEN age <= 30 THEN due ELSE 0 END) AS a, SUM(CASE WHEN age BETWEEN 31 AND 60 THEN due ELSE 0 END) AS b,
             SUM(CASE WHEN age BETWEEN 61 AND 90 THEN due ELSE 0 END) AS c, SUM(CASE WHEN age > 90 THEN due ELSE 0 END) AS d,
             SUM(due) AS due, SUM(v) AS v FROM r GROUP BY customerNumber)
SELECT customerNumber, CAST(COALESCE(a, 0) AS DOUBLE) AS open_0_30, CAST(COALESCE(b, 0) AS DOUBLE) AS open_31_60,
       CAST(COALESCE(c, 0) AS DOUBLE) AS open_61_90, CAST(COALESCE(d, 0) AS DOUBLE) AS open_over_90,
       CAST(COALESCE(due, 0) AS DOUBLE) AS open_total, CAST(GREATEST(COALESCE(paid, 0) - COALESCE(v, 0), 0) AS DOUBLE) AS credit
FROM a FULL JOIN p USING (customerNumber)
"""


def next_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The next payment day for each customer's order days: ``customerNumber, day, orders, next_paid``.

    ``orders`` has ``customerNumber, orderDate`` and ``payments`` ``customerNumber, paymentDate``. Both shrink to one
    row per customer and day first. So the ordered pass that finds the next payment has as many
    rows for a customer as the calendar has days, at most.
    """
    ordered = orders.select("customerNumber", F.col("orderDate").alias("day"), F.lit(1).alias("_order"), F.lit(None).cast("date").alias("_paid"))
    paid = payments.select("customerNumber", F.col("paymentDate").alias("day"), F.lit(0).alias("_order"), F.col("paymentDate").alias("_paid"))
    days = ordered.unionByName(paid).groupBy("customerNumber", "day").agg(F.sum("_order").alias("orders"), F.max("_paid").alias("_paid"))
    onwards = Window.partitionBy("customerNumber").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("next_paid", F.min("_paid").over(onwards)).where("orders > 0").drop("_paid")


def days_to_pay(order_headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Mean days from each customer's orders to the next payment made on that day or later."""
    answered = next_payments(live_orders(order_headers), payments.where((F.col("amount") > 0) & F.col("paymentDate").isNotNull()))
    covered = F.sum(F.when(F.col("next_paid").isNotNull(), F.col("orders")))
    return answered.groupBy("customerNumber").agg(
        F.sum("orders").alias("orders"), F.sum(F.when(F.col("next_paid").isNull(), F.col("orders")).otherwise(0)).alias("unpaid_orders"),
        (F.sum(F.col("orders") * days_between("next_paid", "day")) / covered).alias("mean_days_to_pay"))


DAYS_TO_PAY_SQL = """
WITH o AS (SELECT DISTINCT orderNumber, customerNumber, orderDate FROM order_headers WHERE status <> 'Cancelled'),
p AS (SELECT DISTINCT customerNumber, paymentDate FROM payments WHERE amount > 0 AND paymentDate IS NOT NULL),
n AS (SELECT o.*, p.paymentDate - o.orderDate AS days FROM o ASOF LEFT JOIN p
      ON o.customerNumber = p.customerNumber AND o.orderDate <= p.paymentDate)
SELECT customerNumber, COUNT(*) AS orders, COUNT(*) - COUNT(days) AS unpaid_orders, AVG(days) AS mean_days_to_pay
FROM n GROUP BY customerNumber
"""


def run_receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables_aging(*[read_source(spark, source_dir, t) for t in ("order_headers", "orderdetails", "payments")])


def run_days_to_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    return days_to_pay(*[read_source(spark, source_dir, t) for t in ("order_headers", "payments")])
