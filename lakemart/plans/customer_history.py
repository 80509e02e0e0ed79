"""What was known about a customer on a given day, from the extracts taken over time.

Each extract lists all customers of its day. Reports that must not change when a
customer does, such as commissions, look the customer up in the extract that was valid then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import line_revenue
from lakemart.plans.maintenance import MaintainedTable
from lakemart.sources.tables import read_source
from lakemart.sources.workspace import new_run_dir

TRACKED = ("city", "country", "salesRepEmployeeNumber", "creditLimit")


def as_of_days(days: DataFrame, marks: DataFrame, mark: str) -> DataFrame:
    """For each distinct day, the latest mark on or before it: ``day`` and the ``mark`` column.

    ``days`` and ``marks`` each have one date column. Both shrink to distinct dates, so the
    one ordered pass over them has as many rows as the calendar has days, whatever the tables' size.
    """
    asked = days.toDF("day").distinct().withColumn("_mark", F.lit(None).cast("date"))
    known = marks.toDF("day").distinct().withColumn("_mark", F.col("day"))
    upto = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (asked.unionByName(known).groupBy("day").agg(F.max("_mark").alias("_mark"))
             .select("day", F.max("_mark").over(upto).alias(mark)))
    return found.join(asked.select("day"), "day", "left_semi")


def extract_rows(customer_snapshots: DataFrame) -> DataFrame:
    """One row per extract and customer: the last one landed, where a customer is listed more than once."""
    values = [c for c in customer_snapshots.columns if c not in ("snapshotDate", "customerNumber")]
    last = F.max_by(F.struct(*values), "snapshotRow").alias("_row")
    return (customer_snapshots.groupBy("snapshotDate", "customerNumber").agg(last)
            .select("snapshotDate", "customerNumber", "_row.*"))


# Orders credited to the sales rep of their day --------------------------------------------------

def rep_sales_at_order_date(order_headers: DataFrame, orderdetails: DataFrame,
                            customer_snapshots: DataFrame) -> DataFrame:
    """Orders and their value per sales rep and year, by who looked after the customer on the order's day.

    Orders collapse to one row per customer, extract and year before they meet the
    extracts, so a customer with a large share of all orders is one row by then.
    """
    value = orderdetails.groupBy("orderNumber").agg(F.sum(line_revenue("quantityOrdered", "priceEach")).alias("_value"))
    orders = (order_headers.where(F.col("status") != "Cancelled").select("orderNumber", "customerNumber", "orderDate")
              .dropDuplicates(["orderNumber"]).join(value, "orderNumber", "left"))
    valid = as_of_days(order_headers.select("orderDate"), customer_snapshots.select("snapshotDate"), "snapshotDate")
    # ``valid`` has one row for each calendar day with orders.
    dated = orders.join(F.broadcast(valid), F.col("orderDate") == F.col("day"), "left")
    grouped = dated.groupBy("snapshotDate", "customerNumber", F.year("orderDate").alias("order_year")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("_value").alias("_value"))
    reps = extract_rows(customer_snapshots.select("snapshotDate", "customerNumber", "snapshotRow", "salesRepEmployeeNumber"))
    return (grouped.join(reps, ["snapshotDate", "customerNumber"], "left").groupBy("salesRepEmployeeNumber", "order_year")
            .agg(F.sum("_orders").alias("orders"), F.coalesce(F.sum("_value"), F.lit(0)).cast("double").alias("ordered_value")))


REP_SALES_AT_ORDER_DATE_SQL = """
WITH o AS (SELECT DISTINCT orderNumber, customerNumber, orderDate FROM order_headers WHERE status <> 'Cancelled'),
v AS (SELECT orderNumber, SUM(quantityOrdered * priceEach) AS v FROM orderdetails GROUP BY orderNumber),
e AS (SELECT DISTINCT snapshotDate FROM customer_snapshots),
d AS (SELECT o.*, (SELECT MAX(snapshotDate) FROM e WHERE snapshotDate <= o.orderDate) AS snapshotDate FROM o),
c AS (SELECT * FROM customer_snapshots
      QUALIFY ROW_NUMBER() OVER (PARTITION BY snapshotDate, customerNumber ORDER BY snapshotRow DESC) = 1)
SELECT c.salesRepEmployeeNumber, CAST(YEAR(d.orderDate) AS INTEGER) AS order_year, COUNT(*) AS orders,
       CAST(SUM(COALESCE(v.v, 0)) AS DOUBLE) AS ordered_value
FROM d LEFT JOIN v USING (orderNumber)
LEFT JOIN c ON c.snapshotDate = d.snapshotDate AND c.customerNumber = d.customerNumber
GROUP BY ALL
"""


# Dated versions of every customer ----------------------------------------------------------------

def customer_history(customer_snapshots: DataFrame, tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """Every customer's versions over all extracts, in one pass.

    A version is valid from the first extract that shows it until the next extract that
    doesn't (``valid_to``, null while current). It ends when a tracked column changes, also back to an
    earlier value, and when an extract doesn't list the customer, whose return begins a new version.
    """
    after = Window.orderBy("snapshotDate")
    # One row per extract.
    calendar = customer_snapshots.select("snapshotDate").distinct().select(
        "snapshotDate", F.row_number().over(after).alias("_number"), F.lead("snapshotDate").over(after).alias("_next"))
    rows = extract_rows(customer_snapshots.select("snapshotDate", "customerNumber", "snapshotRow", *tracked))
    rows = rows.join(F.broadcast(calendar), "snapshotDate").withColumn("_values", F.struct(*tracked))
    own = Window.partitionBy("customerNumber").orderBy("_number")
    same = F.col("_values").eqNullSafe(F.lag("_values").over(own)) & (F.lag("_number").over(own) == F.col("_number") - 1)
    numbered = (rows.withColumn("_new", F.when(same, 0).otherwise(1))
                .withColumn("version", F.sum("_new").over(own).cast("int")))
    return numbered.groupBy("customerNumber", "version").agg(
        F.first("_values").alias("_values"), F.min("snapshotDate").alias("valid_from"), F.max_by("_next", "_number").alias("valid_to")
    ).select("customerNumber", "version", "_values.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


CUSTOMER_HISTORY_SCD2_SQL = """
WITH e AS (SELECT snapshotDate, ROW_NUMBER() OVER (ORDER BY snapshotDate) AS n, LEAD(snapshotDate) OVER (ORDER BY snapshotDate) AS next
           FROM (SELECT DISTINCT snapshotDate FROM customer_snapshots)),
c AS (SELECT * FROM customer_snapshots JOIN e USING (snapshotDate)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY snapshotDate, customerNumber ORDER BY snapshotRow DESC) = 1),
s AS (SELECT c.*, p.customerNumber IS NULL AS starts FROM c LEFT JOIN c p
      ON p.customerNumber = c.customerNumber AND p.n = c.n - 1 AND p.city = c.city AND p.country = c.country
      AND p.salesRepEmployeeNumber IS NOT DISTINCT FROM c.salesRepEmployeeNumber AND p.creditLimit IS NOT DISTINCT FROM c.creditLimit),
v AS (SELECT *, SUM(CAST(starts AS INTEGER)) OVER (PARTITION BY customerNumber ORDER BY n) AS version FROM s)
SELECT customerNumber, CAST(version AS INTEGER) AS version, ANY_VALUE(city) AS city, ANY_VALUE(country) AS country,
       ANY_VALUE(salesRepEmployeeNumber) AS salesRepEmployeeNumber, ANY_VALUE(creditLimit) AS creditLimit,
       MIN(snapshotDate) AS valid_from, ARG_MAX(COALESCE(next, DATE '9999-12-31'), n) AS to_day,
       ARG_MAX(next IS NULL, n) AS is_current
FROM v GROUP BY customerNumber, version
"""
CUSTOMER_HISTORY_SCD2_SQL = ("SELECT customerNumber, version, city, country, salesRepEmployeeNumber, creditLimit, valid_from, "
                             "NULLIF(to_day, DATE '9999-12-31') AS valid_to, is_current FROM (" + CUSTOMER_HISTORY_SCD2_SQL + ")")


def run_rep_sales_at_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep_sales_at_order_date(*[read_source(spark, source_dir, t) for t in ("order_headers", "orderdetails", "customer_snapshots")])


def run_customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the history from all extracts and write it as a maintained table."""
    table = MaintainedTable(new_run_dir(spark, "customer-history"), "maintained", "customer_history")
    return table.commit(spark, customer_history(read_source(spark, source_dir, "customer_snapshots")))
