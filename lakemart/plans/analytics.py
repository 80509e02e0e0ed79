"""Sales analytics over the source tables: revenue, payments, customers, products.

Rows are taken as stored: repeated rows count each time, a row joins every row
with an equal key, and text keys compare exactly. Money is summed as exact
decimals and returned as double.

Plans pre-aggregate before joining wherever the semantics allow: order lines
collapse to one row per order (or per order and product) and payments to one
row per customer before they meet a dimension. The sums stay exact, because
each pre-aggregated row is multiplied by the join exactly as its lines would
have been, and a hot order, product or customer is reduced map-side instead of
skewing a shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import days_between, line_revenue, money, month_bucket
from lakemart.operators.windows import global_positions, running_total
from lakemart.sources.tables import read_source
from lakemart.sources.workspace import cut_lineage


def _dbl(c):
    return F.col(c).cast("double") if isinstance(c, str) else c.cast("double")


def _order_revenue(orderdetails: DataFrame) -> DataFrame:
    """Exact line revenue, units and line count per orderNumber."""
    return orderdetails.groupBy("orderNumber").agg(
        F.sum(line_revenue("quantityOrdered", "priceEach")).alias("_rev"),
        F.sum(F.col("quantityOrdered").cast("bigint")).alias("_units"),
        F.count(F.lit(1)).alias("_lines"))


def _paid_per_customer(payments: DataFrame) -> DataFrame:
    return payments.groupBy("customerNumber").agg(
        F.sum(money("amount")).alias("_paid"), F.count(F.lit(1)).alias("_payments"))


# Revenue by product line ----------------------------------------------------------------

def revenue_by_productline(orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    per_code = orderdetails.groupBy("productCode").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("quantityOrdered").cast("bigint")).alias("_units"),
        F.sum(line_revenue("quantityOrdered", "priceEach")).alias("_rev"))
    joined = per_code.join(products.select("productCode", "productLine"), "productCode")
    return joined.groupBy("productLine").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_units").cast("bigint").alias("units"),
        _dbl(F.sum("_rev")).alias("revenue"))


REVENUE_BY_PRODUCTLINE_SQL = """
SELECT p.productLine, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(d.quantityOrdered) AS BIGINT) AS units,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DOUBLE) AS revenue
FROM orderdetails d JOIN products p ON d.productCode = p.productCode
GROUP BY p.productLine
"""


# Payments through the sales organisation ----------------------------------------------------

def sales_rep_performance(payments: DataFrame, customers: DataFrame,
                          employees: DataFrame) -> DataFrame:
    paid = _paid_per_customer(payments).join(
        customers.select("customerNumber", "salesRepEmployeeNumber"), "customerNumber")
    per_rep = paid.groupBy("salesRepEmployeeNumber").agg(
        F.countDistinct("customerNumber").alias("customers_paid"),
        F.sum("_paid").alias("_total"))
    reps = employees.select(F.col("employeeNumber").alias("salesRepEmployeeNumber"),
                            "lastName", "firstName")
    return per_rep.join(reps, "salesRepEmployeeNumber", "left").select(
        "salesRepEmployeeNumber", "lastName", "firstName",
        F.col("customers_paid").cast("bigint").alias("customers_paid"),
        _dbl("_total").alias("total_payments"))


SALES_REP_PERFORMANCE_SQL = """
SELECT c.salesRepEmployeeNumber, e.lastName, e.firstName,
       CAST(COUNT(DISTINCT c.customerNumber) AS BIGINT) AS customers_paid,
       CAST(SUM(p.amount) AS DOUBLE) AS total_payments
FROM payments p JOIN customers c ON p.customerNumber = c.customerNumber
LEFT JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber
GROUP BY c.salesRepEmployeeNumber, e.lastName, e.firstName
"""


def office_territory_sales(payments: DataFrame, customers: DataFrame, employees: DataFrame,
                           offices: DataFrame) -> DataFrame:
    # One row per rep: the many customers without a rep don't meet in one task of the join.
    paid = (_paid_per_customer(payments)
            .join(customers.select("customerNumber", "salesRepEmployeeNumber"), "customerNumber")
            .groupBy("salesRepEmployeeNumber").agg(F.sum("_paid").alias("_paid"), F.sum("_payments").alias("_payments")))
    reps = employees.select(F.col("employeeNumber").alias("salesRepEmployeeNumber"),
                            F.col("officeCode").alias("_repOffice"))
    offs = offices.select(F.col("officeCode").alias("_repOffice"), "territory",
                          F.col("officeCode"))
    located = paid.join(reps, "salesRepEmployeeNumber", "left").join(offs, "_repOffice", "left")
    return located.groupBy("territory", "officeCode").agg(
        F.sum("_payments").cast("bigint").alias("payments"),
        _dbl(F.sum("_paid")).alias("total_payments"))


OFFICE_TERRITORY_SALES_SQL = """
SELECT o.territory, o.officeCode, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(p.amount) AS DOUBLE) AS total_payments
FROM payments p JOIN customers c ON p.customerNumber = c.customerNumber
LEFT JOIN employees e ON c.salesRepEmployeeNumber = e.employeeNumber
LEFT JOIN offices o ON e.officeCode = o.officeCode
GROUP BY o.territory, o.officeCode
"""


# Customer balances ----------------------------------------------------------------------------

def customer_balance_exact(order_headers: DataFrame, orderdetails: DataFrame,
                           payments: DataFrame) -> DataFrame:
    """Per customer in orders or payments: exact ordered value (non-cancelled), paid, balance."""
    per_order = _order_revenue(orderdetails).select("orderNumber", "_rev")
    live = F.col("status") != F.lit("Cancelled")
    ordered = (order_headers.select("orderNumber", "customerNumber", "status")
               .join(per_order, "orderNumber", "left")
               .groupBy("customerNumber")
               .agg(F.sum(F.when(live, F.coalesce("_rev", F.lit(0))).otherwise(F.lit(0)))
                    .alias("_ordered")))
    paid = payments.groupBy("customerNumber").agg(F.sum(money("amount")).alias("_paid"))
    both = ordered.join(paid, "customerNumber", "full")
    zero = F.lit(0).cast("decimal(18,2)")
    return both.select(
        "customerNumber",
        F.coalesce("_ordered", zero).alias("ordered_value"),
        F.coalesce("_paid", zero).alias("paid"),
        (F.coalesce("_ordered", zero) - F.coalesce("_paid", zero)).alias("balance"))


def customer_balance(order_headers: DataFrame, orderdetails: DataFrame,
                     payments: DataFrame) -> DataFrame:
    exact = customer_balance_exact(order_headers, orderdetails, payments)
    return exact.select("customerNumber", _dbl("ordered_value").alias("ordered_value"),
                        _dbl("paid").alias("paid"), _dbl("balance").alias("balance"))


_BALANCE_CTE = """
lines AS (SELECT orderNumber, SUM(quantityOrdered * priceEach) AS rev FROM orderdetails
          GROUP BY orderNumber),
ordered AS (SELECT o.customerNumber,
                   SUM(CASE WHEN o.status <> 'Cancelled' THEN COALESCE(l.rev, 0) ELSE 0 END) AS v
            FROM order_headers o LEFT JOIN lines l ON o.orderNumber = l.orderNumber
            GROUP BY o.customerNumber),
paid AS (SELECT customerNumber, SUM(amount) AS v FROM payments GROUP BY customerNumber),
balance AS (SELECT COALESCE(o.customerNumber, p.customerNumber) AS customerNumber,
                   COALESCE(o.v, 0) AS ordered_value, COALESCE(p.v, 0) AS paid,
                   COALESCE(o.v, 0) - COALESCE(p.v, 0) AS balance
            FROM ordered o FULL OUTER JOIN paid p ON o.customerNumber = p.customerNumber)
"""

CUSTOMER_BALANCE_SQL = "WITH " + _BALANCE_CTE + """
SELECT customerNumber, CAST(ordered_value AS DOUBLE) AS ordered_value, CAST(paid AS DOUBLE) AS paid,
       CAST(balance AS DOUBLE) AS balance
FROM balance
"""


def credit_limit_breach(customers: DataFrame, order_headers: DataFrame, orderdetails: DataFrame,
                        payments: DataFrame) -> DataFrame:
    balance = customer_balance_exact(order_headers, orderdetails, payments).select(
        "customerNumber", "balance")
    limits = (customers.select("customerNumber", "creditLimit")
              .where(F.col("creditLimit").isNotNull()).distinct())
    owed = F.coalesce(F.col("balance"), F.lit(0).cast("decimal(18,2)"))
    return (limits.join(balance, "customerNumber", "left")
            .where(owed > F.col("creditLimit"))
            .select("customerNumber", "creditLimit", _dbl(owed).alias("balance"),
                    _dbl(owed - F.col("creditLimit")).alias("over_by")))


CREDIT_LIMIT_BREACH_SQL = "WITH " + _BALANCE_CTE + """,
limits AS (SELECT DISTINCT customerNumber, creditLimit FROM customers WHERE creditLimit IS NOT NULL)
SELECT l.customerNumber, l.creditLimit, CAST(COALESCE(b.balance, 0) AS DOUBLE) AS balance,
       CAST(COALESCE(b.balance, 0) - l.creditLimit AS DOUBLE) AS over_by
FROM limits l LEFT JOIN balance b ON l.customerNumber = b.customerNumber
WHERE COALESCE(b.balance, 0) > l.creditLimit
"""


# Orders -----------------------------------------------------------------------------------------

def late_shipments_by_month(order_headers: DataFrame) -> DataFrame:
    late = F.col("shippedDate") > F.col("requiredDate")
    days_late = days_between("shippedDate", "requiredDate")
    agg = order_headers.groupBy(month_bucket("orderDate").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shippedDate").alias("shipped"),
        F.count(F.when(late, 1)).alias("late"),
        F.avg(F.when(late, days_late)).alias("avg_days_late"))
    return agg.select(
        "order_month", "orders", "shipped", "late",
        F.when(F.col("shipped") > 0, F.col("late") / F.col("shipped")).alias("late_share"),
        "avg_days_late")


LATE_SHIPMENTS_BY_MONTH_SQL = """
SELECT strftime(orderDate, '%Y-%m') AS order_month, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(shippedDate) AS BIGINT) AS shipped,
       CAST(COUNT(*) FILTER (WHERE shippedDate > requiredDate) AS BIGINT) AS late,
       CASE WHEN COUNT(shippedDate) > 0
            THEN COUNT(*) FILTER (WHERE shippedDate > requiredDate) / COUNT(shippedDate) END
         AS late_share,
       AVG(shippedDate - requiredDate) FILTER (WHERE shippedDate > requiredDate) AS avg_days_late
FROM order_headers GROUP BY 1
"""


def order_status_summary(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    per_order = _order_revenue(orderdetails).select("orderNumber", "_rev")
    joined = order_headers.select("orderNumber", "status").join(per_order, "orderNumber", "left")
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.countDistinct("orderNumber").alias("distinct_orders"),
        _dbl(F.sum(F.coalesce("_rev", F.lit(0)))).alias("order_value"))


ORDER_STATUS_SUMMARY_SQL = """
WITH lines AS (SELECT orderNumber, SUM(quantityOrdered * priceEach) AS rev FROM orderdetails
               GROUP BY orderNumber)
SELECT o.status, CAST(COUNT(*) AS BIGINT) AS order_rows,
       CAST(COUNT(DISTINCT o.orderNumber) AS BIGINT) AS distinct_orders,
       CAST(SUM(COALESCE(l.rev, 0)) AS DOUBLE) AS order_value
FROM order_headers o LEFT JOIN lines l ON o.orderNumber = l.orderNumber
GROUP BY o.status
"""


def customer_cohort_revenue(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    orders = order_headers.select("orderNumber", "customerNumber", "orderDate").distinct()
    first = orders.groupBy("customerNumber").agg(F.min("orderDate").alias("_first"))
    per_order = _order_revenue(orderdetails).select("orderNumber", "_rev")
    cells = (orders.join(first, "customerNumber")
             .join(per_order, "orderNumber", "left")
             .select("customerNumber", "orderNumber", "_rev",
                     month_bucket("_first").alias("cohort_month"),
                     month_bucket("orderDate").alias("order_month"),
                     ((F.year("orderDate") * 12 + F.month("orderDate"))
                      - (F.year("_first") * 12 + F.month("_first"))).alias("months_since")))
    return cells.groupBy("cohort_month", "order_month", "months_since").agg(
        F.countDistinct("customerNumber").alias("active_customers"),
        F.countDistinct("orderNumber").alias("orders"),
        _dbl(F.sum(F.coalesce("_rev", F.lit(0)))).alias("revenue")).select(
        "cohort_month", "order_month", F.col("months_since").cast("int").alias("months_since"),
        "active_customers", "orders", "revenue")


CUSTOMER_COHORT_REVENUE_SQL = """
WITH orders AS (SELECT DISTINCT orderNumber, customerNumber, orderDate FROM order_headers),
first AS (SELECT customerNumber, MIN(orderDate) AS f FROM orders GROUP BY customerNumber),
lines AS (SELECT orderNumber, SUM(quantityOrdered * priceEach) AS rev FROM orderdetails
          GROUP BY orderNumber)
SELECT strftime(f.f, '%Y-%m') AS cohort_month, strftime(o.orderDate, '%Y-%m') AS order_month,
       CAST((year(o.orderDate) * 12 + month(o.orderDate)) - (year(f.f) * 12 + month(f.f)) AS INTEGER)
         AS months_since,
       CAST(COUNT(DISTINCT o.customerNumber) AS BIGINT) AS active_customers,
       CAST(COUNT(DISTINCT o.orderNumber) AS BIGINT) AS orders,
       CAST(SUM(COALESCE(l.rev, 0)) AS DOUBLE) AS revenue
FROM orders o JOIN first f ON o.customerNumber = f.customerNumber
LEFT JOIN lines l ON o.orderNumber = l.orderNumber
GROUP BY 1, 2, 3
"""


def customer_order_span(order_headers: DataFrame) -> DataFrame:
    agg = order_headers.groupBy("customerNumber").agg(
        F.min("orderDate").alias("first_order"), F.max("orderDate").alias("last_order"),
        F.countDistinct("orderNumber").alias("orders"))
    gap = days_between("last_order", "first_order") / (F.col("orders") - 1)
    return agg.withColumn("avg_gap_days", F.when(F.col("orders") > 1, gap.cast("double")))


CUSTOMER_ORDER_SPAN_SQL = """
SELECT customerNumber, MIN(orderDate) AS first_order, MAX(orderDate) AS last_order,
       CAST(COUNT(DISTINCT orderNumber) AS BIGINT) AS orders,
       CASE WHEN COUNT(DISTINCT orderNumber) > 1
            THEN (MAX(orderDate) - MIN(orderDate)) / (COUNT(DISTINCT orderNumber) - 1) END
         AS avg_gap_days
FROM order_headers GROUP BY customerNumber
"""


# Products ---------------------------------------------------------------------------------------

def product_margin(orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    per_code = orderdetails.groupBy("productCode").agg(
        F.sum(F.col("quantityOrdered").cast("bigint")).alias("_units"),
        F.sum(line_revenue("quantityOrdered", "priceEach")).alias("_rev"))
    joined = per_code.join(products.select("productCode", "productName", "buyPrice"),
                           "productCode")
    agg = joined.groupBy("productCode", "productName").agg(
        F.sum("_units").alias("units"), F.sum("_rev").alias("_revenue"),
        F.sum(money("buyPrice") * F.col("_units")).alias("_cost"))
    margin = F.col("_revenue") - F.col("_cost")
    return agg.select(
        "productCode", "productName", F.col("units").cast("bigint").alias("units"),
        _dbl("_revenue").alias("revenue"), _dbl("_cost").alias("cost"), _dbl(margin).alias("margin"),
        F.when(F.col("_revenue") != 0, _dbl(margin) / _dbl("_revenue")).alias("margin_pct"))


PRODUCT_MARGIN_SQL = """
SELECT d.productCode, p.productName, CAST(SUM(d.quantityOrdered) AS BIGINT) AS units,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DOUBLE) AS revenue,
       CAST(SUM(d.quantityOrdered * p.buyPrice) AS DOUBLE) AS cost,
       CAST(SUM(d.quantityOrdered * d.priceEach) - SUM(d.quantityOrdered * p.buyPrice) AS DOUBLE)
         AS margin,
       CASE WHEN SUM(d.quantityOrdered * d.priceEach) <> 0 THEN
         CAST(SUM(d.quantityOrdered * d.priceEach) - SUM(d.quantityOrdered * p.buyPrice) AS DOUBLE)
         / CAST(SUM(d.quantityOrdered * d.priceEach) AS DOUBLE) END AS margin_pct
FROM orderdetails d JOIN products p ON d.productCode = p.productCode
GROUP BY d.productCode, p.productName
"""


def price_vs_msrp(orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    # One row per product code and price point: far fewer rows than lines.
    per_price = orderdetails.groupBy("productCode", "priceEach").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("quantityOrdered").cast("bigint")).alias("_units"))
    joined = per_price.join(products.select("productCode", "productLine", "MSRP"), "productCode")
    agg = joined.groupBy("productLine").agg(
        F.sum("_lines").alias("lines"),
        F.sum(money("MSRP") * F.col("_units")).alias("_list"),
        F.sum(money("priceEach") * F.col("_units")).alias("_sold"),
        F.sum(F.when(money("priceEach") > money("MSRP"), F.col("_lines")).otherwise(0))
        .alias("lines_above_msrp"))
    return agg.select(
        "productLine", F.col("lines").cast("bigint").alias("lines"),
        _dbl("_list").alias("list_value"), _dbl("_sold").alias("sold_value"),
        F.when(F.col("_list") != 0, 1 - _dbl("_sold") / _dbl("_list")).alias("discount_share"),
        F.col("lines_above_msrp").cast("bigint").alias("lines_above_msrp"))


PRICE_VS_MSRP_SQL = """
SELECT p.productLine, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(d.quantityOrdered * p.MSRP) AS DOUBLE) AS list_value,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DOUBLE) AS sold_value,
       CASE WHEN SUM(d.quantityOrdered * p.MSRP) <> 0 THEN
         1 - CAST(SUM(d.quantityOrdered * d.priceEach) AS DOUBLE)
             / CAST(SUM(d.quantityOrdered * p.MSRP) AS DOUBLE) END AS discount_share,
       CAST(COUNT(*) FILTER (WHERE d.priceEach > p.MSRP) AS BIGINT) AS lines_above_msrp
FROM orderdetails d JOIN products p ON d.productCode = p.productCode
GROUP BY p.productLine
"""


def inventory_cover(products: DataFrame, orderdetails: DataFrame,
                    order_headers: DataFrame) -> DataFrame:
    latest = order_headers.agg(F.max("orderDate")).first()[0]
    if latest is None:
        start = end = None
    else:
        month_start = latest.replace(day=1)
        y, m = divmod(month_start.year * 12 + month_start.month - 1 - 11, 12)
        start, end = dt.date(y, m + 1, 1), latest
    in_window = (order_headers
                 .where((F.col("orderDate") >= F.lit(start)) & (F.col("orderDate") <= F.lit(end))
                        & (F.col("status") != F.lit("Cancelled")))
                 .groupBy("orderNumber").agg(F.count(F.lit(1)).alias("_copies")))
    units = (orderdetails.join(in_window, "orderNumber").groupBy("productCode")
             .agg(F.sum(F.col("quantityOrdered").cast("bigint") * F.col("_copies")).alias("_units")))
    catalog = products.select("productCode", "productName", "quantityInStock").distinct()
    avg = F.coalesce(F.col("_units"), F.lit(0)) / 12.0
    return (catalog.join(units, "productCode", "left")
            .select("productCode", "productName", "quantityInStock",
                    avg.cast("double").alias("avg_monthly_units"),
                    F.when(avg != 0, F.col("quantityInStock") / avg).cast("double")
                    .alias("cover_months")))


INVENTORY_COVER_SQL = """
WITH bounds AS (SELECT MAX(orderDate) AS hi,
                       date_trunc('month', MAX(orderDate)) - INTERVAL 11 MONTH AS lo
                FROM order_headers),
units AS (SELECT d.productCode, SUM(d.quantityOrdered) AS u
          FROM orderdetails d JOIN order_headers o ON d.orderNumber = o.orderNumber, bounds b
          WHERE o.orderDate >= b.lo AND o.orderDate <= b.hi AND o.status <> 'Cancelled'
          GROUP BY d.productCode),
catalog AS (SELECT DISTINCT productCode, productName, quantityInStock FROM products)
SELECT c.productCode, c.productName, c.quantityInStock,
       COALESCE(u.u, 0) / 12.0 AS avg_monthly_units,
       CASE WHEN COALESCE(u.u, 0) <> 0 THEN c.quantityInStock / (u.u / 12.0) END AS cover_months
FROM catalog c LEFT JOIN units u ON c.productCode = u.productCode
"""


def sales_cube(orderdetails: DataFrame, order_headers: DataFrame, customers: DataFrame,
               products: DataFrame) -> DataFrame:
    by_line = (orderdetails.join(products.select("productCode", "productLine"), "productCode")
               .select("orderNumber", "productLine", line_revenue("quantityOrdered", "priceEach").alias("_rev")))
    orders = order_headers.select("orderNumber", "customerNumber",
                                  F.year("orderDate").alias("order_year"))
    facts = (by_line.join(orders, "orderNumber")
             .join(customers.select("customerNumber", "country"), "customerNumber")
             # few rows are left before each is copied for every subtotal
             .groupBy("country", "productLine", "order_year").agg(F.sum("_rev").alias("_rev")))
    cube = facts.cube("country", "productLine", "order_year").agg(
        F.sum("_rev").alias("_rev"),
        F.grouping("country").alias("_gc"), F.grouping("productLine").alias("_gl"),
        F.grouping("order_year").alias("_gy"))
    return cube.select(
        "country", "productLine", F.col("order_year").cast("int").alias("order_year"),
        (F.col("_gc") == 1).alias("country_all"), (F.col("_gl") == 1).alias("line_all"),
        (F.col("_gy") == 1).alias("year_all"), _dbl("_rev").alias("revenue"))


SALES_CUBE_SQL = """
SELECT c.country, p.productLine, CAST(year(o.orderDate) AS INTEGER) AS order_year,
       GROUPING(c.country) = 1 AS country_all, GROUPING(p.productLine) = 1 AS line_all,
       GROUPING(year(o.orderDate)) = 1 AS year_all,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DOUBLE) AS revenue
FROM orderdetails d JOIN order_headers o ON d.orderNumber = o.orderNumber
JOIN customers c ON o.customerNumber = c.customerNumber
JOIN products p ON d.productCode = p.productCode
GROUP BY CUBE (c.country, p.productLine, year(o.orderDate))
"""


# Customers by what they paid ---------------------------------------------------------------------

def top_customers_per_country(payments: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """Top-k per country. ``row_number() <= k`` lets Spark keep only k rows per country
    before the shuffle (a partial window group limit)."""
    paid = payments.groupBy("customerNumber").agg(F.sum(money("amount")).alias("_paid"))
    candidates = (customers.select("country", "customerNumber").distinct()
                  .join(paid, "customerNumber"))
    w = Window.partitionBy("country").orderBy(F.col("_paid").desc(), F.col("customerNumber").asc())
    return (candidates.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("country", F.col("position").cast("int").alias("position"), "customerNumber",
                    _dbl("_paid").alias("total_paid")))


TOP_CUSTOMERS_PER_COUNTRY_SQL = """
WITH paid AS (SELECT customerNumber, SUM(amount) AS t FROM payments GROUP BY customerNumber),
cand AS (SELECT DISTINCT c.country, c.customerNumber, p.t
         FROM customers c JOIN paid p ON c.customerNumber = p.customerNumber),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY t DESC, customerNumber)
                  AS position FROM cand)
SELECT country, CAST(position AS INTEGER) AS position, customerNumber, CAST(t AS DOUBLE) AS total_paid
FROM ranked WHERE position <= 5
"""


def pareto_customers(payments: DataFrame, share: float = 0.8) -> DataFrame:
    paid = payments.groupBy("customerNumber").agg(F.sum(money("amount")).alias("total_paid"))
    total = paid.agg(F.sum("total_paid")).first()[0] or Decimal(0)
    ordered = global_positions(paid, "total_paid", descending=True, tiebreak=["customerNumber"],
                               value="total_paid", position="position", running="_running")
    before = F.col("_running") - F.col("total_paid")
    threshold = F.lit(Decimal(str(share)) * total).cast("decimal(38,6)")
    share_of = F.col("_running").cast("double") / F.lit(float(total)) if total else F.lit(None)
    return (ordered.where(before < threshold)
            .select("position", "customerNumber", _dbl("total_paid").alias("total_paid"),
                    share_of.cast("double").alias("cumulative_share")))


PARETO_CUSTOMERS_SQL = """
WITH paid AS (SELECT customerNumber, SUM(amount) AS t FROM payments GROUP BY customerNumber),
ordered AS (SELECT *, ROW_NUMBER() OVER (ORDER BY t DESC, customerNumber) AS position,
                   SUM(t) OVER (ORDER BY t DESC, customerNumber ROWS UNBOUNDED PRECEDING) AS running,
                   SUM(t) OVER () AS total
            FROM paid)
SELECT CAST(position AS BIGINT) AS position, customerNumber, CAST(t AS DOUBLE) AS total_paid,
       CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM ordered WHERE running - t < 0.8 * total
"""


def rfm_segments(payments: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    per = payments.groupBy("customerNumber").agg(
        F.max("paymentDate").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum(money("amount")).alias("_monetary"))
    per = per.withColumn("recency_days", days_between(F.lit(as_of), "_last"))
    n = per.count()

    def score(df, col, descending, name):
        ranked = global_positions(df, col, descending=descending, tiebreak=["customerNumber"],
                                  position="_pos")
        return ranked.withColumn(
            name, (5 - F.floor(5 * (F.col("_pos") - 1) / F.lit(n))).cast("int")).drop("_pos")

    scored = score(per, "recency_days", False, "r_score")
    scored = score(scored, "frequency", True, "f_score")
    scored = score(scored, "_monetary", True, "m_score")
    return scored.select(
        "customerNumber", F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"), _dbl("_monetary").alias("monetary"),
        "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("segment"))


RFM_SEGMENTS_SQL = """
WITH per AS (SELECT customerNumber, DATE '2026-01-01' - MAX(paymentDate) AS recency_days,
                    COUNT(*) AS frequency, SUM(amount) AS monetary
             FROM payments GROUP BY customerNumber),
n AS (SELECT COUNT(*) AS n FROM per),
pos AS (SELECT *,
          ROW_NUMBER() OVER (ORDER BY recency_days ASC NULLS LAST, customerNumber) - 1 AS pr,
          ROW_NUMBER() OVER (ORDER BY frequency DESC, customerNumber) - 1 AS pf,
          ROW_NUMBER() OVER (ORDER BY monetary DESC, customerNumber) - 1 AS pm
        FROM per)
SELECT customerNumber, CAST(recency_days AS INTEGER) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DOUBLE) AS monetary,
       CAST(5 - floor(5 * pr / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * pf / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * pm / n) AS INTEGER) AS m_score,
       CAST(CAST(5 - floor(5 * pr / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(5 - floor(5 * pf / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(5 - floor(5 * pm / n) AS INTEGER) AS VARCHAR) AS segment
FROM pos, n
"""


# Payment time series ----------------------------------------------------------------------------

def _monthly_paid(payments: DataFrame) -> DataFrame:
    dated = payments.where(F.col("paymentDate").isNotNull())
    return dated.groupBy(F.trunc("paymentDate", "month").alias("_month")).agg(
        F.sum(money("amount")).alias("_rev"))


def revenue_moving_average(payments: DataFrame) -> DataFrame:
    monthly = _monthly_paid(payments)
    # The calendar spans first to last month: its size is the number of months, not rows.
    calendar = monthly.agg(F.explode(F.sequence(F.min("_month"), F.max("_month"),
                                                F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    filled = calendar.join(monthly, "_month", "left").select(
        "_month", F.coalesce("_rev", F.lit(0).cast("decimal(18,2)")).alias("_rev"))
    w = Window.orderBy("_month").rowsBetween(-2, 0)
    return filled.select(month_bucket("_month").alias("year_month"), _dbl("_rev").alias("revenue"),
                         (F.sum("_rev").over(w).cast("double") / F.count(F.lit(1)).over(w))
                         .alias("moving_avg_3"))


REVENUE_MOVING_AVERAGE_SQL = """
WITH monthly AS (SELECT date_trunc('month', paymentDate) AS m, SUM(amount) AS rev
                 FROM payments WHERE paymentDate IS NOT NULL GROUP BY 1),
cal AS (SELECT UNNEST(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS m FROM monthly),
filled AS (SELECT c.m, COALESCE(mo.rev, 0) AS rev FROM cal c LEFT JOIN monthly mo ON c.m = mo.m)
SELECT strftime(m, '%Y-%m') AS year_month, CAST(rev AS DOUBLE) AS revenue,
       CAST(AVG(rev) OVER (ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS moving_avg_3
FROM filled
"""


def revenue_yoy_growth(payments: DataFrame) -> DataFrame:
    monthly = _monthly_paid(payments)
    prior = monthly.select(F.add_months("_month", 12).alias("_month"),
                           F.col("_rev").alias("_prior"))
    joined = monthly.join(prior, "_month", "left")
    return joined.select(
        month_bucket("_month").alias("year_month"), _dbl("_rev").alias("revenue"),
        _dbl("_prior").alias("prior_year_revenue"),
        F.when(F.col("_prior").isNotNull() & (F.col("_prior") != 0),
               _dbl("_rev") / _dbl("_prior") - 1).alias("growth"))


REVENUE_YOY_GROWTH_SQL = """
WITH monthly AS (SELECT date_trunc('month', paymentDate) AS m, SUM(amount) AS rev
                 FROM payments WHERE paymentDate IS NOT NULL GROUP BY 1)
SELECT strftime(a.m, '%Y-%m') AS year_month, CAST(a.rev AS DOUBLE) AS revenue,
       CAST(b.rev AS DOUBLE) AS prior_year_revenue,
       CASE WHEN b.rev IS NOT NULL AND b.rev <> 0
            THEN CAST(a.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) - 1 END AS growth
FROM monthly a LEFT JOIN monthly b ON b.m = a.m - INTERVAL 12 MONTH
"""


def customer_running_total(payments: DataFrame) -> DataFrame:
    dated = payments.where(F.col("paymentDate").isNotNull()).withColumn("_amt", money("amount"))
    out = running_total(dated, ["customerNumber"], ["paymentDate", "checkNumber"], "_amt",
                        "_running", coarse=F.trunc("paymentDate", "month"))
    return out.select("customerNumber", "checkNumber", "paymentDate", "amount",
                      _dbl("_running").alias("running_total"))


CUSTOMER_RUNNING_TOTAL_SQL = """
SELECT customerNumber, checkNumber, paymentDate, amount,
       CAST(SUM(amount) OVER (PARTITION BY customerNumber ORDER BY paymentDate, checkNumber
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_total
FROM payments WHERE paymentDate IS NOT NULL
"""


# Cleaned-up views for analysts -------------------------------------------------------------------

def sales_by_country_normalised(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments per country with names trimmed and upper-cased, so that spellings such as
    'Norway', 'Norway  ' and 'NORWAY' form one row; also how many spellings were merged."""
    paid = payments.groupBy("customerNumber").agg(F.sum(money("amount")).alias("_paid"))
    joined = paid.join(customers.select("customerNumber", "country"), "customerNumber")
    return joined.groupBy(F.upper(F.trim("country")).alias("country_key")).agg(
        _dbl(F.sum("_paid")).alias("total_sales"),
        F.countDistinct("country").alias("spellings"))


SALES_BY_COUNTRY_NORMALISED_SQL = """
SELECT upper(trim(c.country)) AS country_key, CAST(SUM(p.amount) AS DOUBLE) AS total_sales,
       CAST(COUNT(DISTINCT c.country) AS BIGINT) AS spellings
FROM payments p JOIN customers c ON p.customerNumber = c.customerNumber
GROUP BY 1
"""


def churned_customers(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Customers with a non-cancelled order in the year before the latest order year and no
    order at all in the latest year: their last order date, and last year's orders and value."""
    latest = order_headers.agg(F.max("orderDate")).first()[0]
    if latest is None:
        return order_headers.sparkSession.createDataFrame(
            [], "customerNumber bigint, last_order date, orders_prev_year bigint, "
                "value_prev_year double")
    year = latest.year
    per_order = _order_revenue(orderdetails).select("orderNumber", "_rev")
    orders = order_headers.select("orderNumber", "customerNumber", "orderDate", "status")
    by_customer = orders.join(per_order, "orderNumber", "left").groupBy("customerNumber").agg(
        F.max("orderDate").alias("last_order"),
        F.count(F.when(F.year("orderDate") == year, 1)).alias("_this_year"),
        F.countDistinct(F.when((F.year("orderDate") == year - 1)
                               & (F.col("status") != "Cancelled"), F.col("orderNumber")))
        .alias("orders_prev_year"),
        F.sum(F.when((F.year("orderDate") == year - 1) & (F.col("status") != "Cancelled"),
                     F.coalesce("_rev", F.lit(0)))).alias("_value"))
    return by_customer.where((F.col("_this_year") == 0) & (F.col("orders_prev_year") > 0)).select(
        "customerNumber", "last_order", F.col("orders_prev_year").cast("bigint"),
        _dbl("_value").alias("value_prev_year"))


CHURNED_CUSTOMERS_SQL = """
WITH y AS (SELECT year(MAX(orderDate)) AS y FROM order_headers),
lines AS (SELECT orderNumber, SUM(quantityOrdered * priceEach) AS rev FROM orderdetails
          GROUP BY orderNumber),
per AS (
  SELECT o.customerNumber, MAX(o.orderDate) AS last_order,
         COUNT(*) FILTER (WHERE year(o.orderDate) = y.y) AS this_year,
         COUNT(DISTINCT o.orderNumber) FILTER (WHERE year(o.orderDate) = y.y - 1
                                               AND o.status <> 'Cancelled') AS prev_orders,
         SUM(COALESCE(l.rev, 0)) FILTER (WHERE year(o.orderDate) = y.y - 1
                                         AND o.status <> 'Cancelled') AS prev_value
  FROM order_headers o LEFT JOIN lines l ON o.orderNumber = l.orderNumber, y
  GROUP BY o.customerNumber)
SELECT customerNumber, last_order, CAST(prev_orders AS BIGINT) AS orders_prev_year,
       CAST(prev_value AS DOUBLE) AS value_prev_year
FROM per WHERE this_year = 0 AND prev_orders > 0
"""


def product_line_mix_by_country(orderdetails: DataFrame, order_headers: DataFrame,
                                customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each country's revenue share per product line against the overall product-line mix.

    Rows as stored: lines join orders, orders join customers, lines join
    products; unmatched rows drop. ``mix_index`` above 1 means the line sells
    better in that country than overall.
    """
    by_line = (orderdetails.join(products.select("productCode", "productLine"), "productCode")
               .select("orderNumber", "productLine", line_revenue("quantityOrdered", "priceEach").alias("_rev")))
    facts = (by_line.join(order_headers.select("orderNumber", "customerNumber"), "orderNumber")
             .join(customers.select("customerNumber", "country"), "customerNumber"))
    cells = cut_lineage(facts.groupBy("country", "productLine").agg(F.sum("_rev").alias("_rev")))
    country = cells.groupBy("country").agg(F.sum("_rev").alias("_country"))
    line = cells.groupBy("productLine").agg(F.sum("_rev").alias("_line"))
    total = cells.agg(F.sum("_rev")).first()[0]
    share = _dbl("_rev") / _dbl("_country")
    overall = _dbl("_line") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return (cells.join(country, "country").join(line, "productLine").select(
        "country", "productLine", _dbl("_rev").alias("revenue"),
        F.when(F.col("_country") != 0, share).alias("share_in_country"),
        overall.alias("overall_share"),
        F.when((F.col("_country") != 0) & (F.col("_line") != 0), share / overall).alias("mix_index")))


PRODUCT_LINE_MIX_BY_COUNTRY_SQL = """
WITH cells AS (
  SELECT c.country, p.productLine, SUM(d.quantityOrdered * d.priceEach) AS rev
  FROM orderdetails d JOIN order_headers o ON d.orderNumber = o.orderNumber
  JOIN customers c ON o.customerNumber = c.customerNumber
  JOIN products p ON d.productCode = p.productCode
  GROUP BY c.country, p.productLine),
country AS (SELECT country, SUM(rev) AS t FROM cells GROUP BY country),
line AS (SELECT productLine, SUM(rev) AS t FROM cells GROUP BY productLine),
total AS (SELECT SUM(rev) AS t FROM cells)
SELECT x.country, x.productLine, CAST(x.rev AS DOUBLE) AS revenue,
       CASE WHEN c.t <> 0 THEN CAST(x.rev AS DOUBLE) / CAST(c.t AS DOUBLE) END AS share_in_country,
       CAST(l.t AS DOUBLE) / CAST(total.t AS DOUBLE) AS overall_share,
       CASE WHEN c.t <> 0 AND l.t <> 0 THEN (CAST(x.rev AS DOUBLE) / CAST(c.t AS DOUBLE))
            / (CAST(l.t AS DOUBLE) / CAST(total.t AS DOUBLE)) END AS mix_index
FROM cells x JOIN country c ON x.country = c.country JOIN line l ON x.productLine = l.productLine,
     total
"""


# Jobs over a folder of source snapshots -----------------------------------------------------------

def _t(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, n) for n in names]


def run_revenue_by_productline(spark, source_dir):
    return revenue_by_productline(*_t(spark, source_dir, "orderdetails", "products"))


def run_sales_rep_performance(spark, source_dir):
    return sales_rep_performance(*_t(spark, source_dir, "payments", "customers", "employees"))


def run_office_territory_sales(spark, source_dir):
    return office_territory_sales(
        *_t(spark, source_dir, "payments", "customers", "employees", "offices"))


def run_customer_balance(spark, source_dir):
    return customer_balance(*_t(spark, source_dir, "order_headers", "orderdetails", "payments"))


def run_credit_limit_breach(spark, source_dir):
    return credit_limit_breach(
        *_t(spark, source_dir, "customers", "order_headers", "orderdetails", "payments"))


def run_late_shipments_by_month(spark, source_dir):
    return late_shipments_by_month(*_t(spark, source_dir, "order_headers"))


def run_order_status_summary(spark, source_dir):
    return order_status_summary(*_t(spark, source_dir, "order_headers", "orderdetails"))


def run_customer_cohort_revenue(spark, source_dir):
    return customer_cohort_revenue(*_t(spark, source_dir, "order_headers", "orderdetails"))


def run_customer_order_span(spark, source_dir):
    return customer_order_span(*_t(spark, source_dir, "order_headers"))


def run_product_margin(spark, source_dir):
    return product_margin(*_t(spark, source_dir, "orderdetails", "products"))


def run_price_vs_msrp(spark, source_dir):
    return price_vs_msrp(*_t(spark, source_dir, "orderdetails", "products"))


def run_inventory_cover(spark, source_dir):
    return inventory_cover(*_t(spark, source_dir, "products", "orderdetails", "order_headers"))


def run_sales_cube(spark, source_dir):
    return sales_cube(
        *_t(spark, source_dir, "orderdetails", "order_headers", "customers", "products"))


def run_top_customers_per_country(spark, source_dir, k: int = 5):
    return top_customers_per_country(*_t(spark, source_dir, "payments", "customers"), k=k)


def run_pareto_customers(spark, source_dir, share: float = 0.8):
    return pareto_customers(*_t(spark, source_dir, "payments"), share=share)


def run_rfm_segments(spark, source_dir):
    return rfm_segments(*_t(spark, source_dir, "payments"))


def run_revenue_moving_average(spark, source_dir):
    return revenue_moving_average(*_t(spark, source_dir, "payments"))


def run_revenue_yoy_growth(spark, source_dir):
    return revenue_yoy_growth(*_t(spark, source_dir, "payments"))


def run_customer_running_total(spark, source_dir):
    return customer_running_total(*_t(spark, source_dir, "payments"))


def run_sales_by_country_normalised(spark, source_dir):
    return sales_by_country_normalised(*_t(spark, source_dir, "payments", "customers"))


def run_churned_customers(spark, source_dir):
    return churned_customers(*_t(spark, source_dir, "order_headers", "orderdetails"))


def run_product_line_mix_by_country(spark, source_dir):
    return product_line_mix_by_country(
        *_t(spark, source_dir, "orderdetails", "order_headers", "customers", "products"))
