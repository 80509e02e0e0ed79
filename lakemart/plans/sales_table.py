"""One wide table of order lines for reporting tools, and what changed between two years of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import line_revenue
from lakemart.plans.stages import Lake
from lakemart.sources.catalog import declare_external, ensure_database, qualified
from lakemart.sources.curated import write_mart
from lakemart.sources.tables import read_source
from lakemart.sources.workspace import new_run_dir


def agreed(table: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key, with each column's value where all rows of the key have the same, and NULL elsewhere."""
    def value(name: str):
        known = (F.count(name) == F.count(F.lit(1))) & (F.min(name) == F.max(name))
        return F.when(known, F.min(name)).alias(name)
    return table.groupBy(key).agg(*[value(c) for c in columns])


def sales_fact_table(orderdetails: DataFrame, order_headers: DataFrame, customers: DataFrame, employees: DataFrame,
                     offices: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its order, customer, sales office and product; never more or fewer lines.

    The small tables are joined with each other first, so that the lines are shuffled
    once to meet their orders. What can't be found is NULL.
    """
    reps = agreed(employees, "employeeNumber", ["officeCode"]).withColumnRenamed("employeeNumber", "salesRepEmployeeNumber")
    buyers = (agreed(customers, "customerNumber", ["country", "salesRepEmployeeNumber"])
              .join(reps, "salesRepEmployeeNumber", "left").join(agreed(offices, "officeCode", ["territory"]), "officeCode", "left"))
    orders = agreed(order_headers, "orderNumber", ["orderDate", "status", "customerNumber"]).join(buyers, "customerNumber", "left")
    lines = (orderdetails.join(agreed(products, "productCode", ["productLine", "buyPrice"]), "productCode", "left")
             .join(orders, "orderNumber", "left"))
    return lines.select(
        "orderNumber", "orderLineNumber", "orderDate", "status", "customerNumber", "country", "salesRepEmployeeNumber",
        "officeCode", "territory", "productCode", "productLine", "quantityOrdered",
        line_revenue("quantityOrdered", "priceEach").cast("double").alias("revenue"),
        line_revenue("quantityOrdered", "buyPrice").cast("double").alias("cost"))


SALES_FACT_TABLE_SQL = """
WITH c AS (SELECT customerNumber,
                  CASE WHEN COUNT(DISTINCT COALESCE(country, '<none>')) = 1 THEN MIN(country) END AS country,
                  CASE WHEN COUNT(DISTINCT COALESCE(salesRepEmployeeNumber, -1)) = 1 THEN MIN(salesRepEmployeeNumber) END AS salesRepEmployeeNumber
           FROM customers GROUP BY customerNumber),
o AS (SELECT DISTINCT orderNumber, orderDate, status, customerNumber FROM order_headers),
p AS (SELECT DISTINCT productCode, productLine, buyPrice FROM products)
SELECT d.orderNumber, d.orderLineNumber, o.orderDate, o.status, o.customerNumber, c.country, c.salesRepEmployeeNumber,
       e.officeCode, f.territory, d.productCode, p.productLine, d.quantityOrdered,
       CAST(d.quantityOrdered * d.priceEach AS DOUBLE) AS revenue, CAST(d.quantityOrdered * p.buyPrice AS DOUBLE) AS cost
FROM orderdetails d LEFT JOIN o USING (orderNumber) LEFT JOIN c ON c.customerNumber = o.customerNumber
LEFT JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber LEFT JOIN offices f ON f.officeCode = e.officeCode
LEFT JOIN p ON p.productCode = d.productCode
"""


def publish_fact_table(spark: SparkSession, lake: Lake, facts: DataFrame, name: str = "sales_fact_table") -> DataFrame:
    """Write the table to its presentation folder, replacing the last build, and declare it in SQL."""
    write_mart(facts, lake.mart_path(name))
    ensure_database(spark, lake.presentation_db, lake.database_path(lake.presentation_db))
    declare_external(spark, lake.presentation_db, name, facts.schema, lake.mart_path(name))
    return spark.table(qualified(lake.presentation_db, name))


def revenue_bridge(orderdetails: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Each product line's revenue change from the year before, split into volume, price, new and dropped products.

    Lines collapse to one row per product and year. Each of these counts as this year's
    side of one pair of years and as the other side of the next, so no product is joined with itself.
    """
    years = (order_headers.where(F.col("status") != "Cancelled").select("orderNumber", F.year("orderDate").alias("order_year"))
             .dropDuplicates(["orderNumber"]))
    # Hardly any lines share order and product, so they meet their orders as they are and are summed by year.
    lines = orderdetails.select("orderNumber", "productCode", "quantityOrdered", "priceEach").join(years, "orderNumber")
    sold = (lines.groupBy("productCode", "order_year").agg(
                F.sum(F.col("quantityOrdered").cast("bigint")).alias("_units"), F.sum(line_revenue("quantityOrdered", "priceEach")).alias("_revenue"))
            .join(agreed(products, "productCode", ["productLine"]), "productCode"))
    none = [F.lit(0).alias("units"), F.lit(0).cast("decimal(38,2)").alias("revenue")]
    own = [F.col("_units").alias("units"), F.col("_revenue").cast("decimal(38,2)").alias("revenue")]
    sides = F.array(F.struct(F.col("order_year").alias("year"), F.struct(*none).alias("before"), F.struct(*own).alias("now")),
                    F.struct((F.col("order_year") + 1).alias("year"), F.struct(*own).alias("before"), F.struct(*none).alias("now")))
    pairs = sold.select("productCode", "productLine", F.inline(sides)).groupBy("productCode", "productLine", "year").agg(
        F.sum("before.units").alias("u0"), F.sum("before.revenue").alias("r0"), F.sum("now.units").alias("u1"), F.sum("now.revenue").alias("r1"))
    lasting = (F.col("u0") > 0) & (F.col("u1") > 0)
    volume = F.when(lasting, (F.col("u1") - F.col("u0")) * F.col("r0").cast("double") / F.col("u0")).otherwise(0.0)
    zero = F.lit(0).cast("decimal(38,2)")
    bridge = pairs.groupBy("productLine", F.col("year").alias("order_year")).agg(
        F.sum("r0").cast("double").alias("revenue_before"), F.sum(volume).alias("volume"),
        F.sum(F.when(lasting, F.col("r1") - F.col("r0")).otherwise(zero)).cast("double").alias("_lasting"),
        F.sum(F.when(lasting, zero).otherwise(F.col("r1"))).cast("double").alias("new_products"),
        (-F.sum(F.when(lasting, zero).otherwise(F.col("r0")))).cast("double").alias("dropped_products"),
        F.sum("r1").cast("double").alias("revenue"))
    # One row for each product line and year is left. Each year of sales also gave the year after it.
    everything = Window.partitionBy()
    span = bridge.withColumns({"_first": F.min("order_year").over(everything), "_after": F.max("order_year").over(everything)})
    return (span.where((F.col("order_year") > F.col("_first")) & (F.col("order_year") < F.col("_after")))
            .select("productLine", "order_year", "revenue_before", "volume", (F.col("_lasting") - F.col("volume")).alias("price"),
                    "new_products", "dropped_products", "revenue"))


REVENUE_BRIDGE_SQL = """
WITH o AS (SELECT DISTINCT orderNumber, YEAR(orderDate) AS y FROM order_headers WHERE status <> 'Cancelled'),
p AS (SELECT DISTINCT productCode, productLine FROM products),
s AS (SELECT productCode, productLine, y, SUM(quantityOrdered) AS u, SUM(quantityOrdered * priceEach) AS r
      FROM orderdetails JOIN o USING (orderNumber) JOIN p USING (productCode) GROUP BY ALL),
g AS (SELECT productCode, productLine, t.y FROM (SELECT DISTINCT productCode, productLine FROM s)
      CROSS JOIN (SELECT DISTINCT y FROM s WHERE y > (SELECT MIN(y) FROM s)) t),
b AS (SELECT g.productLine, g.y, COALESCE(a.u, 0) AS u0, CAST(COALESCE(a.r, 0) AS DOUBLE) AS r0, COALESCE(n.u, 0) AS u1,
             CAST(COALESCE(n.r, 0) AS DOUBLE) AS r1, a.y IS NOT NULL OR n.y IS NOT NULL AS sold
      FROM g LEFT JOIN s a ON a.productCode = g.productCode AND a.y = g.y - 1 LEFT JOIN s n ON n.productCode = g.productCode AND n.y = g.y)
SELECT productLine, CAST(y AS INTEGER) AS order_year, SUM(r0) AS revenue_before,
       SUM(CASE WHEN u0 > 0 AND u1 > 0 THEN (u1 - u0) * r0 / u0 ELSE 0 END) AS volume,
       SUM(CASE WHEN u0 > 0 AND u1 > 0 THEN r1 - u1 * r0 / u0 ELSE 0 END) AS price,
       SUM(CASE WHEN u0 > 0 AND u1 > 0 THEN 0 ELSE r1 END) AS new_products,
       SUM(CASE WHEN u0 > 0 AND u1 > 0 THEN 0 ELSE -r0 END) AS dropped_products, SUM(r1) AS revenue
FROM b WHERE sold GROUP BY productLine, y
"""


def run_sales_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = [read_source(spark, source_dir, t) for t in ("orderdetails", "order_headers", "customers", "employees", "offices", "products")]
    return publish_fact_table(spark, Lake(new_run_dir(spark, "sales-fact-table")), sales_fact_table(*tables))


def run_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_bridge(*[read_source(spark, source_dir, t) for t in ("orderdetails", "order_headers", "products")])
