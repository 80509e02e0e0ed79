"""Approximate reports, sampling and outlier screening over orders and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import days_between, money, month_bucket
from lakemart.operators.sketches import heavy_hitters
from lakemart.operators.windows import grouped_median
from lakemart.sources.tables import read_source


def approx_distinct_customers_by_month(order_headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per order month."""
    return (order_headers.groupBy(month_bucket("orderDate").alias("order_month"))
            .agg(F.approx_count_distinct("customerNumber", rsd).cast("double")
                 .alias("approx_customers")))


def approx_fulfillment_quantiles(order_headers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of fulfilment days per status (rank error 1/accuracy)."""
    days = order_headers.select("status", days_between("shippedDate", "orderDate").alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (days.where(F.col("d").isNotNull()).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("status", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def approx_heavy_hitter_products(orderdetails: DataFrame, share: float = 0.01) -> DataFrame:
    """Product codes on at least ``share`` of all order lines, with estimated line counts."""
    return heavy_hitters(orderdetails, "productCode", share).withColumnRenamed(
        "approx_count", "approx_lines")


def stratified_sample(df: DataFrame, column: str, fractions: dict, default: float,
                      seed: int) -> DataFrame:
    """Keep each row independently with its stratum's fraction, repeatably for a seed.

    A row's draw is a hash of the seed, its content and its number among equal rows,
    so repeated rows draw separately and a copy of the table gives the same sample.
    """
    frac = F.lit(default)
    for value, f in fractions.items():
        frac = F.when(F.col(column) == F.lit(value), F.lit(f)).otherwise(frac)
    content = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    rows = df.withColumn("_row", content)
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))
    draw = (F.xxhash64(F.lit(seed), "_row", "_copy")
            .bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    return rows.where(draw < frac).select(*df.columns)


def stratified_order_sample(order_headers: DataFrame, seed: int = 42) -> DataFrame:
    """Orders sampled at 1% of Shipped rows and 20% of every other status."""
    return stratified_sample(order_headers, "status", {"Shipped": 0.01}, 0.2, seed)


def payment_outliers(payments: DataFrame, min_rows: int = 5, threshold: int = 5) -> DataFrame:
    """Payments far from their customer's median, measured in median absolute deviations.

    Medians are exact and found by counting distinct amounts, so no customer's
    payments are ever collected into one list.
    """
    amounts = payments.withColumn("_amt", money("amount"))
    med = grouped_median(amounts, ["customerNumber"], "_amt", "_m", "_rows").where(
        F.col("_rows") >= min_rows)
    scored = amounts.join(med, "customerNumber").withColumn("_dev", F.abs(F.col("_amt") - F.col("_m")))
    mad = grouped_median(scored, ["customerNumber"], "_dev", "_mad")
    out = scored.join(mad, "customerNumber").where(
        (F.col("_mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("_mad")))
    return out.select("customerNumber", "checkNumber", "paymentDate", "amount",
                      F.col("_m").cast("double").alias("median_amount"),
                      F.col("_mad").cast("double").alias("mad"),
                      (F.col("_dev").cast("double") / F.col("_mad").cast("double")).alias("score"))


PAYMENT_OUTLIERS_SQL = """
WITH p AS (SELECT *, CAST(amount AS DECIMAL(18,4)) AS a FROM payments),
c AS (SELECT customerNumber, median(a) AS m FROM p GROUP BY 1 HAVING COUNT(*) >= 5),
d AS (SELECT p.*, c.m, abs(p.a - c.m) AS dev FROM p JOIN c USING (customerNumber)),
mad AS (SELECT customerNumber, median(dev) AS mad FROM d GROUP BY 1)
SELECT d.customerNumber, d.checkNumber, d.paymentDate, d.amount, CAST(d.m AS DOUBLE) AS median_amount,
       CAST(mad.mad AS DOUBLE) AS mad, CAST(d.dev AS DOUBLE) / CAST(mad.mad AS DOUBLE) AS score
FROM d JOIN mad USING (customerNumber)
WHERE mad.mad > 0 AND d.dev > 5 * mad.mad
"""


def run_approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(read_source(spark, source_dir, "order_headers"))


def run_approx_fulfillment_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_fulfillment_quantiles(read_source(spark, source_dir, "order_headers"))


def run_approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_heavy_hitter_products(read_source(spark, source_dir, "orderdetails"))


def run_stratified_order_sample(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    return stratified_order_sample(read_source(spark, source_dir, "order_headers"), seed)


def run_payment_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_outliers(read_source(spark, source_dir, "payments"))
