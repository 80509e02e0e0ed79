"""Predictive models over the sales data, trained and scored with Spark ML.

* customer_segments: five behaviour segments by recency, frequency and spend
  (k-means, refined until every customer sits with its nearest segment mean).
* clv_forecast: next-year payments per customer from history up to a cut date
  (linear regression with a Huber loss).
* late_shipment_model: chance that an order ships after its required date,
  from facts known when it is placed (gradient-boosted trees).
* product_demand_forecast: monthly units per product line for the final year
  (yearly level projected on its trend, spread by average monthly shares).

Features are built with DataFrame aggregations; only model parameters and
the k segment means (k rows) reach the Spark driver.
"""

from __future__ import annotations

import math

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import days_between, line_revenue, money
from lakemart.sources.tables import read_source
from lakemart.sources.workspace import cut_lineage

HOLDOUT_MODULUS = 5  # rows whose key is divisible by this are held out for evaluation


def _holdout(key: str) -> Column:
    return F.col(key) % HOLDOUT_MODULUS == 0


# Customer segments -----------------------------------------------------------------------------

def segment_features(payments: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Standardised ln-scaled recency, frequency and spend per customer with a dated payment."""
    per = payments.groupBy("customerNumber").agg(
        F.max("paymentDate").alias("_last"), F.count(F.lit(1)).alias("_freq"),
        F.sum(money("amount")).alias("_spend"))
    per = per.where(F.col("_last").isNotNull()).select(
        "customerNumber",
        days_between(F.lit(as_of), "_last").cast("double").alias("r"),
        F.log1p("_freq").alias("f"),
        F.log1p(F.greatest(F.col("_spend").cast("double"), F.lit(0.0))).alias("m"))
    stats = per.agg(*[F.avg(c).alias(f"{c}_mu") for c in "rfm"],
                    *[F.stddev_pop(c).alias(f"{c}_sd") for c in "rfm"]).first()

    def z(c):
        sd = stats[f"{c}_sd"] or 1.0
        return ((F.col(c) - F.lit(stats[f"{c}_mu"])) / F.lit(sd if sd > 0 else 1.0)).alias(c)
    return per.select("customerNumber", z("r"), z("f"), z("m"))


def _nearest(centres: list[tuple[float, float, float]]) -> Column:
    dists = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip("rfm", centre)) for centre in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def customer_segments(payments: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign each paying customer to one of ``k`` segments.

    Spark ML k-means seeds the segments; Lloyd rounds then continue until no
    customer changes segment, so each customer is nearest to its own segment's
    mean. Segment numbers are labels with no order.
    """
    feats = cut_lineage(segment_features(payments))
    vec = VectorAssembler(inputCols=["r", "f", "m"], outputCol="v").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50, tol=0.0).fit(vec)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    while True:  # distances only shrink, so this ends
        means = {r.segment: (r.r, r.f, r.m) for r in
                 feats.groupBy(_nearest(centres).alias("segment")).agg(*[F.avg(c).alias(c) for c in "rfm"]).collect()}
        moved = [means.get(i, centres[i]) for i in range(len(centres))]
        # Sums of doubles differ in their last digits from run to run.
        if all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(centres, moved) for a, b in zip(x, y)):
            break
        centres = moved
    return feats.select("customerNumber", _nearest(centres).cast("int").alias("segment"))



# Customer lifetime value forecast ----------------------------------------------------------------

def clv_features(payments: DataFrame, order_headers: DataFrame, orderdetails: DataFrame,
                 cut: dt.date) -> DataFrame:
    """Per customer with a payment or order up to ``cut``: history features and the label
    (payments in the year after the cut)."""
    y0 = cut.year
    pay = payments.withColumn("_amt", money("amount"))
    upto = F.col("paymentDate") <= F.lit(cut)
    year_of = F.year("paymentDate")
    pay_feats = pay.groupBy("customerNumber").agg(
        F.sum(F.when(upto, F.col("_amt"))).cast("double").alias("paid_total"),
        F.sum(F.when(year_of == y0, F.col("_amt"))).cast("double").alias("paid_y0"),
        F.sum(F.when(year_of == y0 - 1, F.col("_amt"))).cast("double").alias("paid_y1"),
        F.sum(F.when(year_of == y0 - 2, F.col("_amt"))).cast("double").alias("paid_y2"),
        F.count(F.when(year_of == y0, 1)).alias("payments_y0"),
        F.count(F.when(upto, 1)).alias("payments_total"),
        F.max(F.when(upto, F.col("paymentDate"))).alias("_last_pay"),
        F.min(F.when(upto, F.col("paymentDate"))).alias("_first_pay"),
        F.sum(F.when(year_of == y0 + 1, F.col("_amt"))).cast("double").alias("label"))
    per_order = orderdetails.groupBy("orderNumber").agg(
        F.sum(line_revenue("quantityOrdered", "priceEach")).alias("_rev"))
    orders = (order_headers.where(F.col("orderDate") <= F.lit(cut))
              .select("orderNumber", "customerNumber", "orderDate", "status")
              .join(per_order, "orderNumber", "left"))
    live = F.col("status") != "Cancelled"
    order_feats = orders.groupBy("customerNumber").agg(
        F.count(F.lit(1)).alias("orders_total"),
        F.count(F.when(F.year("orderDate") == y0, 1)).alias("orders_y0"),
        F.sum(F.when(live & (F.year("orderDate") == y0), F.col("_rev"))).cast("double")
        .alias("ordered_y0"),
        F.sum(F.when(live & (F.year("orderDate") == y0 - 1), F.col("_rev"))).cast("double")
        .alias("ordered_y1"),
        F.max("orderDate").alias("_last_order"), F.min("orderDate").alias("_first_order"))
    active = (pay.where(upto).select("customerNumber")
              .unionByName(orders.select("customerNumber")).distinct())
    feats = active.join(pay_feats, "customerNumber", "left").join(order_feats, "customerNumber",
                                                                   "left")
    first = F.least("_first_pay", "_first_order")
    last = F.greatest("_last_pay", "_last_order")
    return feats.select(
        "customerNumber",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in (
            "paid_total", "paid_y0", "paid_y1", "paid_y2", "payments_y0", "payments_total",
            "orders_total", "orders_y0", "ordered_y0", "ordered_y1")],
        F.coalesce(days_between(F.lit(cut), last), F.lit(9999)).cast("double").alias("recency"),
        F.coalesce(days_between(F.lit(cut), first), F.lit(0)).cast("double").alias("tenure"),
        F.coalesce("label", F.lit(0.0)).alias("label"))


CLV_FEATURES = ["paid_total", "paid_y0", "paid_y1", "paid_y2", "payments_y0", "payments_total",
                "orders_total", "orders_y0", "ordered_y0", "ordered_y1", "recency", "tenure"]


def clv_forecast(payments: DataFrame, order_headers: DataFrame, orderdetails: DataFrame,
                 cut: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Predicted payments in the year after ``cut`` for every customer active up to it."""
    feats = cut_lineage(clv_features(payments, order_headers, orderdetails, cut))
    vec = VectorAssembler(inputCols=CLV_FEATURES, outputCol="features").transform(feats)
    # Payments are heavy-tailed and most customers pay nothing in a given year; a Huber
    # loss keeps a few very large accounts from dragging the fit.
    regression = LinearRegression(labelCol="label", featuresCol="features", loss="huber",
                                  maxIter=200)
    model = regression.fit(vec.where(~_holdout("customerNumber")))
    scored = model.transform(vec)
    return scored.select("customerNumber",
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_2025"))


# Late shipments ------------------------------------------------------------------------------------

def late_shipment_features(order_headers: DataFrame, orderdetails: DataFrame,
                           customers: DataFrame) -> DataFrame:
    """One row per shipped order: facts known at order time, and whether it shipped late."""
    orders = (order_headers.where(F.col("shippedDate").isNotNull())
              .groupBy("orderNumber")
              .agg(F.first("orderDate").alias("orderDate"),
                   F.first("requiredDate").alias("requiredDate"),
                   F.first("customerNumber").alias("customerNumber"),
                   F.max((F.col("shippedDate") > F.col("requiredDate")).cast("int")).alias("late")))
    lines = orderdetails.groupBy("orderNumber").agg(
        F.count(F.lit(1)).cast("double").alias("n_lines"),
        F.sum("quantityOrdered").cast("double").alias("units"),
        F.sum(line_revenue("quantityOrdered", "priceEach")).cast("double").alias("value"))
    cust = customers.groupBy("customerNumber").agg(
        F.max(F.col("creditLimit").cast("double")).alias("credit_limit"),
        F.max(F.upper(F.trim("country"))).alias("country"))
    return (orders.join(lines, "orderNumber", "left").join(cust, "customerNumber", "left")
            .select("orderNumber", F.col("late").cast("double").alias("label"),
                    days_between("requiredDate", "orderDate").cast("double").alias("lead_days"),
                    F.month("orderDate").cast("double").alias("month"),
                    F.dayofweek("orderDate").cast("double").alias("weekday"),
                    F.year("orderDate").cast("double").alias("year"),
                    F.dayofmonth("orderDate").cast("double").alias("day"),
                    F.coalesce("n_lines", F.lit(0.0)).alias("n_lines"),
                    F.coalesce("units", F.lit(0.0)).alias("units"),
                    F.coalesce("value", F.lit(0.0)).alias("value"),
                    F.coalesce("credit_limit", F.lit(-1.0)).alias("credit_limit"),
                    # However many spellings there are, trees see this many groups.
                    F.pmod(F.xxhash64("country"), F.lit(COUNTRY_GROUPS)).cast("string").alias("country")))


COUNTRY_GROUPS = 48
LATE_FEATURES = ["lead_days", "month", "weekday", "year", "day", "n_lines", "units", "value",
                 "credit_limit", "country_ix"]


def late_shipment_model(order_headers: DataFrame, orderdetails: DataFrame, customers: DataFrame,
                        seed: int = 5) -> DataFrame:
    """Probability of shipping late, for held-out shipped orders."""
    feats = cut_lineage(late_shipment_features(order_headers, orderdetails, customers))
    steps = Pipeline(stages=[
        StringIndexer(inputCol="country", outputCol="country_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=LATE_FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxDepth=4, maxIter=60,
                      stepSize=0.1, seed=seed, maxBins=64),
    ])
    model = steps.fit(feats.where(~_holdout("orderNumber")))
    scored = model.transform(feats.where(_holdout("orderNumber")))
    return scored.select("orderNumber", vector_to_array("probability")[1].alias("p_late"))


# Product demand ------------------------------------------------------------------------------------

def monthly_line_units(orderdetails: DataFrame, order_headers: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Units per product line and month over non-cancelled orders, rows as stored."""
    orders = (order_headers.where(F.col("status") != "Cancelled")
              .select("orderNumber", F.trunc("orderDate", "month").alias("month")))
    lines = products.select("productCode", "productLine")
    return (orderdetails.join(orders, "orderNumber").join(lines, "productCode")
            .groupBy("productLine", "month").agg(F.sum(F.col("quantityOrdered").cast("bigint")).alias("units")))


def product_demand_forecast(orderdetails: DataFrame, order_headers: DataFrame,
                            products: DataFrame, year: int = 2025) -> DataFrame:
    """Monthly units per product line for ``year``, trained on the years before it.

    Each line's yearly level follows the straight line through all its years, and each
    month gets the line's average share of its year.
    """
    units = monthly_line_units(orderdetails, order_headers, products).where(
        F.year("month") < year)
    per_year = units.groupBy("productLine", F.year("month").alias("y")).agg(
        F.sum("units").alias("level"))
    ahead = F.col("y") - F.lit(year)  # so that the line's intercept is the wanted year's level
    projected = per_year.groupBy("productLine").agg(F.greatest(
        F.coalesce(F.regr_intercept("level", ahead), F.avg("level")), F.lit(0.0)).alias("_level"))
    yearly = per_year.select(F.col("productLine").alias("_pl"), F.col("y").alias("_y"), "level")
    recent = (units
              .join(yearly, (F.col("productLine") == F.col("_pl"))
                    & (F.year("month") == F.col("_y")))
              .select("productLine", F.month("month").alias("m"),
                      (F.col("units") / F.col("level")).alias("_share")))
    shares = recent.groupBy("productLine", "m").agg(F.avg("_share").alias("_share"))
    calendar = products.select("productLine").distinct().withColumn(
        "m", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return (calendar.join(shares, ["productLine", "m"], "left").join(projected, "productLine", "left")
            .select("productLine",
                    F.format_string("%04d-%02d", F.lit(year), F.col("m")).alias("year_month"),
                    (F.coalesce("_share", F.lit(0.0)) * F.coalesce("_level", F.lit(0.0)))
                    .cast("double").alias("forecast_units")))


# Jobs over a folder of source snapshots ---------------------------------------------------------

def run_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_segments(read_source(spark, source_dir, "payments"))


def run_clv_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return clv_forecast(*[read_source(spark, source_dir, t)
                          for t in ("payments", "order_headers", "orderdetails")])


def run_late_shipment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_shipment_model(*[read_source(spark, source_dir, t)
                                 for t in ("order_headers", "orderdetails", "customers")])


def run_product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_demand_forecast(*[read_source(spark, source_dir, t)
                                     for t in ("orderdetails", "order_headers", "products")])
