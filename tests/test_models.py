"""Models meet their held-out quality bars on the odd-rows tables."""

import datetime as dt
import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lakemart.plans import models


def _read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_segments_are_stable_and_non_empty(spark, odd_dir):
    payments = _read(spark, odd_dir, "payments")
    seg = models.customer_segments(payments)
    feats = models.segment_features(payments)
    rows = feats.join(seg, "customerNumber").collect()
    assert len(rows) == feats.count() == seg.count()
    groups = {}
    for r in rows:
        groups.setdefault(r.segment, []).append((r.r, r.f, r.m))
    assert sorted(groups) == [0, 1, 2, 3, 4]
    means = {s: tuple(sum(v[i] for v in pts) / len(pts) for i in range(3)) for s, pts in groups.items()}
    for r in rows:
        own = math.dist((r.r, r.f, r.m), means[r.segment])
        assert all(own <= math.dist((r.r, r.f, r.m), m) + 1e-9 for m in means.values())


def test_clv_forecast_beats_last_year(spark, odd_dir):
    p, o, d = (_read(spark, odd_dir, t) for t in ("payments", "order_headers", "orderdetails"))
    pred = models.clv_forecast(p, o, d)
    feats = models.clv_features(p, o, d, dt.date(2024, 12, 31))
    assert pred.count() == feats.count()
    held = pred.join(feats, "customerNumber").where(F.col("customerNumber") % 5 == 0)
    r = held.agg(F.avg(F.abs(F.col("predicted_2025") - F.col("label"))).alias("mae"),
                 F.avg(F.abs(F.col("paid_y0") - F.col("label"))).alias("base")).first()
    assert r.mae < r.base


def test_late_shipment_auc(spark, odd_dir):
    o, d, c = (_read(spark, odd_dir, t) for t in ("order_headers", "orderdetails", "customers"))
    pred = models.late_shipment_model(o, d, c)
    labels = models.late_shipment_features(o, d, c).select("orderNumber", "label")
    scored = pred.join(labels, "orderNumber")
    assert scored.count() == labels.where(F.col("orderNumber") % 5 == 0).count()
    assert scored.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(scored)
    assert auc >= 0.65


def test_demand_forecast_beats_same_month_last_year(spark, odd_dir):
    d, o, p = (_read(spark, odd_dir, t) for t in ("orderdetails", "order_headers", "products"))
    fc = models.product_demand_forecast(d, o, p)
    lines = p.select("productLine").distinct().count()
    assert fc.count() == 12 * lines
    assert fc.where(F.col("forecast_units") < 0).count() == 0
    act = models.monthly_line_units(d, o, p)
    a25 = act.where(F.year("month") == 2025).select(
        "productLine", F.date_format("month", "yyyy-MM").alias("year_month"),
        F.col("units").alias("actual"))
    a24 = act.where(F.year("month") == 2024).select(
        "productLine", F.date_format(F.add_months("month", 12), "yyyy-MM").alias("year_month"),
        F.col("units").alias("naive"))
    j = (fc.join(a25, ["productLine", "year_month"], "left")
         .join(a24, ["productLine", "year_month"], "left").fillna(0, ["actual", "naive"]))
    r = j.agg(F.avg(F.abs(F.col("forecast_units") - F.col("actual"))).alias("mae"),
              F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("base")).first()
    assert r.mae < r.base
