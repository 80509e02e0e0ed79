"""Invariants across marts and reruns."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakemart.plans import marts, stages
from lakemart.sources.workspace import new_run_dir


def _total(df, col):
    return df.agg(F.sum(F.col(col).cast("decimal(38,2)"))).first()[0]


def test_payment_marts_share_one_grand_total(spark, odd_dir):
    payments = spark.read.parquet(os.path.join(odd_dir, "payments.parquet"))
    customers = spark.read.parquet(os.path.join(odd_dir, "customers.parquet"))
    assert _total(marts.monthly_revenue(payments), "monthly_revenue") == _total(
        marts.clv(payments), "customer_lifetime_value") == _total(payments, "amount")
    # with every payment matching exactly one customer row, the country total agrees too
    one_each = customers.dropDuplicates(["customerNumber"])
    matched = payments.join(one_each.select("customerNumber"), "customerNumber", "left_semi")
    assert _total(marts.sales_by_country(matched, one_each), "total_sales") == _total(
        matched, "amount")


def test_repartitioning_changes_no_total(spark, odd_dir):
    payments = spark.read.parquet(os.path.join(odd_dir, "payments.parquet"))
    a = {r.year_month: r.monthly_revenue for r in marts.monthly_revenue(payments).collect()}
    shuffled = payments.repartition(13, "checkNumber").sortWithinPartitions(F.rand(3))
    b = {r.year_month: r.monthly_revenue for r in marts.monthly_revenue(shuffled).collect()}
    assert a == b  # exact, not approximately equal


def test_rerun_changes_only_ingest_time(spark, odd_dir):
    lake = stages.Lake(new_run_dir(spark, "rerun"))
    stages.extract(spark, lake, stages.source_reader(spark, odd_dir), ["order_headers"])
    stages.curate(spark, lake, ["order_headers"],
                  ingest_ts=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    first = spark.read.parquet(lake.curated_path("order_headers")).cache()
    first.count()
    stages.curate(spark, lake, ["order_headers"],
                  ingest_ts=dt.datetime(2030, 1, 2, tzinfo=dt.timezone.utc))
    second = spark.read.parquet(lake.curated_path("order_headers"))
    body = [c for c in first.columns if c != "ingest_ts"]
    assert first.select(body).exceptAll(second.select(body)).count() == 0
    assert second.select(body).exceptAll(first.select(body)).count() == 0
    assert second.select("ingest_ts").distinct().count() == 1
    first.unpersist()
