import pytest
from pyspark.sql import functions as F

from lakemart.plans import marts
from tests.helpers import assert_matches_sql

CASES = [
    (marts.run_sales_by_country, marts.SALES_BY_COUNTRY_SQL),
    (marts.run_monthly_revenue, marts.MONTHLY_REVENUE_SQL),
    (marts.run_clv, marts.CLV_SQL),
    (marts.run_product_perf, marts.PRODUCT_PERF_SQL),
    (marts.run_order_fulfillment, marts.ORDER_FULFILLMENT_SQL),
    (marts.run_product_ranking, marts.PRODUCT_RANKING_SQL),
    (marts.run_product_top_k, marts.PRODUCT_TOP_10_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_mart_matches_sql_mid_scale(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)


def test_ranking_ties_share_rank_and_skip(spark):
    details = spark.createDataFrame(
        [(1, "A", 1, "10.00", 1), (2, "B", 1, "10.00", 1), (3, "C", 1, "5.00", 1),
         (4, "D", 2, "7.50", 1)],
        "orderNumber bigint, productCode string, quantityOrdered int, priceEach string, "
        "orderLineNumber int").withColumn("priceEach", F.col("priceEach").cast("decimal(10,2)"))
    products = spark.createDataFrame(
        [("A", "a"), ("B", "b"), ("C", "c"), ("D", "d"), ("E", "never sold")],
        "productCode string, productName string")
    got = {r.productCode: r.revenue_rank for r in marts.product_ranking(details, products).collect()}
    # D sells 2 x 7.50 = 15.00; A and B tie at 10.00; C has 5.00; E never sold.
    assert got == {"D": 1, "A": 2, "B": 2, "C": 4}
    top = marts.product_top_k(details, products, k=3).collect()
    assert [(r.position, r.productCode, r.revenue_rank) for r in top] == [
        (1, "D", 1), (2, "A", 2), (3, "B", 2)]


def test_rank_spread_over_ranges_matches_one_range(spark):
    from lakemart.operators import ranking

    df = spark.range(0, 5000).select((F.col("id") % 977).cast("decimal(12,2)").alias("v"))
    single = {(r.v, r.rank) for r in ranking.rank_descending(df, "v", buckets=1).collect()}
    spread = {(r.v, r.rank) for r in ranking.rank_descending(df, "v", buckets=7).collect()}
    assert single == spread
    # 5000 rows over 977 values: the top value 976 occurs 5 times, so rank 1 then rank 6.
    ranks = sorted({r for _, r in single})
    assert ranks[:2] == [1, 6]


def test_rank_with_nulls_ranks_them_last(spark):
    from lakemart.operators import ranking

    df = spark.createDataFrame([(1, 5), (2, None), (3, 7), (4, 5), (5, None)], "k int, v int")
    got = {r.k: r.rank for r in ranking.rank_descending(df, "v", buckets=3).collect()}
    assert got == {3: 1, 1: 2, 4: 2, 2: 4, 5: 4}
