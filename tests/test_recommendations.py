import datetime as dt
import os

from pyspark.sql import functions as F

from lakemart.plans.recommendations import CUT, product_recommendations, run_product_recommendations
from lakemart.sources.tables import read_source


def test_recommended_products_are_new_to_the_customer(spark):
    # Made-up purchases: product 0 is bought by all, product i by ever fewer customers; customer 1 owns all but two.
    pairs = [(c, p) for c in range(1, 9) for p in range(9) if p <= 8 - c or p == 0] + [(1, 8)]
    day = dt.date(2024, 1, 1)
    orders = spark.createDataFrame([(c, c, day) for c in range(1, 9)] + [(99, 5, dt.date(2025, 1, 1))], "orderNumber long, customerNumber long, orderDate date")
    lines = spark.createDataFrame([(c, f"p{p}") for c, p in pairs] * 2 + [(99, "p9"), (1, "P0")], "orderNumber long, productCode string")
    products = spark.createDataFrame([(f"p{p}", "ab"[p % 2]) for p in range(10)] * 2, "productCode string, productLine string")
    found = {}
    for x in product_recommendations(orders, lines, products).orderBy("customerNumber", "position").collect():
        found.setdefault(x["customerNumber"], []).append(x)
    bought = {(c, f"p{p}") for c, p in pairs}
    known = {p for _, p in bought}
    for customer in range(1, 9):
        own = {p for c, p in bought if c == customer}
        got = found.get(customer, [])
        assert len({x["productCode"] for x in got}) == len(got) == min(5, len(known - own))
        assert not own & {x["productCode"] for x in got} and {x["productCode"] for x in got} <= known
        assert [x["position"] for x in got] == list(range(1, len(got) + 1))
        assert [x["score"] for x in got] == sorted((x["score"] for x in got), reverse=True)


def test_later_orders_hit_recommendations_more_often_than_chance(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    orders = read_source(spark, folder, "order_headers").select("orderNumber", "customerNumber", "orderDate").distinct()
    sold = (read_source(spark, folder, "orderdetails").join(orders, "orderNumber")
            .join(read_source(spark, folder, "products").select("productCode").distinct(), "productCode"))
    before = sold.where(F.col("orderDate") <= F.lit(CUT)).select("customerNumber", "productCode").distinct()
    after = sold.where(F.col("orderDate") > F.lit(CUT)).select("customerNumber", "productCode").distinct()
    catalogue = before.select("productCode").distinct()
    hits = run_product_recommendations(spark, folder).join(after, ["customerNumber", "productCode"]).count()
    own = before.groupBy("customerNumber").count()
    wanted = (after.join(before, ["customerNumber", "productCode"], "left_anti").join(catalogue, "productCode")
              .groupBy("customerNumber").agg(F.count("*").alias("wanted")))
    chance = own.join(wanted, "customerNumber").agg(F.sum(5 * F.col("wanted") / (catalogue.count() - F.col("count")))).first()[0]
    assert hits > 10 * chance
