import pytest
from pyspark.sql import functions as F

from lakemart.__main__ import jdbc_splits
from lakemart.functions.coerce import coerce_date, coerce_timestamp
from lakemart.plans import models, stages
from lakemart.sources.tables import read_source


def test_a_failed_table_leaves_no_stale_snapshot(spark, sf_small, tmp_path):
    lake = stages.Lake(str(tmp_path))
    read = stages.source_reader(spark, sf_small)
    stages.extract(spark, lake, read, ["offices", "productlines"])

    def broken(table):
        if table == "offices":
            raise OSError("made up for this test")
        return read(table)

    with pytest.raises(stages.ExtractError) as error:
        stages.extract(spark, lake, broken, ["offices", "productlines"])
    assert "offices" in str(error.value)
    stages.curate_table(spark, lake, "productlines", register=False)
    with pytest.raises(Exception):
        stages.curate_table(spark, lake, "offices", register=False)


def test_unknown_dates_and_times_become_null(spark):
    texts = ["2024", "2024-03-05 junk", "10:11:12", "2024-02-30", "2024-03-05 25:00:00", None, "",
             "2024-03-05", " 2024-03-05 ", "2024-03-05T10:00:00+05:00", "2024-03-05 10:00:00.5"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select(
        "i", coerce_date("t").cast("string").alias("d"), coerce_timestamp("t").cast("string").alias("ts")).orderBy("i").collect()
    assert [x["d"] for x in rows] == [None] * 7 + ["2024-03-05"] * 4
    assert [x["ts"] for x in rows] == [None] * 7 + ["2024-03-05 00:00:00"] * 2 + ["2024-03-05 10:00:00", "2024-03-05 10:00:00.5"]


def test_late_shipments_with_a_hundred_country_spellings(spark, sf_small):
    customers = read_source(spark, sf_small, "customers").withColumn("country", F.concat(F.lit("C"), F.col("customerNumber") % 100))
    scored = models.late_shipment_model(read_source(spark, sf_small, "order_headers"), read_source(spark, sf_small, "orderdetails"), customers)
    assert scored.where("p_late between 0 and 1").count() == scored.count() > 0


def test_split_options():
    assert jdbc_splits(["payments:customerNumber:1:900:8"]) == {"payments": ("customerNumber", 1, 900, 8)}
