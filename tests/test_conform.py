"""Coercion rules, schema binding and lineage on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.functions.coerce import coerce_date, coerce_double, coerce_integer, coerce_timestamp
from lakemart.operators.conform import MissingColumnsError, add_lineage, enforce_schema
from lakemart.schemas import REGISTRY

# Made-up landed text for the test, including junk and blanks.
TEXTS = ["77.0", "12.9", "-12.9", "  7  ", "1e3", "abc", "NaN", "", None, "1d", "+5", ".5"]


def test_integer_and_double_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = df.select("t", coerce_integer("t").alias("i"), coerce_integer("t", None).alias("n"),
                    coerce_double("t").alias("d")).collect()
    by_text = {r.t: (r.i, r.n, r.d) for r in got}
    assert by_text["77.0"] == (77, 77, 77.0)
    assert by_text["12.9"] == (12, 12, 12.9)
    assert by_text["-12.9"] == (-12, -12, -12.9)
    assert by_text["  7  "] == (7, 7, 7.0)
    assert by_text["1e3"] == (1000, 1000, 1000.0)
    assert by_text["+5"] == (5, 5, 5.0)
    assert by_text[".5"] == (0, 0, 0.5)
    for junk in ("abc", "NaN", "", None, "1d"):
        assert by_text[junk] == (0, None, 0.0)


def test_integer_overflow_raises(spark):
    df = spark.createDataFrame([("3000000000",)], "t string")
    with pytest.raises(Exception):
        df.select(coerce_integer("t", dtype="int")).collect()
    assert df.select(coerce_integer("t").alias("v")).first().v == 3000000000
    big = spark.createDataFrame([("99999999999999999999",)], "t string")
    with pytest.raises(Exception):
        big.select(coerce_integer("t")).collect()


def test_dates_and_timestamps(spark):
    rows = ["2020-01-06", "2020-1-6", "2020-01-06 10:11:12", "2020-02-30", "0000-00-00", "",
            None, "01/06/2020", "20200106", "2020-01-06T10:11:12"]
    df = spark.createDataFrame([(t,) for t in rows], "t string")
    got = {r.t: (r.d, r.f, r.ts) for r in df.select(
        "t", coerce_date("t").alias("d"), coerce_date("t", ["MM/dd/yyyy"]).alias("f"),
        coerce_timestamp("t").alias("ts")).collect()}
    day = dt.date(2020, 1, 6)
    assert got["2020-01-06"][:2] == (day, day)
    assert got["2020-1-6"][0] == day
    assert got["2020-01-06 10:11:12"] == (day, day, dt.datetime(2020, 1, 6, 10, 11, 12))
    assert got["2020-01-06T10:11:12"][2] == dt.datetime(2020, 1, 6, 10, 11, 12)
    assert got["2020-01-06"][2] == dt.datetime(2020, 1, 6)
    for bad in ("2020-02-30", "0000-00-00", "", None, "20200106"):
        assert got[bad] == (None, None, None)
    assert got["01/06/2020"] == (None, day, None)


def test_enforce_schema_binds_by_name(spark):
    cols = [f.name for f in REGISTRY["payments"].fields]
    landed = spark.createDataFrame(
        [("x", "  12.50 ", "", "JN1", "2024-02-03"), ("y", None, "101", "JN2", None)],
        "note string, amount string, customerNumber string, checkNumber string, "
        "paymentDate string")
    out = enforce_schema(landed, REGISTRY["payments"], table="payments")
    assert out.columns == cols
    assert [tuple(r) for r in out.collect()] == [
        (0, "JN1", dt.date(2024, 2, 3), 12.5), (101, "JN2", None, 0.0)]
    keep_null = enforce_schema(landed, REGISTRY["payments"], numeric_fill=False)
    assert keep_null.collect()[0].customerNumber is None


def test_enforce_schema_names_every_missing_column(spark):
    landed = spark.createDataFrame([("1",)], "customerNumber string")
    with pytest.raises(MissingColumnsError) as err:
        enforce_schema(landed, REGISTRY["customers"], table="customers")
    assert "country" in str(err.value) and "creditLimit" in str(err.value)
    assert len(err.value.missing) == 12


def test_null_text_option(spark):
    landed = spark.createDataFrame([("a",), (None,)], "productLine string").withColumns(
        {c: F.lit(None).cast("string") for c in ("textDescription", "htmlDescription", "image")})
    out = enforce_schema(landed, REGISTRY["productlines"], null_text="None")
    assert [r.productLine for r in out.collect()] == ["a", "None"]


def test_lineage_is_one_instant_and_leaves_input_alone(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "n int")
    ts = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    out = add_lineage(df, "sales_db", ts)
    assert df.columns == ["n"]
    assert out.schema["ingest_ts"].dataType == T.TimestampType()
    rows = out.collect()
    assert len(rows) == 3 and {r.source for r in rows} == {"sales_db"}
    assert len({r.ingest_ts for r in rows}) == 1


def test_curation_is_one_projection_without_python(spark):
    landed = spark.createDataFrame([("1", "2", "3", "4.5", "5")],
                                   "orderNumber string, productCode string, quantityOrdered string, "
                                   "priceEach string, orderLineNumber string")
    plan = enforce_schema(landed, REGISTRY["orderdetails"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
