"""Each curated table equals its source after landing as text and curating: exact round trips."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart import schemas
from lakemart.plans import stages

TS = dt.datetime(2026, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc)


def expected(raw, table):
    cols = []
    for f in schemas.REGISTRY[table].fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            c = F.coalesce(c.cast(f.dataType), F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.DoubleType):
            c = F.coalesce(c.cast("double"), F.lit(0.0))
        cols.append(c.alias(f.name))
    return raw.select(*cols)


@pytest.mark.parametrize("table", schemas.SOURCE_TABLES)
def test_curated_table_round_trip(spark, odd_dir, table):
    got = stages.curated_table(spark, odd_dir, table, ingest_ts=TS, source="sales_db")
    assert got.columns == [f.name for f in schemas.REGISTRY[table].fields] + ["ingest_ts", "source"]
    assert got.schema["ingest_ts"].dataType == T.TimestampType()
    stamps = got.select("ingest_ts", "source").distinct().collect()
    assert [(r.ingest_ts.replace(tzinfo=None), r.source) for r in stamps] == [
        (TS.replace(tzinfo=None), "sales_db")]
    raw = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet"))
    want = expected(raw, table)
    body = got.drop("ingest_ts", "source")
    assert body.exceptAll(want).count() == 0 and want.exceptAll(body).count() == 0


def test_partitioned_write_reads_back_the_same_rows(spark, odd_dir):
    got = stages.run_curated_parquet_write(spark, odd_dir)
    assert got.columns[-1] == "status" and got.schema["status"].dataType == T.StringType()
    raw = spark.read.parquet(os.path.join(odd_dir, "order_headers.parquet"))
    want = expected(raw, "order_headers").select(*got.columns[:-3], "status")
    body = got.drop("ingest_ts", "source")
    assert body.exceptAll(want).count() == 0 and want.exceptAll(body).count() == 0
    assert "In Process" in {r.status for r in got.select("status").distinct().collect()}
