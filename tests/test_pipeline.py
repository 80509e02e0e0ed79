"""Landing, curation, publishing and the catalog, end to end on small tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakemart import schemas
from lakemart.plans import marts, stages
from lakemart.sources.catalog import describe_tables, register_table
from lakemart.sources.curated import read_parquet
from lakemart.sources.landing import read_landing, write_landing
from lakemart.sources.workspace import new_run_dir

# Made-up text for the test: quotes, commas, CR-LF, blank lines, spaces, non-ASCII.
TRICKY = [
    (1, 'He said "hi", then left', "  padded  "),
    (2, "line one\r\nline two\n\nline four", ""),
    (3, None, "Zürich — Ørsted"),
    (4, '"', ",,,"),
    (5, "\r", "ends with comma,"),
]


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(TRICKY, "id bigint, a string, b string")
    path = os.path.join(new_run_dir(spark, "csv"), "t")
    write_landing(df, path)
    back = read_landing(spark, path)
    assert back.schema.simpleString() == "struct<id:string,a:string,b:string>"
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        (str(i), a, b) for i, a, b in TRICKY)
    write_landing(df.limit(2), path)  # a new snapshot replaces the old one
    assert read_landing(spark, path).count() == 2


def test_documents_text_survives_landing(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text")
    path = os.path.join(new_run_dir(spark, "docs"), "documents")
    write_landing(docs, path, records_per_file=50)
    back = read_landing(spark, path).select(F.col("doc_id").cast("bigint"), "text")
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0


@pytest.fixture(scope="module")
def lake(spark, odd_dir):
    lk = stages.Lake(new_run_dir(spark, "lake"))
    stages.extract(spark, lk, stages.source_reader(spark, odd_dir))
    return lk


def test_curate_rerun_replaces_and_append_keeps(spark, lake, odd_dir):
    first = dict((t, n) for t, n, _ in stages.curate(spark, lake, ["payments", "order_headers"]))
    stages.curate(spark, lake, ["payments", "order_headers"])
    counts = stages.snapshot_counts(spark, lake, ["payments", "order_headers"]).collect()
    raw = {t: spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")).count()
           for t in ("payments", "order_headers")}
    assert first == {"payments": raw["payments"], "orders": raw["order_headers"]}
    assert all(r.runs_seen == 1 for r in counts)
    stages.curate(spark, lake, ["payments"], mode="append",
                    ingest_ts=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    again = stages.snapshot_counts(spark, lake, ["payments"]).first()
    assert (again.rows_total, again.runs_seen, again.rows_per_run) == (
        2 * raw["payments"], 2, raw["payments"])


def test_curated_values_match_source(spark, lake, odd_dir):
    stages.curate(spark, lake, ["customers"])
    cur = spark.table("curated.customers").drop("ingest_ts", "source")
    src = spark.read.parquet(os.path.join(odd_dir, "customers.parquet")).select(
        F.coalesce("customerNumber", F.lit(0)).alias("customerNumber"),
        *[c for c in cur.columns[1:11]],
        F.coalesce("salesRepEmployeeNumber", F.lit(0)).alias("salesRepEmployeeNumber"),
        F.coalesce(F.col("creditLimit").cast("double"), F.lit(0.0)).alias("creditLimit"))
    assert cur.exceptAll(src).count() == 0 and src.exceptAll(cur).count() == 0


def test_register_adds_new_columns_at_the_end(spark, lake):
    stages.curate(spark, lake, ["offices"])
    path = lake.curated_path("offices")
    wider = spark.read.parquet(path).withColumn("region_note", F.lit("x"))
    wider.write.mode("overwrite").parquet(path + "_wider")
    register_table(spark, "curated", "offices", path + "_wider", wider.schema)
    cols = [r.column_name for r in describe_tables(spark, "curated", ["offices"]).collect()]
    assert cols[-3:] == ["ingest_ts", "source", "region_note"]
    assert spark.table("curated.offices").where("region_note = 'x'").count() == wider.count()


def test_publish_declares_marts_and_refreshes(spark, lake, odd_dir):
    stages.curate(spark, lake)
    report = dict(stages.publish(spark, lake))
    direct = marts.run_clv(spark, odd_dir).count()
    assert report["clv"] == direct
    assert spark.table("presentation.order_fulfillment").columns == [
        f.name for f in schemas.MART_COLUMNS["order_fulfillment"].fields]
    assert len(spark.read.parquet(lake.mart_path("order_fulfillment")).columns) == 10
    again = dict(stages.publish(spark, lake))
    assert again == report
    assert spark.sql("SELECT COUNT(*) FROM presentation.clv").first()[0] == direct


def test_publish_after_append_uses_the_latest_snapshot(spark, odd_dir):
    lk = stages.Lake(new_run_dir(spark, "append-publish"))
    stages.extract(spark, lk, stages.source_reader(spark, odd_dir), ["payments", "customers"])
    stages.curate(spark, lk, ["payments", "customers"], mode="append",
                  ingest_ts=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    stages.curate(spark, lk, ["payments", "customers"], mode="append",
                  ingest_ts=dt.datetime(2030, 1, 2, tzinfo=dt.timezone.utc))
    def latest(t):
        return stages.latest_snapshot(spark.read.parquet(lk.curated_path(t)))
    assert spark.read.parquet(lk.curated_path("payments")).select("ingest_ts").distinct().count() == 2
    assert marts.clv(latest("payments")).count() == marts.run_clv(spark, odd_dir).count()
    got = {r.country: r.total_sales
           for r in marts.sales_by_country(latest("payments"), latest("customers")).collect()}
    want = {r.country: r.total_sales for r in marts.run_sales_by_country(spark, odd_dir).collect()}
    assert got == want


def test_extract_reports_every_failure_after_trying_all(spark, odd_dir):
    lk = stages.Lake(new_run_dir(spark, "failing"))
    with pytest.raises(stages.ExtractError) as err:
        stages.extract(spark, lk, stages.source_reader(spark, odd_dir),
                         ["offices", "no_such_table", "payments", "also_missing"])
    assert set(err.value.failures) == {"no_such_table", "also_missing"}
    assert [r[2] for r in err.value.report] == ["ok", "failed", "ok", "failed"]
    assert read_landing(spark, lk.landing_path("payments")).count() > 0


def test_order_fulfillment_needs_no_shuffle(spark, odd_dir):
    df = marts.run_order_fulfillment(spark, odd_dir)
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_appended_columns_are_read_by_publishing(spark):
    root = new_run_dir(spark, "evolve")
    path = os.path.join(root, "curated", "payments")
    old = spark.createDataFrame([(1, 5.0)], "customerNumber bigint, amount double")
    new = spark.createDataFrame([(2, 7.0, "x")], "customerNumber bigint, amount double, note string")
    old.write.parquet(path)
    new.write.mode("append").parquet(path)
    merged = read_parquet(spark, path, merge_schema=True)
    assert merged.columns == ["customerNumber", "amount", "note"]
    assert sorted((r.customerNumber, r.note) for r in merged.collect()) == [(1, None), (2, "x")]
