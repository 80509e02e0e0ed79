from pyspark.sql import types as T

from lakemart.sources.catalog import ensure_database, register_table


def _columns(spark, table):
    return [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields]


def test_an_entry_follows_its_data(spark, tmp_path):
    ensure_database(spark, "entries", str(tmp_path / "db"))
    wide, narrow = str(tmp_path / "wide"), str(tmp_path / "narrow")
    spark.createDataFrame([(1, "a", 2.0)], "k int, note string, v double").write.parquet(wide)
    spark.createDataFrame([("x", 3, 1)], "added string, v bigint, k int").write.parquet(narrow)
    register_table(spark, "entries", "t", wide, spark.read.parquet(wide).schema)
    register_table(spark, "entries", "t", narrow, spark.read.parquet(narrow).schema)
    assert _columns(spark, "entries.t") == [("k", "int"), ("v", "bigint"), ("added", "string")]
    assert spark.table("entries.t").collect() == [(1, 3, "x")]
    assert spark.read.parquet(wide).count() == 1


def test_appending_keeps_columns_of_older_files(spark, tmp_path):
    ensure_database(spark, "entries", str(tmp_path / "db"))
    path = str(tmp_path / "data")
    spark.createDataFrame([(1, "a")], "k int, note string").write.parquet(path)
    register_table(spark, "entries", "u", path, spark.read.parquet(path).schema)
    more = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("w", T.IntegerType())])
    register_table(spark, "entries", "u", path, more, append=True)
    assert _columns(spark, "entries.u") == [("k", "int"), ("note", "string"), ("w", "int")]
