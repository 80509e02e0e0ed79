"""Catalog entries over zone folders, and SQL over them.

Curated tables are registered in a ``curated`` database as they are written;
marts are declared in a ``presentation`` database with their published
columns. Both are external tables: dropping an entry never deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent; ``location`` keeps its folder out of the working directory."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote_ident(database)}"
    if location:
        sql += f" LOCATION {_quote_text(location)}"
    spark.sql(sql)


def qualified(database: str, table: str) -> str:
    return f"{_quote_ident(database)}.{_quote_ident(table)}"


def register_table(spark: SparkSession, database: str, table: str, path: str,
                   schema: T.StructType, append: bool = False) -> None:
    """Register a Parquet folder as ``database.table``, or bring an existing entry up to date.

    The entry has the columns of ``schema``: those it knew keep their order, new ones
    come last, and absent ones go. With ``append``, older files still hold the columns
    that ``schema`` lacks, so these stay. Data is never deleted.
    """
    name = qualified(database, table)
    known = spark.table(name).schema.fields if spark.catalog.tableExists(f"{database}.{table}") else []
    now = {f.name: f for f in schema.fields}
    wanted = [now.pop(f.name, f) for f in known if append or f.name in now] + list(now.values())
    if known and [(f.name, f.dataType) for f in wanted] != [(f.name, f.dataType) for f in known]:
        spark.sql(f"DROP TABLE {name}")  # the entry alone: the table is external
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({column_ddl(T.StructType(wanted))}) USING parquet "
              f"LOCATION {_quote_text(path)}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_text(path)}")
    spark.sql(f"REFRESH TABLE {name}")


def declare_external(spark: SparkSession, database: str, table: str, columns: T.StructType,
                     location: str) -> None:
    """Declare ``database.table`` over existing Parquet files, showing only ``columns``.

    Declaring again is harmless; a changed column list replaces the entry.
    """
    name = qualified(database, table)
    if spark.catalog.tableExists(f"{database}.{table}"):
        current = [(c.name, c.dataType) for c in spark.catalog.listColumns(f"{database}.{table}")]
        wanted = [(f.name, f.dataType.simpleString()) for f in columns.fields]
        if current != wanted:
            spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({column_ddl(columns)}) USING parquet "
              f"LOCATION {_quote_text(location)}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_text(location)}")
    spark.sql(f"REFRESH TABLE {name}")


def describe_tables(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """One row per table and column: table_name, column_name, data_type, position (from 1)."""
    rows = []
    for table in tables:
        for i, c in enumerate(spark.catalog.listColumns(f"{database}.{table}"), start=1):
            rows.append((table, c.name, c.dataType, i))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int")


def query(spark: SparkSession, sql: str) -> DataFrame:
    """Run analyst SQL against the catalog (for example over ``presentation.*``)."""
    return spark.sql(sql)
