"""Data-quality reports over the source tables and the landing zone.

* landing_schema_check: landed headers against the registry, before curating.
* referential_integrity_report: orphan and NULL references per declared
  foreign key, with the orphan rows written unchanged to a quarantine folder.
* duplicate_key_report: how far each table breaks its declared primary key.
* coercion_audit: how many numeric values curation would fill with 0.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart import schemas
from lakemart.operators.quality import (
    coercion_fill_counts,
    header_mismatch,
    key_profile,
    orphan_rows,
)
from lakemart.plans.stages import Lake, extract, source_reader
from lakemart.sources.curated import read_parquet, write_parquet
from lakemart.sources.landing import landed_header, read_landing
from lakemart.sources.tables import join_path
from lakemart.sources.workspace import new_run_dir


def landing_schema_check(spark: SparkSession, lake: Lake,
                         tables: Sequence[str] = schemas.SOURCE_TABLES) -> DataFrame:
    """One row per registry table: missing and extra header columns and a status."""
    rows = []
    for table in tables:
        missing, extra = header_mismatch(landed_header(spark, lake.landing_path(table)),
                                         schemas.REGISTRY[table])
        rows.append((schemas.zone_name(table), missing, extra,
                     "ok" if not (missing or extra) else "mismatch"))
    return spark.createDataFrame(
        rows, "table_name string, missing_columns array<string>, extra_columns array<string>, "
              "status string")


def relation_name(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"{child}.{column}->{parent}.{parent_column}"


def referential_integrity_report(spark: SparkSession, table: Callable[[str], DataFrame],
                                 quarantine_dir: str, references=schemas.REFERENCES,
                                 parallel_jobs: int = 4) -> DataFrame:
    """Per declared reference: child rows, NULL references and orphans; orphans are quarantined.

    Orphan rows are written unchanged to ``<quarantine_dir>/<relation>``, and their
    count is read from the written files' footers. The relations are independent Spark jobs and are submitted
    ``parallel_jobs`` at a time.
    """
    def check(reference: tuple[str, str, str, str]) -> tuple:
        child, column, parent, parent_column = reference
        name = relation_name(child, column, parent, parent_column)
        rows = table(child)
        folder = join_path(quarantine_dir, name)
        write_parquet(orphan_rows(rows, column, table(parent), parent_column), folder)
        counts = rows.agg(F.count(F.lit(1)).alias("child_rows"),
                          F.count(F.when(F.col(f"`{column}`").isNull(), 1)).alias("null_rows")).first()
        return (name, int(counts["child_rows"]), int(counts["null_rows"]),
                read_parquet(spark, folder).count())

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        rows = list(pool.map(check, references))
    return spark.createDataFrame(
        rows, "relation string, child_rows bigint, null_rows bigint, orphan_rows bigint")


def duplicate_key_report(table: Callable[[str], DataFrame],
                         keys: dict[str, tuple[str, ...]] = schemas.PRIMARY_KEYS) -> DataFrame:
    """One row per table: its key columns and how far its rows break that key."""
    parts = [key_profile(table(name), cols).select(
        F.lit(name).alias("table_name"), F.array(*[F.lit(c) for c in cols]).alias("key_columns"),
        "rows", "distinct_keys", "repeated_keys", "extra_exact_rows", "conflicting_keys")
        for name, cols in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AUDITED_TABLES = ("customers", "employees", "order_headers", "orderdetails", "payments", "products")


def coercion_audit(landed: Callable[[str], DataFrame],
                   tables: Sequence[str] = AUDITED_TABLES) -> DataFrame:
    """Per numeric registry column: the table's rows and the values curation fills with 0.

    One aggregation pass per landed table covers all of its numeric columns.
    """
    parts = []
    for table in tables:
        df = landed(table)
        counts = coercion_fill_counts(df, schemas.REGISTRY[table])
        agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                     *[c.alias(f"_f{i}") for i, (_, c) in enumerate(counts)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(f"_f{i}").alias("filled_default"))
            for i, (name, _) in enumerate(counts)]))
        parts.append(agg.select(F.lit(table).alias("table_name"), "rows", stacked.alias("_c"))
                     .select("table_name", "_c.column_name", "rows", "_c.filled_default"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs over a folder of source snapshots -------------------------------------------------------

def run_landing_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake(new_run_dir(spark, "schema-check"))
    extract(spark, lake, source_reader(spark, source_dir))
    return landing_schema_check(spark, lake)


def run_referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    quarantine = join_path(new_run_dir(spark, "integrity"), "quarantine")
    return referential_integrity_report(spark, source_reader(spark, source_dir), quarantine)


def run_duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_key_report(source_reader(spark, source_dir))


def run_coercion_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake(new_run_dir(spark, "coercion-audit"))
    extract(spark, lake, source_reader(spark, source_dir), AUDITED_TABLES)
    return coercion_audit(lambda t: read_landing(spark, lake.landing_path(t)))


# Expected-result SQL (DuckDB dialect) --------------------------------------------------------------

LANDING_SCHEMA_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{schemas.zone_name(t)}' AS table_name, CAST([] AS VARCHAR[]) AS missing_columns, "
    f"CAST([] AS VARCHAR[]) AS extra_columns, 'ok' AS status" for t in schemas.SOURCE_TABLES)

REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{relation_name(c, col, p, pcol)}' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, "
    f"CAST(COUNT(*) FILTER (WHERE ch.{col} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(COUNT(*) FILTER (WHERE ch.{col} IS NOT NULL AND ch.{col} NOT IN "
    f"(SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS orphan_rows "
    f"FROM {c} ch"
    for c, col, p, pcol in schemas.REFERENCES)


def _key_profile_sql(table: str, keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    arr = ", ".join(f"'{c}'" for c in keys)
    return (f"SELECT '{table}' AS table_name, [{arr}] AS key_columns, "
            f"CAST(SUM(r) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys, "
            f"CAST(COUNT(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys, "
            f"CAST(SUM(r) - SUM(v) AS BIGINT) AS extra_exact_rows, "
            f"CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys "
            f"FROM (SELECT {k}, SUM(n) AS r, COUNT(*) AS v FROM "
            f"(SELECT *, COUNT(*) AS n FROM {table} GROUP BY ALL) w GROUP BY {k}) pk")


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    _key_profile_sql(t, k) for t, k in schemas.PRIMARY_KEYS.items())

COERCION_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS filled_default FROM {t}"
    for t in AUDITED_TABLES for c in schemas.numeric_columns(t))
