"""The three pipeline stages: extract to landing, curate, publish marts.

A :class:`Lake` names the folders of one data lake (any URI Spark can open):

    <root>/landing/<table>/        headered CSV part files, all text
    <root>/curated/<table>/        typed, lineage-stamped Parquet
    <root>/presentation/<mart>/    mart Parquet
    <root>/catalog/<database>.db   catalog database folders

Stages communicate only through these folders. Each stage is a loop over
tables whose body is one distributed read and one distributed write; no rows
pass through the Spark driver. Row counts come from metrics observed during the
write itself or from Parquet footers, so no table is read twice to be counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart import schemas
from lakemart.operators.conform import add_lineage, enforce_schema, run_timestamp
from lakemart.plans import marts as mart_plans
from lakemart.sources.catalog import (
    declare_external,
    describe_tables,
    ensure_database,
    qualified,
    register_table,
)
from lakemart.sources.curated import read_parquet, write_mart, write_parquet
from lakemart.sources.jdbc import read_jdbc
from lakemart.sources.landing import empty_landing, read_landing, write_landing
from lakemart.sources.tables import join_path, read_source
from lakemart.sources.workspace import new_run_dir

DEFAULT_SOURCE = "sales_db"


@dataclass(frozen=True)
class Lake:
    root: str
    curated_db: str = "curated"
    presentation_db: str = "presentation"

    def landing_path(self, table: str) -> str:
        return join_path(self.root, "landing", schemas.zone_name(table))

    def curated_path(self, table: str) -> str:
        return join_path(self.root, "curated", schemas.zone_name(table))

    def mart_path(self, mart: str) -> str:
        return join_path(self.root, "presentation", mart)

    def database_path(self, database: str) -> str:
        return join_path(self.root, "catalog", f"{database}.db")


class StageError(RuntimeError):
    """A pipeline stage failed; ``report`` holds the rows of the tables already done."""

    def __init__(self, message: str, report: list[tuple] | None = None):
        super().__init__(message)
        self.report = report or []


class ExtractError(StageError):
    """Some tables could not be landed; every other table was."""

    def __init__(self, failures: dict[str, str], report: list[tuple]):
        self.failures = failures
        super().__init__("extract failed for: " + ", ".join(failures), report)


EXTRACT_REPORT = "table_name string, rows_landed bigint, status string"
CURATE_REPORT = "table_name string, rows_in bigint, rows_out bigint"
PUBLISH_REPORT = "mart_name string, row_count bigint"


def _parquet_rows(spark: SparkSession, path: str) -> int:
    # Parquet row counts are answered from file footers.
    return read_parquet(spark, path).count()


# Extract -------------------------------------------------------------------------------

def extract(spark: SparkSession, lake: Lake, read_table: Callable[[str], DataFrame],
            tables: Sequence[str] = schemas.SOURCE_TABLES, parallel_jobs: int = 4) -> list[tuple]:
    """Land each table as CSV text, replacing the previous snapshot.

    The tables are independent Spark jobs, ``parallel_jobs`` at a time. Every table is
    tried; a failed one's earlier snapshot is emptied, so that it can't be curated, and
    failures are raised together at the end as :class:`ExtractError`. Returns
    (table_name, rows_landed, status).
    """
    failures: dict[str, str] = {}

    def land(table: str) -> tuple:
        name = schemas.zone_name(table)
        try:
            df = read_table(table)
            observed = Observation(f"landed_{name}")
            write_landing(df.observe(observed, F.count(F.lit(1)).alias("rows")),
                          lake.landing_path(table),
                          records_per_file=schemas.LANDING_RECORDS_PER_FILE.get(
                              table, schemas.DEFAULT_RECORDS_PER_FILE))
            return name, int(observed.get["rows"]), "ok"
        except Exception as exc:  # each table is independent; report and go on
            failures[name] = f"{type(exc).__name__}: {str(exc).splitlines()[0][:300]}"
            empty_landing(spark, lake.landing_path(table))
            return name, None, "failed"

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        report = list(pool.map(land, tables))
    if failures:
        raise ExtractError(failures, report)
    return report


def source_reader(spark: SparkSession, source_dir: str) -> Callable[[str], DataFrame]:
    """Read source tables from a folder of Parquet snapshots."""
    return lambda table: read_source(spark, source_dir, table)


def jdbc_source_reader(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                       splits: dict[str, tuple[str, int, int, int]] | None = None,
                       source_names: dict[str, str] | None = None) -> Callable[[str], DataFrame]:
    """Read source tables from a database over JDBC.

    ``splits`` maps a table to (numeric column, lower bound, upper bound,
    partitions) for parallel range reads; other tables are read by one task.
    ``source_names`` maps a table to its name in the database (for example
    ``order_headers`` to ``orders``).
    """
    splits = splits or {}
    names = source_names or {}

    def read(table: str) -> DataFrame:
        column, lower, upper, parts = splits.get(table, (None, None, None, None))
        return read_jdbc(spark, url, names.get(table, table), partition_column=column,
                         lower_bound=lower, upper_bound=upper, num_partitions=parts,
                         properties=properties)
    return read


# Curate --------------------------------------------------------------------------------

def curate_table(spark: SparkSession, lake: Lake, table: str, *, source: str = DEFAULT_SOURCE,
                 ingest_ts: datetime | None = None, mode: str = "overwrite",
                 partition_by: Sequence[str] = (), register: bool = True,
                 numeric_fill: bool = True, null_text: str | None = None,
                 date_formats: Sequence[str] = ()) -> tuple:
    """Type one landed table by the registry, stamp lineage, write it and register it."""
    landed = read_landing(spark, lake.landing_path(table))
    rows_in, rows_out = Observation(f"in_{table}"), Observation(f"out_{table}")
    typed = enforce_schema(landed.observe(rows_in, F.count(F.lit(1)).alias("n")),
                           schemas.REGISTRY[table], table=table, numeric_fill=numeric_fill,
                           null_text=null_text, date_formats=date_formats)
    stamped = add_lineage(typed, source, ingest_ts).observe(rows_out, F.count(F.lit(1)).alias("n"))
    path = lake.curated_path(table)
    write_parquet(stamped, path, mode=mode, partition_by=partition_by)
    if register:
        ensure_database(spark, lake.curated_db, lake.database_path(lake.curated_db))
        register_table(spark, lake.curated_db, schemas.zone_name(table), path, stamped.schema,
                       append=mode == "append")
    return (schemas.zone_name(table), int(rows_in.get["n"]), int(rows_out.get["n"]))


def curate(spark: SparkSession, lake: Lake, tables: Sequence[str] = schemas.SOURCE_TABLES, *,
           source: str = DEFAULT_SOURCE, ingest_ts: datetime | None = None,
           mode: str = "overwrite", **options) -> list[tuple]:
    """Curate each landed table; one ingestion time for the whole run; stop at the first failure.

    With ``mode='overwrite'`` (the default) a rerun replaces each table, so a
    run that stopped partway is repaired by running again. ``mode='append'``
    keeps earlier snapshots beside the new one, told apart by ``ingest_ts``.
    """
    ts = ingest_ts if ingest_ts is not None else run_timestamp()
    report: list[tuple] = []
    for table in tables:
        try:
            report.append(curate_table(spark, lake, table, source=source, ingest_ts=ts,
                                       mode=mode, **options))
        except Exception as exc:
            raise StageError(f"curate stopped at {table}: {exc}", report) from exc
    return report


# Publish -------------------------------------------------------------------------------

def build_marts(curated: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """The five marts from curated tables (``curated(name)`` opens a source table)."""
    payments = curated("payments")
    return {
        "sales_by_country": mart_plans.sales_by_country(payments, curated("customers")),
        "monthly_revenue": mart_plans.monthly_revenue(payments),
        "clv": mart_plans.clv(payments),
        "product_perf": mart_plans.product_perf(curated("orderdetails"), curated("products")),
        "order_fulfillment": mart_plans.order_fulfillment(curated("order_headers")),
    }


def declare_marts(spark: SparkSession, lake: Lake, names: Sequence[str] = schemas.MARTS) -> None:
    """Create the presentation database if absent and declare each mart over its folder."""
    ensure_database(spark, lake.presentation_db, lake.database_path(lake.presentation_db))
    for name in names:
        declare_external(spark, lake.presentation_db, name, schemas.MART_COLUMNS[name],
                         lake.mart_path(name))


def latest_snapshot(curated: DataFrame, ingest_ts: datetime | None = None) -> DataFrame:
    """The rows of one curation run (tables curated in append mode keep several runs).

    With ``ingest_ts`` given, that run; otherwise the latest, found with one
    small aggregate. Filtering on ``ingest_ts`` lets the Parquet reader skip
    row groups of other runs by their statistics.
    """
    ts = ingest_ts if ingest_ts is not None else curated.agg(F.max("ingest_ts")).first()[0]
    if ts is None:
        return curated
    return curated.where(F.col("ingest_ts") == F.lit(ts).cast("timestamp"))


def publish(spark: SparkSession, lake: Lake, names: Sequence[str] = schemas.MARTS,
            ingest_ts: datetime | None = None, parallel_jobs: int = 5) -> list[tuple]:
    """Build the marts from one curated snapshot (the latest unless ``ingest_ts`` names a run),
    overwrite each mart folder and declare the SQL tables."""
    built = build_marts(
        lambda t: latest_snapshot(read_parquet(spark, lake.curated_path(t), merge_schema=True),
                                  ingest_ts))

    def write(name: str) -> tuple:
        write_mart(built[name], lake.mart_path(name))
        return (name, _parquet_rows(spark, lake.mart_path(name)))

    # The marts are independent jobs; submitting them together keeps executors busy.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_jobs, len(names)))) as pool:
        futures = [pool.submit(write, name) for name in names]
    report, failed = [], []
    for name, future in zip(names, futures):
        try:
            report.append(future.result())
        except Exception as exc:
            failed.append(f"{name}: {exc}")
    if failed:
        raise StageError("publish failed for " + "; ".join(failed), report)
    declare_marts(spark, lake, names)
    return report


def mart_totals(spark: SparkSession, lake: Lake, names: Sequence[str] = schemas.MARTS) -> DataFrame:
    """Row count and measure total of each declared mart, through SQL."""
    # Money measures are summed as exact cents, so the totals do not depend on row order.
    parts = [
        f"SELECT '{name}' AS mart_name, COUNT(*) AS row_count, "
        f"CAST(SUM(CAST({schemas.MART_MEASURES[name]} AS DECIMAL(38,2))) AS DOUBLE) AS measure_total "
        f"FROM {qualified(lake.presentation_db, name)}"
        for name in names
    ]
    return spark.sql(" UNION ALL ".join(parts))


def refresh(spark: SparkSession, lake: Lake, read_table: Callable[[str], DataFrame], *,
            source: str = DEFAULT_SOURCE, ingest_ts: datetime | None = None) -> DataFrame:
    """Extract, curate and publish in order; a stage starts only if the previous succeeded."""
    ts = ingest_ts if ingest_ts is not None else run_timestamp()
    stages = (
        ("extract", lambda: extract(spark, lake, read_table)),
        ("curate", lambda: curate(spark, lake, source=source, ingest_ts=ts)),
        ("publish", lambda: publish(spark, lake, ingest_ts=ts)),
    )
    for stage, run in stages:
        try:
            run()
        except Exception as exc:
            raise StageError(f"{stage} failed; later stages skipped: {exc}") from exc
    return mart_totals(spark, lake)


# Jobs over a folder of source snapshots -------------------------------------------------

def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def run_extract_to_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the eight source tables into a fresh lake; one report row per table."""
    lake = Lake(new_run_dir(spark, "extract"))
    return _report(spark, extract(spark, lake, source_reader(spark, source_dir)), EXTRACT_REPORT)


def run_curate_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, then curate the eight tables; one report row per table."""
    lake = Lake(new_run_dir(spark, "curate"))
    extract(spark, lake, source_reader(spark, source_dir))
    return _report(spark, curate(spark, lake), CURATE_REPORT)


def run_publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, curate, then publish and declare the five marts; one row per mart."""
    lake = Lake(new_run_dir(spark, "publish"))
    extract(spark, lake, source_reader(spark, source_dir))
    curate(spark, lake)
    return _report(spark, publish(spark, lake), PUBLISH_REPORT)


def run_end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole refresh from source snapshots to declared marts; totals per mart."""
    lake = Lake(new_run_dir(spark, "refresh"))
    return refresh(spark, lake, source_reader(spark, source_dir))


def run_curated_append_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate the same landing twice in append mode; both snapshots are kept."""
    lake = Lake(new_run_dir(spark, "append"))
    extract(spark, lake, source_reader(spark, source_dir))
    first = run_timestamp()
    curate(spark, lake, mode="append", ingest_ts=first)
    curate(spark, lake, mode="append", ingest_ts=first + timedelta(seconds=1))
    return snapshot_counts(spark, lake)


def snapshot_counts(spark: SparkSession, lake: Lake,
                    tables: Sequence[str] = schemas.SOURCE_TABLES) -> DataFrame:
    """Per curated table: total rows, distinct ingestion times, and rows per ingestion time."""
    parts = []
    for table in tables:
        per_run = (read_parquet(spark, lake.curated_path(table)).groupBy("ingest_ts")
                   .agg(F.count(F.lit(1)).alias("n")))
        parts.append(per_run.agg(
            F.lit(schemas.zone_name(table)).alias("table_name"),
            F.sum("n").cast("bigint").alias("rows_total"),
            F.count(F.lit(1)).cast("bigint").alias("runs_seen"),
            F.when(F.min("n") == F.max("n"), F.min("n")).cast("bigint").alias("rows_per_run"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curated_table(spark: SparkSession, source_dir: str, table: str,
                  ingest_ts: datetime | None = None, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Land and curate one table into a fresh lake and return the curated rows."""
    lake = Lake(new_run_dir(spark, f"curated-{schemas.zone_name(table)}"))
    extract(spark, lake, source_reader(spark, source_dir), [table])
    curate(spark, lake, [table], source=source, ingest_ts=ingest_ts)
    return spark.table(qualified(lake.curated_db, schemas.zone_name(table)))


def run_curated_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_table(spark, source_dir, "customers")


def run_curated_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_table(spark, source_dir, "employees")


def run_curated_offices(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_table(spark, source_dir, "offices")


def run_curated_productlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_table(spark, source_dir, "productlines")


def run_curated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_table(spark, source_dir, "products")


def run_curated_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_table(spark, source_dir, "order_headers")


def run_curated_orderdetails(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_table(spark, source_dir, "orderdetails")


def run_curated_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_table(spark, source_dir, "payments")


def run_curated_parquet_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate payments, then open the curated folder by path with the schema in its files."""
    lake = Lake(new_run_dir(spark, "parquet-read"))
    extract(spark, lake, source_reader(spark, source_dir), ["payments"])
    curate(spark, lake, ["payments"])
    return read_parquet(spark, lake.curated_path("payments"))


def run_curated_parquet_write(spark: SparkSession, source_dir: str,
                              partition_by: Sequence[str] = ("status",)) -> DataFrame:
    """Write curated orders split into one folder per status, and read the folder back."""
    lake = Lake(new_run_dir(spark, "parquet-write"))
    extract(spark, lake, source_reader(spark, source_dir), ["order_headers"])
    curate(spark, lake, ["order_headers"], partition_by=partition_by, register=False)
    written = schemas.REGISTRY["order_headers"].fields + schemas.LINEAGE.fields
    keys = list(partition_by)
    schema = T.StructType([f for f in written if f.name not in keys]
                          + [f for f in written if f.name in keys])
    # The schema is given so partition values are read back as text, never re-typed.
    return spark.read.schema(schema).parquet(lake.curated_path("order_headers"))


def run_landing_csv_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land order headers as CSV and read the folder back as text."""
    lake = Lake(new_run_dir(spark, "landing-write"))
    extract(spark, lake, source_reader(spark, source_dir), ["order_headers"])
    return read_landing(spark, lake.landing_path("order_headers"))


def run_landing_csv_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land products as CSV and read it back with every column as text."""
    lake = Lake(new_run_dir(spark, "landing-read"))
    extract(spark, lake, source_reader(spark, source_dir), ["products"])
    return read_landing(spark, lake.landing_path("products"))


def run_catalog_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate the eight tables and list the registered columns of each."""
    lake = Lake(new_run_dir(spark, "catalog"))
    extract(spark, lake, source_reader(spark, source_dir))
    curate(spark, lake)
    names = [schemas.zone_name(t) for t in schemas.SOURCE_TABLES]
    return describe_tables(spark, lake.curated_db, names)


def run_external_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the marts and list each declared table's columns with its row count via SQL."""
    lake = Lake(new_run_dir(spark, "external"))
    extract(spark, lake, source_reader(spark, source_dir))
    curate(spark, lake)
    publish(spark, lake)
    columns = describe_tables(spark, lake.presentation_db, list(schemas.MARTS))
    counts = mart_totals(spark, lake).select(F.col("mart_name").alias("table_name"), "row_count")
    return columns.join(counts, "table_name")


# An example of analyst SQL over the declared marts: each country's share of all payments.
COUNTRY_SHARE_QUERY = """
SELECT country, total_sales,
       total_sales / SUM(total_sales) OVER () AS share_of_sales
FROM {db}.sales_by_country
"""


def run_presentation_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the lake and answer an analyst question with SQL over the presentation tables."""
    lake = Lake(new_run_dir(spark, "presentation"))
    refresh(spark, lake, source_reader(spark, source_dir))
    return spark.sql(COUNTRY_SHARE_QUERY.format(db=f"`{lake.presentation_db}`"))


def run_add_lineage(spark: SparkSession, source_dir: str, source: str = DEFAULT_SOURCE,
                    ingest_ts: datetime | None = None) -> DataFrame:
    """Order headers with ``ingest_ts`` and ``source`` appended to every row."""
    return add_lineage(read_source(spark, source_dir, "order_headers"), source, ingest_ts)


# Expected-result SQL (DuckDB dialect) over the source tables ------------------------------------

_TABLE_ROWS = " UNION ALL ".join(
    f"SELECT '{schemas.zone_name(t)}' AS table_name, CAST(COUNT(*) AS BIGINT) AS n FROM {t}"
    for t in schemas.SOURCE_TABLES)

# Rows landed per table by a full extract.
EXTRACT_TO_LANDING_SQL = f"SELECT table_name, n AS rows_landed, 'ok' AS status FROM ({_TABLE_ROWS})"

# Rows read and written per table by a full curate run.
CURATE_LANDING_SQL = f"SELECT table_name, n AS rows_in, n AS rows_out FROM ({_TABLE_ROWS})"

# Two appended curate runs: twice the rows, two ingestion times, the rows of one run each.
CURATED_APPEND_MODE_SQL = (
    f"SELECT table_name, 2 * n AS rows_total, CAST(2 AS BIGINT) AS runs_seen, n AS rows_per_run "
    f"FROM ({_TABLE_ROWS})")

_MART_SQL = {
    "sales_by_country": mart_plans.SALES_BY_COUNTRY_SQL,
    "monthly_revenue": mart_plans.MONTHLY_REVENUE_SQL,
    "clv": mart_plans.CLV_SQL,
    "product_perf": mart_plans.PRODUCT_PERF_SQL,
    "order_fulfillment": mart_plans.ORDER_FULFILLMENT_SQL,
}

# Rows of each published mart.
PUBLISH_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS mart_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})"
    for m, sql in _MART_SQL.items())

# Rows and measure total of each mart after a full refresh.
END_TO_END_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS mart_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(SUM(CAST({schemas.MART_MEASURES[m]} AS DECIMAL(38,2))) AS DOUBLE) AS measure_total "
    f"FROM ({sql})"
    for m, sql in _MART_SQL.items())


def _values(rows: list[tuple]) -> str:
    def lit(v):
        return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"
    return ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)


# Columns registered for each curated table: registry columns, then the lineage columns.
CATALOG_REGISTER_SQL = (
    "SELECT table_name, column_name, data_type, CAST(position AS INTEGER) AS position FROM (VALUES "
    + _values([(schemas.zone_name(t), f.name, f.dataType.simpleString(), i)
               for t in schemas.SOURCE_TABLES
               for i, f in enumerate(schemas.REGISTRY[t].fields + schemas.LINEAGE.fields, 1)])
    + ") AS v(table_name, column_name, data_type, position)")

# Declared columns of each mart table, with the mart's row count.
EXTERNAL_TABLE_SQL = (
    "SELECT c.table_name, c.column_name, c.data_type, CAST(c.position AS INTEGER) AS position, "
    "r.row_count FROM (VALUES "
    + _values([(m, f.name, f.dataType.simpleString(), i)
               for m in schemas.MARTS for i, f in enumerate(schemas.MART_COLUMNS[m].fields, 1)])
    + ") AS c(table_name, column_name, data_type, position) JOIN ("
    + PUBLISH_MARTS_SQL + ") AS r ON r.mart_name = c.table_name")

# Order headers landed as text and read back.
LANDING_CSV_WRITE_SQL = """
SELECT CAST(orderNumber AS VARCHAR) AS orderNumber, CAST(orderDate AS VARCHAR) AS orderDate,
       CAST(requiredDate AS VARCHAR) AS requiredDate, CAST(shippedDate AS VARCHAR) AS shippedDate,
       status, comments, CAST(customerNumber AS VARCHAR) AS customerNumber
FROM order_headers
"""

# Products landed as text and read back.
LANDING_CSV_READ_SQL = """
SELECT productCode, productName, productLine, productScale, productVendor, productDescription,
       CAST(quantityInStock AS VARCHAR) AS quantityInStock, CAST(buyPrice AS VARCHAR) AS buyPrice,
       CAST(MSRP AS VARCHAR) AS MSRP
FROM products
"""
