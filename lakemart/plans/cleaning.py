"""Clean copies of the source tables, with every refused row set aside.

Each table is one folder, split by what became of its rows: ``row_state=clean`` is the
clean copy, ``row_state=quarantine-conflicts`` and ``row_state=quarantine-orphans`` hold the refused
rows as they came. So a table is read, checked and written once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart import schemas
from lakemart.plans.stages import source_reader
from lakemart.sources.curated import write_parquet
from lakemart.sources.tables import join_path
from lakemart.sources.workspace import new_run_dir

CLEAN, CONFLICTS, ORPHANS = "clean", "quarantine-conflicts", "quarantine-orphans"
#: Tables in the order in which they are cleaned: those that others refer to come first.
TABLES = ("productlines", "offices", "products", "employees", "customers", "order_headers", "orderdetails", "payments")
#: Tables whose keys may come with rows that disagree. An order may list a product on several lines, so its lines stay.
ONE_ROW_PER_KEY = ("customers", "payments")
#: References that a row can do without.
OPTIONAL = (("employees", "reportsTo"), ("customers", "salesRepEmployeeNumber"))


def keep_one_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark the row to keep of each key as clean in ``row_state``, its others as conflicts.

    The row with the most values filled in stays, then the one with the greatest values: of payments,
    the latest. ``rows`` holds no row twice. A row that lacks part of its key conflicts with none.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    filled = sum(F.col(f"`{c}`").isNotNull().cast("int") for c in rows.columns)
    best = rows.groupBy(*keys).agg(F.max(F.struct(filled.alias("filled"), whole.alias("row"))).alias("_best"))
    kept = F.coalesce(whole == F.col("_best.row"), F.lit(True))
    return rows.join(best, list(keys), "left").select(*rows.columns, F.when(kept, CLEAN).otherwise(CONFLICTS).alias("row_state"))


def check_reference(rows: DataFrame, column: str, parents: DataFrame, parent_column: str, optional: bool) -> DataFrame:
    """Mark clean rows that name no row of ``parents`` as orphans, or blank the reference if it is optional."""
    keys = parents.select(F.col(f"`{parent_column}`").alias("_parent")).distinct()
    lost = (F.col("row_state") == CLEAN) & F.col(f"`{column}`").isNotNull() & F.col("_parent").isNull()
    joined = rows.join(keys, F.col(f"`{column}`") == F.col("_parent"), "left")
    if optional:
        return joined.withColumn(column, F.when(~lost, F.col(f"`{column}`"))).select(*rows.columns)
    return joined.withColumn("row_state", F.when(lost, ORPHANS).otherwise(F.col("row_state"))).select(*rows.columns)


def clean_zone(spark: SparkSession, table: Callable[[str], DataFrame], root: str) -> DataFrame:
    """Clean all source tables into folders under ``root``; one row per table tells how many rows went where.

    Rows equal in every column are kept once, then one row of each customer and payment. A row whose
    reference names no clean row is refused, and with it all that refers to it; sales reps and managers
    who are missing become NULL instead. A reference that is NULL names nothing that could be missing.
    """
    clean: dict[str, DataFrame] = {}
    report = []
    for name in TABLES:
        source = table(name)
        rows = source.distinct()
        rows = keep_one_per_key(rows, schemas.PRIMARY_KEYS[name]) if name in ONE_ROW_PER_KEY else rows.withColumn("row_state", F.lit(CLEAN))
        references = [r for r in schemas.REFERENCES if r[0] == name]
        for _, column, parent, parent_column in sorted(references, key=lambda r: r[:2] in OPTIONAL):
            # A table that refers to itself has its other references checked by then.
            parents = rows.where(F.col("row_state") == CLEAN) if parent == name else clean[parent]
            rows = check_reference(rows, column, parents, parent_column, (name, column) in OPTIONAL)
        folder = join_path(root, name)
        write_parquet(rows, folder, partition_by=["row_state"])
        written = spark.read.schema(rows.schema).parquet(folder)
        clean[name] = written.where(F.col("row_state") == CLEAN).drop("row_state")
        n = {r["row_state"]: r["count"] for r in written.groupBy("row_state").count().collect()}  # three at most
        rows_in = source.count()
        report.append((name, rows_in, rows_in - sum(n.values()), n.get(CONFLICTS, 0), n.get(ORPHANS, 0), n.get(CLEAN, 0)))
    return spark.createDataFrame(
        report, "table_name string, rows_in bigint, repeats bigint, conflicts bigint, orphans bigint, rows_clean bigint")


def run_clean_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_zone(spark, source_reader(spark, source_dir), new_run_dir(spark, "clean-zone"))


CLEAN_ZONE_SQL = """
WITH offices_in AS (SELECT DISTINCT * FROM offices), lines_in AS (SELECT DISTINCT * FROM productlines),
products_in AS (SELECT DISTINCT * FROM products),
products_ok AS (SELECT * FROM products_in WHERE productLine IS NULL OR productLine IN (SELECT productLine FROM lines_in)),
employees_in AS (SELECT DISTINCT * FROM employees),
employees_ok AS (SELECT * FROM employees_in WHERE officeCode IN (SELECT officeCode FROM offices_in)),
customers_in AS (SELECT DISTINCT * FROM customers), customers_ok AS (SELECT DISTINCT customerNumber FROM customers),
orders_in AS (SELECT DISTINCT * FROM order_headers),
orders_ok AS (SELECT * FROM orders_in WHERE customerNumber IN (SELECT customerNumber FROM customers_ok)),
details_in AS (SELECT DISTINCT * FROM orderdetails),
details_ok AS (SELECT * FROM details_in WHERE orderNumber IN (SELECT orderNumber FROM orders_ok)
               AND productCode IN (SELECT productCode FROM products_ok)),
payments_in AS (SELECT DISTINCT * FROM payments), payments_one AS (SELECT DISTINCT customerNumber, checkNumber FROM payments),
payments_ok AS (SELECT * FROM payments_one WHERE customerNumber IN (SELECT customerNumber FROM customers_ok)),
counts(table_name, rows_in, whole, single, rows_clean) AS (
    SELECT 'productlines', (SELECT COUNT(*) FROM productlines), (SELECT COUNT(*) FROM lines_in), (SELECT COUNT(*) FROM lines_in), (SELECT COUNT(*) FROM lines_in)
    UNION ALL SELECT 'offices', (SELECT COUNT(*) FROM offices), (SELECT COUNT(*) FROM offices_in), (SELECT COUNT(*) FROM offices_in), (SELECT COUNT(*) FROM offices_in)
    UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM products_in), (SELECT COUNT(*) FROM products_in), (SELECT COUNT(*) FROM products_ok)
    UNION ALL SELECT 'employees', (SELECT COUNT(*) FROM employees), (SELECT COUNT(*) FROM employees_in), (SELECT COUNT(*) FROM employees_in), (SELECT COUNT(*) FROM employees_ok)
    UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM customers), (SELECT COUNT(*) FROM customers_in), (SELECT COUNT(*) FROM customers_ok), (SELECT COUNT(*) FROM customers_ok)
    UNION ALL SELECT 'order_headers', (SELECT COUNT(*) FROM order_headers), (SELECT COUNT(*) FROM orders_in), (SELECT COUNT(*) FROM orders_in), (SELECT COUNT(*) FROM orders_ok)
    UNION ALL SELECT 'orderdetails', (SELECT COUNT(*) FROM orderdetails), (SELECT COUNT(*) FROM details_in), (SELECT COUNT(*) FROM details_in), (SELECT COUNT(*) FROM details_ok)
    UNION ALL SELECT 'payments', (SELECT COUNT(*) FROM payments), (SELECT COUNT(*) FROM payments_in), (SELECT COUNT(*) FROM payments_one), (SELECT COUNT(*) FROM payments_ok))
SELECT table_name, rows_in, rows_in - whole AS repeats, whole - single AS conflicts, single - rows_clean AS orphans, rows_clean FROM counts
"""
