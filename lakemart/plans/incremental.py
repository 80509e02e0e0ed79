"""Marts kept up to date from changed rows, with the same result as a rebuild.

Two snapshots of a table differ by rows that were added or removed, each a number of
times. Totals are sums, so such signed rows can be added to them. A maintained mart also knows how many
source rows are behind each of its rows: one with none left goes, while one that sums to
zero stays. Changes taken with the opposite sign lead back to the earlier marts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart import schemas
from lakemart.functions.measures import days_between, line_revenue, money, month_bucket
from lakemart.plans.stages import Lake, declare_marts
from lakemart.sources.curated import read_parquet, write_mart, write_parquet
from lakemart.sources.tables import join_path
from lakemart.sources.workspace import cut_lineage

#: The columns of each source table that the marts read.
COLUMNS = {
    "customers": ("customerNumber", "country"),
    "payments": ("customerNumber", "paymentDate", "amount"),
    "products": ("productCode", "productName"),
    "orderdetails": ("productCode", "quantityOrdered", "priceEach"),
    "order_headers": tuple(x for x in schemas.MART_COLUMNS["order_fulfillment"].fieldNames() if x != "fulfillment_days"),
}
#: Key columns of each maintained table. ``product_sales`` holds the lines' totals before they meet the products.
KEYS = {
    "sales_by_country": ("country",),
    "monthly_revenue": ("year_month",),
    "clv": ("customerNumber",),
    "product_sales": ("productCode",),
    "product_perf": ("productCode", "productName"),
    "order_fulfillment": tuple(schemas.MART_COLUMNS["order_fulfillment"].fieldNames()),
}
TOTAL = "decimal(38,2)"


def signed_difference(before: DataFrame | None, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows in which two snapshots differ, with ``_rows``: how many more there are after than before."""
    rows = after.select(*columns, F.lit(1).cast("bigint").alias("_rows"))
    if before is None:  # all rows are new
        return rows
    rows = rows.unionByName(before.select(*columns, F.lit(-1).cast("bigint").alias("_rows")))
    return rows.groupBy(*columns).agg(F.sum("_rows").alias("_rows")).where("_rows <> 0")


def _totals(changes: DataFrame, keys: Sequence[str | Column], value: Column) -> DataFrame:
    """Signed changes summed by key: ``_total`` and ``_rows``."""
    return changes.groupBy(*keys).agg(F.sum(value * F.col("_rows")).cast(TOTAL).alias("_total"), F.sum("_rows").alias("_rows"))


def _joined_change(totals: DataFrame, earlier: DataFrame, now: DataFrame, moved: DataFrame, key: str, keys: Sequence[str]) -> DataFrame:
    """How a join of totals with a dimension changes.

    New and lost totals meet the dimension as it is now, and the earlier totals meet the
    rows by which the dimension changed.
    """
    counted = now.groupBy(*now.columns).agg(F.count(F.lit(1)).alias("_times"))
    parts = totals.join(counted, key).unionByName(earlier.join(moved.withColumnRenamed("_rows", "_times"), key))
    return parts.groupBy(*keys).agg(F.sum(F.col("_total") * F.col("_times")).cast(TOTAL).alias("_total"),
                                    F.sum(F.col("_rows") * F.col("_times")).alias("_rows"))


def mart_changes(changes: Mapping[str, DataFrame], earlier: Mapping[str, DataFrame], now: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """What to add to each maintained table, given the source tables' signed differences.

    ``earlier`` holds the maintained tables and ``now`` the current ``customers`` and ``products``.
    """
    paid = cut_lineage(_totals(changes["payments"], ["customerNumber"], money("amount")))
    sold = cut_lineage(_totals(changes["orderdetails"], ["productCode"], line_revenue("quantityOrdered", "priceEach")))
    orders = changes["order_headers"].withColumn("fulfillment_days", days_between("shippedDate", "orderDate"))
    return {
        "sales_by_country": _joined_change(paid, earlier["clv"], now["customers"].select(*COLUMNS["customers"]), changes["customers"],
                                           "customerNumber", KEYS["sales_by_country"]),
        "monthly_revenue": _totals(changes["payments"], [month_bucket("paymentDate").alias("year_month")], money("amount")),
        "clv": paid,
        "product_sales": sold,
        "product_perf": _joined_change(sold, earlier["product_sales"], now["products"].select(*COLUMNS["products"]), changes["products"],
                                       "productCode", KEYS["product_perf"]),
        "order_fulfillment": orders.select(*KEYS["order_fulfillment"], F.lit(0).cast(TOTAL).alias("_total"), "_rows"),
    }


def add_changes(tables: Mapping[str, DataFrame], changes: Mapping[str, DataFrame], sign: int = 1) -> dict[str, DataFrame]:
    """The maintained tables after the changes, or before them with ``sign`` -1."""
    def added(name: str) -> DataFrame:
        signed = changes[name].select(*KEYS[name], (F.col("_total") * sign).cast(TOTAL).alias("_total"), (F.col("_rows") * sign).alias("_rows"))
        return (tables[name].unionByName(signed).groupBy(*KEYS[name])
                .agg(F.sum("_total").cast(TOTAL).alias("_total"), F.sum("_rows").alias("_rows")).where("_rows <> 0"))
    return {name: added(name) for name in KEYS}


def nothing(now: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Maintained tables before any source row is known; the first build adds all rows to them."""
    types = {"sales_by_country": now["customers"], "clv": now["payments"], "product_sales": now["products"], "product_perf": now["products"]}
    empty = {name: source.select(*KEYS[name]) for name, source in types.items()}
    empty["monthly_revenue"] = now["payments"].select(month_bucket("paymentDate").alias("year_month"))
    empty["order_fulfillment"] = now["order_headers"].withColumn("fulfillment_days", days_between("shippedDate", "orderDate")).select(*KEYS["order_fulfillment"])
    return {name: x.select("*", F.lit(0).cast(TOTAL).alias("_total"), F.lit(0).cast("bigint").alias("_rows")).limit(0) for name, x in empty.items()}


def update(tables: Mapping[str, DataFrame], before: Mapping[str, DataFrame] | None, now: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Bring maintained tables from one state of the source tables to the next; also return the changes made to them."""
    moved = {name: signed_difference(before and before[name], now[name], columns) for name, columns in COLUMNS.items()}
    if before is not None:
        moved["payments"] = cut_lineage(moved["payments"])  # two marts read them; the others are read once
    changes = mart_changes(moved, tables, now)
    return add_changes(tables, changes), changes


def published(name: str, table: DataFrame) -> DataFrame:
    """A mart as its readers know it, from the maintained table."""
    columns = schemas.MART_COLUMNS[name].fieldNames()
    if name == "order_fulfillment":  # one row for each order row
        return table.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int")))).select(*columns)
    return table.select(*KEYS[name], F.col("_total").cast("double").alias(schemas.MART_MEASURES[name]))


def save(tables: Mapping[str, DataFrame], lake: Lake, version: int) -> dict[str, DataFrame]:
    """Write a version of the maintained tables, then the marts for their readers; return the tables as written."""
    kept = {}
    for name, table in tables.items():
        path = join_path(lake.root, "maintained", name, f"version-{version}")
        write_parquet(table, path)
        kept[name] = read_parquet(table.sparkSession, path)
        if name in schemas.MART_COLUMNS:
            write_mart(published(name, kept[name]), lake.mart_path(name))
    declare_marts(next(iter(kept.values())).sparkSession, lake)
    return kept
