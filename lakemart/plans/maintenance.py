"""Maintained tables: deduplicated payments, payment upserts, order snapshots, customer history.

Each maintained table is a catalog entry over copy-on-write versions (see
:mod:`lakemart.sources.versions`); every merge reads the current version,
computes the new content with DataFrame joins and writes it as the next
version.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.merge import apply_snapshot, dedup_by_key, history_apply, upsert
from lakemart.sources.curated import read_parquet
from lakemart.sources.tables import join_path, read_source
from lakemart.sources.versions import commit_version, current_version
from lakemart.sources.workspace import new_run_dir

PAYMENT_KEYS = ("customerNumber", "checkNumber")
PAYMENT_COLUMNS = ("customerNumber", "checkNumber", "paymentDate", "amount")
ORDER_KEYS = ("orderNumber",)
CUSTOMER_KEYS = ("customerNumber",)


def payment_preference():
    """Among rows of one payment key, keep the latest dated one, then the largest amount."""
    return [F.col("paymentDate").isNotNull(), F.col("paymentDate"), F.col("amount")]


@dataclass(frozen=True)
class MaintainedTable:
    root: str
    database: str
    name: str

    @property
    def catalog_location(self) -> str:
        return join_path(self.root, "catalog", f"{self.database}.db")

    @property
    def versions_root(self) -> str:
        return join_path(self.root, "tables", self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return current_version(spark, self.database, self.name)

    def commit(self, spark: SparkSession, df: DataFrame) -> DataFrame:
        path = commit_version(spark, df, self.versions_root, self.database, self.name,
                              self.catalog_location)
        return read_parquet(spark, path)


def payments_dedup(payments: DataFrame) -> DataFrame:
    """One row per payment key with rows_seen and conflict."""
    return dedup_by_key(payments.select(*PAYMENT_COLUMNS), PAYMENT_KEYS, payment_preference())


def upsert_payments(spark: SparkSession, table: MaintainedTable, batch: DataFrame) -> DataFrame:
    """Merge a batch of new and corrected payments into the table by payment key."""
    merged = upsert(table.read(spark), batch.select(*PAYMENT_COLUMNS), PAYMENT_KEYS,
                    payment_preference())
    return table.commit(spark, merged)


def start_payments_table(spark: SparkSession, table: MaintainedTable,
                         payments: DataFrame) -> DataFrame:
    """First version of a maintained payments table: the deduplicated rows."""
    first = payments_dedup(payments).select(*PAYMENT_COLUMNS).withColumn("from_batch", F.lit(False))
    return table.commit(spark, first)


def apply_orders_snapshot(spark: SparkSession, table: MaintainedTable,
                          later: DataFrame) -> DataFrame:
    """Apply a later orders snapshot: update changed orders, insert new ones, delete none."""
    current = table.read(spark)
    merged = apply_snapshot(current.select(*later.columns), later, ORDER_KEYS)
    return table.commit(spark, merged)


def record_customer_history(spark: SparkSession, table: MaintainedTable, snapshot: DataFrame,
                            as_of: dt.date, first: bool = False) -> DataFrame:
    """Fold a customers snapshot into the dated version history."""
    tracked = [c for c in snapshot.columns if c not in CUSTOMER_KEYS]
    history = None if first else table.read(spark)
    return table.commit(spark, history_apply(history, snapshot, CUSTOMER_KEYS, tracked, as_of))


def run_payments_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate payments by key and write the result as a maintained table."""
    table = MaintainedTable(new_run_dir(spark, "payments-dedup"), "maintained", "payments_dedup")
    return table.commit(spark, payments_dedup(read_source(spark, source_dir, "payments")))


_PICK = """(SELECT customerNumber, checkNumber, paymentDate, amount FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customerNumber, checkNumber
                                 ORDER BY paymentDate DESC NULLS LAST, amount DESC) AS rn
    FROM {rows}) WHERE rn = 1)"""

PAYMENTS_DEDUP_SQL = """
WITH k AS (SELECT customerNumber, checkNumber, CAST(COUNT(*) AS BIGINT) AS rows_seen,
                  COUNT(DISTINCT (paymentDate, amount)) > 1
                    OR (COUNT(*) FILTER (WHERE paymentDate IS NULL) > 0
                        AND COUNT(*) FILTER (WHERE paymentDate IS NOT NULL) > 0) AS conflict
           FROM payments GROUP BY customerNumber, checkNumber),
pick AS """ + _PICK.format(rows="payments") + """
SELECT k.customerNumber, k.checkNumber, p.paymentDate, p.amount, k.rows_seen, k.conflict
FROM k JOIN pick p ON k.customerNumber = p.customerNumber AND k.checkNumber = p.checkNumber
"""
