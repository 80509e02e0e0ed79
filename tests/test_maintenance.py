"""Key-based merges on hand-built rows: dedup, upsert, snapshot apply, dated history."""

import datetime as dt
from decimal import Decimal


from lakemart.operators.merge import apply_snapshot, history_apply
from lakemart.plans import maintenance
from lakemart.sources.workspace import new_run_dir

D = dt.date
PAY = "customerNumber bigint, checkNumber string, paymentDate date, amount decimal(10,2)"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dedup_flags_conflicts_and_prefers_latest(spark):
    # made-up payments: exact repeats, a key with disagreeing rows, an undated row
    df = spark.createDataFrame([
        (1, "A", D(2024, 1, 1), Decimal("5.00")), (1, "A", D(2024, 1, 1), Decimal("5.00")),
        (1, "B", D(2024, 1, 1), Decimal("5.00")), (1, "B", D(2024, 2, 1), Decimal("4.00")),
        (1, "B", None, Decimal("9.00")), (2, "A", None, Decimal("1.00"))], PAY)
    got = _rows(maintenance.payments_dedup(df), "customerNumber", "checkNumber", "paymentDate",
                "amount", "rows_seen", "conflict")
    assert got == [(1, "A", D(2024, 1, 1), Decimal("5.00"), 2, False),
                   (1, "B", D(2024, 2, 1), Decimal("4.00"), 3, True),
                   (2, "A", None, Decimal("1.00"), 1, False)]


def test_upsert_replaces_batch_keys_and_reruns_cleanly(spark):
    table = maintenance.MaintainedTable(new_run_dir(spark, "upsert"), "maintained_test", "payments")
    old = spark.createDataFrame([(1, "A", D(2023, 1, 1), Decimal("5.00")),
                                 (2, "B", D(2023, 5, 1), Decimal("7.00"))], PAY)
    maintenance.start_payments_table(spark, table, old)
    batch = spark.createDataFrame([(2, "B", D(2024, 5, 1), Decimal("8.00")),
                                   (3, "C", None, Decimal("1.00"))], PAY)
    first = maintenance.upsert_payments(spark, table, batch)
    second = maintenance.upsert_payments(spark, table, batch)
    cols = ("customerNumber", "checkNumber", "paymentDate", "amount", "from_batch")
    want = [(1, "A", D(2023, 1, 1), Decimal("5.00"), False),
            (2, "B", D(2024, 5, 1), Decimal("8.00"), True),
            (3, "C", None, Decimal("1.00"), True)]
    assert _rows(first, *cols) == want == _rows(second, *cols)
    assert _rows(table.read(spark), *cols) == want


def test_apply_snapshot_flags_changes_and_keeps_everything(spark):
    schema = "orderNumber bigint, status string, shippedDate date"
    current = spark.createDataFrame([(1, "In Process", None), (2, "Shipped", D(2025, 1, 2)),
                                     (9, "On Hold", None)], schema)
    later = spark.createDataFrame([(1, "Shipped", D(2025, 7, 3)), (2, "Shipped", D(2025, 1, 2)),
                                   (2, "Shipped", D(2025, 1, 2)), (3, "In Process", None)], schema)
    got = _rows(apply_snapshot(current, later, ["orderNumber"]), "orderNumber", "status", "changed")
    assert got == [(1, "Shipped", True), (2, "Shipped", False), (3, "In Process", None),
                   (9, "On Hold", False)]


def test_history_closes_changed_and_vanished_versions(spark):
    schema = "customerNumber bigint, country string, creditLimit decimal(10,2)"
    s1 = spark.createDataFrame([(1, "Norway", Decimal("10.00")), (2, "France", None),
                                (3, "Spain", Decimal("1.00"))], schema)
    s2 = spark.createDataFrame([(1, "Norway  ", Decimal("10.00")), (2, "France", None),
                                (4, "Japan", Decimal("2.00"))], schema)
    h1 = history_apply(None, s1, ["customerNumber"], ["country", "creditLimit"], D(2025, 1, 1))
    h2 = history_apply(h1, s2, ["customerNumber"], ["country", "creditLimit"], D(2025, 7, 1))
    got = _rows(h2, "customerNumber", "country", "valid_from", "valid_to", "is_current")
    assert got == [
        (1, "Norway", D(2025, 1, 1), D(2025, 7, 1), False),
        (1, "Norway  ", D(2025, 7, 1), None, True),
        (2, "France", D(2025, 1, 1), None, True),
        (3, "Spain", D(2025, 1, 1), D(2025, 7, 1), False),
        (4, "Japan", D(2025, 7, 1), None, True),
    ]
    again = history_apply(h2, s2, ["customerNumber"], ["country", "creditLimit"], D(2025, 8, 1))
    assert _rows(again, "customerNumber", "valid_from", "is_current") == _rows(
        h2, "customerNumber", "valid_from", "is_current")
