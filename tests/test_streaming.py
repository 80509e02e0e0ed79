"""Streaming jobs: files arrive in two rounds, the query restarts from its checkpoint in between."""

import datetime as dt
import os
from decimal import Decimal

from lakemart.plans import marts
from lakemart.sources.workspace import new_run_dir
from lakemart.streaming import awaited, closing, fulfillment, revenue

D = dt.date
PAYMENTS = "customerNumber bigint, checkNumber string, paymentDate date, amount decimal(10,2)"

# Made-up payments in arrival order; the last file holds back-entered old payments.
ROUNDS = [
    [[(1, "A1", D(2024, 1, 3), Decimal("10.00")), (2, "B1", D(2024, 1, 9), Decimal("5.50"))],
     [(1, "A2", D(2024, 2, 1), Decimal("7.25")), (1, "A2", D(2024, 2, 1), Decimal("7.25"))]],
    [[(3, "C1", None, Decimal("1.00")), (9, "Z1", D(2024, 3, 5), Decimal("-2.00"))],
     [(2, "B0", D(2023, 12, 30), Decimal("4.00"))]],
]


def _arrive(spark, inbox, files, start):
    for i, rows in enumerate(files, start=start):
        spark.createDataFrame(rows, PAYMENTS).coalesce(1).write.parquet(
            os.path.join(inbox, f"f{i:02d}"))


def test_monthly_revenue_stream_survives_restart(spark):
    root = new_run_dir(spark, "stream-test")
    inbox, ckpt = os.path.join(root, "inbox"), os.path.join(root, "ckpt")
    seen = 0
    for files in ROUNDS:
        _arrive(spark, inbox, files, seen)
        seen += len(files)
        revenue.start_monthly_revenue(spark, os.path.join(inbox, "*"), os.path.join(root, "sink"),
                                      ckpt, database="stream_test", max_files_per_trigger=1
                                      ).awaitTermination()
    got = sorted((tuple(r) for r in spark.table("stream_test.monthly_revenue").collect()), key=repr)
    everything = spark.createDataFrame([r for f in ROUNDS for rows in f for r in rows], PAYMENTS)
    want = sorted((tuple(r) for r in marts.monthly_revenue(everything).collect()), key=repr)
    assert got == want
    assert ("2023-12", 4.0) in got and (None, 1.0) in got


def test_order_stream_appends_each_row_once(spark):
    root = new_run_dir(spark, "order-stream-test")
    inbox, out, ckpt = (os.path.join(root, p) for p in ("inbox", "out", "ckpt"))
    schema = fulfillment.ORDERS_SCHEMA
    first = [(1, D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 3), "Shipped", None, 7)]
    second = [(2, D(2024, 1, 2), D(2024, 1, 9), None, "In Process", 'say "hi"', 7)] * 2
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(inbox, f"f{i}"))
        fulfillment.start_order_fulfillment(spark, os.path.join(inbox, "*"), out, ckpt
                                            ).awaitTermination()
    got = sorted((r.orderNumber, r.fulfillment_days) for r in spark.read.parquet(out).collect())
    assert got == [(1, 2), (2, None), (2, None)]


def test_daily_revenue_drops_payments_after_their_day_closed(spark):
    root = new_run_dir(spark, "daily-stream-test")
    inbox, out, ckpt = (os.path.join(root, p) for p in ("inbox", "out", "ckpt"))
    first = [(1, f"A{d}", D(2024, 1, d), Decimal("10.00")) for d in range(1, 11)]
    second = [(2, "LATE", D(2024, 1, 2), Decimal("99.00")), (2, "B20", D(2024, 1, 20), Decimal("1.00"))]
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, PAYMENTS).coalesce(1).write.parquet(os.path.join(inbox, f"f{i}"))
        revenue.start_daily_revenue(spark, os.path.join(inbox, "*"), out, ckpt, lateness="3 days"
                                    ).awaitTermination()
    got = {r.payment_day: (r.revenue, r.payments) for r in spark.read.parquet(out).collect()}
    assert got[D(2024, 1, 2)] == (10.0, 1)  # the late 99.00 arrived after the day closed
    assert set(got) == {D(2024, 1, d) for d in range(1, 11)}  # 20 January is still open


def test_days_close_by_arrival_and_only_late_payments_are_dropped(spark):
    """Made-up arrivals: a post-dated payment, one at the end of the allowance and one a day after it."""
    root = new_run_dir(spark, "closing-test")
    inbox, out, ckpt = (os.path.join(root, p) for p in ("inbox", "out", "ckpt"))
    parts = [
        [(D(2024, 1, 1), D(2024, 1, 1), 10), (D(2024, 1, 2), D(2024, 2, 20), 7), (D(2024, 1, 4), D(2024, 1, 2), 5)],
        [(D(2024, 1, 4), D(2024, 1, 1), 20), (D(2024, 1, 5), D(2024, 1, 1), 99), (D(2024, 1, 5), D(2024, 1, 2), -1), (D(2024, 1, 5), None, 3)],
        [(D(2024, 1, 9), D(2024, 1, 9), 1)],
    ]
    for i, rows in enumerate(parts):
        rows = [(i, arrived, 1, "A", paid, Decimal(amount)) for arrived, paid, amount in rows]
        spark.createDataFrame(rows, closing.ARRIVALS_SCHEMA).write.parquet(os.path.join(inbox, f"f{i}"))
        closing.start_closed_days(spark, os.path.join(inbox, "*"), out, ckpt, allowance=3).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(D(2024, 1, 1), 30.0, 2), (D(2024, 1, 2), 4.0, 2)]


def test_orders_wait_for_their_payments_whichever_stream_is_ahead(spark):
    """Made-up orders and arrivals; the same result whether orders, payments or neither come first."""
    orders = [(1, D(2024, 1, 1), 7, "Shipped"), (1, D(2024, 1, 1), 7, "Shipped"), (2, D(2024, 1, 5), 7, "Shipped"), (3, D(2024, 1, 6), 8, "Shipped"),
              (4, D(2024, 1, 7), 7, "Cancelled"), (5, D(2024, 1, 31), 7, "Shipped"), (6, D(2024, 3, 30), 7, "Shipped")]
    paid = [(D(2024, 1, 2), 8, D(2024, 1, 6), 5), (D(2024, 1, 3), 7, D(2024, 1, 3), -5), (D(2024, 1, 20), 7, D(2024, 1, 4), 5),  # post-dated, refund, too late
            (D(2024, 2, 7), 7, D(2024, 1, 31), 5), (D(2024, 2, 8), 7, D(2024, 2, 5), 5), (D(2024, 3, 9), 7, D(2024, 3, 9), 5)]
    order_rows = [(n, day, day, None, status, None, customer) for n, day, customer, status in orders]
    paid_rows = [(i, arrived, customer, "A", day, Decimal(amount)) for i, (arrived, customer, day, amount) in enumerate(paid)]
    expected = [(1, 7, D(2024, 1, 1), D(2024, 1, 31)), (2, 7, D(2024, 1, 5), D(2024, 1, 31)), (3, 8, D(2024, 1, 6), D(2024, 1, 6)), (5, 7, D(2024, 1, 31), D(2024, 1, 31))]
    for name, steps in {"orders first": [(7, 0), (0, 6)], "payments first": [(0, 6), (1, 0), (6, 0)], "together": [(3, 3), (4, 3)]}.items():
        root = new_run_dir(spark, "awaited-test")
        inbox, arrivals = os.path.join(root, "orders"), os.path.join(root, "arrivals")
        for folder, schema in ((inbox, fulfillment.ORDERS_SCHEMA), (arrivals, closing.ARRIVALS_SCHEMA)):
            spark.createDataFrame([], schema).write.parquet(os.path.join(folder, "start"))
        done = [0, 0]
        for i, step in enumerate(steps):
            for k, (folder, rows, schema) in enumerate(((inbox, order_rows, fulfillment.ORDERS_SCHEMA), (arrivals, paid_rows, closing.ARRIVALS_SCHEMA))):
                if step[k]:
                    spark.createDataFrame(rows[done[k]:done[k] + step[k]], schema).coalesce(1).write.parquet(os.path.join(folder, f"f{i}"))
                    done[k] += step[k]
            awaited.start_order_payments(spark, os.path.join(inbox, "*"), os.path.join(arrivals, "*"), os.path.join(root, "out"),
                                         os.path.join(root, "checkpoint")).awaitTermination()
        assert sorted(map(tuple, awaited.decided_orders(spark, os.path.join(root, "out")).collect())) == expected, name
