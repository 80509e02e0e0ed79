"""Marts updated from changed rows equal rebuilt ones; all rows are made up for the test."""

import datetime as dt
from decimal import Decimal as D

from lakemart.plans import incremental, stages

DAY = dt.date


def tables(spark, customers, payments, products, lines, orders):
    make = spark.createDataFrame
    return {
        "customers": make(customers, "customerNumber long, country string"),
        "payments": make(payments, "customerNumber long, paymentDate date, amount decimal(10,2)"),
        "products": make(products, "productCode string, productName string"),
        "orderdetails": make(lines, "productCode string, quantityOrdered int, priceEach decimal(10,2)"),
        "order_headers": make(orders, "orderNumber long, orderDate date, requiredDate date, shippedDate date, status string, comments string, customerNumber long"),
    }


def contents(found):
    return {name: sorted(map(str, (tuple(x) for x in table.collect()))) for name, table in found.items()}


def test_inserts_corrections_and_deletions_equal_a_rebuild(spark):
    order = lambda number, shipped: (number, DAY(2024, 1, 1), DAY(2024, 1, 9), shipped, "Shipped", None, 1)
    before = tables(
        spark, [(1, "USA"), (2, "Norway"), (3, "Peru"), (3, "Peru")],
        [(1, DAY(2024, 1, 1), D("5.00")), (1, DAY(2024, 1, 1), D("5.00")), (2, DAY(2024, 1, 3), D("7.00")), (3, DAY(2024, 2, 1), D("1.00")), (4, None, D("2.00"))],
        [("A", "car"), ("B", "boat")], [("A", 1, D("2.00")), ("B", 3, D("1.00")), ("X", 1, D("9.00"))],
        [order(1, None), order(1, None), order(2, DAY(2024, 1, 3))])
    after = tables(
        spark, [(1, "USA"), (2, "NORWAY"), (3, "Peru"), (4, "Chile")],                       # renamed, one copy less, new
        [(1, DAY(2024, 1, 1), D("5.00")), (1, DAY(2024, 1, 1), D("-5.00")), (2, DAY(2024, 1, 3), D("7.00")), (4, None, D("2.00"))],  # corrected to 0, deleted
        [("A", "car"), ("X", "box")], [("A", 1, D("2.00")), ("A", 1, D("2.50")), ("X", 1, D("9.00"))],
        [order(1, DAY(2024, 1, 5)), order(1, DAY(2024, 1, 5)), order(3, None)])
    first, _ = incremental.update(incremental.nothing(after), None, before)
    second, changes = incremental.update(first, before, after)
    for maintained, now in ((first, before), (second, after)):
        rebuilt = stages.build_marts(now.__getitem__)
        assert contents({name: incremental.published(name, maintained[name]) for name in rebuilt}) == contents(rebuilt)
    assert contents(incremental.add_changes(second, changes, sign=-1)) == contents(first)
