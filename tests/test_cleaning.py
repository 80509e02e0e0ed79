"""Cleaning the source tables and allotting stock, over a few made-up rows with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lakemart.plans import cleaning, stock

DAY = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    return {
        "productlines": make([("Cars", None), ("Cars", None)], "productLine string, textDescription string"),
        "offices": make([("1", "Rome")], "officeCode string, city string"),
        "products": make([("A", "Cars"), ("B", "cars"), ("C", "Cars")], "productCode string, productLine string"),
        # 3 works in an office that doesn't exist; 2 reports to 3, and 4 to nobody known
        "employees": make([(1, "1", None), (2, "1", 3), (3, "9", 1), (4, "1", 77)], "employeeNumber long, officeCode string, reportsTo long"),
        "customers": make([(10, "x", 3), (10, "x", 3), (20, "y", None), (20, "y", 1), (30, "z", 2)],
                          "customerNumber long, customerName string, salesRepEmployeeNumber long"),
        "order_headers": make([(1, 10), (2, 99), (3, 20), (3, 20)], "orderNumber long, customerNumber long"),
        # two lines for one product; product B and order 2 were refused
        "orderdetails": make([(1, "A", 1), (1, "A", 2), (1, "B", 3), (2, "A", 1), (3, "C ", 1), (3, "C", 1)],
                             "orderNumber long, productCode string, orderLineNumber int"),
        "payments": make([(10, "p", None, D("9.00")), (10, "p", DAY, D("1.00")), (10, "q", DAY, D("2.00")), (99, "r", DAY, D("3.00"))],
                         "customerNumber long, checkNumber string, paymentDate date, amount decimal(10,2)"),
    }


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=str)


def test_each_row_is_clean_repeated_conflicting_or_orphaned(spark, tables, tmp_path):
    found = cleaning.clean_zone(spark, tables.get, str(tmp_path))
    assert rows(found) == rows(spark.createDataFrame([
        ("productlines", 2, 1, 0, 0, 1), ("offices", 1, 0, 0, 0, 1), ("products", 3, 0, 0, 1, 2), ("employees", 4, 0, 0, 1, 3),
        ("customers", 5, 1, 1, 0, 3), ("order_headers", 4, 1, 0, 1, 2), ("orderdetails", 6, 0, 0, 3, 3), ("payments", 4, 0, 1, 1, 2)],
        found.schema))
    state = lambda table, name: rows(spark.read.parquet(str(tmp_path / table / f"row_state={name}")))
    assert state("employees", "clean") == [(1, "1", None), (2, "1", None), (4, "1", None)]
    assert state("employees", "quarantine-orphans") == [(3, "9", 1)]
    assert state("customers", "clean") == [(10, "x", None), (20, "y", 1), (30, "z", 2)]
    assert state("customers", "quarantine-conflicts") == [(20, "y", None)]
    assert state("payments", "quarantine-conflicts") == [(10, "p", None, D("9.00"))]
    assert state("orderdetails", "quarantine-orphans") == [(1, "B", 3), (2, "A", 1), (3, "C ", 1)]


def test_clean_tables_stay_as_they_are(spark, odd_dir, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    copy = lambda root, table: spark.read.parquet(f"{root}/{table}/row_state=clean")
    cleaning.clean_zone(spark, cleaning.source_reader(spark, odd_dir), once)
    again = cleaning.clean_zone(spark, lambda table: copy(once, table), twice)
    assert again.where("rows_in <> rows_clean").count() == 0
    for table in cleaning.TABLES:
        assert copy(once, table).exceptAll(copy(twice, table)).isEmpty()


def test_empty_tables_are_clean(spark, tables, tmp_path):
    found = cleaning.clean_zone(spark, lambda table: tables[table].where(F.lit(False)), str(tmp_path))
    assert [tuple(r)[1:] for r in found.collect()] == [(0, 0, 0, 0, 0)] * 8


def test_oldest_orders_get_the_stock(spark):
    day = lambda n: DAY + dt.timedelta(n)
    orders = spark.createDataFrame([
        (1, day(40), "On Hold"), (2, day(0), "In Process"), (2, day(0), "In Process"), (3, day(40), "In Process"),
        (4, day(1), "Shipped"), (5, day(2), "in process"), (6, day(90), "On Hold")], "orderNumber long, orderDate date, status string")
    lines = spark.createDataFrame([
        (2, "A", 4), (2, "A", 2), (1, "A", 3), (3, "A", 5), (4, "A", 100), (5, "A", 100), (6, "A", 1),
        (1, "B", 2), (3, "B ", 1), (6, "B", 0), (2, "C", 1), (6, "D", -1)], "orderNumber long, productCode string, quantityOrdered int")
    products = spark.createDataFrame([("A", 10), ("A", 10), ("B", 2), ("C", -5)], "productCode string, quantityInStock int")
    assert rows(stock.stock_allocation(orders, lines, products)) == [
        (1, "A", 3, 3, True), (1, "B", 2, 2, True), (2, "A", 6, 6, False), (2, "C", 1, 0, False),
        (3, "A", 5, 1, False), (3, "B ", 1, 0, False), (6, "A", 1, 0, False)]
