"""Reports over a few made-up rows, with answers worked out by hand.

Order 1 and customer 10 are stored twice, order 2 is cancelled, order 4 names a missing
customer, order 5 has no lines, one line names a missing order and one a missing product.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from lakemart.plans import analytics


@pytest.fixture(scope="module")
def tables(spark):
    day = dt.date
    orders = [(1, 10, day(2024, 1, 5), "Shipped"), (1, 10, day(2024, 1, 5), "Shipped"), (2, 10, day(2024, 3, 10), "Cancelled"),
              (3, 20, day(2024, 3, 1), "Shipped"), (4, 99, day(2024, 2, 2), "Shipped"), (5, 20, day(2025, 1, 1), "Shipped")]
    lines = [(1, "A", 2, D("10.00")), (1, "B", 1, D("5.50")), (2, "A", 1, D("100.00")), (3, "A", 1, D("7.25")),
             (3, "A", 1, D("7.25")), (3, "a", 1, D("50.00")), (4, "B", 3, D("1.00")), (77, "A", 1, D("1.00"))]
    customers = [(10, "Norway", 1, D("20.00")), (10, "Norway", 1, D("30.00")), (20, "USA", 2, D("64.50")),
                 (30, "USA", None, D("0.00")), (40, "USA", 1, None)]
    make = spark.createDataFrame
    return {
        "order_headers": make(orders, "orderNumber long, customerNumber long, orderDate date, status string"),
        "orderdetails": make(lines, "orderNumber long, productCode string, quantityOrdered int, priceEach decimal(10,2)"),
        "customers": make(customers, "customerNumber long, country string, salesRepEmployeeNumber long, creditLimit decimal(10,2)"),
        "payments": make([(10, D("30.00")), (10, D("-5.00")), (30, D("12.00"))], "customerNumber long, amount decimal(10,2)"),
        "products": make([("A", "Cars"), ("B", "Planes")], "productCode string, productLine string"),
        "employees": make([(1, "7"), (2, "9")], "employeeNumber long, officeCode string"),
        "offices": make([("7", "EMEA")], "officeCode string, territory string"),
    }


def rows(report, tables, *names):
    return sorted((tuple(x) for x in report(*[tables[name] for name in names]).collect()), key=str)


def test_customer_balance(tables):
    assert rows(analytics.customer_balance, tables, "order_headers", "orderdetails", "payments") == [
        (10, 51.0, 25.0, 26.0), (20, 64.5, 0.0, 64.5), (30, 0.0, 12.0, -12.0), (99, 3.0, 0.0, 3.0)]


def test_credit_limit_breach(tables):
    assert rows(analytics.credit_limit_breach, tables, "customers", "order_headers", "orderdetails", "payments") == [
        (10, D("20.00"), 26.0, 6.0)]


def test_customer_cohort_revenue(tables):
    assert rows(analytics.customer_cohort_revenue, tables, "order_headers", "orderdetails") == [
        ("2024-01", "2024-01", 0, 1, 1, 25.5), ("2024-01", "2024-03", 2, 1, 1, 100.0), ("2024-02", "2024-02", 0, 1, 1, 3.0),
        ("2024-03", "2024-03", 0, 1, 1, 64.5), ("2024-03", "2025-01", 10, 1, 1, 0.0)]


def test_sales_cube(tables):
    found = rows(analytics.sales_cube, tables, "orderdetails", "order_headers", "customers", "products")
    assert len(found) == 16
    assert {("Norway", "Cars", 2024, False, False, False, 280.0), ("Norway", None, None, False, True, True, 302.0),
            (None, "Cars", None, True, False, True, 294.5), (None, None, None, True, True, True, 316.5)} <= set(found)


def test_office_territory_sales(tables):
    assert rows(analytics.office_territory_sales, tables, "payments", "customers", "employees", "offices") == [
        ("EMEA", "7", 4, 50.0), (None, None, 1, 12.0)]
