"""Payments against orders, and customers as they were, over a few made-up rows with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from lakemart.plans import customer_history, sales_table, settlement

DAY = dt.date
ORDERS = "orderNumber long, customerNumber long, orderDate date, status string"
LINES = "orderNumber long, productCode string, quantityOrdered int, priceEach decimal(10,2)"
PAYMENTS = "customerNumber long, paymentDate date, amount decimal(10,2)"
EXTRACTS = "snapshotRow long, snapshotDate date, customerNumber long, city string, country string, salesRepEmployeeNumber long, creditLimit decimal(10,2)"


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=str)


def test_oldest_orders_are_settled_first(spark):
    orders = spark.createDataFrame([
        (1, 10, DAY(2025, 1, 1), "Shipped"), (1, 10, DAY(2025, 1, 1), "Shipped"),  # repeated
        (2, 10, DAY(2025, 10, 25), "Shipped"), (3, 10, DAY(2025, 12, 1), "On Hold"), (4, 10, DAY(2025, 1, 2), "Cancelled"),
        (5, 20, DAY(2025, 12, 2), "Shipped"), (6, 20, DAY(2025, 11, 1), "Shipped"), (7, 30, DAY(2025, 12, 31), "Shipped")], ORDERS)
    lines = spark.createDataFrame([
        (1, "A", 10, D("10.00")), (2, "A", 1, D("50.00")), (3, "A", 1, D("7.77")), (4, "A", 1, D("999.00")),
        (5, "A", 1, D("20.00")), (6, "A", 1, D("30.00")), (6, "A", 1, D("30.00")), (7, "A", 0, D("5.00"))], LINES)
    payments = spark.createDataFrame([
        (10, DAY(2025, 1, 1), D("130.00")), (10, None, D("-0.01")),   # order 1 whole, order 2 in part
        (20, DAY(2025, 1, 1), D("100.00")),                           # more than is owed
        (40, DAY(2025, 1, 1), D("-5.00")), (50, None, D("3.00"))], PAYMENTS)  # no orders
    assert rows(settlement.receivables_aging(orders, lines, payments)) == [
        (10, 7.77, 0.0, 20.01, 0.0, 27.78, 0.0), (20, 0.0, 0.0, 0.0, 0.0, 0.0, 20.0),
        (40, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), (50, 0.0, 0.0, 0.0, 0.0, 0.0, 3.0)]


def test_next_payment_counts_from_the_day_of_the_order(spark):
    orders = spark.createDataFrame([
        (1, 10, DAY(2025, 1, 1), "Shipped"), (2, 10, DAY(2025, 1, 5), "Shipped"), (3, 10, DAY(2025, 1, 5), "Shipped"),
        (3, 10, DAY(2025, 1, 5), "Shipped"), (4, 10, DAY(2025, 2, 1), "Shipped"), (5, 20, DAY(2025, 1, 1), "Cancelled"),
        (6, 30, DAY(2025, 1, 1), "Shipped")], ORDERS)
    payments = spark.createDataFrame([
        (10, DAY(2025, 1, 5), D("1.00")), (10, DAY(2025, 1, 5), D("1.00")), (10, DAY(2025, 2, 3), D("-1.00")), (10, None, D("9.00")),
        (30, DAY(2024, 12, 31), D("1.00"))], PAYMENTS)
    assert rows(settlement.days_to_pay(orders, payments)) == [(10, 4, 1, 4 / 3), (30, 1, 1, None)]


def test_orders_stay_with_the_rep_of_their_day(spark):
    extracts = spark.createDataFrame([
        (1, DAY(2020, 1, 1), 10, "x", "y", 7, None), (2, DAY(2020, 1, 1), 10, "x", "y", 8, None),  # listed twice
        (3, DAY(2020, 1, 1), 20, "x", "y", 7, None), (4, DAY(2021, 1, 1), 10, "x", "y", 9, None)], EXTRACTS)
    orders = spark.createDataFrame([
        (1, 10, DAY(2019, 5, 5), "Shipped"),   # before the first extract
        (2, 10, DAY(2020, 1, 1), "Shipped"), (3, 10, DAY(2020, 12, 31), "Shipped"), (4, 10, DAY(2021, 1, 1), "Shipped"),
        (5, 20, DAY(2020, 6, 1), "Shipped"), (5, 20, DAY(2020, 6, 1), "Shipped"),
        (6, 20, DAY(2021, 6, 1), "Shipped")], ORDERS)  # missing from the extract of 2021
    lines = spark.createDataFrame([(x, "A", 1, D(f"{x}.10")) for x in (1, 2, 3, 4, 5)], LINES)
    assert rows(customer_history.rep_sales_at_order_date(orders, lines, extracts)) == [
        (7, 2020, 1, 5.1), (8, 2020, 2, 5.2), (9, 2021, 1, 4.1), (None, 2019, 1, 1.1), (None, 2021, 1, 0.0)]


def test_versions_end_with_changes_and_gaps(spark):
    years = lambda *x: [DAY(2000 + y, 1, 1) for y in x]
    seen = [(day, 1, limit) for day, limit in zip(years(1, 2, 3, 4), (5, 5, 6, 5))]          # a change, then undone
    seen += [(day, 2, None) for day in years(1, 2, 4)] + [(DAY(2002, 1, 1), 3, 9)]            # a gap; gone for good
    extracts = spark.createDataFrame([(i, day, key, "x", "y", None, limit and D(limit)) for i, (day, key, limit) in enumerate(seen)], EXTRACTS)
    found = customer_history.customer_history(extracts).select("customerNumber", "version", "creditLimit", "valid_from", "valid_to", "is_current")
    one, two, three, four = years(1, 2, 3, 4)
    assert rows(found) == [
        (1, 1, D("5.00"), one, three, False), (1, 2, D("6.00"), three, four, False), (1, 3, D("5.00"), four, None, True),
        (2, 1, None, one, three, False), (2, 2, None, four, None, True), (3, 1, D("9.00"), two, three, False)]


def test_copies_that_disagree_are_null_and_never_multiply_lines(spark):
    make = spark.createDataFrame
    lines = make([(1, 1, "A", 2, D("3.00")), (1, 1, "A", 2, D("3.00")), (1, 2, "a", 1, D("1.00")), (9, 1, "A", 1, D("1.00"))],
                 "orderNumber long, orderLineNumber int, productCode string, quantityOrdered int, priceEach decimal(10,2)")
    orders = make([(1, 10, DAY(2025, 1, 1), "Shipped")] * 2, ORDERS)
    customers = make([(10, "USA", 5), (10, "USA", None)], "customerNumber long, country string, salesRepEmployeeNumber long")
    employees = make([(5, "1")], "employeeNumber long, officeCode string")
    offices = make([("1", "NA")], "officeCode string, territory string")
    products = make([("A", "Cars", D("1.50"))] * 2, "productCode string, productLine string, buyPrice decimal(10,2)")
    found = rows(sales_table.sales_fact_table(lines, orders, customers, employees, offices, products))
    whole = (1, 1, DAY(2025, 1, 1), "Shipped", 10, "USA", None, None, None, "A", "Cars", 2, 6.0, 3.0)
    assert found == sorted([whole, whole, (1, 2, *whole[2:9], "a", None, 1, 1.0, None), (9, 1, *[None] * 7, "A", "Cars", 1, 1.0, 1.5)], key=str)


def test_effects_of_new_dropped_and_free_products(spark):
    orders = spark.createDataFrame([(y, 1, DAY(2000 + y, 6, 1), "Shipped") for y in (1, 2, 3)], ORDERS)
    lines = spark.createDataFrame([
        (1, "A", 10, D("2.00")), (2, "A", 15, D("3.00")), (1, "B", 1, D("7.00")), (2, "C", 2, D("4.00")), (2, "D", 0, D("9.00")), (3, "D", 1, D("9.00"))], LINES)
    products = spark.createDataFrame([(x, "Cars") for x in "ABCDA"], "productCode string, productLine string")
    assert rows(sales_table.revenue_bridge(lines, orders, products)) == [
        ("Cars", 2002, 27.0, 10.0, 15.0, 8.0, -7.0, 53.0), ("Cars", 2003, 53.0, 0.0, 0.0, 9.0, -53.0, 9.0)]


def test_bridge_sums_lines_by_year_only(spark):
    orders = spark.createDataFrame([(1, 1, DAY(2001, 6, 1), "Shipped")], ORDERS)
    lines = spark.createDataFrame([(1, "A", 10, D("2.00"))], LINES)
    products = spark.createDataFrame([("A", "Cars")], "productCode string, productLine string")
    plan = sales_table.revenue_bridge(lines, orders, products)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [productCode" in plan
    assert not [x for x in plan.splitlines() if "Aggregate [orderNumber" in x and "productCode" in x]
    assert plan.count("Aggregate [productCode#") == 3  # lines, products and pairs of years, each once
