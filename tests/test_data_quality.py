"""Data-quality operators on hand-built rows with known answers."""

import os


from lakemart import schemas
from lakemart.operators.quality import header_mismatch, key_profile, orphan_rows
from lakemart.plans import data_quality
from lakemart.sources.workspace import new_run_dir


def test_header_check_compares_exactly():
    schema = schemas.REGISTRY["payments"]
    assert header_mismatch(["amount", "paymentDate", "checkNumber", "customerNumber"],
                           schema) == ([], [])
    missing, extra = header_mismatch(["customerNumber", "checkNumber ", "Amount", "note"], schema)
    assert missing == ["checkNumber", "paymentDate", "amount"]
    assert extra == ["checkNumber ", "Amount", "note"]


def test_orphans_compare_text_exactly(spark):
    # made-up codes: lower-cased and space-padded variants must not match
    child = spark.createDataFrame(
        [(1, "S10_1"), (2, "s10_1"), (3, "S10_1 "), (4, None), (5, "S99"), (5, "S99")],
        "orderNumber int, productCode string")
    parent = spark.createDataFrame([("S10_1",), ("S10_1",), (None,)], "productCode string")
    got = sorted(tuple(r) for r in orphan_rows(child, "productCode", parent, "productCode").collect())
    assert got == [(2, "s10_1"), (3, "S10_1 "), (5, "S99"), (5, "S99")]


def test_integrity_report_quarantines_orphans(spark):
    # made-up staff and offices, with a manager and an office that do not exist
    tables = {
        "employees": spark.createDataFrame(
            [(1, None, "1"), (2, 1, "1"), (3, 9, "2"), (4, None, "7")],
            "employeeNumber bigint, reportsTo bigint, officeCode string"),
        "offices": spark.createDataFrame([("1",), ("2",)], "officeCode string"),
    }
    refs = (("employees", "reportsTo", "employees", "employeeNumber"),
            ("employees", "officeCode", "offices", "officeCode"))
    out_dir = os.path.join(new_run_dir(spark, "dq"), "quarantine")
    report = data_quality.referential_integrity_report(spark, tables.__getitem__, out_dir, refs)
    got = {r.relation: (r.child_rows, r.null_rows, r.orphan_rows) for r in report.collect()}
    assert got == {"employees.reportsTo->employees.employeeNumber": (4, 2, 1),
                   "employees.officeCode->offices.officeCode": (4, 0, 1)}
    q = spark.read.parquet(os.path.join(out_dir, "employees.officeCode->offices.officeCode"))
    assert [tuple(r) for r in q.collect()] == [(4, None, "7")]


def test_key_profile_tells_repeats_from_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "A", 10), (1, "A", 10), (1, "A", 10), (2, "B", 5), (2, "B", 6), (3, None, 1),
         (3, None, 1), (None, "C", 2)],
        "k int, t string, v int")
    r = key_profile(df, ["k"]).first()
    assert (r.rows, r.distinct_keys, r.repeated_keys, r.extra_exact_rows, r.conflicting_keys) == (
        8, 4, 3, 3, 1)
    r2 = key_profile(df, ["k", "t"]).first()
    assert (r2.distinct_keys, r2.conflicting_keys) == (4, 1)


def test_coercion_audit_counts_filled_values(spark):
    # made-up landed text with blanks and junk numbers
    landed = {"payments": spark.createDataFrame(
        [("1", "JN1", "2024-01-01", "10.00"), ("", "JN2", None, "abc"), ("x3", "JN3", None, None),
         ("0", "JN4", None, "0")],
        "customerNumber string, checkNumber string, paymentDate string, amount string")}
    got = {r.column_name: (r.rows, r.filled_default) for r in
           data_quality.coercion_audit(landed.__getitem__, ["payments"]).collect()}
    assert got == {"customerNumber": (4, 2), "amount": (4, 2)}


def test_duplicate_key_report_runs_on_every_declared_key(spark, odd_dir):
    def read(t):
        return spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet"))
    rows = {r.table_name: r for r in data_quality.duplicate_key_report(read).collect()}
    assert set(rows) == set(schemas.PRIMARY_KEYS)
    assert list(rows["payments"].key_columns) == ["customerNumber", "checkNumber"]
    raw = read("payments")
    assert rows["payments"].rows == raw.count()
    assert rows["payments"].extra_exact_rows == raw.count() - raw.distinct().count()
    assert rows["payments"].distinct_keys == raw.select("customerNumber", "checkNumber").distinct().count()


def test_short_values_are_compared_without_digest(spark):
    rows = spark.createDataFrame([(1, 2, None), (1, 2, None), (1, None, 2)], "k int, a int, b int")
    found = key_profile(rows, ["k"])
    assert "sha2" not in found._jdf.queryExecution().toString()
    assert tuple(found.first()) == (3, 1, 1, 1, 1)
