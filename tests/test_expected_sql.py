"""Every job that has expected-result SQL equals that SQL run in DuckDB over the same tables.

Pairs are found by name: ``NAME_SQL`` in a module is the expected result of
``run_name`` in the same module.
"""

import math

import pytest

from lakemart.plans import (
    analytics,
    baskets,
    cleaning,
    customer_history,
    data_quality,
    estimates,
    maintenance,
    row_measures,
    sales_table,
    settlement,
    stages,
    stock,
)
from tests.helpers import assert_matches_sql, duckdb_rows

MODULES = (row_measures, analytics, data_quality, maintenance, stages, estimates, baskets,
           customer_history, settlement, sales_table, cleaning, stock)

PAIRS = [(getattr(m, "run_" + n[:-4].lower()), getattr(m, n))
         for m in MODULES for n in sorted(dir(m))
         if n.endswith("_SQL") and not n.startswith("_") and hasattr(m, "run_" + n[:-4].lower())]

SLOW = {"run_end_to_end_refresh", "run_external_table", "run_catalog_register",
        "run_curated_append_mode", "run_curate_landing", "run_extract_to_landing",
        "run_publish_marts"}


#: Shares of revenue that no decimal holds exactly.
INEXACT = {"run_revenue_bridge"}


def assert_job(spark, folder, job, sql):
    if job.__name__ not in INEXACT:
        return assert_matches_sql(job(spark, folder), sql, folder)
    found, expected = sorted(map(tuple, job(spark, folder).collect())), sorted(duckdb_rows(sql, folder))
    assert len(found) == len(expected) > 0
    for row, other in zip(found, expected):
        assert all(x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5) for x, y in zip(row, other)), (row, other)


def test_every_sql_constant_has_a_job():
    names = {n for m in MODULES for n in dir(m) if n.endswith("_SQL") and not n.startswith("_")}
    assert len(PAIRS) == len(names)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__[4:] for j, _ in PAIRS])
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_job(spark, odd_dir, job, sql)


FAST = [(j, s) for j, s in PAIRS if j.__name__ not in SLOW]


@pytest.mark.parametrize("job,sql", FAST, ids=[j.__name__[4:] for j, _ in FAST])
def test_job_matches_expected_sql_mid_scale(spark, sf_mid, job, sql):
    assert_job(spark, sf_mid, job, sql)
