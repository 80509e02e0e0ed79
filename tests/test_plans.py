"""Plan invariants: JVM-only expressions, no cross joins, pruned scans."""

import pytest

from lakemart.plans import analytics, baskets, estimates, marts, row_measures

JOBS = [getattr(m, n) for m in (marts, row_measures, analytics) for n in dir(m)
        if n.startswith("run_")] + [baskets.run_product_pair_affinity,
                                    estimates.run_payment_outliers,
                                    estimates.run_approx_fulfillment_quantiles,
                                    estimates.run_approx_distinct_customers_by_month]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__[4:] for j in JOBS])
def test_plan_has_no_cross_join_or_python(spark, odd_dir, job):
    plan = _plan(job(spark, odd_dir))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_mart_scans_read_only_needed_columns(spark, odd_dir):
    plan = _plan(marts.run_sales_by_country(spark, odd_dir))
    assert "ReadSchema: struct<customerNumber:bigint,amount:decimal(10,2)>" in plan
    assert "ReadSchema: struct<customerNumber:bigint,country:string>" in plan
