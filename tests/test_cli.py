"""The command line lists reports, refreshes a lake and writes a report."""

import os

from lakemart.__main__ import main, reports
from lakemart.sources.workspace import new_run_dir


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "sales_by_country" in names and "end_to_end_refresh" in names
    assert set(names) == set(reports())


def test_refresh_and_report(spark, sf_small):
    root = new_run_dir(spark, "cli")
    assert main(["refresh", "--source", sf_small, "--lake", os.path.join(root, "lake")]) == 0
    assert spark.table("presentation.monthly_revenue").count() > 0
    answer = os.path.join(root, "answer")
    assert main(["sql", "SELECT country, total_sales FROM presentation.sales_by_country "
                        "ORDER BY total_sales DESC LIMIT 3", "--lake", os.path.join(root, "lake"),
                 "--out", answer]) == 0
    assert spark.read.parquet(answer).count() == 3
    out = os.path.join(root, "clv")
    assert main(["report", "clv", "--source", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(sf_small, "payments.parquet")).select("customerNumber").distinct().count()
