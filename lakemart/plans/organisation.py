"""The sales organisation: reporting chains and payments rolled up through them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import money
from lakemart.operators.hierarchy import resolve_chains, subtree_totals
from lakemart.sources.tables import read_source


def employee_hierarchy(employees: DataFrame) -> DataFrame:
    """Per employee: depth below the top of its chain, the top reached, broken and cyclic chains."""
    chains = resolve_chains(employees, "employeeNumber", "reportsTo")
    return chains.select(F.col("node").alias("employeeNumber"), "depth",
                         F.col("root").alias("root_employee"), "broken", "in_cycle")


def manager_rollup_sales(employees: DataFrame, customers: DataFrame,
                         payments: DataFrame) -> DataFrame:
    """Per employee: team size, payments of its own customers and of its whole team."""
    paid = payments.groupBy("customerNumber").agg(F.sum(money("amount")).alias("_paid"))
    direct = (paid.join(customers.select("customerNumber", "salesRepEmployeeNumber"),
                        "customerNumber")
              .groupBy(F.col("salesRepEmployeeNumber").alias("employeeNumber"))
              .agg(F.sum("_paid").alias("direct")))
    staff = employees.select("employeeNumber").distinct()
    direct = staff.join(direct, "employeeNumber", "left").select(
        "employeeNumber", F.coalesce("direct", F.lit(0).cast("decimal(18,2)")).alias("direct"))
    teams = subtree_totals(employees, "employeeNumber", "reportsTo", direct, "direct")
    return (employees.select("employeeNumber").join(direct, "employeeNumber", "left")
            .join(teams, "employeeNumber", "left")
            .select("employeeNumber", "team_size",
                    F.coalesce("direct", F.lit(0)).cast("double").alias("direct_sales"),
                    F.coalesce("team_total", F.lit(0)).cast("double").alias("team_sales")))


def run_employee_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_hierarchy(read_source(spark, source_dir, "employees"))


def run_manager_rollup_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return manager_rollup_sales(read_source(spark, source_dir, "employees"),
                                read_source(spark, source_dir, "customers"),
                                read_source(spark, source_dir, "payments"))
