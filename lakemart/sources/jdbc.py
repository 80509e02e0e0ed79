"""Parallel snapshot reads from a relational database over JDBC.

The read is split into ranges of a numeric column. The bounds only decide how
the work is split: the first range also takes values below the lower bound and
NULLs, the last range takes values above the upper bound, so every row is read
exactly once whatever bounds are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read every row and column of ``table``, in parallel when a split column is given."""
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("fetchsize", fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a split column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()
