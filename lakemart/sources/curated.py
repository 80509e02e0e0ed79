"""The curated and presentation zones: compressed Parquet folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = (), compression: str = "snappy") -> None:
    """Write ``df`` as Parquet under ``path``; ``overwrite`` replaces earlier content.

    Partition columns become ``column=value`` folders that readers prune on.
    """
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Open a Parquet folder with the schema stored in its files.

    ``merge_schema=True`` unions the schemas of all files, for folders that
    received appends with added columns (older rows read those columns as NULL).
    """
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
    return reader.parquet(path)


# The zone-specific names used by the pipeline.


def write_mart(df: DataFrame, path: str) -> None:
    """Replace a mart folder with a new result."""
    write_parquet(df, path, mode="overwrite")
