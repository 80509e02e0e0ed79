"""Opening source snapshots: one Parquet file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join URI or path segments with single slashes."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def source_path(source_dir: str, table: str, suffix: str = ".parquet") -> str:
    return join_path(source_dir, f"{table}{suffix}")


def read_source(spark: SparkSession, source_dir: str, table: str, suffix: str = ".parquet") -> DataFrame:
    """Read a source snapshot ``<source_dir>/<table><suffix>`` with the schema in its files."""
    return spark.read.parquet(source_path(source_dir, table, suffix))
