"""Copy-on-write table versions behind a catalog entry.

A maintained table lives under ``<root>/v-<utc time>-<id>/`` folders. A commit
writes the new content to a fresh folder and then points the catalog entry at
it, so readers see either the old or the new version, never a half-written
one, and the table can be rewritten from its own current content. Earlier
versions stay in place as history.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakemart.sources.catalog import ensure_database, qualified, register_table
from lakemart.sources.curated import write_parquet
from lakemart.sources.tables import join_path


def commit_version(spark: SparkSession, df: DataFrame, root: str, database: str, table: str,
                   database_location: str | None = None, version: str | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and point ``database.table`` at it.

    A caller that may repeat a commit (a replayed stream batch) names the
    version itself; writing the same version again replaces it.
    """
    if version is None:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"{stamp}-{uuid.uuid4().hex[:6]}"
    path = join_path(root, f"v-{version}")
    write_parquet(df, path)
    ensure_database(spark, database, database_location)
    register_table(spark, database, table, path, df.schema)
    return path


def current_version(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(qualified(database, table))
