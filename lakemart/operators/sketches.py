"""Heavy hitters in bounded memory, by Spark's own frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float, tracked: int = 10_000) -> DataFrame:
    """Items on at least ``share`` of the rows, with estimated counts.

    The sketch keeps ``tracked`` counters and is merged from partial ones. An estimate is
    off by about ``3 / tracked`` of all rows at most, so no such item is missed, and items
    just below the share may appear. Columns: the item (named as ``column``) and
    ``approx_count``.
    """
    slack = 3 / tracked
    items = math.ceil(1 / max(share - slack, slack))
    summary = df.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(`{column}`, {items}, {tracked})").alias("top"))
    return (summary.select("rows", F.inline("top").alias("item", "count"))
            .where(F.col("count") >= (share - slack) * F.col("rows"))
            .select(F.col("item").alias(column), F.col("count").cast("double").alias("approx_count")))
