"""Global ranking without funnelling the table through one task.

``rank = 1 + number of rows with a strictly greater value``. Ties collapse first
(one row for each distinct value, with its multiplicity), so a value shared by a
third of the rows costs one row. The distinct values are then ordered in ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.windows import global_positions


def rank_descending(df: DataFrame, value: str, rank_col: str = "rank",
                    buckets: int | None = None) -> DataFrame:
    """Append ``rank_col``: 1 plus the number of rows whose ``value`` is strictly greater.

    Equal values share a rank and the next rank skips (1, 1, 3). NULL ranks last.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = global_positions(counts, value, descending=True, value="_n", running="_upto", buckets=buckets)
    ranked = ordered.select(F.col(value).alias("_value"),
                            (F.col("_upto") - F.col("_n") + 1).cast("bigint").alias(rank_col))
    return df.join(ranked, df[value].eqNullSafe(ranked["_value"]), "inner").drop("_value")
