"""Join and aggregate building blocks shared by the marts and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fact_dimension_join(fact: DataFrame, dimension: DataFrame, key: str | Sequence[str],
                        how: str = "inner") -> DataFrame:
    """Equi-join a fact table to a dimension on shared key columns, which appear once.

    Output columns: the key, the other fact columns, then the other dimension
    columns. Catalyst picks the strategy: a broadcast hash join when the
    dimension's measured size is under the broadcast threshold, a sort-merge
    join otherwise, with adaptive execution splitting skewed keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return fact.join(dimension, keys, how)


def grouped_sum(df: DataFrame, keys: Sequence[str | Column], measure: str | Column,
                name: str) -> DataFrame:
    """Named sum of ``measure`` per key; a NULL key forms a group of its own.

    Runs as a partial (map-side) aggregation followed by a final one, so a hot
    key is collapsed before the shuffle.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.groupBy(*keys).agg(F.sum(m).alias(name))
