"""Exact search for the largest inner products of integer vectors.

Rows are cut into blocks, and each pair of a query block and a candidate block is one
group of work. There, a block's postings (for each component, the rows that have it
and their weights) are scattered term by term into an array of scores.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.shipping import ship_package

QUERIES_PER_BLOCK = 2048
ROWS_PER_BLOCK = 16384


def finite(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    value = F.col(vector) if isinstance(vector, str) else vector
    good = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(value.isNotNull() & good, F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; missing components at the end are 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, x in enumerate(vectors):
        out[i, :len(x)] = x
    return out


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best rows of the block (id, vector), by score and then by smaller id."""
    found = []
    if len(queries) and len(rows):
        rows = rows.sort_values("id")
        ids = rows["id"].to_numpy()
        width = max(map(len, [*rows["vector"], *queries["vector"]]))
        terms = _matrix(rows["vector"], width).T
        postings = []
        for weights in terms:
            at = np.flatnonzero(weights)
            postings.append((slice(None), weights.copy()) if len(at) == len(weights) else (at, weights[at]))
        for query, vector in zip(queries["id"], _matrix(queries["vector"], width)):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(vector):
                at, weights = postings[term]
                scores[at] += vector[term] * weights
            own = ids != query
            others, scores = (ids, scores) if own.all() else (ids[own], scores[own])
            if k < len(scores):
                least = np.partition(scores, -k)[-k]
                above, tied = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
                pick = np.concatenate([above, tied[:k - len(above)]])  # ids ascend
            else:
                pick = np.arange(len(scores))
            found.append(pd.DataFrame({"query_id": query, "id": others[pick], "score": scores[pick]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")


def search(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The k rows of largest inner product for each query: ``query_id, rank, id, score``.

    Both have ``id long`` and ``vector array<long>``; a row is no match for the query
    of its own id. Fewer rows than k are all returned. Ties go to the smaller id.
    Repeated ids are separate rows.
    """
    ship_package(rows.sparkSession)
    asked, there = queries.count(), rows.count()
    query_blocks = max(1, math.ceil(asked / QUERIES_PER_BLOCK))
    row_blocks = max(1, math.ceil(there / ROWS_PER_BLOCK))
    grid = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    left = queries.select("id", "vector", block(query_blocks).alias("q"), grid(row_blocks).alias("r"))
    right = rows.select("id", "vector", grid(query_blocks).alias("q"), block(row_blocks).alias("r"))
    best = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(
        lambda a, b: best_in_block(a, b, k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
