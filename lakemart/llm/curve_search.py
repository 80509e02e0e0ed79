"""Approximate nearest neighbours by several shifted space-filling curves.

Each curve projects the vectors onto three random directions, shifts them, and orders
them along a Hilbert curve, on which close points mostly lie close together. The
order is cut into ranges. A query is compared with its own range and those around it
on every curve, and what the curves find is merged and ranked by the exact measure.

Vectors without any structure are hardly closer to their neighbours than to the rest,
and no index finds those without reading much of the table. ``RANGES`` and ``AROUND``
are set for them; clustered vectors need far fewer ranges around.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.exact_search import finite
from lakemart.llm.shipping import ship_package
from lakemart.sources.workspace import cut_lineage

CURVES = 8
#: Ranges of a curve; more if one would hold over ROWS_PER_RANGE, fewer if under FEWEST_ROWS.
RANGES = 16
ROWS_PER_RANGE = 65536
FEWEST_ROWS = 64
#: Queries that one task compares with a range; more are dealt to several, each with the range's rows.
QUERIES_PER_BLOCK = 16384
#: Share of a curve that is searched on either side of a query's own range.
AROUND = 0.15
DIRECTIONS, BITS = 3, 10


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates below 2**bits."""
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    bit = 1 << (bits - 1)
    while bit > 1:  # turn and mirror the sub-cubes, from the largest to the smallest
        low = bit - 1
        for i in range(len(x)):
            inside = (x[i] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inside, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
        bit >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for column in x:
            key = (key << 1) | (((column ^ turn) >> b) & 1)
    return key


@lru_cache(maxsize=64)
def _curve(number: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng([7, number])
    shift = draw.uniform(0, 0.5, DIRECTIONS)
    return draw.normal(size=(width, DIRECTIONS)), shift


def curve_keys(vectors: np.ndarray, largest_norm: float, curves: int = CURVES) -> np.ndarray:
    """Each vector's key on every curve.

    One more component lifts all vectors to the same length, so that those of a large
    inner product are also close.
    """
    norms = np.linalg.norm(vectors, axis=1)
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(0, largest_norm**2 - norms**2))]) / largest_norm
    keys = []
    for number in range(curves):
        directions, shift = _curve(number, lifted.shape[1])
        spread = 1 / (1 + np.exp(-1.7 * lifted @ directions))  # near uniform in 0 to 1
        cells = ((spread / 2 + shift) * (1 << BITS)).astype(np.int64)
        keys.append(hilbert_key(np.minimum(cells, (1 << BITS) - 1)))
    return np.column_stack(keys)


def _as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, x in enumerate(vectors):
        out[i, :len(x)] = x
    return out


def best_in_range(queries: pd.DataFrame, rows: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """Each query's k best rows of the range by inner product in double precision, ties to smaller ids."""
    found = []
    if len(queries) and len(rows):
        rows = rows.sort_values("id")
        ids, table = rows["id"].to_numpy(), _as_matrix(rows["vector"], width)
        for start in range(0, len(queries), 128):
            part = queries.iloc[start:start + 128]
            asked = _as_matrix(part["vector"], width)
            rough = asked @ table.T
            for query, vector, scores in zip(part["id"], asked, rough):
                # A matrix product may round equal rows differently: rank those near the limit by one fixed sum.
                least = np.partition(scores, -k - 1)[-k - 1] if k + 1 < len(scores) else -np.inf
                near = np.flatnonzero(scores >= least - 1e-9 * (1 + abs(least))) if np.isfinite(least) else np.arange(len(ids))
                near = near[ids[near] != query]
                exact = (table[near] * vector).sum(axis=1)
                pick = np.lexsort((ids[near], -exact))[:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[near][pick], "score": exact[pick]}))
    if found:
        return pd.concat(found)
    return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})


def search(queries: DataFrame, rows: DataFrame, k: int, curves: int = CURVES, around: float = AROUND) -> DataFrame:
    """About the k rows of largest inner product for each query: ``query_id, rank, id, score``.

    Both have ``id long`` and ``vector array<float or double>``. Vectors that are null,
    zero or hold null or non-finite components take no part. A row is no match for the
    query of its own id. Fewer rows than k are all returned.
    """
    spark = rows.sparkSession
    ship_package(spark)
    usable = lambda df: df.select("id", "vector").where(finite("vector") & F.exists("vector", lambda x: x != 0))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, queries = usable(rows), usable(queries)
    totals = rows.select(norm.alias("norm"), F.size("vector").alias("width")).unionByName(
        queries.select(norm.alias("norm"), F.size("vector").alias("width"))).agg(
        F.max("norm"), F.max("width"), F.count("*")).first()
    largest, width, count = float(totals[0] or 1.0) ** 0.5, int(totals[1] or 1), totals[2]
    ranges = max(1, min(RANGES, count // FEWEST_ROWS), -(-count // ROWS_PER_RANGE))
    reach = max(1, round(around * ranges))

    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(_as_matrix(vectors, width), largest, curves)))

    # Rows of equal vectors are told apart by a hash of the id, so that no range is filled by one vector.
    fine = F.transform(keys("vector"), lambda key: F.shiftleft(key, 20) + F.pmod(F.xxhash64("id"), F.lit(1 << 20)))
    keyed = cut_lineage(rows.select("id", "vector", fine.alias("keys")))
    inner = [i / ranges for i in range(1, ranges)]
    limits = [x["limits"] or [] for x in keyed.select(F.posexplode("keys").alias("curve", "key")).groupBy("curve")
              .agg(F.percentile_approx("key", inner, 20 * ranges).alias("limits")).orderBy("curve").collect()]
    if not limits:
        limits = [[0] * (ranges - 1)] * curves
    cuts = F.array(*[F.array(*[F.lit(x).cast("long") for x in curve]) for curve in limits]).cast("array<array<bigint>>")
    own = lambda key, curve: F.size(F.filter(cuts[curve], lambda cut: cut < key))

    # A range is asked by the queries of those around it too, and by all at most.
    blocks = max(1, -(-queries.count() * min(ranges, 2 * reach + 1) // (ranges * QUERIES_PER_BLOCK)))

    def placed(df: DataFrame, reach: int, block: Column) -> DataFrame:
        at = df.select("id", "vector", F.posexplode("keys").alias("curve", "key"))
        at = at.withColumn("own", own(F.col("key"), F.col("curve")))
        steps = F.explode(F.sequence(F.greatest(F.lit(0), F.col("own") - reach), F.least(F.lit(ranges - 1), F.col("own") + reach)))
        return at.select("id", "vector", "curve", steps.alias("range")).withColumn("block", block)

    group = ["curve", "range", "block"]
    asked = placed(queries.select("id", "vector", fine.alias("keys")), reach, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    there = placed(keyed, 0, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (asked.groupBy(*group).cogroup(there.groupBy(*group))
             .applyInPandas(lambda a, b: best_in_range(a, b, k, width), "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.distinct().withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
