"""Key-based table maintenance: deduplicate, upsert, apply a snapshot, keep dated history.

Each operator returns a new DataFrame; :mod:`lakemart.sources.versions` commits
it as a new version of a catalog table, so a merge is copy-on-write and
readers of the previous version are never disturbed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def dedup_by_key(df: DataFrame, keys: Sequence[str], preference: Sequence[Column]) -> DataFrame:
    """One row per key with ``rows_seen`` and ``conflict`` (the key's rows are not all identical).

    The kept values come from the key's row that is greatest by ``preference``
    (expressions over the row). Runs as one aggregation with partial
    aggregation, so a key holding many rows is reduced before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    whole = df.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("_n"))
    chosen = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*preference))
    agg = whole.groupBy(*keys).agg(chosen.alias("_row"), F.sum("_n").alias("rows_seen"),
                                   (F.count(F.lit(1)) > 1).alias("conflict"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values],
                      F.col("rows_seen").cast("bigint").alias("rows_seen"), "conflict")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           preference: Sequence[Column], flag: str = "from_batch") -> DataFrame:
    """Merge ``batch`` into ``target`` by key: batch keys take a batch row, others keep theirs.

    ``flag`` tells which rows came from the batch. Merging the same batch again
    gives the same table.
    """
    data_cols = [c for c in target.columns if c != flag]
    incoming = dedup_by_key(batch.select(*data_cols), keys, preference).drop("rows_seen", "conflict")
    kept = target.select(*data_cols).join(incoming.select(*keys), list(keys), "left_anti")
    return (kept.withColumn(flag, F.lit(False))
            .unionByName(incoming.withColumn(flag, F.lit(True))))


def apply_snapshot(current: DataFrame, later: DataFrame, keys: Sequence[str],
                   flag: str = "changed") -> DataFrame:
    """Update changed rows and insert new ones from a later snapshot; delete none.

    ``flag`` is true where the current table had the key with other values,
    false where unchanged and NULL where the key is new. Rows of one key in a
    snapshot are taken to be copies of each other.
    """
    data_cols = [c for c in later.columns]
    values = [c for c in data_cols if c not in keys]
    newest = later.select(*data_cols).dropDuplicates(list(keys))
    old = current.select(*data_cols).dropDuplicates(list(keys)).select(
        *keys, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_had"))
    joined = newest.join(old, list(keys), "left")
    differs = ~_all_same(values)
    updated = joined.select(*data_cols, F.when(F.col("_had").isNull(), F.lit(None).cast("boolean"))
                            .otherwise(differs).alias(flag))
    untouched = (current.select(*data_cols).dropDuplicates(list(keys))
                 .join(newest.select(*keys), list(keys), "left_anti")
                 .withColumn(flag, F.lit(False)))
    return updated.unionByName(untouched)


def _all_same(values: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in values:
        cond = cond & _same(F.col(c), F.col(f"_old_{c}"))
    return cond


def history_apply(history: DataFrame | None, snapshot: DataFrame, keys: Sequence[str],
                  tracked: Sequence[str], as_of: dt.date) -> DataFrame:
    """Dated version history (type-2): close changed or vanished versions, open new ones.

    History columns: keys, tracked attributes, ``valid_from``, ``valid_to``
    (NULL while current) and ``is_current``. A key listed several times in a
    snapshot keeps its greatest attribute row, so each snapshot yields one
    version per key.
    """
    cols = [*keys, *tracked]
    snap = (snapshot.select(*cols).groupBy(*keys)
            .agg(F.max(F.struct(*[F.col(c) for c in tracked])).alias("_a"))
            .select(*keys, *[F.col(f"_a.{c}").alias(c) for c in tracked]))
    day = F.lit(as_of).cast("date")
    if history is None:
        return snap.select(*cols, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                           F.lit(True).alias("is_current"))
    closed = history.where(~F.col("is_current"))
    open_ = history.where(F.col("is_current"))
    probe = snap.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in tracked],
                        F.lit(True).alias("_seen"))
    cmp = open_.join(probe, list(keys), "left")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    keep_open = cmp.where(F.col("_seen").isNotNull() & same).select(*history.columns)
    now_closed = (cmp.where(F.col("_seen").isNull() | ~same).select(*cols, "valid_from")
                  .withColumn("valid_to", day).withColumn("is_current", F.lit(False)))
    still_open_keys = keep_open.select(*keys)
    opened = (snap.join(still_open_keys, list(keys), "left_anti")
              .select(*cols, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                      F.lit(True).alias("is_current")))
    return (closed.select(*history.columns).unionByName(keep_open).unionByName(now_closed)
            .unionByName(opened))
