"""Ordered computations that stay distributed when a group, or the whole table, is large.

A window with no partition, or a partition holding a third of the table, runs
in a single task. These operators split the ordering instead:

* :func:`numbered` numbers rows in one total order: they are dealt into ranges,
  sorted there and numbered from the end of the range before.
* :func:`global_positions` numbers rows (and sums a value) in one total order:
  rows are range-partitioned on the whole order, tie-breaks included, numbered
  inside each partition and offset by the totals of the partitions before it.
* :func:`running_total` is a per-group cumulative sum whose group is split by a
  coarse key that follows the order (a month for a date order), so one hot
  group is spread over many tasks.
* :func:`grouped_median` finds exact medians by counting each distinct value
  once and walking cumulative counts, never collecting a group's values; a
  large group is split into value ranges, as a running total is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.sources.workspace import cut_lineage


def numbered(df: DataFrame, *order: Column, position: str = "position") -> DataFrame:
    """Append ``position``, from 0 without gaps, in the given order of the whole table.

    Rows are shuffled once: a row's place inside its range comes with the sort, and
    only the number of rows of each range is added up. Rows that tie get an
    arbitrary order, which stays as it is in the result.
    """
    base = cut_lineage(df)  # the ranges are sampled first, then the rows are read again
    placed = cut_lineage(base.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()))
    # The upper bits hold the range, the lower 33 the place inside it.
    in_range = F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(F.shiftright("_place", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # ``offsets`` holds one row for each range.
    return (placed.withColumn("_range", F.shiftright("_place", 33)).join(F.broadcast(offsets), "_range")
            .withColumn(position, F.col("_offset") + in_range).select(*df.columns, position))


def global_positions(df: DataFrame, primary: str, *, descending: bool, tiebreak: Sequence[str] = (),
                     nulls_last: bool = True, value: str | None = None,
                     position: str = "position", running: str = "running",
                     buckets: int | None = None) -> DataFrame:
    """Append ``position`` (from 1) in the order (primary, tiebreak...) and, when ``value``
    is given, ``running``: the sum of ``value`` over rows up to and including the row.

    ``primary`` must be numeric; ``tiebreak`` columns sort ascending and must
    make the order total for positions to be unique.
    """
    p = F.col(primary)
    p_order = p.desc_nulls_last() if descending and nulls_last else (
        p.desc_nulls_first() if descending else (p.asc_nulls_last() if nulls_last else p.asc_nulls_first()))
    order = [p_order] + [F.col(c).asc() for c in tiebreak]
    val = F.col(value) if value else F.lit(0)
    base = cut_lineage(df)  # the ranges are sampled first, then the rows are read again
    ranged = base.repartitionByRange(buckets, *order) if buckets else base.repartitionByRange(*order)
    # The number of a range is kept with its rows, as later steps deal them anew.
    tagged = cut_lineage(ranged.withColumn("_b", F.spark_partition_id()))
    totals = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"), F.sum(val).alias("_bs"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_off_s"))
    within = Window.partitionBy("_b").orderBy(*order)
    # ``offsets`` holds one row for each partition.
    out = (tagged.join(F.broadcast(offsets), "_b")
           .withColumn(position, (F.col("_off_n") + F.row_number().over(within)).cast("bigint")))
    if value:
        out = out.withColumn(running, F.col("_off_s") + F.coalesce(
            F.sum(val).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)))
    return out.drop("_b", "_off_n", "_off_s")


def running_total(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                  value: str, out: str, coarse: Column) -> DataFrame:
    """Cumulative sum of ``value`` per partition in ``order_by`` order, ties included.

    A row's total covers every row of its partition that sorts before it or ties
    with it on ``order_by``. ``coarse`` must be non-decreasing in that order and
    equal for tied rows (for example the month of a date ordering); it splits
    each partition into pieces that are summed in separate tasks.
    """
    keys = list(partition_by)
    tagged = df.withColumn("_piece", coarse)
    piece_totals = tagged.groupBy(*keys, "_piece").agg(F.sum(value).alias("_piece_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = piece_totals.select(*keys, "_piece",
                                  F.coalesce(F.sum("_piece_sum").over(earlier), F.lit(0))
                                  .alias("_offset"))
    # Default frame with an ORDER BY is RANGE ... CURRENT ROW: tied rows share one total.
    within = Window.partitionBy(*keys, "_piece").orderBy(*order_by)
    return (tagged.join(offsets, [*keys, "_piece"])
            .withColumn(out, F.col("_offset") + F.sum(value).over(within))
            .drop("_piece", "_offset"))


def grouped_median(df: DataFrame, group_by: Sequence[str], value: str, out: str = "median",
                   count_out: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    NULL values are ignored. Returns one row per group with ``out`` (and the
    group's count as ``count_out`` when given).

    Each distinct value is counted once, and cumulative counts are walked in value
    order. A group's values are cut by magnitude (eight pieces for each doubling),
    ordered piece by piece and offset by the counts of the pieces before.
    """
    keys = list(group_by)
    v = F.col(value)
    present = df.where(v.isNotNull())
    counts = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    size = v.cast("double")
    magnitude = F.signum(size) * F.floor(F.log2(F.abs(size) + 1) * 8)
    cum = running_total(counts, keys, [value], "_n", "_cum", coarse=magnitude).join(totals, keys)
    lo_idx = F.floor((F.col("_total") + 1) / 2)
    hi_idx = F.floor(F.col("_total") / 2) + 1
    start = F.col("_cum") - F.col("_n") + 1
    agg = cum.groupBy(*keys).agg(
        F.min(F.when((start <= lo_idx) & (F.col("_cum") >= lo_idx), v)).alias("_lo"),
        F.min(F.when((start <= hi_idx) & (F.col("_cum") >= hi_idx), v)).alias("_hi"),
        F.first("_total").alias("_total"))
    result = agg.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias(out),
                        F.col("_total").alias(count_out or "_total"))
    return result if count_out else result.drop("_total")
