"""Deal records into shards of near equal bytes through fixed virtual slots.

A record's key is hashed into one of thousands of slots for good. Only the map from
slots to shards depends on sizes; it is kept as a versioned table, and rebalancing
edits it, so that few slots move. Everything here is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Virtual slots; a map has one row for each, whatever the data's size.
SLOTS = 4096


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    """A record's slot, by a hash of its key alone."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slot: str = "slot", size: str = "size") -> DataFrame:
    """Bytes and records of every slot that has any."""
    return records.groupBy(F.col(slot).alias("slot")).agg(F.sum(size).alias("bytes"), F.count("*").alias("records"))


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None,
                 slots: int = SLOTS) -> DataFrame:
    """Map every slot to a shard so that the shards' bytes are near equal: ``slot, shard, bytes``.

    With a ``current`` map, a slot stays where it is as long as its shard exists and
    isn't over the mean; only its largest slots move then. They go, largest
    first, to whichever shard has the fewest bytes. The slots are folded in one row,
    which is bounded by their fixed number.
    """
    spark = sizes.sparkSession
    known = sizes.groupBy("slot").agg(F.sum("bytes").alias("bytes"))
    table = spark.range(slots).select(F.col("id").cast("int").alias("slot")).join(known, "slot", "left").fillna(0, ["bytes"])
    if current is None:
        table = table.withColumn("shard", F.lit(None).cast("int"))
    else:
        table = table.join(current.select("slot", F.col("shard").cast("int")), "slot", "left")
        table = table.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
        mean = table.groupBy().agg((F.sum("bytes") / shards).alias("mean"))
        held = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "slot").rowsBetween(Window.unboundedPreceding, 0))
        table = (table.crossJoin(F.broadcast(mean))  # one row
                 .withColumn("held", held)
                 .withColumn("shard", F.when(F.col("held") <= F.col("mean"), F.col("shard"))).drop("mean", "held"))
    row = table.groupBy().agg(F.array_sort(F.collect_list(F.struct(
        F.col("shard").isNull().alias("moves"), (-F.col("bytes")).alias("order"), "slot", "shard", "bytes"))).alias("all"))
    empty = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<struct<slot:int,shard:int,bytes:bigint>>").alias("map"))

    def place(state: Column, item: Column) -> Column:
        loads = state["loads"]
        target = F.coalesce(item["shard"], (F.array_position(loads, F.array_min(loads)) - 1).cast("int"))
        return F.struct(
            F.transform(loads, lambda load, i: F.when(i == target, load + item["bytes"]).otherwise(load)).alias("loads"),
            F.array_append(state["map"], F.struct(item["slot"].alias("slot"), target.alias("shard"), item["bytes"].alias("bytes"))).alias("map"))

    return row.select(F.inline(F.aggregate("all", empty, place)["map"]))


def save_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Write one version of a map; an existing version is never replaced."""
    slot_map.coalesce(1).write.parquet(f"{folder.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One version of a stored map, the latest by default: ``slot, shard, bytes, version``."""
    maps = spark.read.parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version)


def deal(records: DataFrame, slot_map: DataFrame, slot: str = "slot", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add each record's ``shard`` and its ``place`` there, without gaps from 0.

    Places run through a shard's slots in turn, so that records are numbered slot by
    slot, in ``order``, and no task gets a whole shard. Columns that are named so
    already are replaced.
    """
    records = records.drop("shard", "place")
    counts = records.groupBy(slot).agg(F.count("*").alias("_records"))
    before = F.sum("_records").over(Window.partitionBy("shard").orderBy(slot).rowsBetween(Window.unboundedPreceding, -1))
    starts = (counts.join(F.broadcast(slot_map.select(F.col("slot").alias(slot), "shard")), slot)
              .withColumn("_before", F.coalesce(before, F.lit(0))).drop("_records"))
    number = F.row_number().over(Window.partitionBy(slot).orderBy(*order))
    # One row for each slot: their number is fixed.
    return (records.join(F.broadcast(starts), slot)
            .withColumn("place", F.col("_before") + number - 1).drop("_before"))
