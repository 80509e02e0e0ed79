"""Leave out most rows without a partner before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that stand for the wanted keys. The set ones are broadcast, 64 in a row: about 10 MB, however many keys there are.
BITS = 1 << 24


def likely(rows: DataFrame, keys: list[str], wanted: DataFrame, others: bool = False) -> DataFrame:
    """All ``rows`` whose ``keys`` are among those of ``wanted``, and a few more; or just the ``others``.

    Keys share bits by their hashes, so an exact join has to follow. The more keys are wanted, the more rows pass.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(BITS))
    bit = (place % 64).cast("int")
    words = (wanted.select(F.floor(place / 64).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    return rows.join(F.broadcast(words), (F.floor(place / 64) == F.col("_word")) & (F.getbit("_bits", bit) == 1),
                     "left_anti" if others else "left_semi")
