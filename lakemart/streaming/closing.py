"""Daily payment totals that are final: each day is closed once its allowance for late payments is over.

Payments carry the day they reached the books besides the day they were made. Arrival
days only move forward, so they are the stream's clock. A post-dated payment can't close days too
early, and what counts as late depends on the payment alone, not on how the input was cut into
batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakemart.functions.measures import days_between

ARRIVALS_SCHEMA = ("arrivalNumber BIGINT, arrivedOn DATE, customerNumber BIGINT, checkNumber STRING, "
                   "paymentDate DATE, amount DECIMAL(10,2)")


def closed_days(arrivals: DataFrame, allowance: int = 14) -> DataFrame:
    """Revenue and number of payments for each payment day, once no payment can count any more.

    A payment counts if it arrived at most ``allowance`` days after its payment day;
    later ones and undated ones are dropped. Arrivals must come in order of ``arrivedOn``.
    """
    counted = (arrivals.where(days_between("arrivedOn", "paymentDate") <= allowance)
               .select("paymentDate", (F.col("amount") * 100).cast("bigint").alias("cents"),
                       F.col("arrivedOn").cast("timestamp").alias("arrived"))
               # The day that is arriving may go on in the next batch.
               .withWatermark("arrived", "1 day"))

    def total(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cents, payments = state.get if state.exists else (0, 0)
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"payment_day": [key[0]], "revenue": [cents / 100], "payments": [payments]})
            return
        for batch in batches:
            cents += int(batch["cents"].sum())
            payments += len(batch)
        state.update((cents, payments))
        last = pd.Timestamp(key[0], tz="UTC") + pd.Timedelta(days=allowance)
        state.setTimeoutTimestamp(max(int(last.timestamp() * 1000), state.getCurrentWatermarkMs() + 1))

    return counted.groupBy("paymentDate").applyInPandasWithState(
        total, "payment_day date, revenue double, payments bigint", "cents bigint, payments bigint",
        "append", GroupStateTimeout.EventTimeTimeout)


def start_closed_days(spark: SparkSession, input_path: str, output: str, checkpoint: str, allowance: int = 14,
                      available_now: bool = True) -> StreamingQuery:
    """Append closed days to a Parquet folder; the file sink commits each batch exactly once."""
    days = closed_days(spark.readStream.schema(ARRIVALS_SCHEMA).parquet(input_path), allowance)
    writer = (days.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
