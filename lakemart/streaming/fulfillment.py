"""Order stream: every arriving order appended with its fulfilment days, exactly once.

The Parquet file sink records each committed batch in the output folder's
metadata log; together with the checkpoint this makes the output exactly-once
across restarts, and readers of the folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakemart.plans.marts import order_fulfillment

ORDERS_SCHEMA = ("orderNumber BIGINT, orderDate DATE, requiredDate DATE, shippedDate DATE, "
                 "status STRING, comments STRING, customerNumber BIGINT")


def order_stream(spark: SparkSession, input_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDERS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_path)


def start_order_fulfillment(spark: SparkSession, input_path: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    rows = order_fulfillment(order_stream(spark, input_path, max_files_per_trigger))
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
