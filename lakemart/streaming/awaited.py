"""Follow each order until its customer pays or the wait is over, joining the streams of orders and payments.

Each stream has a clock of its own: the latest order day and the latest arrival day. An order is
decided once the payments' clock says that no payment can answer it any more, and a
payment is kept until the orders' clock has passed it. So it doesn't matter which stream is ahead.
What is still waiting is a pair of tables, written anew with each micro-batch under the batch's
number, as is its output. A batch that runs again after a failure starts from the tables of the one before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.measures import days_between
from lakemart.plans.settlement import live_orders, next_payments
from lakemart.sources.curated import read_parquet, write_parquet
from lakemart.sources.tables import join_path
from lakemart.sources.workspace import cut_lineage
from lakemart.streaming.closing import ARRIVALS_SCHEMA
from lakemart.streaming.fulfillment import ORDERS_SCHEMA

ORDER = ("orderNumber", "customerNumber", "orderDate")
PAYMENT = ("customerNumber", "paymentDate")


def both_streams(spark: SparkSession, orders_path: str, arrivals_path: str) -> DataFrame:
    """Orders and payment arrivals as one stream; the columns of the other kind are null."""
    orders = spark.readStream.schema(ORDERS_SCHEMA).parquet(orders_path).select(*ORDER, "status")
    arrivals = spark.readStream.schema(ARRIVALS_SCHEMA).parquet(arrivals_path).select(*PAYMENT, "amount", "arrivedOn")
    return orders.unionByName(arrivals, allowMissingColumns=True)


def _latest(*days: dt.date | None) -> dt.date | None:
    return max((x for x in days if x is not None), default=None)


def decide(batch: DataFrame, number: int, root: str, wait: int = 30, allowance: int = 7) -> None:
    """Take in one batch: write the orders that it decides and what waits for the next one."""
    spark = batch.sparkSession
    place = lambda kind, n: join_path(root, kind, f"batch-{n:09d}")
    batch = cut_lineage(batch)
    orders = live_orders(batch.where("orderNumber is not null")).withColumn("decided", F.lit(False))
    on_time = (F.col("amount") > 0) & (days_between("arrivedOn", "paymentDate") <= allowance)
    payments = batch.where(F.col("arrivedOn").isNotNull() & on_time).select(*PAYMENT)
    ordered_to, arrived_to = batch.agg(F.max("orderDate"), F.max("arrivedOn")).first()
    if number:
        waiting, open_payments, clocks = [read_parquet(spark, place(x, number - 1)) for x in ("waiting", "payments", "clocks")]
        before = clocks.first()
        ordered_to, arrived_to = _latest(ordered_to, before["ordered_to"]), _latest(arrived_to, before["arrived_to"])
        # Copies of an order may come in two batches; the decided one counts.
        orders = (waiting.unionByName(orders).groupBy(*ORDER).agg(F.max("decided").alias("decided")))
        payments = open_payments.unionByName(payments)
    orders, payments = cut_lineage(orders), payments.distinct()

    over = ~F.col("decided") & F.coalesce(F.lit(arrived_to).cast("date") > F.date_add("orderDate", wait + allowance), F.lit(False))
    due = orders.where(over)
    answers = next_payments(due, payments).select("customerNumber", F.col("day").alias("orderDate"), "next_paid")
    in_time = F.when(days_between("next_paid", "orderDate") <= wait, F.col("next_paid"))
    write_parquet(due.join(answers, ["customerNumber", "orderDate"]).select(*ORDER, in_time.alias("first_payment_date")), place("decided", number))

    # A decided order stays known while copies of it may still come.
    day = F.lit(ordered_to).cast("date")
    rest = cut_lineage(orders.withColumn("decided", F.col("decided") | over).where(~F.col("decided") | (F.col("orderDate") >= day)))
    oldest = rest.where("not decided").agg(F.min("orderDate")).first()[0]
    needed = min((x for x in (oldest, ordered_to) if x is not None), default=None)
    write_parquet(rest, place("waiting", number))
    write_parquet(payments if needed is None else payments.where(F.col("paymentDate") >= F.lit(needed)), place("payments", number))
    write_parquet(spark.range(1).select(day.alias("ordered_to"), F.lit(arrived_to).cast("date").alias("arrived_to")), place("clocks", number))


def start_order_payments(spark: SparkSession, orders_path: str, arrivals_path: str, root: str, checkpoint: str,
                         wait: int = 30, allowance: int = 7, available_now: bool = True) -> StreamingQuery:
    """Write each order once it is decided to ``<root>/decided``, with the first payment that answers it, if any."""
    writer = (both_streams(spark, orders_path, arrivals_path).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: decide(batch, number, root, wait, allowance)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def decided_orders(spark: SparkSession, root: str) -> DataFrame:
    """All orders decided so far: ``orderNumber, customerNumber, orderDate, first_payment_date``."""
    return spark.read.parquet(join_path(root, "decided", "*"))
