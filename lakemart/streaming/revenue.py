"""Payment streams: monthly revenue and sales by country kept current, and daily totals
closed after a lateness allowance.

Payments arrive as Parquet files in a folder. The running totals are
stateful aggregations whose state lives in the query's checkpoint folder, so a
restarted query resumes where it stopped and counts no payment twice. Each
micro-batch publishes the complete current result as a new version of a
catalog table named after the batch id: replaying a batch after a failure
rewrites the same version, so the published table is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.measures import money, month_bucket
from lakemart.sources.tables import join_path
from lakemart.sources.versions import commit_version

PAYMENTS_SCHEMA = "customerNumber BIGINT, checkNumber STRING, paymentDate DATE, amount DECIMAL(10,2)"


def payment_stream(spark: SparkSession, input_path: str, max_files_per_trigger: int | None = None,
                   schema: str = PAYMENTS_SCHEMA) -> DataFrame:
    """Payments files under ``input_path`` (a folder or glob) as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_path)


def _publisher(spark: SparkSession, root: str, database: str, table: str, columns):
    def publish(batch: DataFrame, batch_id: int) -> None:
        commit_version(spark, batch.select(*columns), join_path(root, "versions"), database, table,
                       join_path(root, "catalog", f"{database}.db"), version=f"batch-{batch_id:012d}")
    return publish


def start_published_aggregate(spark: SparkSession, totals: DataFrame, columns, root: str,
                              checkpoint: str, database: str, table: str,
                              available_now: bool = True) -> StreamingQuery:
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publisher(spark, root, database, table, columns)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_revenue_stream(payments: DataFrame) -> DataFrame:
    """Running payment totals per month of payment date (NULL dates form one row)."""
    return payments.groupBy(month_bucket("paymentDate").alias("year_month")).agg(
        F.sum(money("amount")).alias("_total"))


def _monthly_columns():
    return ("year_month", F.col("_total").cast("double").alias("monthly_revenue"))


def start_monthly_revenue(spark: SparkSession, input_path: str, root: str, checkpoint: str,
                          database: str = "streaming", table: str = "monthly_revenue",
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    totals = monthly_revenue_stream(payment_stream(spark, input_path, max_files_per_trigger))
    return start_published_aggregate(spark, totals, _monthly_columns(), root, checkpoint, database,
                                     table, available_now)


def sales_by_country_stream(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Running payment totals per customer country; the customers table is read as it stands."""
    joined = payments.select("customerNumber", "amount").join(
        customers.select("customerNumber", "country"), "customerNumber")
    return joined.groupBy("country").agg(F.sum(money("amount")).alias("_total"))


def _country_columns():
    return ("country", F.col("_total").cast("double").alias("total_sales"))


def start_sales_by_country(spark: SparkSession, input_path: str, customers: DataFrame, root: str,
                           checkpoint: str, database: str = "streaming",
                           table: str = "sales_by_country",
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    totals = sales_by_country_stream(payment_stream(spark, input_path, max_files_per_trigger),
                                     customers)
    return start_published_aggregate(spark, totals, _country_columns(), root, checkpoint, database,
                                     table, available_now)


def daily_revenue_stream(payments: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Payment totals per payment day, emitted once the watermark passes the day's end.

    Payments dated more than ``lateness`` before the latest date seen are
    dropped; undated payments have no event time and are dropped as well.
    """
    timed = payments.where(F.col("paymentDate").isNotNull()).withColumn(
        "event_time", F.col("paymentDate").cast("timestamp"))
    return (timed.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 day").alias("day"))
            .agg(F.sum(money("amount")).cast("double").alias("revenue"),
                 F.count(F.lit(1)).alias("payments"))
            .select(F.col("day.start").cast("date").alias("payment_day"), "revenue", "payments"))


def start_daily_revenue(spark: SparkSession, input_path: str, output: str, checkpoint: str,
                        lateness: str = "3 days", max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Append closed days to a Parquet folder (the file sink commits each batch exactly once)."""
    days = daily_revenue_stream(payment_stream(spark, input_path, max_files_per_trigger), lateness)
    writer = (days.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
