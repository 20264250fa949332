"""Audits of the incoming feeds: retried calls and late or unknown status changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.plans.common import Tables
from mfgflow.sources.tables import run_dir

DAY_SECONDS = 86400


def delay_seconds():
    return (F.unix_seconds(F.col("received_at")) - F.unix_seconds(F.col("ts"))).cast("long")


def duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls delivered more than once, with their number of copies."""
    log = Tables(spark, data_dir)["request_log"]
    return (log.groupBy("request_id")
            .agg(F.first("proc").alias("proc"), F.first("ts").alias("ts"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


DUPLICATE_REQUESTS_SQL = """
SELECT request_id, any_value(proc) AS proc, any_value(ts) AS ts, COUNT(*) AS copies
FROM request_log GROUP BY request_id HAVING COUNT(*) > 1
"""


def late_status_events(spark: SparkSession, data_dir: str,
                       max_delay_seconds: int = DAY_SECONDS) -> DataFrame:
    """Status changes that reached us more than ``max_delay_seconds`` after they were made."""
    feed = Tables(spark, data_dir)["status_change"].dropDuplicates(["seq"])
    return (feed.withColumn("delay_seconds", delay_seconds())
            .filter(F.col("delay_seconds") > max_delay_seconds)
            .select("seq", "order_id", "purchase_id", "ts", "received_at", "delay_seconds"))


LATE_STATUS_EVENTS_SQL = """
SELECT DISTINCT seq, order_id, purchase_id, ts, received_at,
       CAST(epoch(received_at) - epoch(ts) AS BIGINT) AS delay_seconds
FROM status_change WHERE epoch(received_at) - epoch(ts) > 86400
"""


def cleaned_feed(status_change: DataFrame, sales_order: DataFrame, purchase: DataFrame) -> DataFrame:
    feed = status_change.dropDuplicates(["seq"])
    orders = sales_order.select(F.col("id").alias("order_id")).distinct().withColumn("__o", F.lit(True))
    purchases = (purchase.select(F.col("id").alias("purchase_id")).distinct()
                 .withColumn("__p", F.lit(True)))
    # A change names an order or a purchase. Each kind meets its own table, as rows without
    # a key would all go to one task.
    of_order = feed.where("order_id IS NOT NULL").join(orders, "order_id", "left").withColumn("__p", F.lit(None))
    of_purchase = feed.where("order_id IS NULL AND purchase_id IS NOT NULL").join(
        purchases, "purchase_id", "left").withColumn("__o", F.lit(None))
    neither = feed.where("order_id IS NULL AND purchase_id IS NULL").withColumns({"__o": F.lit(None), "__p": F.lit(None)})
    joined = of_order.unionByName(of_purchase).unionByName(neither)
    delay = delay_seconds()
    return joined.select("seq", "order_id", "purchase_id", "new_status", "factory_id", "ts",
                         "received_at",
                         (F.col("__o").isNotNull() | F.col("__p").isNotNull()).alias("known"),
                         delay.alias("delay_seconds"), (delay > DAY_SECONDS).alias("late"))


def clean_status_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicated feed with a known flag and the delivery delay; written as a table."""
    t = Tables(spark, data_dir)
    path = out_dir or os.path.join(run_dir(spark, "clean_status_feed"), "status_change")
    cleaned_feed(t["status_change"], t["sales_order"], t["purchase"]).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


CLEAN_STATUS_FEED_SQL = """
WITH f AS (SELECT DISTINCT * FROM status_change)
SELECT f.seq, f.order_id, f.purchase_id, f.new_status, f.factory_id, f.ts, f.received_at,
  (f.order_id IN (SELECT id FROM sales_order) OR f.purchase_id IN (SELECT id FROM purchase))
    IS TRUE AS known,
  CAST(epoch(f.received_at) - epoch(f.ts) AS BIGINT) AS delay_seconds,
  epoch(f.received_at) - epoch(f.ts) > 86400 AS late
FROM f
"""
