"""Operational reports over orders brought up to date by the change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mfgflow.functions.calendar import utc_date, utc_month_start, utc_week_start
from mfgflow.plans.common import Tables
from mfgflow.plans.lifecycle import order_states, order_verdicts

DEFAULT_AS_OF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
OPEN_STATUSES = (1, 2, 3, 4)


def hours_between(later: str, earlier: str):
    return (F.unix_seconds(F.col(later)) - F.unix_seconds(F.col(earlier))) / 3600.0


def cycle_times(states: DataFrame) -> DataFrame:
    return (states.filter(F.col("delivered_at").isNotNull())
            .select(F.col("id").alias("order_id"), "factory_id",
                    hours_between("manufactured_at", "ordered_at").alias("hours_to_manufacture"),
                    hours_between("shipped_at", "manufactured_at").alias("hours_to_ship"),
                    hours_between("delivered_at", "shipped_at").alias("hours_to_deliver"),
                    hours_between("delivered_at", "ordered_at").alias("total_hours")))


def order_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each delivered order spent in production, preparation and transit."""
    return cycle_times(order_states(Tables(spark, data_dir)))


def factory_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per factory and UTC day: orders started, manufactured, shipped and delivered."""
    v = order_verdicts(Tables(spark, data_dir))
    o, n = F.col("old_status"), F.col("new_status")
    steps = v.filter((F.col("verdict") == "accepted") & (n == o + 1) & o.between(1, 4))
    return (steps.groupBy("factory_id", utc_date("ts").alias("day"))
            .agg(*[F.sum((o == k).cast("long")).alias(name)
                   for k, name in ((1, "started"), (2, "manufactured"), (3, "shipped"),
                                   (4, "delivered"))]))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client firm: orders, amount charged, first and last order, cancellations."""
    t = Tables(spark, data_dir)
    states = order_states(t)
    per = (states.groupBy(F.col("customer_id"))
           .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("payment").alias("total_payment"),
                F.min("ordered_at").alias("first_order_at"), F.max("ordered_at").alias("last_order_at"),
                F.sum((F.col("status") == 6).cast("long")).alias("n_cancelled")))
    firms = t["company"].select(F.col("id").alias("customer_id")).distinct()
    return (firms.join(per, "customer_id", "left")
            .select("customer_id", F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
                    F.coalesce("total_payment", F.lit(0)).cast("long").alias("total_payment"),
                    "first_order_at", "last_order_at",
                    F.coalesce("n_cancelled", F.lit(0)).cast("long").alias("n_cancelled")))


def top_products_monthly(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten products ordered in the largest quantity in each calendar month.

    Quantities are summed per (month, product) with a partial aggregate first; the rank
    window then sorts one month's products, not its lines.
    """
    t = Tables(spark, data_dir)
    orders = t["sales_order"].select(F.col("id").alias("order_id"),
                                     utc_month_start("ordered_at").alias("month"))
    per = (t["order_line"].join(orders, "order_id", "inner")
           .groupBy("month", "product_id").agg(F.sum(F.col("qty").cast("long")).alias("quantity")))
    w = Window.partitionBy("month").orderBy(F.col("quantity").desc(), F.col("product_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int"), "product_id", "quantity"))


TOP_PRODUCTS_MONTHLY_SQL = """
WITH per AS (
  SELECT CAST(date_trunc('month', s.ordered_at) AS DATE) AS month, l.product_id,
         CAST(SUM(l.qty) AS BIGINT) AS quantity
  FROM order_line l JOIN sales_order s ON s.id = l.order_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY quantity DESC, product_id ASC) AS rank
      FROM per)
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, quantity FROM r WHERE rank <= 10
"""


def monthly_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month of ordering, how many orders now sit in each status."""
    states = order_states(Tables(spark, data_dir))
    return (states.groupBy(utc_month_start("ordered_at").alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def stuck_orders(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 days: int = 14) -> DataFrame:
    """Open orders whose last accepted change (or placement) is over ``days`` before as_of."""
    states = order_states(Tables(spark, data_dir))
    as_of_ts = F.lit(as_of).cast("timestamp")
    last = F.coalesce("last_change_at", "ordered_at")
    stuck_secs = F.unix_seconds(as_of_ts) - F.unix_seconds(F.col("last_change_at"))
    return (states.withColumn("last_change_at", last)
            .filter(F.col("status").isin(*OPEN_STATUSES) & (stuck_secs > days * 86400))
            .select(F.col("id").alias("order_id"), "status", "last_change_at",
                    F.floor(stuck_secs / 86400).cast("int").alias("days_stuck")))


def courier_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders handed to each courier per week (Monday start), and how many were delivered."""
    states = order_states(Tables(spark, data_dir)).filter(F.col("shipped_at").isNotNull())
    return (states.groupBy("courier_id", utc_week_start("shipped_at").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum(F.col("delivered_at").isNotNull().cast("long")).alias("n_delivered")))
