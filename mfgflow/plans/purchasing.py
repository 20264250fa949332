"""Purchase totals, vendor volumes and the open purchase backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators import lifecycle, relational
from mfgflow.operators.quantiles import exact_quantiles
from mfgflow.plans.common import Tables
from mfgflow.plans.lifecycle import purchase_states
from mfgflow.sources.tables import durable

DEFAULT_AS_OF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total qty of each material on each purchase, and its number of distinct vendors."""
    return relational.purchase_totals(Tables(spark, data_dir)["purchase_line"])


PURCHASE_TOTALS_SQL = """
SELECT purchase_id, material_id, CAST(SUM(qty) AS BIGINT) AS quantity,
       CAST(COUNT(DISTINCT vendor_id) AS INTEGER) AS n_vendors
FROM purchase_line GROUP BY purchase_id, material_id
"""


def purchases_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that have at least one line: the ones whose receipt can move stock."""
    t = Tables(spark, data_dir)
    return (relational.semi_join(t["purchase"],
                                 t["purchase_line"].select(F.col("purchase_id").alias("id")), "id")
            .select("id", "factory_id", "status", "purchased_at")
            .dropDuplicates(["id"]))


PURCHASES_WITH_LINES_SQL = """
SELECT DISTINCT id, factory_id, status, purchased_at FROM purchase
WHERE id IN (SELECT purchase_id FROM purchase_line)
"""


def vendor_supply_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each material each vendor supplied, on how many purchases."""
    t = Tables(spark, data_dir)
    lines = relational.semi_join(t["purchase_line"],
                                 t["purchase"].select(F.col("id").alias("purchase_id")), "purchase_id")
    return (lines.groupBy("vendor_id", "material_id")
            .agg(F.sum(F.col("qty").cast("long")).alias("quantity"),
                 F.countDistinct("purchase_id").cast("long").alias("n_purchases")))


VENDOR_SUPPLY_VOLUME_SQL = """
SELECT vendor_id, material_id, CAST(SUM(qty) AS BIGINT) AS quantity,
       CAST(COUNT(DISTINCT purchase_id) AS BIGINT) AS n_purchases
FROM purchase_line WHERE purchase_id IN (SELECT id FROM purchase)
GROUP BY vendor_id, material_id
"""


def open_purchase_backlog(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Purchases still ordering after the change feed, with their age and ordered qty."""
    t = Tables(spark, data_dir)
    verdicts = lifecycle.validate_purchase_events(t["purchase"], t["status_change"])
    state = lifecycle.purchase_state(t["purchase"], verdicts).filter(F.col("status") == 1)
    qty = (t["purchase_line"].groupBy("purchase_id")
           .agg(F.sum(F.col("qty").cast("long")).alias("total_qty")))
    as_of_ts = F.lit(as_of).cast("timestamp")
    age = F.floor((F.unix_seconds(as_of_ts) - F.unix_seconds(F.col("purchased_at"))) / 86400)
    return (state.withColumnRenamed("id", "purchase_id").join(qty, "purchase_id", "left")
            .select("purchase_id", "factory_id", "purchased_at",
                    F.coalesce("total_qty", F.lit(0)).cast("long").alias("total_qty"),
                    age.cast("int").alias("age_days")))


def vendor_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from purchase to receipt per vendor: mean, median and 90th percentile.

    A purchase counts once for each of its vendors. Only receipts in the change feed have a
    time; purchases that were stored as received aren't measured.
    """
    t = Tables(spark, data_dir)
    days = (F.unix_micros("received_at") - F.unix_micros("purchased_at")) / 86_400_000_000
    states = purchase_states(t).select(F.col("id").alias("purchase_id"), "status", days.alias("days"))
    supplied = durable(t["purchase_line"].select("purchase_id", "vendor_id").distinct().join(states, "purchase_id")
                       .where("days IS NOT NULL OR status = 1"))
    vendors = supplied.groupBy("vendor_id").agg(
        F.count("days").alias("n_received"), F.count_if(F.col("status") == 1).alias("n_waiting"), F.avg("days").alias("avg_days"))
    return vendors.join(exact_quantiles(supplied, "vendor_id", "days", {"median_days": 0.5, "p90_days": 0.9}), "vendor_id", "left")
