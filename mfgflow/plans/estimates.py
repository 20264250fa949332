"""Cheap estimates at scale: distinct customers, cycle-time quantiles, top products, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mfgflow.plans.common import Tables
from mfgflow.plans.lifecycle import order_states
from mfgflow.plans.reports import cycle_times

# HyperLogLog++ relative standard deviation: about 1%, far inside a 5% error budget.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 100000.
QUANTILE_ACCURACY = 100000


def approx_distinct_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roughly how many different firms ordered each product (HyperLogLog sketches).

    Each task keeps one small sketch per product and the sketches are merged after the
    shuffle, so a best-selling product costs no more than any other.
    """
    t = Tables(spark, data_dir)
    orders = t["sales_order"].select(F.col("id").alias("order_id"), "customer_id")
    return (t["order_line"].select("order_id", "product_id").join(orders, "order_id", "inner")
            .groupBy("product_id")
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers")))


def approx_cycle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-to-delivery hours per factory."""
    times = cycle_times(order_states(Tables(spark, data_dir))).filter(F.col("total_hours").isNotNull())
    q = F.percentile_approx("total_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (times.groupBy("factory_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("factory_id", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def approx_top_products(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The products on the most order lines, in one pass over the lines.

    Line counts per product are combined inside each task before the shuffle (a product
    on a tenth of all lines is one row per task), so the counts are exact at the price
    of an estimate; the top rows are then taken with a distributed top-k.
    """
    counts = (Tables(spark, data_dir)["order_line"].groupBy("product_id")
              .agg(F.count(F.lit(1)).cast("double").alias("lines")))
    best = counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(top)
    # At most ``top`` rows: numbering them needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("product_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "product_id", "lines")


def _uniform(id_col, seed: int):
    """A pseudo-random number in [0, 1) fixed by the row id, whatever the partitioning."""
    h = F.xxhash64(id_col, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_order_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 7) -> DataFrame:
    """Each order kept with probability ``fraction``; every status keeps at least one row.

    The draw is a hash of the order id, so reruns and retried tasks keep the same rows.
    The row each stratum keeps for sure is the one with the smallest draw: a partial
    ``min`` aggregate brings it along whole, so no order is shuffled.
    """
    columns = ["id", "status", "customer_id", "ordered_at"]
    orders = Tables(spark, data_dir)["sales_order"].select(_uniform(F.col("id"), seed).alias("__u"), *columns)
    firsts = orders.groupBy(F.col("status").alias("__status")).agg(F.min(F.struct("__u", *columns)).alias("__first"))
    return (orders.where(F.col("__u") < fraction).select(columns)
            .union(firsts.select("__first.*").where(F.col("__u") >= fraction).select(columns)))
