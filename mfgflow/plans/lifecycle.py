"""Order and purchase lifecycle jobs driven by the status change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators import lifecycle
from mfgflow.operators.relational import status_changes
from mfgflow.plans.common import Tables
from mfgflow.sources.tables import SMALL_TASKS, durable, run_dir


def order_verdicts(t: Tables) -> DataFrame:
    """Verdicts of all order changes, replayed and saved once for all uses of a job's tables."""
    return t.once("order_verdicts", lambda: lifecycle.validate_order_events(t["sales_order"], t["status_change"]))


def purchase_verdicts(t: Tables) -> DataFrame:
    return t.once("purchase_verdicts", lambda: lifecycle.validate_purchase_events(t["purchase"], t["status_change"]))


def validate_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested order status change with its verdict under the lifecycle rules."""
    return order_verdicts(Tables(spark, data_dir))


def validate_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested purchase status change with its verdict under the purchase rules."""
    return purchase_verdicts(Tables(spark, data_dir))


ORDER_STATE_COLUMNS = ["id", "status", "factory_id", "manufactured_at", "shipped_at",
                       "delivered_at", "n_accepted", "n_refused"]


def _judged(spark: SparkSession, feed: DataFrame, judge, folder: str, name: str,
            earlier: str | None) -> DataFrame:
    """Verdicts of the changes that no earlier run has judged; writes them with the earlier ones."""
    known = spark.read.parquet(earlier) if earlier else None
    new = durable(judge(feed if known is None else feed.join(known.select("seq"), "seq", "left_anti")), SMALL_TASKS)
    (new if known is None else known.unionByName(new)).write.mode("errorifexists").parquet(os.path.join(folder, name))
    return new


def advance_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   earlier_verdicts: str | None = None) -> DataFrame:
    """Bring stored orders up to date from the feed and merge them into the order table.

    Writes the verdict of every change (``order_verdicts``), the merged order table with
    its own columns (``sales_order``) and each order's state with its counts, which it
    returns. ``earlier_verdicts`` is the verdict table of an earlier run: changes in it
    keep their verdicts and aren't replayed, so a rerun on the merged orders with the same
    feed changes no order.
    """
    t = Tables(spark, data_dir)
    folder = out_dir or run_dir(spark, "advance_orders")
    verdicts = _judged(spark, t["status_change"], lambda feed: lifecycle.validate_order_events(t["sales_order"], feed),
                       folder, "order_verdicts", earlier_verdicts)
    state = durable(lifecycle.order_state(t["sales_order"], verdicts))
    state.select(t["sales_order"].columns).write.mode("errorifexists").parquet(os.path.join(folder, "sales_order"))
    return state.select(*ORDER_STATE_COLUMNS)


def advance_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      earlier_verdicts: str | None = None) -> DataFrame:
    """Bring stored purchases up to date from the feed and merge the new statuses.

    Writes every change with its verdict, the accepted changes for stock accounting, and
    the merged purchase table. ``earlier_verdicts`` is as for ``advance_orders``.
    """
    t = Tables(spark, data_dir)
    folder = out_dir or run_dir(spark, "advance_purchases")
    verdicts = _judged(spark, t["status_change"], lambda feed: lifecycle.validate_purchase_events(t["purchase"], feed),
                       folder, "purchase_verdicts", earlier_verdicts)
    verdicts.filter(F.col("verdict") == "accepted").write.mode("errorifexists").parquet(
        os.path.join(folder, "accepted_purchase_changes"))
    state = durable(lifecycle.purchase_state(t["purchase"], verdicts))
    state.select(t["purchase"].columns).write.mode("errorifexists").parquet(os.path.join(folder, "purchase"))
    return state.select("id", "status", "received_at", "n_accepted", "n_refused")


def order_states(t: Tables) -> DataFrame:
    """Orders as advance_orders leaves them (not written)."""
    return lifecycle.order_state(t["sales_order"], order_verdicts(t))


def purchase_states(t: Tables) -> DataFrame:
    return lifecycle.purchase_state(t["purchase"], purchase_verdicts(t))


def stamp_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufactured, shipped and delivered times set by accepted changes in the feed."""
    return lifecycle.stamp_milestones(order_verdicts(Tables(spark, data_dir)))


def route_order_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted order change tagged with the stock or shipping action it triggers."""
    return lifecycle.route_transitions(order_verdicts(Tables(spark, data_dir)))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statuses each order went through, with the time of each accepted change."""
    t = Tables(spark, data_dir)
    return lifecycle.status_history(t["sales_order"], order_verdicts(t))


def purchase_status_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose status differs between the stored table and the latest requests."""
    t = Tables(spark, data_dir)
    before = t["purchase"]
    after = lifecycle.latest_status_snapshot(before, t["status_change"])
    return (lifecycle_diff(before, after)
            .select(F.col("id").alias("purchase_id"), "old_status", "new_status"))


def lifecycle_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    return status_changes(before, after, "id", "status")


PURCHASE_STATUS_DIFF_SQL = """
WITH f AS (SELECT DISTINCT seq, purchase_id, new_status, ts FROM status_change
           WHERE purchase_id IS NOT NULL),
latest AS (SELECT purchase_id, arg_max(new_status, (ts, seq)) AS st FROM f GROUP BY purchase_id)
SELECT p.id AS purchase_id, p.status AS old_status, CAST(l.st AS INTEGER) AS new_status
FROM purchase p JOIN latest l ON l.purchase_id = p.id
WHERE p.status IS DISTINCT FROM l.st
"""


def status_at_line_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each purchase line's purchase at the moment the line was inserted.

    A line is inserted when its purchase is placed (at ``purchased_at``) and the purchase
    starts in status 1 (ordering). A purchase accepts at most one change (to received or
    cancelled), so the status at insert is that change's new status if it was made at or
    before the insert time, else 1. One join per line to at most one change per purchase:
    no per-purchase window, so a purchase with very many lines is split like any join.
    Only lines inserted in status 1 count as incoming stock.
    """
    t = Tables(spark, data_dir)
    purchases = t["purchase"].select(F.col("id").alias("purchase_id"), "purchased_at")
    accepted = (purchase_verdicts(t).filter(F.col("verdict") == "accepted")
                .select("purchase_id", F.col("ts").alias("__changed_at"),
                        F.col("new_status").alias("__changed_to")))
    lines = t["purchase_line"].join(purchases, "purchase_id", "inner")
    status = F.when(F.col("__changed_at") <= F.col("purchased_at"), F.col("__changed_to")).otherwise(F.lit(1))
    return (lines.join(accepted, "purchase_id", "left")
            .select("purchase_id", "vendor_id", "material_id", "qty",
                    F.col("purchased_at").alias("inserted_at"),
                    status.cast("int").alias("status_at_insert"),
                    (status == 1).alias("counts_as_incoming")))
