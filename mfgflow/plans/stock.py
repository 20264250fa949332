"""Stock movements, balances, ledger, breaches and derived stock reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators import lots, stock, transfers
from mfgflow.operators.relational import lines_of_orders, material_requirements
from mfgflow.functions.calendar import utc_week_start
from mfgflow.plans.common import Tables
from mfgflow.plans.lifecycle import order_states, order_verdicts, purchase_verdicts
from mfgflow.sources.tables import SMALL_TASKS, durable, run_dir

DEFAULT_AS_OF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def reserve_movements(t: Tables) -> DataFrame:
    return stock.reserve_movements(order_verdicts(t), t["order_line"], t["bom"])


def consume_movements(t: Tables) -> DataFrame:
    return stock.consume_movements(order_verdicts(t), t["order_line"], t["bom"])


def receipt_movements(t: Tables) -> DataFrame:
    return stock.receipt_movements(purchase_verdicts(t), t["purchase"], t["purchase_line"])


def all_movements(t: Tables) -> DataFrame:
    """Movements of accepted order and purchase changes (stored lines are already opening)."""
    return t.once("movements", lambda: stock.order_movements(
        order_verdicts(t), t["order_line"], t["bom"]).unionByName(receipt_movements(t)))


def reserve_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials reserved when an order enters production, as stock movements."""
    return durable(reserve_movements(Tables(spark, data_dir)), SMALL_TASKS)


def consume_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials released and taken out of stock when an order's production finishes."""
    return durable(consume_movements(Tables(spark, data_dir)), SMALL_TASKS)


def post_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored purchase line as an incoming movement at its purchase's factory."""
    t = Tables(spark, data_dir)
    return stock.line_posting_movements(t["purchase_line"], t["purchase"])


POST_PURCHASE_LINES_SQL = """
SELECT l.material_id, p.factory_id, p.purchased_at AS ts, 1 AS kind, l.purchase_id AS source_id,
       CAST(0 AS BIGINT) AS d_required, CAST(l.qty AS BIGINT) AS d_incoming,
       CAST(0 AS BIGINT) AS d_on_hand
FROM purchase_line l JOIN purchase p ON p.id = l.purchase_id
"""


def receive_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted receipts move incoming to on hand; accepted cancellations release incoming."""
    return receipt_movements(Tables(spark, data_dir))


def position(t: Tables) -> DataFrame:
    return t.once("position", lambda: stock.stock_position(t["inventory"], all_movements(t)))


def stock_position(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Closing stock per material and factory; written as the new inventory table."""
    t = Tables(spark, data_dir)
    path = out_dir or os.path.join(run_dir(spark, "stock_position"), "inventory")
    position(t).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stock_position_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock the original triggers compute: receipts at every factory, orders ignored."""
    t = Tables(spark, data_dir)
    gains = stock.as_written_receipts(t["purchase"], t["status_change"], t["purchase_line"])
    return stock.stock_position_as_written(t["inventory"], gains)


STOCK_POSITION_AS_WRITTEN_SQL = """
WITH f AS (SELECT DISTINCT c.seq, c.purchase_id, c.new_status, c.ts, p.status AS stored
           FROM status_change c JOIN purchase p ON p.id = c.purchase_id),
r AS (SELECT purchase_id, new_status,
             COALESCE(lag(new_status) OVER (PARTITION BY purchase_id ORDER BY ts, seq), stored) AS prev
      FROM f),
times AS (SELECT purchase_id, COUNT(*) AS times FROM r
          WHERE new_status = 2 AND prev IS DISTINCT FROM 2 GROUP BY purchase_id),
tot AS (SELECT purchase_id, material_id, SUM(qty) AS q FROM purchase_line GROUP BY 1, 2),
gain AS (SELECT tot.material_id, SUM(times.times * tot.q) AS g
         FROM times JOIN tot ON tot.purchase_id = times.purchase_id GROUP BY 1)
SELECT i.material_id, i.factory_id, CAST(SUM(i.required) AS BIGINT) AS required,
       CAST(SUM(i.incoming) AS BIGINT) AS incoming,
       CAST(SUM(i.on_hand + COALESCE(gain.g, 0)) AS BIGINT) AS on_hand
FROM inventory i LEFT JOIN gain ON gain.material_id = i.material_id
GROUP BY i.material_id, i.factory_id
"""


def ledger(t: Tables) -> DataFrame:
    return stock.stock_ledger(t["inventory"], all_movements(t))


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balances after every movement, per material and factory, for audit."""
    return durable(ledger(Tables(spark, data_dir)), SMALL_TASKS)


def stock_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material and factory, the first movement that leaves a balance below zero."""
    t = Tables(spark, data_dir)
    return durable(stock.stock_breaches(ledger(t), stock.opening_balances(t["inventory"])), SMALL_TASKS)


def material_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose closing reserved quantity exceeds what the factory holds."""
    p = position(Tables(spark, data_dir))
    return (p.filter(F.col("on_hand") < F.col("required"))
            .select("material_id", "factory_id", "required", "on_hand", "incoming",
                    (F.col("required") - F.col("on_hand")).alias("shortfall")))


def stock_days_of_cover(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = DEFAULT_AS_OF, window_days: int = 28) -> DataFrame:
    """Days each factory's stock of a material lasts at its last 28 days' consumption."""
    t = Tables(spark, data_dir)
    as_of_ts = F.lit(as_of).cast("timestamp")
    start = F.lit(as_of - dt.timedelta(days=window_days)).cast("timestamp")
    consumed = durable(consume_movements(t).filter((F.col("ts") >= start) & (F.col("ts") < as_of_ts))
                       .groupBy("material_id", "factory_id")
                       .agg((-F.sum("d_on_hand")).cast("long").alias("consumed_28d"))
                       .filter(F.col("consumed_28d") > 0), SMALL_TASKS)
    return (position(t).join(consumed, ["material_id", "factory_id"], "inner")
            .select("material_id", "factory_id", "on_hand", "consumed_28d",
                    (F.col("on_hand") * float(window_days) / F.col("consumed_28d")).alias("days_of_cover")))


def weekly_material_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday start) quantity of each material reserved by orders entering production."""
    moves = reserve_movements(Tables(spark, data_dir))
    return durable(moves.groupBy("material_id", utc_week_start("ts").alias("week_start"))
                   .agg(F.sum("d_required").cast("long").alias("quantity"),
                        F.countDistinct("source_id").cast("long").alias("n_orders")), SMALL_TASKS)


def choose_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each received order without a factory, the one that can supply most of its materials."""
    t = Tables(spark, data_dir)
    waiting = durable(order_states(t).where("status = 1 AND factory_id IS NULL").select(F.col("id").alias("order_id")))
    needs = durable(material_requirements(lines_of_orders(t["order_line"], waiting), t["bom"]), SMALL_TASKS)
    return stock.best_supplied_factories(needs, waiting, position(t), t["factory"])


def trace_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which orders used the materials of each received purchase, oldest stock first.

    Recalling a spoiled delivery starts here: the result names the orders and their customers.
    """
    t = Tables(spark, data_dir)
    orders = t["sales_order"].select(F.col("id").alias("order_id"), "customer_id")
    return durable(lots.trace_lots(t["inventory"], all_movements(t)).join(orders, "order_id").select(
        "purchase_id", "material_id", "order_id", "factory_id", "customer_id", "quantity"), SMALL_TASKS)


def transfer_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which factories send surplus material to those that lack it, before anything is bought.

    Writes the closing balances as they will be after the transfers (``inventory``) and the
    transfers themselves, which it returns.
    """
    folder = out_dir or run_dir(spark, "transfer_stock")
    closing = position(Tables(spark, data_dir))
    path = os.path.join(folder, "transfers")
    transfers.plan_transfers(closing).write.mode("errorifexists").parquet(path)
    planned = spark.read.parquet(path)
    transfers.after_transfers(closing, planned).write.mode("errorifexists").parquet(os.path.join(folder, "inventory"))
    return planned


def reorder_plan(spark: SparkSession, data_dir: str,
                 as_of: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc),
                 periods: int = 6, period_days: int = 28) -> DataFrame:
    """What to order per material and factory, so that stock covers reservations and demand.

    Nothing from ``as_of`` on counts. The forecast follows from how often the last few periods
    reserved the material there and how much a time (see ``expected_reservations``).
    """
    t = Tables(spark, data_dir)
    t.put("status_change", t["status_change"].where(F.col("ts") < F.lit(as_of)))
    pair = ["material_id", "factory_id"]
    recent = durable(reserve_movements(t).where(F.col("ts") >= F.lit(as_of - dt.timedelta(days=periods * period_days))), SMALL_TASKS)
    forecasts = stock.expected_reservations(recent, pair, periods).withColumnRenamed("expected", "forecast")
    forecast = F.floor(F.greatest(F.coalesce("forecast", F.lit(0)), F.lit(0))).cast("long")
    return position(t).join(forecasts, pair, "left").select(
        *pair, "required", "incoming", "on_hand", forecast.alias("forecast"),
        F.greatest(F.lit(0), F.col("required") + forecast - F.col("on_hand") - F.col("incoming")).cast("long").alias("order_qty"))


def fulfillable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which orders entering production the opening stock at their factory can fully supply."""
    t = Tables(spark, data_dir)
    v = order_verdicts(t)
    starts = (v.filter((F.col("verdict") == "accepted") & (F.col("old_status") == 1)
                       & (F.col("new_status") == 2))
              .select("order_id", "factory_id", "ts", "seq"))
    lines = lines_of_orders(t["order_line"], starts)
    needs = durable(material_requirements(lines, t["bom"]), SMALL_TASKS)
    opening = stock.opening_balances(t["inventory"]).select("material_id", "factory_id", "on_hand")
    return stock.fulfillable_orders(starts, needs, opening)
