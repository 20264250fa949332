"""Transfers of surplus materials between factories.

What factories lack and what they can spare are two queues of units per material, the largest
amounts first. Numbering the units of both turns each factory into a range, and who sends to
whom is where the ranges overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def plan_transfers(position: DataFrame) -> DataFrame:
    """(material_id, from_factory_id, to_factory_id, quantity) for balances with one row per pair.

    A factory lacks what is reserved beyond its stock on hand and can spare what is on hand
    beyond reservations. Both queues go by amount, then by factory id. A window holds one
    material's factories, at most as many rows as there are factories.
    """
    gap, amount = F.col("on_hand") - F.col("required"), F.col("amount")
    of_material = Window.partitionBy("material_id")
    queue = Window.partitionBy("material_id", "sends").orderBy(F.desc("amount"), "factory_id")
    queued = (position.where(gap != 0).select("material_id", "factory_id", (gap > 0).alias("sends"), F.abs(gap).alias("amount"))
              .withColumn("unit", F.coalesce(F.sum("amount").over(queue.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("moved", F.least(F.coalesce(F.sum(F.when(F.col("sends"), amount)).over(of_material), F.lit(0)),
                                           F.coalesce(F.sum(F.when(~F.col("sends"), amount)).over(of_material), F.lit(0))))
              .where("unit < moved"))
    # Every unit at which a sender or a receiver begins starts a stretch that has one of each.
    sweep = of_material.orderBy("unit")
    until_here = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def current(sends):
        return F.last(F.when(sends, F.col("factory_id")), ignorenulls=True).over(until_here)

    quantity = F.coalesce(F.lead("unit").over(sweep), "moved") - F.col("unit")
    return queued.select("material_id", current(F.col("sends")).alias("from_factory_id"),
                         current(~F.col("sends")).alias("to_factory_id"), quantity.cast("long").alias("quantity")).where("quantity > 0")


def after_transfers(position: DataFrame, transfers: DataFrame) -> DataFrame:
    """The balances once all transfers have arrived."""
    moved = (transfers.select("material_id", F.col("from_factory_id").alias("factory_id"), (-F.col("quantity")).alias("gain"))
             .union(transfers.select("material_id", "to_factory_id", "quantity"))
             .groupBy("material_id", "factory_id").agg(F.sum("gain").alias("gain")))
    return position.join(moved, ["material_id", "factory_id"], "left").withColumn(
        "on_hand", F.col("on_hand") + F.coalesce("gain", F.lit(0))).select(position.columns)
