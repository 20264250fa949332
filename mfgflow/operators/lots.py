"""First-in-first-out matching of received lots with the orders that used them.

Stock leaves a factory in the order in which it came. Number the units of a material at a
factory by their arrival, the opening stock first: each receipt then is a range of these
numbers, and each use is the range that follows the previous use's. Which purchases an order
used is the overlap of its range with theirs. No unit and no order is replayed on its own;
running totals give both kinds of ranges.

An order that needs more than is there takes all of it, and what it lacks is not made up later.
The units lacking so far are the lowest point, below zero, that receipts less needs have reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mfgflow.operators.stock import KIND_CONSUME, KIND_RECEIVED, opening_balances
from mfgflow.sources.tables import SMALL_TASKS, durable

PAIR = ["material_id", "factory_id"]


def unit_ranges(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """The units that each receipt brought and each use took: ``first`` up to, not including, ``end``.

    Columns: material_id, factory_id, day, kind, source_id, first, end. Movements at pairs
    without an inventory row, and those of no units, are left out. Running totals start anew
    each day from one total per pair and day, so a busy pair's history is spread over tasks.
    """
    stock = opening_balances(inventory).select(*PAIR, F.greatest("on_hand", F.lit(0)).alias("opening"))
    received, used = (F.col("kind") == KIND_RECEIVED) & (F.col("d_on_hand") > 0), (F.col("kind") == KIND_CONSUME) & (F.col("d_on_hand") < 0)
    within = Window.partitionBy(*PAIR, "day").orderBy("ts", "kind", "source_id")
    so_far, before = (within.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    moves = (movements.where(received | used).join(stock.select(*PAIR), PAIR, "left_semi")
             .select(*PAIR, F.to_date("ts").alias("day"), "ts", "kind", "source_id", F.col("d_on_hand").alias("units"))
             .withColumn("balance", F.sum("units").over(so_far))
             .withColumn("arrived", F.sum(F.greatest("units", F.lit(0))).over(so_far))
             .withColumn("lowest_before", F.min("balance").over(before)))
    moves = durable(moves, SMALL_TASKS)
    by_day = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moves.groupBy(*PAIR, "day")
            .agg(F.sum("units").alias("net"), F.sum(F.greatest("units", F.lit(0))).alias("gain"), F.min("balance").alias("dip"))
            .join(stock, PAIR)
            .withColumn("start", F.col("opening") + F.coalesce(F.sum("net").over(by_day), F.lit(0)))
            .withColumn("arrived_before", F.col("opening") + F.coalesce(F.sum("gain").over(by_day), F.lit(0)))
            .withColumn("lowest", F.least(F.lit(0), F.min(F.col("start") + F.col("dip")).over(by_day)))
            .select(*PAIR, "day", "start", "arrived_before", "lowest"))
    low_before = F.least("lowest", F.col("start") + F.col("lowest_before"))
    low = F.least(low_before, F.col("start") + F.col("balance"))
    arrived = F.col("arrived_before") + F.col("arrived")
    taken_so_far = arrived - F.col("start") - F.col("balance") + low
    taken = -F.col("units") - (low_before - low)
    is_use = F.col("kind") == KIND_CONSUME
    return (moves.join(days, [*PAIR, "day"])
            .select(*PAIR, "day", "kind", "source_id",
                    F.when(is_use, taken_so_far - taken).otherwise(arrived - F.col("units")).alias("first"),
                    F.when(is_use, taken_so_far).otherwise(arrived).alias("end"))
            .where("end > first"))


def trace_lots(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Units of each purchase's materials that each order used, oldest stock first.

    Columns: purchase_id, material_id, order_id, factory_id, quantity. Opening stock gives no
    rows. Receipts are cut where a day's uses begin and end, and each pair and day is then
    swept once: every point where a receipt or a use begins starts a stretch of units that has
    one purchase and one order.
    """
    ranges = durable(unit_ranges(inventory, movements), SMALL_TASKS)
    uses, lots = ranges.where(F.col("kind") == KIND_CONSUME), ranges.where(F.col("kind") == KIND_RECEIVED)
    days = uses.groupBy(*PAIR, "day").agg(F.min("first").alias("from"), F.max("end").alias("to"))
    none = F.lit(None).cast("long")
    # A lot ends where the next begins or where the day's uses end, so starts are enough.
    starts = (lots.drop("day").join(days, PAIR).where("first < to AND end > from")
              .select(*PAIR, "day", F.greatest("first", "from").alias("unit"), F.col("source_id").alias("purchase_id"), none.alias("order_id"))
              .unionByName(uses.select(*PAIR, "day", F.col("first").alias("unit"), none.alias("purchase_id"), F.col("source_id").alias("order_id"))))
    sweep = Window.partitionBy(*PAIR, "day").orderBy("unit")
    until_here = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = starts.select(*PAIR, "day", "unit", F.lead("unit").over(sweep).alias("next"),
                              *[F.last(c, ignorenulls=True).over(until_here).alias(c) for c in ("purchase_id", "order_id")])
    return (stretches.join(days.select(*PAIR, "day", "to"), [*PAIR, "day"])
            .withColumn("quantity", F.coalesce("next", "to") - F.col("unit"))
            .where("quantity > 0 AND purchase_id IS NOT NULL AND order_id IS NOT NULL")
            .groupBy("purchase_id", "material_id", "order_id", "factory_id").agg(F.sum("quantity").cast("long").alias("quantity")))
