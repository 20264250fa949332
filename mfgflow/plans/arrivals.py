"""When open orders will arrive, learned from how long earlier orders took for each stage."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mfgflow.plans.common import Tables
from mfgflow.plans.lifecycle import order_states, order_verdicts
from mfgflow.sources.tables import durable, run_dir

# The status of an order during a stage, and the times at which the stage begins and ends.
STAGES = ((1, "ordered_at", "started_at"), (2, "started_at", "manufactured_at"),
          (3, "manufactured_at", "shipped_at"), (4, "shipped_at", "delivered_at"))


def hours_left_model(orders: DataFrame) -> DataFrame:
    """(status, hour, hours_in_all, hours_after): what finished stages tell about running ones.

    ``hours_in_all`` is how long a stage takes on average if it has already lasted ``hour``
    hours, and ``hours_after`` how long all later stages take. Stages are counted per hour of
    length first, so the model has a row per status and hour, however many orders there are.
    """
    stage = F.explode(F.array(*[F.struct(F.lit(status).alias("status"), ((F.unix_micros(end) - F.unix_micros(begin)) / 3.6e9).alias("hours"))
                                for status, begin, end in STAGES]))
    lengths = (orders.select(stage.alias("stage")).select("stage.*").where("hours >= 0")
               .groupBy("status", F.floor("hours").alias("hour")).agg(F.count("*").alias("n"), F.sum("hours").alias("hours")))
    means = lengths.groupBy("status").agg((F.sum("hours") / F.sum("n")).alias("mean"), F.max("hour").alias("longest"))
    later = means.select(F.col("status").alias("later_status"), F.col("mean").alias("later_mean"))
    stages = (means.join(later, F.col("later_status") > F.col("status"), "left").groupBy("status", "longest")
              .agg(F.coalesce(F.sum("later_mean"), F.lit(0.0)).alias("hours_after")))
    so_long = Window.partitionBy("status").orderBy(F.desc("hour"))
    return (stages.select("status", "hours_after", F.explode(F.sequence(F.lit(0).cast("long"), "longest")).alias("hour"))
            .join(lengths, ["status", "hour"], "left")
            .select("status", "hour", (F.sum("hours").over(so_long) / F.sum("n").over(so_long)).alias("hours_in_all"), "hours_after"))


def expected_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """When each order that is open at ``as_of`` will be delivered, if nobody cancels it.

    Only orders, changes and milestones before ``as_of`` count, for the orders' states and for
    the model, which is written (``model``). An order that has been in its stage for longer than
    any finished one is expected to leave it within the hour.
    """
    t, now = Tables(spark, data_dir), F.lit(as_of)
    t.put("sales_order", t["sales_order"].where(F.col("ordered_at") < now))
    t.put("status_change", t["status_change"].where(F.col("ts") < now))
    started = order_verdicts(t).where("verdict = 'accepted' AND new_status = 2").select(F.col("order_id").alias("id"), F.col("ts").alias("started_at"))
    reached = [F.when(F.col(c) < now, F.col(c)).alias(c) for c in ("ordered_at", "started_at", "manufactured_at", "shipped_at", "delivered_at")]
    orders = durable(order_states(t).join(started, "id", "left").select(F.col("id").alias("order_id"), "status", *reached))
    path = os.path.join(out_dir or run_dir(spark, "expected_delivery"), "model")
    hours_left_model(orders).write.mode("errorifexists").parquet(path)

    since = F.coalesce(*[F.when(F.col("status") == status, F.col(begin)) for status, begin, _ in STAGES], "ordered_at")
    hours = (F.unix_micros(now) - F.unix_micros(since)) / 3.6e9
    running = orders.where("status BETWEEN 1 AND 4").select("order_id", "status", hours.alias("hours"), F.floor(hours).alias("hour"))
    model = spark.read.parquet(path)
    after = model.select("status", "hours_after").distinct()
    left = F.greatest(F.coalesce(F.col("hours_in_all") - F.col("hours"), F.lit(0.0)), F.lit(0.5)) + F.coalesce("hours_after", F.lit(0.0))
    return (running.join(model.drop("hours_after"), ["status", "hour"], "left").join(after, "status", "left")
            .select("order_id", "status", F.timestamp_micros((F.unix_micros(now) + left * 3.6e9).cast("long")).alias("expected_at")))
