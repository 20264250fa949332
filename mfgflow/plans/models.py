"""Learned estimates: cancellation risk of open orders and weekly material demand forecasts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.functions.calendar import utc_week_start
from mfgflow.operators import stock
from mfgflow.plans.common import Tables
from mfgflow.plans.lifecycle import order_states
from mfgflow.plans.stock import reserve_movements
from mfgflow.sources.tables import SMALL_TASKS, durable, run_dir

FEATURES = ["n_lines", "n_products", "log_qty", "log_payment", "log_list_value", "order_day",
            "order_month", "order_dow", "address_len", "postal_missing", "firm_has_fax",
            "max_line_share"]


def placement_features(t: Tables) -> DataFrame:
    """Per order, what is known when it is placed: its row, its lines, products and firm."""
    prices = t["product"].select(F.col("id").alias("product_id"), "list_price")
    lines = (t["order_line"].join(prices, "product_id", "left")
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.countDistinct("product_id").alias("n_products"),
                  F.sum(F.greatest(F.col("qty"), F.lit(0)).cast("double")).alias("__qty"),
                  F.max(F.greatest(F.col("qty"), F.lit(0)).cast("double")).alias("__max_qty"),
                  F.sum(F.greatest(F.col("qty"), F.lit(0)).cast("double")
                        * F.coalesce(F.col("list_price"), F.lit(0)).cast("double")).alias("__value")))
    firms = (t["company"].dropDuplicates(["id"])
             .select(F.col("id").alias("customer_id"), F.col("fax").isNotNull().cast("double").alias("firm_has_fax")))
    orders = t["sales_order"].select(F.col("id").alias("order_id"), "customer_id", "payment",
                                     "address", "postal_code", "ordered_at")
    df = orders.join(lines, "order_id", "left").join(firms, "customer_id", "left")
    return df.select(
        "order_id",
        F.coalesce("n_lines", F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce("n_products", F.lit(0)).cast("double").alias("n_products"),
        F.log1p(F.coalesce("__qty", F.lit(0.0))).alias("log_qty"),
        F.log1p(F.greatest(F.col("payment").cast("double"), F.lit(0.0))).alias("log_payment"),
        F.log1p(F.greatest(F.coalesce("__value", F.lit(0.0)), F.lit(0.0))).alias("log_list_value"),
        (F.unix_seconds("ordered_at") / 86400.0).alias("order_day"),
        F.month("ordered_at").cast("double").alias("order_month"),
        F.dayofweek("ordered_at").cast("double").alias("order_dow"),
        F.coalesce(F.char_length("address"), F.lit(0)).cast("double").alias("address_len"),
        F.col("postal_code").isNull().cast("double").alias("postal_missing"),
        F.coalesce("firm_has_fax", F.lit(0.0)).alias("firm_has_fax"),
        F.coalesce(F.col("__max_qty") / F.greatest(F.col("__qty"), F.lit(1.0)), F.lit(0.0)).alias("max_line_share"))


def order_cancellation_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chance that each open order ends cancelled, learned from finished orders.

    Finished orders (delivered or cancelled after the change feed) train a logistic
    regression on placement-time features; those whose id ends in 0 are held out and
    scored with the open orders. The model and the scores are written.
    """
    t = Tables(spark, data_dir)
    states = order_states(t).select(F.col("id").alias("order_id"), "status")
    data = placement_features(t).join(states, "order_id", "inner")
    finished = F.col("status").isin(5, 6)
    held_out = F.pmod(F.col("order_id"), F.lit(10)) == 0
    data = durable(data.withColumn(
        "split", F.when(finished & held_out, F.lit("holdout"))
        .when(finished, F.lit("train"))
        .when(F.col("status").isin(1, 2, 3, 4), F.lit("open")))
        .withColumn("label", (F.col("status") == 6).cast("double")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="__raw", handleInvalid="keep"),
        StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
    ])
    model = pipeline.fit(data.filter(F.col("split") == "train"))
    folder = out_dir or run_dir(spark, "order_cancellation_risk")
    model.write().save(os.path.join(folder, "model"))
    scored = (model.transform(data.filter(F.col("split").isin("open", "holdout")))
              .select("order_id", "split", vector_to_array("probability")[1].alias("p_cancel")))
    path = os.path.join(folder, "scores")
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def material_demand_forecast(spark: SparkSession, data_dir: str, horizon_weeks: int = 4,
                             history_weeks: int = 8, as_of_week: dt.date | None = None) -> DataFrame:
    """Forecast each material's weekly reservations for the next ``horizon_weeks`` weeks.

    The history is what orders entering production reserved in the last ``history_weeks`` weeks
    up to ``as_of_week`` (default: the last week with data). How often a material was reserved
    and how much a time give the forecast (see ``expected_reservations``), the same for every
    week ahead. Weeks start on Monday (UTC).
    """
    moves = durable(reserve_movements(Tables(spark, data_dir)).select(
        "material_id", "d_required", utc_week_start("ts").alias("week_start")), SMALL_TASKS)
    last = moves.agg(F.max("week_start")).first()[0] if as_of_week is None else as_of_week
    if last is None:
        return spark.createDataFrame([], "material_id long, week_start date, forecast double, basis_weeks int")
    known = moves.where(F.col("week_start") <= F.lit(last))
    recent = stock.expected_reservations(known.where(F.col("week_start") > F.date_sub(F.lit(last), 7 * history_weeks)),
                                         ["material_id"], history_weeks)
    recent = durable(known.select("material_id").distinct().join(recent, "material_id", "left").select(
        "material_id", F.coalesce("expected", F.lit(0.0)).alias("forecast")), SMALL_TASKS)
    ahead = F.explode(F.sequence(F.date_add(F.lit(last), 7), F.date_add(F.lit(last), 7 * horizon_weeks),
                                 F.expr("INTERVAL 7 DAYS")))
    return recent.select("material_id", ahead.alias("week_start"), "forecast",
                         F.lit(history_weeks).alias("basis_weeks"))


def forecast_error(spark: SparkSession, data_dir: str, horizon_weeks: int = 4) -> DataFrame:
    """Back-test: forecast from the history before the last ``horizon_weeks`` weeks and
    compare with what was then reserved, against forecasting 0 and 1."""
    moves = reserve_movements(Tables(spark, data_dir))
    weekly = (moves.groupBy("material_id", utc_week_start("ts").alias("week_start"))
              .agg(F.sum("d_required").cast("double").alias("actual")))
    last = weekly.agg(F.max("week_start")).first()[0]
    cut = last - dt.timedelta(days=7 * horizon_weeks)
    fc = material_demand_forecast(spark, data_dir, horizon_weeks, as_of_week=cut)
    joined = fc.join(weekly, ["material_id", "week_start"], "left").fillna(0.0, ["actual"])
    return joined.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae_forecast"),
                      F.avg(F.abs(F.col("actual"))).alias("mae_zero"), F.avg(F.abs(F.col("actual") - 1)).alias("mae_one"))
