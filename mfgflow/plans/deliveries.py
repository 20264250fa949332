"""What leaves the factories: couriers' collection lists, and what delivered orders earned."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators.relational import lines_of_orders, material_requirements
from mfgflow.plans.common import Tables
from mfgflow.plans.lifecycle import order_states, purchase_states
from mfgflow.sources.tables import SMALL_TASKS, durable, run_dir


def order_weights(t: Tables, other_grams: int = 1000) -> DataFrame:
    """(order_id, weight_kg) of orders with lines; a unit of a product without a weight has ``other_grams``."""
    units = t["order_line"].groupBy("order_id", "product_id").agg(F.sum(F.col("qty").cast("long")).alias("units"))
    grams = F.sum(F.col("units") * F.coalesce("grams", F.lit(other_grams)))
    return (units.join(t["product_weight"], "product_id", "left").groupBy("order_id")
            .agg((grams / 1000).alias("weight_kg")))


def courier_manifests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order that waits for its courier, with where it goes, its weight and its fee.

    Postal codes that were sent as numbers get back their leading zero; what then isn't five
    digits is no postal code. Writes one folder per courier with the orders it can collect
    (``lists``) and the other orders with the names of what they lack (``incomplete``).
    """
    t = Tables(spark, data_dir)
    folder = out_dir or run_dir(spark, "courier_manifests")
    firms = t["company"].dropDuplicates(["id"]).select(F.col("id").alias("customer_id"), "company_name", "phone", F.lit(True).alias("has_firm"))
    fees = t["courier"].select(F.col("id").alias("courier_id"), "fee_per_kg", F.lit(True).alias("has_courier"))
    digits = F.regexp_replace("postal_code", "[^0-9]", "")
    code = F.when(F.length(digits) == 5, digits).when(F.length(digits) == 4, F.concat(F.lit("0"), digits))
    weight = F.coalesce("weight_kg", F.lit(0.0))
    waiting = (order_states(t).where("status = 3")
               .select(F.col("id").alias("order_id"), "customer_id", "courier_id", F.trim("address").alias("address"), code.alias("postal_code"))
               .join(order_weights(t), "order_id", "left").join(firms, "customer_id", "left").join(fees, "courier_id", "left"))
    lacks = F.array_compact(F.array(F.when(F.col("has_courier").isNull(), "courier"), F.when(F.col("has_firm").isNull(), "customer"),
                                    F.when(F.col("postal_code").isNull(), "postal_code")))
    orders = durable(waiting.select("order_id", "courier_id", "company_name", "phone", "address", "postal_code", weight.alias("weight_kg"),
                                    (weight * F.col("fee_per_kg")).alias("fee"), (F.size(lacks) == 0).alias("ready"), lacks.alias("missing")))
    orders.where("ready").drop("ready", "missing").write.mode("errorifexists").partitionBy("courier_id").parquet(os.path.join(folder, "lists"))
    orders.where("NOT ready").drop("ready").write.mode("errorifexists").parquet(os.path.join(folder, "incomplete"))
    return orders.drop("missing")


def material_prices(t: Tables) -> DataFrame:
    """(material_id, price): what a unit cost on average in all purchases that weren't cancelled.

    A purchase's amount is divided equally among its lines. Materials without a quantity have no row.
    """
    amounts = purchase_states(t).where("status IS DISTINCT FROM 3").select(F.col("id").alias("purchase_id"), "amount")
    lines = t["purchase_line"].groupBy("purchase_id", "material_id").agg(
        F.count("*").alias("lines"), F.sum(F.col("qty").cast("long")).alias("qty"))
    all_lines = lines.groupBy("purchase_id").agg(F.sum("lines").alias("all_lines"))
    parts = lines.join(amounts, "purchase_id").join(all_lines, "purchase_id")
    return (parts.groupBy("material_id").agg(F.sum(F.col("amount") * F.col("lines") / F.col("all_lines")).alias("spent"), F.sum("qty").alias("qty"))
            .where("qty > 0").select("material_id", (F.col("spent") / F.col("qty")).alias("price")))


def order_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivered order's payment leaves after its materials and its shipping."""
    t = Tables(spark, data_dir)
    delivered = durable(order_states(t).where("status = 5").select(F.col("id").alias("order_id"), "customer_id", "courier_id", "payment"))
    needs = material_requirements(lines_of_orders(t["order_line"], delivered), t["bom"])
    costs = durable(needs.join(material_prices(t), "material_id", "left").groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("material_cost"), F.count_if(F.col("price").isNull()).alias("n_unpriced")), SMALL_TASKS)
    fees = t["courier"].select(F.col("id").alias("courier_id"), "fee_per_kg")
    material, shipping = (F.coalesce(c, F.lit(0.0)) for c in (F.col("material_cost"), F.col("weight_kg") * F.col("fee_per_kg")))
    return (delivered.join(costs, "order_id", "left").join(order_weights(t), "order_id", "left").join(fees, "courier_id", "left")
            .select("order_id", "customer_id", "payment", material.alias("material_cost"),
                    F.coalesce("n_unpriced", F.lit(0)).cast("int").alias("n_unpriced"), shipping.alias("shipping_cost"),
                    (F.col("payment") - material - shipping).alias("margin")))
