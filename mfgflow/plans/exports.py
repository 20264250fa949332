"""Exports: status labels, zero-padded ids, call bodies rebuilt from stored rows, appends."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.functions.codes import (ORDER_STATUS_LABELS, PURCHASE_STATUS_LABELS, label_of,
                                     zerofill)
from mfgflow.plans.common import Tables
from mfgflow.sources.schema import ZEROFILL_WIDTH
from mfgflow.sources.tables import run_dir

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def label_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order and purchase row with the readable label of its status code."""
    t = Tables(spark, data_dir)
    orders = t["sales_order"].select(F.lit("sales_order").alias("table_name"), "id", "status",
                                     label_of(F.col("status"), ORDER_STATUS_LABELS).alias("label"))
    purchases = t["purchase"].select(F.lit("purchase").alias("table_name"), "id", "status",
                                     label_of(F.col("status"), PURCHASE_STATUS_LABELS).alias("label"))
    return orders.unionByName(purchases)


LABEL_STATUSES_SQL = """
SELECT 'sales_order' AS table_name, id, status,
  CASE status WHEN 1 THEN 'receiving' WHEN 2 THEN 'in_production' WHEN 3 THEN 'preparing_shipment'
    WHEN 4 THEN 'in_transit' WHEN 5 THEN 'delivered' WHEN 6 THEN 'cancelled' END AS label
FROM sales_order
UNION ALL
SELECT 'purchase', id, status,
  CASE status WHEN 1 THEN 'ordering' WHEN 2 THEN 'completed' WHEN 3 THEN 'cancelled' END
FROM purchase
"""


def zerofilled_orders(sales_order: DataFrame) -> DataFrame:
    return sales_order.select(*[zerofill(F.col(c), w).alias(f"{c}_text")
                                for c, w in ZEROFILL_WIDTH.items()])


def export_zerofill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write orders with ids as zero-padded text (11 digits, 3 for courier and factory)."""
    path = out_dir or os.path.join(run_dir(spark, "export_zerofill"), "sales_order")
    zerofilled_orders(Tables(spark, data_dir)["sales_order"]).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


EXPORT_ZEROFILL_SQL = """
SELECT CASE WHEN id IS NOT NULL THEN printf('%011d', id) END AS id_text,
  CASE WHEN customer_id IS NOT NULL THEN printf('%011d', customer_id) END AS customer_id_text,
  CASE WHEN courier_id IS NOT NULL THEN printf('%03d', courier_id) END AS courier_id_text,
  CASE WHEN factory_id IS NOT NULL THEN printf('%03d', factory_id) END AS factory_id_text
FROM sales_order
"""


def pack_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an order_product call body for every stored order.

    Lines are summed per (order, product) before packing, so the products object has one
    key per distinct product; an order without lines gets ``{}``.
    """
    t = Tables(spark, data_dir)
    items = (t["order_line"].groupBy("order_id", "product_id")
             .agg(F.sum(F.col("qty").cast("long")).alias("qty"))
             .groupBy("order_id")
             .agg(F.map_from_entries(F.collect_list(
                 F.struct(F.col("product_id").cast("string"), F.col("qty")))).alias("products")))
    orders = t["sales_order"].select(F.col("id").alias("order_id"), "customer_id", "courier_id",
                                     "address", "postal_code").dropDuplicates(["order_id"])
    empty = F.create_map().cast("map<string,bigint>")
    body = F.to_json(F.struct("customer_id", "courier_id", "address", "postal_code",
                              F.coalesce("products", empty).alias("products")), JSON_KEEP_NULLS)
    return orders.join(items, "order_id", "left").select("order_id", body.alias("body"))


def pack_material_factories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an add_material_info call body for every material from its stock rows."""
    t = Tables(spark, data_dir)
    factories = (t["inventory"].groupBy("material_id")
                 .agg(F.array_sort(F.collect_set("factory_id")).alias("factories")))
    materials = t["material"].select(F.col("id").alias("material_id"), "name", "category",
                                     "origin").dropDuplicates(["material_id"])
    body = F.to_json(F.struct(F.coalesce("factories", F.array().cast("array<bigint>")).alias("factories"),
                              "name", "category", "origin"), JSON_KEEP_NULLS)
    return materials.join(factories, "material_id", "left").select("material_id", body.alias("body"))


def append_by_name(spark: SparkSession, rows: DataFrame, table_path: str,
                   schema) -> DataFrame:
    """Append rows to a stored table, matching columns by name.

    Columns may come in any order; an omitted column becomes NULL of its declared type.
    Existing files are never rewritten: the new rows go in as new files of the table.
    """
    present = set(rows.columns)
    aligned = rows.select(*[(F.col(f.name) if f.name in present else F.lit(None))
                            .cast(f.dataType).alias(f.name) for f in schema.fields])
    aligned.write.mode("append").parquet(table_path)
    return spark.read.schema(schema).parquet(table_path)
