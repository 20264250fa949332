"""Material demand from orders and recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators import relational
from mfgflow.plans.common import Tables


def material_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity of each material each order needs (line qty x recipe qty, summed)."""
    t = Tables(spark, data_dir)
    return relational.material_requirements(t["order_line"], t["bom"])


MATERIAL_REQUIREMENTS_SQL = """
SELECT l.order_id, b.material_id, CAST(SUM(CAST(l.qty AS BIGINT) * b.qty) AS BIGINT) AS quantity
FROM order_line l JOIN bom b ON l.product_id = b.product_id
GROUP BY l.order_id, b.material_id
"""


def bom_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line expanded into the recipe rows of its product, before any totals."""
    t = Tables(spark, data_dir)
    return relational.explode_bom(t["order_line"], t["bom"])


BOM_EXPLOSION_SQL = """
SELECT l.order_id, l.product_id, b.material_id, l.qty AS line_qty, b.qty AS recipe_qty,
       CAST(l.qty AS BIGINT) * b.qty AS quantity
FROM order_line l JOIN bom b ON l.product_id = b.product_id
"""


def material_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each material, the distinct products whose recipes use it and its total qty."""
    bom = Tables(spark, data_dir)["bom"]
    return (bom.groupBy("material_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("products"),
                 F.sum(F.col("qty").cast("long")).alias("total_qty"))
            .select("material_id", F.size("products").alias("n_products"), "products", "total_qty"))


MATERIAL_WHERE_USED_SQL = """
SELECT material_id, CAST(COUNT(DISTINCT product_id) AS INTEGER) AS n_products,
       list_sort(list_distinct(list(product_id))) AS products,
       CAST(SUM(qty) AS BIGINT) AS total_qty
FROM bom GROUP BY material_id
"""
