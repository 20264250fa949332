"""Joins and aggregations over orders, recipes, prices and purchases.

Reference tables (product, bom, material, factory) are small and fixed in size, so the
joins against them are left to Spark's size-checked broadcast: the optimizer broadcasts
a side only while its estimate stays under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffle join beyond it. No join here carries an explicit broadcast hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINES_PER_TASK = 250_000


def lines_of_orders(order_line: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines whose ``order_id`` is among ``orders``, dealt by order for their recipes.

    A line is a few bytes in a shuffle, but its recipe turns it into many rows. Partitions
    merged by their bytes would therefore outgrow a task's memory, so large tables get
    more partitions than usual, by their number of lines. Both sides are dealt alike and
    meet in an inner join: Spark would move a semi join before the dealing, and sort the
    lines there in merged partitions.
    """
    columns, orders = order_line.columns, orders.select("order_id")
    tasks = order_line.count() // LINES_PER_TASK
    if tasks >= 8:
        usual = int(order_line.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        order_line, orders = (side.repartition(usual + tasks, "order_id") for side in (order_line, orders))
    return order_line.join(orders.distinct(), "order_id").select(columns)


def explode_bom(order_line: DataFrame, bom: DataFrame) -> DataFrame:
    """Every order line paired with every recipe row of its product.

    Repeated rows on either side pair repeatedly; a product with no recipe gives no rows.
    The quantity is computed in 64 bits.
    """
    lines = order_line.select("order_id", "product_id", F.col("qty").alias("line_qty"))
    recipe = bom.select("product_id", "material_id", F.col("qty").alias("recipe_qty"))
    return (lines.join(recipe, "product_id", "inner")
            .select("order_id", "product_id", "material_id", "line_qty", "recipe_qty",
                    (F.col("line_qty").cast("long") * F.col("recipe_qty").cast("long"))
                    .alias("quantity")))


def material_requirements(order_line: DataFrame, bom: DataFrame) -> DataFrame:
    """Total of each material that each order needs: sum of line qty x recipe qty.

    The recipe is pre-aggregated per (product, material) before the join, so the join
    emits one row per line and recipe material, and the final sum is partially
    aggregated before its shuffle.
    """
    recipe = (bom.groupBy("product_id", "material_id")
              .agg(F.sum(F.col("qty").cast("long")).alias("recipe_qty")))
    lines = order_line.select("order_id", "product_id", F.col("qty").cast("long").alias("qty"))
    return (lines.join(recipe, "product_id", "inner")
            .groupBy("order_id", "material_id")
            .agg(F.sum(F.col("qty") * F.col("recipe_qty")).alias("quantity")))


def price_lines(order_line: DataFrame, product: DataFrame) -> DataFrame:
    """Order lines of known products at the current list price; amount in 64 bits."""
    prices = product.select(F.col("id").alias("product_id"), "list_price")
    return (order_line.join(prices, "product_id", "inner")
            .select("order_id", "product_id", "qty", "list_price",
                    (F.col("qty").cast("long") * F.col("list_price").cast("long")).alias("amount")))


def order_totals(sales_order: DataFrame, order_line: DataFrame, product: DataFrame) -> DataFrame:
    """Per distinct order: number of lines and payment at current list prices (0 if none)."""
    prices = product.select(F.col("id").alias("product_id"), "list_price")
    per_order = (order_line.join(prices, "product_id", "left")
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.sum(F.col("qty").cast("long") * F.col("list_price").cast("long"))
                      .alias("payment")))
    orders = sales_order.select(F.col("id").alias("order_id")).distinct()
    return (orders.join(per_order, "order_id", "left")
            .select("order_id",
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("payment", F.lit(0)).cast("long").alias("payment")))


def purchase_totals(purchase_line: DataFrame) -> DataFrame:
    """Per (purchase, material): total qty and number of distinct vendors."""
    return (purchase_line.groupBy(F.col("purchase_id"), F.col("material_id"))
            .agg(F.sum(F.col("qty").cast("long")).alias("quantity"),
                 F.countDistinct("vendor_id").cast("int").alias("n_vendors")))


def semi_join(df: DataFrame, other: DataFrame, on: str | list) -> DataFrame:
    """Rows of ``df`` with at least one match in ``other`` (EXISTS)."""
    return df.join(other, on, "left_semi")


def status_changes(before: DataFrame, after: DataFrame, key: str = "id",
                   status: str = "status") -> DataFrame:
    """Pairs of rows from two snapshots whose status differs (both sides present)."""
    b = before.select(F.col(key).alias("__k"), F.col(status).alias("old_status"))
    a = after.select(F.col(key).alias("__k"), F.col(status).alias("new_status"))
    return (b.join(a, "__k", "inner")
            .filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
            .withColumnRenamed("__k", key))


def changed_rows(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``after`` that differ from ``before``'s row of the same key, with ``changed_columns``.

    Names of the differing columns are in ascending order. Two nulls are equal. Keys that only
    one side has are left out.
    """
    columns = sorted(c for c in after.columns if c != key)
    old = before.select(key, F.struct(*columns).alias("__old"))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__old.{c}")), c) for c in columns]))
    return (after.join(old, key).withColumn("changed_columns", differing)
            .where(F.size("changed_columns") > 0).select(*after.columns, "changed_columns"))
