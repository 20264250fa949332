"""Order pricing at current list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators import relational
from mfgflow.plans.common import Tables


def priced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a known product at its current list price; amount = qty x price."""
    t = Tables(spark, data_dir)
    return relational.price_lines(t["order_line"], t["product"])


PRICED_ORDER_LINES_SQL = """
SELECT l.order_id, l.product_id, l.qty, p.list_price,
       CAST(l.qty AS BIGINT) * p.list_price AS amount
FROM order_line l JOIN product p ON l.product_id = p.id
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: its number of lines and what they cost at current prices (0 if none)."""
    t = Tables(spark, data_dir)
    return relational.order_totals(t["sales_order"], t["order_line"], t["product"])


ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT id FROM sales_order),
l AS (
  SELECT l.order_id, COUNT(*) AS n_lines, SUM(CAST(l.qty AS BIGINT) * p.list_price) AS payment
  FROM order_line l LEFT JOIN product p ON l.product_id = p.id GROUP BY l.order_id)
SELECT o.id AS order_id, CAST(COALESCE(l.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(COALESCE(l.payment, 0) AS BIGINT) AS payment
FROM o LEFT JOIN l ON o.id = l.order_id
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose charged payment differs from what their lines cost today."""
    t = Tables(spark, data_dir)
    totals = relational.order_totals(t["sales_order"], t["order_line"], t["product"])
    stored = t["sales_order"].select(F.col("id").alias("order_id"),
                                     F.col("payment").alias("stored_payment"))
    return (stored.join(totals.select("order_id", F.col("payment").alias("computed_payment")),
                        "order_id", "inner")
            .filter(~F.col("stored_payment").eqNullSafe(F.col("computed_payment")))
            .select("order_id", "stored_payment", "computed_payment",
                    (F.col("stored_payment") - F.col("computed_payment")).alias("difference")))


PAYMENT_RECONCILIATION_SQL = """
WITH t AS (""" + ORDER_TOTALS_SQL + """)
SELECT s.id AS order_id, s.payment AS stored_payment, t.payment AS computed_payment,
       s.payment - t.payment AS difference
FROM sales_order s JOIN t ON s.id = t.order_id
WHERE s.payment IS DISTINCT FROM t.payment
"""


def order_detail(spark: SparkSession, data_dir: str, customer_id: int = 1) -> DataFrame:
    """All order lines of one client firm with product names and current prices."""
    t = Tables(spark, data_dir)
    orders = (t["sales_order"].filter(F.col("customer_id") == F.lit(customer_id))
              .select(F.col("id").alias("order_id"), "ordered_at"))
    products = t["product"].select(F.col("id").alias("product_id"),
                                   F.col("name").alias("product_name"), "list_price")
    return (orders.join(t["order_line"], "order_id", "inner")
            .join(products, "product_id", "left")
            .select("order_id", "ordered_at", "product_id", "product_name", "qty", "list_price",
                    (F.col("qty").cast("long") * F.col("list_price").cast("long")).alias("amount")))


ORDER_DETAIL_SQL = """
SELECT s.id AS order_id, s.ordered_at, l.product_id, p.name AS product_name, l.qty, p.list_price,
       CAST(l.qty AS BIGINT) * p.list_price AS amount
FROM sales_order s JOIN order_line l ON l.order_id = s.id
LEFT JOIN product p ON p.id = l.product_id
WHERE s.customer_id = 1
"""
