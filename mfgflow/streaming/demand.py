"""Running material demand of newly accepted orders, as order calls stream in.

Each micro-batch places its (new) order calls with the intake rules, explodes the
accepted lines through the recipes and adds their demand to the last batch's totals, one row
per material, so it reads nothing older. Retried request ids are dropped by the stream's
de-duplication state, so no order is counted twice, and a retried batch rewrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators import intake
from mfgflow.plans.common import Tables
from mfgflow.sources.tables import durable
from mfgflow.streaming.common import job_folders, last_batch, run_until_drained, write_batch
from mfgflow.streaming.intake import order_calls_stream

DEMAND_SCHEMA = "material_id long, quantity long"


def stream_material_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Total material needs of all accepted orders, kept current per batch."""
    t = Tables(spark, data_dir)
    output, checkpoint = job_folders(spark, "stream_material_demand", out_dir)
    products = intake.catalog(t["product"], ["list_price"])
    recipe = (t["bom"].groupBy("product_id", "material_id")
              .agg(F.sum(F.col("qty").cast("long")).alias("recipe_qty")))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        parts = intake.place_orders(durable(batch), t["company"], products, 0)
        demand = (parts["order_line"].join(recipe, "product_id", "inner")
                  .groupBy("material_id")
                  .agg(F.sum(F.col("qty").cast("long") * F.col("recipe_qty")).alias("quantity")))
        if batch_id:
            demand = demand.unionByName(last_batch(spark, output, "totals", DEMAND_SCHEMA, batch_id - 1))
        write_batch(demand.groupBy("material_id").agg(F.sum("quantity").cast("long").alias("quantity")), output, "totals", batch_id)

    run_until_drained(order_calls_stream(spark, data_dir, max_files_per_trigger).writeStream
                      .foreachBatch(add_batch).option("checkpointLocation", checkpoint))
    return last_batch(spark, output, "totals", DEMAND_SCHEMA)
