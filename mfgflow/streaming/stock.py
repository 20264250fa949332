"""Stock balances kept current as status changes stream in.

No change is dropped for arriving late, and a late change can alter the verdicts of changes
already seen. Each batch therefore replays the orders and purchases that it touches twice, with
and without what it brought, from their histories in the stream's state (see ``entities``).
Accepted changes that only the new replay has are posted to the last balances, and those that
only the old one had are taken back. A batch so reads the last balances and nothing older, and
once the feed is drained they equal the batch stock position whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators import stock
from mfgflow.plans.common import Tables
from mfgflow.streaming.common import batch_path, job_folders, last_batch, read_batches, run_until_drained, table_stream, write_batch
from mfgflow.streaming.entities import arrival_clock, before_and_after, entity_histories

BALANCES_SCHEMA = "material_id long, factory_id long, required long, incoming long, on_hand long"
POSTINGS_SCHEMA = ("source string, id long, arrived timestamp, sign int, seq long, ts timestamp, old_status int, "
                   "new_status int, factory_id long, verdict string")


def postings(histories: DataFrame) -> DataFrame:
    """Accepted changes that a batch added to a history (sign 1) or overturned (sign -1)."""
    def accepted(replay: str) -> Column:
        return F.filter(f"{replay}.verdicts", lambda v: v["verdict"] == "accepted")
    both = before_and_after(histories).select("source", "id", "arrived", accepted("after").alias("now"), accepted("before").alias("then"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.array_except("now", "then").alias("changes")),
                     F.struct(F.lit(-1).alias("sign"), F.array_except("then", "now").alias("changes")))
    return both.select("source", "id", "arrived", F.inline(signed)).select("source", "id", "arrived", "sign", F.inline("changes"))


def movements(t: Tables, posted: DataFrame) -> DataFrame:
    """The stock movements of accepted changes of both kinds."""
    orders = posted.where("source = 'sales_order'").withColumnRenamed("id", "order_id")
    purchases = posted.where("source = 'purchase'").withColumnRenamed("id", "purchase_id")
    return stock.order_movements(orders, t["order_line"], t["bom"]).unionByName(
        stock.receipt_movements(purchases, t["purchase"], t["purchase_line"]))


def stream_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stock balances per (material, factory), current once the feed is drained.

    Each batch writes its accepted and overturned changes (``postings``) and all balances.
    """
    t = Tables(spark, data_dir)
    output, checkpoint = job_folders(spark, "stream_stock", out_dir)
    last = read_batches(spark, output, "postings", POSTINGS_SCHEMA).agg(F.max("arrived")).first()[0]

    def post_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(postings(batch), output, "postings", batch_id)
        posted = spark.read.schema(POSTINGS_SCHEMA).parquet(batch_path(output, "postings", batch_id))
        undone = movements(t, posted.where("sign = -1"))
        moved = movements(t, posted.where("sign = 1")).unionByName(
            undone.withColumns({c: -F.col(c) for c in ("d_required", "d_incoming", "d_on_hand")}))
        before = last_batch(spark, output, "balances", BALANCES_SCHEMA, batch_id - 1) if batch_id else t["inventory"]
        write_batch(stock.stock_position(before, moved), output, "balances", batch_id)

    feed = table_stream(spark, data_dir, "status_change", max_files_per_trigger)
    histories = entity_histories(spark, data_dir, ["sales_order", "purchase"], feed, arrival_clock(last))
    run_until_drained(histories.writeStream.outputMode("update").foreachBatch(post_batch).option("checkpointLocation", checkpoint))
    return last_batch(spark, output, "balances", BALANCES_SCHEMA)
