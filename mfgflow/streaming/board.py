"""A live board of how many orders each factory has in each status.

Every batch finds where the orders that it touches stood before it and where they stand now,
from their histories in the stream's state. It takes them off the board at the old place and
adds them at the new one, so it reads the last board, a few rows, and nothing older. A change
that arrives late takes its place in time, and the board is corrected the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.streaming.common import batch_path, job_folders, last_batch, read_batches, run_until_drained, table_stream, write_batch
from mfgflow.streaming.entities import arrival_clock, before_and_after, entity_histories

BOARD_SCHEMA = "factory_id long, status int, n_orders long"
MOVES_SCHEMA = ("order_id long, arrived timestamp, old_factory_id long, old_status int, is_new boolean, "
                "factory_id long, status int")


def moved_orders(histories: DataFrame) -> DataFrame:
    """Orders of a batch whose status or factory it changed, with those before."""
    places = before_and_after(histories).select(
        F.col("id").alias("order_id"), "arrived", F.col("before.factory_id").alias("old_factory_id"),
        F.col("before.status").alias("old_status"), "is_new", "after.factory_id", "after.status")
    same = F.col("factory_id").eqNullSafe(F.col("old_factory_id")) & F.col("status").eqNullSafe(F.col("old_status"))
    return places.where(F.col("is_new") | ~same)


def board_changes(moves: DataFrame) -> DataFrame:
    """What a batch's moves add to the board's counts, and take from them."""
    here = F.struct("factory_id", "status", F.lit(1).cast("long").alias("n_orders"))
    there = F.struct(F.col("old_factory_id").alias("factory_id"), F.col("old_status").alias("status"),
                     F.lit(-1).cast("long").alias("n_orders"))
    return moves.select(F.inline(F.when(F.col("is_new"), F.array(here)).otherwise(F.array(here, there))))


def stream_order_board(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the board current as status changes arrive; return it once the feed is drained.

    Each batch writes the orders that it moved (``moves``) and the whole board (``board``).
    """
    output, checkpoint = job_folders(spark, "stream_order_board", out_dir)
    last = read_batches(spark, output, "moves", MOVES_SCHEMA).agg(F.max("arrived")).first()[0]

    def post_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(moved_orders(batch), output, "moves", batch_id)
        board = board_changes(spark.read.schema(MOVES_SCHEMA).parquet(batch_path(output, "moves", batch_id)))
        if batch_id:
            board = board.unionByName(last_batch(spark, output, "board", BOARD_SCHEMA, batch_id - 1))
        write_batch(board.groupBy("factory_id", "status").agg(F.sum("n_orders").alias("n_orders")).where("n_orders > 0").coalesce(1),
                    output, "board", batch_id)

    feed = table_stream(spark, data_dir, "status_change", max_files_per_trigger)
    histories = entity_histories(spark, data_dir, ["sales_order"], feed, arrival_clock(last))
    run_until_drained(histories.writeStream.outputMode("update").foreachBatch(post_batch).option("checkpointLocation", checkpoint))
    return last_batch(spark, output, "board", BOARD_SCHEMA)
