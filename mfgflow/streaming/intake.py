"""Order intake as a stream of order_product calls.

Calls are read in file (arrival) order. The stream's state, which lives in the checkpoint,
keeps the first arrival of every request id, so a call delivered again is not placed again.
Each micro-batch places its calls with the batch intake rules and numbers accepted orders in
the order in which they first arrived, after the largest id already assigned by earlier
batches (or stored in sales_order), so the ids are the same whatever the batch boundaries.
Each batch records its largest id in a one-row progress table, so the next batch reads those
rows instead of every earlier result. A retried batch rewrites its own folders and, reading
only earlier batches, assigns the same ids again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mfgflow.operators import intake
from mfgflow.operators.ids import max_id
from mfgflow.plans.common import Tables
from mfgflow.sources.tables import durable
from mfgflow.streaming.common import (batch_path, job_folders, read_batches, run_until_drained,
                                      table_stream, write_batch)
from mfgflow.streaming.entities import arrival_clock

PROGRESS_SCHEMA = "last_order_id long, arrived timestamp"
RESULT_SCHEMA = ("request_id long, order_id long, customer_id long, payment long, n_lines int, "
                 "reason string")


def order_calls_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return (table_stream(spark, data_dir, "request_log", max_files_per_trigger)
            .filter(F.col("proc") == "order_product")
            .dropDuplicates(["request_id"]))


def first_arrivals(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None, arrival: Column) -> DataFrame:
    """A stream of the requests that each batch touches: their ``first`` copy, and when the ``latest`` came.

    Copies are ordered by the time that ``arrival`` notes with their batch, then by file and row.
    """
    calls = table_stream(spark, data_dir, "request_log", max_files_per_trigger).where("proc = 'order_product'")
    return (calls.select("request_id", F.struct(arrival.alias("arrived"), "_metadata.file_modification_time", "_metadata.file_path",
                                                "_metadata.row_index", "ts", "proc", "body").alias("call"))
            .groupBy("request_id").agg(F.min("call").alias("first"), F.max("call.arrived").alias("latest")))


def new_calls(arrivals: DataFrame) -> DataFrame:
    """The calls whose first copy came with the latest batch, and ``place``, a number that grows in order of arrival."""
    calls = durable(arrivals.where("first.arrived = latest").select("request_id", "first.*"))
    # One row per file of the batch.
    files = calls.select("file_modification_time", "file_path").distinct().withColumn(
        "file", F.row_number().over(Window.orderBy("file_modification_time", "file_path")))
    return (calls.join(F.broadcast(files), ["file_modification_time", "file_path"])
            .select("request_id", "ts", "proc", "body", "arrived", (F.shiftleft(F.col("file").cast("long"), 32) + F.col("row_index")).alias("place")))


def stream_order_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Place orders as calls arrive; return the placement result once the log is drained."""
    t = Tables(spark, data_dir)
    output, checkpoint = job_folders(spark, "stream_order_intake", out_dir)
    products = intake.catalog(t["product"], ["list_price"])
    stored_max = max_id(t["sales_order"])
    last_arrived = read_batches(spark, output, "progress", PROGRESS_SCHEMA).agg(F.max("arrived")).first()[0]

    def place_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per earlier batch: the largest order id it assigned.
        earlier = read_batches(spark, output, "progress", PROGRESS_SCHEMA, before=batch_id)
        prior = earlier.agg(F.max("last_order_id")).first()[0]
        start = max(stored_max, prior or 0)
        calls = new_calls(batch)
        parts = intake.place_orders(calls, t["company"], products, start, "place")
        for name in ("result", "sales_order", "order_line", "rejects"):
            write_batch(parts[name], output, name, batch_id)
        written = spark.read.schema(RESULT_SCHEMA).parquet(batch_path(output, "result", batch_id))
        last = written.agg(F.max("order_id")).first()[0]
        write_batch(calls.agg(F.lit(last if last is not None else start).cast("long").alias("last_order_id"), F.max("arrived").alias("arrived")),
                    output, "progress", batch_id)

    arrivals = first_arrivals(spark, data_dir, max_files_per_trigger, arrival_clock(last_arrived))
    run_until_drained(arrivals.writeStream.outputMode("update")
                      .foreachBatch(place_batch).option("checkpointLocation", checkpoint))
    return read_batches(spark, output, "result", RESULT_SCHEMA).drop("batch_id")
