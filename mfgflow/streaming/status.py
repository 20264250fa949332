"""Order and purchase statuses kept current from the change feed as a stream.

Rows that arrive more than ``max_delay`` after they were made are dropped, each by its own
delay and whatever came before it. Exact repeats are left to the replay, which counts a
change once.

Each micro-batch replays the orders that it touches, from the stored status in (ts, seq) order,
with the changes that the stream's state keeps for each (see ``entities``). A change that
arrives after later-stamped changes of its order therefore re-issues the verdicts it affects.
Each batch writes the verdicts of the orders it touched; the latest written verdict of a
change is its verdict, which equals the batch replay over all on-time rows whatever the batch
boundaries. The current status of each touched order or purchase is written beside the verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.streaming.common import batch_path, job_folders, read_batches, run_until_drained, table_stream, write_batch
from mfgflow.streaming.entities import entity_histories, replayed

DAY_SECONDS = 86400
VERDICTS = "{} long, seq long, ts timestamp, old_status int, new_status int, factory_id long, verdict string"


def on_time_changes(spark: SparkSession, data_dir: str, key: str, max_delay_seconds: int,
                    max_files_per_trigger: int | None) -> DataFrame:
    """The feed as a stream, without the rows that came too late."""
    feed = table_stream(spark, data_dir, "status_change", max_files_per_trigger)
    delay = F.unix_seconds("received_at") - F.unix_seconds("ts")
    return feed.filter(F.col(key).isNotNull() & (delay <= max_delay_seconds))


def latest_rows(df: DataFrame, key: str) -> DataFrame:
    """Per key, the row written by the latest batch."""
    cols = [c for c in df.columns if c not in (key, "batch_id")]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("__r"))
            .select(key, "__r.*"))


def _run(spark: SparkSession, data_dir: str, table: str, key: str, schema: str,
         out_dir: str | None, max_delay_seconds: int, max_files_per_trigger: int | None) -> DataFrame:
    output, checkpoint = job_folders(spark, f"stream_{table}_status", out_dir)

    def post_batch(batch: DataFrame, batch_id: int) -> None:
        replays = batch.where(F.size("changes") > 0).select(F.col("id").alias(key), replayed(F.col("changes")).alias("replay"))
        write_batch(replays, output, "replays", batch_id)
        replays = spark.read.schema(replays.schema).parquet(batch_path(output, "replays", batch_id))
        write_batch(replays.select(key, F.inline("replay.verdicts")), output, "verdicts", batch_id)
        write_batch(replays.select(key, "replay.status"), output, "current_status", batch_id)

    feed = on_time_changes(spark, data_dir, key, max_delay_seconds, max_files_per_trigger)
    run_until_drained(entity_histories(spark, data_dir, [table], feed).writeStream.outputMode("update")
                      .foreachBatch(post_batch).option("checkpointLocation", checkpoint))
    return latest_rows(read_batches(spark, output, "verdicts", schema), "seq")


def stream_order_status(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_delay_seconds: int = DAY_SECONDS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Verdicts of the on-time order changes, kept current per order as the feed streams."""
    out = _run(spark, data_dir, "sales_order", "order_id", VERDICTS.format("order_id"), out_dir, max_delay_seconds, max_files_per_trigger)
    return out.select("seq", "order_id", "ts", "old_status", "new_status", "factory_id", "verdict")


def stream_purchase_status(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_delay_seconds: int = DAY_SECONDS,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Verdicts of the on-time purchase changes, kept current per purchase."""
    out = _run(spark, data_dir, "purchase", "purchase_id", VERDICTS.format("purchase_id"), out_dir, max_delay_seconds, max_files_per_trigger)
    return out.select("seq", "purchase_id", "ts", "old_status", "new_status", "verdict")
