"""Shared pieces of the streaming jobs: sources, run helpers and per-batch sink folders.

Every streaming job reads a table as a stream with its declared schema, keeps its
progress in a checkpoint under the shared folder, and writes each micro-batch's output
to a folder named by its batch id. A retried batch overwrites its own folder, so output
is written exactly once per batch however often the batch runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mfgflow.sources.schema import SCHEMAS
from mfgflow.sources.tables import run_dir

BATCH_BYTES = 512 << 20
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream in file order.

    The table is either a folder of Parquet files or a single file among the data folder's
    tables. A batch takes files of about ``BATCH_BYTES`` in all, so that a backlog of many
    small files needs few batches; ``max_files_per_trigger`` limits their number instead.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(SCHEMAS[name]).option(*limit)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def batch_path(root: str, output: str, batch_id: int) -> str:
    return os.path.join(root, output, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, output: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, output, batch_id))


def read_batches(spark: SparkSession, root: str, output: str, schema,
                 before: int | None = None) -> DataFrame:
    """Rows of every written batch of an output (only batches before ``before`` if given)."""
    path = os.path.join(root, output)
    try:
        df = spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    df = df.withColumn("batch_id", F.col("batch_id").cast("long"))
    return df if before is None else df.filter(F.col("batch_id") < before)


def last_batch(spark: SparkSession, root: str, output: str, schema, batch_id: int | None = None) -> DataFrame:
    """Rows that one batch wrote, by default the latest; for tables that every batch writes whole."""
    if batch_id is None:
        batches = read_batches(spark, root, output, schema)
        batch_id = batches.agg(F.max("batch_id")).first()[0]
        if batch_id is None:
            return batches.drop("batch_id")
    return spark.read.schema(schema).parquet(batch_path(root, output, batch_id))


def job_folders(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    """(output folder, checkpoint folder) of one run of a streaming job."""
    root = out_dir or run_dir(spark, job)
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


def run_until_drained(stream_writer) -> None:
    """Start a stream that processes everything available now, in batches, then stops.

    Its state lies in RocksDB on the executors' disks, so it may outgrow their memory. A
    checkpoint that was begun with another store keeps that one.
    """
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = stream_writer.trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
