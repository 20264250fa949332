"""Reading and writing tables, and the shared folder jobs write into.

Tables live one per Parquet path under a data folder (``<dir>/<name>.parquet``). Jobs
that write results put them under the folder the cluster names in
``spark.checkpoint.dir``, in a fresh sub-folder per run, so a run never overwrites a
path that is being read.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mfgflow.sources.schema import OTHER_SCHEMAS, SCHEMAS

_TASK_SIZES = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")
SMALL_TASKS = "16m"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str | Mapping[str, list[str]], name: str) -> DataFrame:
    """Read a table under its declared schema (never inferred).

    Instead of one data folder, ``data_dir`` may name each table's paths; what several of
    them hold is one table, so rows can be appended without copying those before.
    """
    paths = [table_path(data_dir, name)] if isinstance(data_dir, str) else data_dir[name]
    return spark.read.schema(SCHEMAS.get(name) or OTHER_SCHEMAS[name]).parquet(*paths)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    It is read from ``spark.checkpoint.dir``. Only a local session without that setting
    gets a fresh temporary folder of its own; a cluster must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="mfgflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def durable(df: DataFrame, task_size: str | None = None) -> DataFrame:
    """Save a DataFrame as a Parquet table in the shared folder and read it back.

    Used where one expensive intermediate feeds several outputs or later passes: they
    read the saved copy instead of recomputing it, lineage stops there, and a lost
    executor costs a re-read, not a re-run. (Writing a table computes the input once;
    an eager reliable ``checkpoint()`` computes it once to count and again to save.)

    Spark sizes tasks by compressed bytes, both when it splits files and when it merges small
    shuffle partitions. Narrow rows take more than ten times that when a task sorts them or
    deals them out; ``task_size``, such as ``SMALL_TASKS``, sets a smaller size for them while the
    table is computed.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "checkpoints", uuid.uuid4().hex)
    before = {name: spark.conf.get(name) for name in _TASK_SIZES}
    try:
        for name, size in before.items():
            spark.conf.set(name, task_size or size)
        df.write.mode("errorifexists").parquet(path)
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    return spark.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, inside the shared folder."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex[:12])
