"""Reading corpora, saving intermediates and dealing documents into groups of bounded size."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.sources.tables import durable

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus folder, whole."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def save(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back; its shuffle files go at once.

    A lost executor then costs a re-read. Spark is asked to delete the shuffle files of
    the write as soon as it ends, so a chain of saves needs the disk of one step only.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return durable(df)
    finally:
        conf.set(_CLEANUP, before)


def group_count(docs: DataFrame, text: str, group_bytes: int) -> int:
    """How many groups of about ``group_bytes`` of text the documents fill."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + int(total) // group_bytes


def group_of(key: Column | str, groups: int) -> Column:
    """The group that a key's rows belong to, from 0 to ``groups`` - 1."""
    return F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")
