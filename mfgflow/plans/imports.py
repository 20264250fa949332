"""Loading rows that arrive as text files into typed tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators.loading import load_text_rows, schema_of
from mfgflow.sources.tables import durable, run_dir


def import_rows(spark: SparkSession, source: str, table: str, load_time: dt.datetime | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Load a folder of text files, one JSON object a line, into rows of a declared table.

    Writes the rows that fit as a typed table (named after the table), and the others as
    delivered, with their bad columns (``rejected``). Returns all rows, typed, each with its
    ``bad_columns``. ``load_time``, by default now, fills the times that a row omits.
    """
    folder = out_dir or run_dir(spark, f"import_{table}")
    now = F.lit(load_time or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    rows = durable(load_text_rows(spark.read.text(source).withColumnRenamed("value", "row"), table, now))
    fits = F.size("bad_columns") == 0
    rows.where(fits).select(schema_of(table).fieldNames()).write.mode("errorifexists").parquet(os.path.join(folder, table))
    rows.where(~fits).select("row", "bad_columns").write.mode("errorifexists").parquet(os.path.join(folder, "rejected"))
    return rows.drop("row")
