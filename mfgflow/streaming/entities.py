"""Orders and purchases with all their changes, as keyed state of a stream.

Verdicts depend on every earlier change, and a change may arrive after later-stamped ones. The
stream's state therefore keeps each entity's stored row and the changes that came so far. A
batch gets the whole history of just the entities that it touches, and reads neither earlier
batches nor the stored table again: stored rows enter the state once, as a stream of their own.
All of it runs in the JVM. An entity's history is one row of state, so it should be far smaller
than a task's memory; orders and purchases see some dozens of changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators.lifecycle import ORDER_EXITS, PURCHASE_EXITS, replay_changes
from mfgflow.streaming.common import table_stream

ALL_FILES = 1_000_000
CHANGE = "struct<arrived: timestamp, ts: timestamp, seq: bigint, new_status: int, factory_id: bigint>"
STORED = "struct<arrived: timestamp, status: int, factory_id: bigint>"


def entity_histories(spark: SparkSession, data_dir: str, tables: list[str], feed: DataFrame,
                     arrival: Column | None = None) -> DataFrame:
    """A stream of the entities that each batch touches: ``stored`` row and all ``changes`` so far.

    An entity is a row of one of the ``tables`` (sales_order, purchase), told by ``source`` and
    ``id``; it also comes in the batch that brings its stored row. ``feed`` is a stream of status
    changes, and ``arrival`` the time to note with what a batch brings. Entities without a stored
    row so far are left out, but their changes are kept.
    """
    arrival = F.current_timestamp() if arrival is None else arrival
    changed = F.when(F.col("order_id").isNotNull(), "sales_order").otherwise("purchase")
    rows = feed.select(changed.alias("source"), F.coalesce("order_id", "purchase_id").alias("id"), F.lit(None).cast(STORED).alias("stored"),
                       F.struct(arrival, "ts", "seq", "new_status", "factory_id").cast(CHANGE).alias("change")).where(F.col("source").isin(tables))
    for table in tables:
        rows = rows.unionByName(table_stream(spark, data_dir, table, ALL_FILES).select(
            F.lit(table).alias("source"), "id", F.struct(arrival, "status", "factory_id").cast(STORED).alias("stored"),
            F.lit(None).cast(CHANGE).alias("change")))
    return (rows.groupBy("source", "id").agg(F.max("stored").alias("stored"), F.collect_set("change").alias("changes"))
            .where(F.col("stored").isNotNull()))


def replayed(changes: Column) -> Column:
    """The replay of an entity's changes from its stored row; each change counts once."""
    once = F.array_distinct(F.transform(changes, lambda c: c.dropFields("arrived")))
    orders, purchases = (replay_changes(once, F.col("stored.status"), F.col("stored.factory_id"), exits)
                         for exits in (ORDER_EXITS, PURCHASE_EXITS))
    return F.when(F.col("source") == "sales_order", orders).otherwise(purchases)


def before_and_after(histories: DataFrame) -> DataFrame:
    """Each entity's replay without what the latest batch brought (``before``), and with it (``after``).

    ``arrived`` is when that batch came, and ``is_new`` tells whether it brought the stored row.
    """
    now = F.greatest(F.col("stored.arrived"), F.array_max(F.transform("changes", lambda c: c["arrived"])))
    return (histories.withColumn("arrived", now)
            .withColumns({"is_new": F.col("stored.arrived") == F.col("arrived"), "after": replayed(F.col("changes")),
                          "before": replayed(F.filter("changes", lambda c: c["arrived"] < F.col("arrived")))}))


def arrival_clock(last: dt.datetime | None) -> Column:
    """A time to note with what a batch brings, always later than ``last``.

    ``last`` is the latest time that an earlier run noted. A restart thus goes on after it, even
    if its machine's clock is behind.
    """
    ahead = last - dt.datetime.now() + dt.timedelta(milliseconds=1) if last else dt.timedelta(0)
    return F.current_timestamp() + F.lit(max(dt.timedelta(0), ahead))
