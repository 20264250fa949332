"""Firms registered more than once, found through the names and numbers they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgflow.operators.integrity import unique_violations
from mfgflow.sources.tables import durable


def lowest_of_group(links: DataFrame) -> DataFrame:
    """Per id that links lead to a lower one, however far: ``id`` and the lowest, ``kept_id``.

    ``links`` has pairs of the same, ``id`` and ``kept_id``. In every round an id takes the lowest
    that its neighbours have reached, and then what that one has reached, so a chain needs rounds
    as the logarithm of its length. Only linked ids take part.
    """
    links = durable(links.union(links.select("kept_id", "id")).toDF("id", "other").distinct())
    reached = links.groupBy("id").agg(F.least("id", F.min("other")).alias("low"))
    while True:
        reached = durable(reached)
        others = reached.toDF("other", "other_low")
        nearest = links.join(others, "other").groupBy("id").agg(F.min("other_low").alias("near"))
        lower = reached.join(nearest, "id").select("id", "low", F.least("low", "near").alias("next"))
        lower = durable(lower.join(reached.toDF("next", "next_low"), "next").select("id", "low", F.least("next", "next_low").alias("next")))
        reached = lower.select("id", F.col("next").alias("low"))
        if lower.where("next < low").isEmpty():
            return reached.where("low < id").withColumnRenamed("low", "kept_id")


def duplicate_firms(company: DataFrame) -> DataFrame:
    """Firms that are another one with a lower id: ``id`` and the lowest of the same, ``kept_id``.

    Firms are the same if they share a name, whatever its case and accents, or a business
    number, also by way of others.
    """
    return lowest_of_group(unique_violations(company).select("id", "kept_id"))
