"""Exact quantiles of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, key: str, value: str, fractions: dict[str, float], width: float = 1.0) -> DataFrame:
    """One row per key with the quantiles of its values: ``fractions`` maps column names to 0 to 1.

    The value at position fraction x (n - 1) of the ascending values, counted from 0, between
    neighbours interpolated. Null values don't count; keys are never null. Equal values are
    counted first, then slices of ``width`` are numbered on from the slices before them, so a
    key that holds a large share of the rows is ranked by many tasks.
    """
    counts = (rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("value")).agg(F.count("*").alias("n"))
              .withColumn("slice", F.floor(F.col("value") / width)))
    by_slice, of_key = Window.partitionBy(key).orderBy("slice"), Window.partitionBy(key)
    before = (Window.unboundedPreceding, -1)
    slices = counts.groupBy(key, "slice").agg(F.sum("n").alias("in_slice")).select(
        key, "slice", F.coalesce(F.sum("in_slice").over(by_slice.rowsBetween(*before)), F.lit(0)).alias("earlier"),
        F.sum("in_slice").over(of_key).alias("total"))
    within = Window.partitionBy(key, "slice").orderBy("value").rowsBetween(*before)
    ranked = (counts.withColumn("so_far", F.coalesce(F.sum("n").over(within), F.lit(0))).join(slices, [key, "slice"])
              .withColumn("first", F.col("earlier") + F.col("so_far")))

    def value_at(position):
        return F.max(F.when((position >= F.col("first")) & (position < F.col("first") + F.col("n")), F.col("value")))

    places = {name: F.lit(float(fraction)) * (F.col("total") - 1) for name, fraction in fractions.items()}
    ends = [column for name, place in places.items() for column in (
        value_at(F.floor(place)).alias(f"{name}_low"), value_at(F.ceil(place)).alias(f"{name}_high"))]
    found = ranked.groupBy(key, "total").agg(*ends)
    return found.select(key, *[
        (F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * (place - F.floor(place))).alias(name)
        for name, place in places.items()])
