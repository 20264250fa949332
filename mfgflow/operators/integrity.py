"""Integrity rules of the order database as jobs over Parquet tables.

Parquet keeps no CHECK, PRIMARY KEY or FOREIGN KEY, so each declared rule becomes a job
that finds the rows breaking it. The rules come from ``sources.schema``. Each check
scans a table once: all columns of a rule are tested in one pass and the per-row
violations are exploded and counted with a partial aggregate.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mfgflow.sources.schema import (CODE_RANGES, FOREIGN_KEYS, NON_NEGATIVE, NULLABLE,
                                    PRIMARY_KEY_TABLES, SCHEMAS)


def _union(frames: list[DataFrame]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


def _count_flags(df: DataFrame, table: str, flags: dict[str, Column], count_name: str) -> DataFrame:
    """One scan: per row, the array of flagged column names, exploded and counted."""
    names = F.array_compact(F.array(*[F.when(cond, F.lit(col)) for col, cond in flags.items()]))
    return (df.select(F.explode(names).alias("column_name"))
            .groupBy("column_name").agg(F.count(F.lit(1)).alias(count_name))
            .select(F.lit(table).alias("table_name"), "column_name", count_name))


def not_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, not-null column): rows holding NULL there."""
    frames = []
    for table, df in tables.items():
        cols = [c for c in SCHEMAS[table].fieldNames() if c not in NULLABLE.get(table, set())]
        frames.append(_count_flags(df, table, {c: F.col(c).isNull() for c in cols}, "null_rows"))
    return _union(frames)


def negative_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column) that must be zero or more: rows below zero. NULL passes."""
    frames = []
    for table, df in tables.items():
        cols = [c for t, c in NON_NEGATIVE if t == table]
        if cols:
            frames.append(_count_flags(df, table, {c: F.col(c) < 0 for c in cols}, "negative_rows"))
    return _union(frames)


def code_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column, code) outside its allowed range: rows holding it."""
    frames = []
    for table, col, lo, hi in CODE_RANGES:
        if table in tables:
            frames.append(tables[table].filter(~F.col(col).between(lo, hi))
                          .groupBy(F.col(col).cast("int").alias("code"))
                          .agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                  "code", "rows"))
    return _union(frames)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, id) occurring on more than one row (NULL ids as one group)."""
    frames = []
    for table in PRIMARY_KEY_TABLES:
        if table in tables:
            frames.append(tables[table].groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
                          .filter((F.col("copies") > 1) | F.col("id").isNull())
                          .select(F.lit(table).alias("table_name"), "id", "copies"))
    return _union(frames)


@F.pandas_udf(T.StringType())
def fold_case_accents(names: pd.Series) -> pd.Series:
    """Unicode case folding, then removal of combining marks from the canonical decomposition."""
    def fold(s):
        if s is None:
            return None
        decomposed = unicodedata.normalize("NFD", s.casefold())
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return names.map(fold)


def unique_violations(company: DataFrame) -> DataFrame:
    """Firms repeating another firm's folded name or exact business number.

    Within a group of equal values the lowest id keeps the value; every other distinct id
    is reported with ``kept_id``. Exact repeats of a row count once; NULL never collides.
    The lowest id per group is a partial ``min`` aggregate, so a large group is combined
    before its shuffle instead of being sorted in one task.
    """
    frames = []
    keys = {"company_name": fold_case_accents(F.col("company_name")),
            "business_no": F.col("business_no")}
    for column, key in keys.items():
        pairs = (company.select("id", key.alias("__key")).filter(F.col("__key").isNotNull())
                 .distinct())
        kept = pairs.groupBy("__key").agg(F.min("id").alias("kept_id"))
        frames.append(pairs.join(kept, "__key", "inner")
                      .filter(~F.col("id").eqNullSafe(F.col("kept_id")))
                      .select(F.lit("company").alias("table_name"), F.lit(column).alias("column_name"),
                              "id", "kept_id")
                      .distinct())
    return _union(frames)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (child table, column, missing id): referencing rows with no parent row.

    Child rows are counted per key value first (a partial aggregate, so a key used by a
    large share of the rows is combined before any shuffle), and only the distinct
    values meet the parent ids.
    """
    frames = []
    for child, col, parent in FOREIGN_KEYS:
        if child in tables and parent in tables:
            parents = tables[parent].select(F.col("id").alias(col)).distinct()
            refs = (tables[child].filter(F.col(col).isNotNull())
                    .groupBy(col).agg(F.count(F.lit(1)).alias("rows")))
            frames.append(refs.join(parents, col, "left_anti")
                          .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                  F.col(col).alias("missing_id"), "rows"))
    return _union(frames)


def cascade_delete(tables: dict[str, DataFrame], order_ids: DataFrame,
                   purchase_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove orders and purchases and, by the declared cascades, their lines."""
    o = order_ids.select(F.col("id").alias("order_id")).distinct()
    p = purchase_ids.select(F.col("id").alias("purchase_id")).distinct()
    return {
        "sales_order": tables["sales_order"].join(o.withColumnRenamed("order_id", "id"), "id", "left_anti"),
        "order_line": tables["order_line"].join(o, "order_id", "left_anti"),
        "purchase": tables["purchase"].join(p.withColumnRenamed("purchase_id", "id"), "id", "left_anti"),
        "purchase_line": tables["purchase_line"].join(p, "purchase_id", "left_anti"),
    }


def cascade_update(tables: dict[str, DataFrame], parent: str, id_map: DataFrame,
                   references: list[tuple[str, str]]) -> dict[str, DataFrame]:
    """Renumber a parent's ids and every reference to them; unmapped values stay.

    ``id_map`` has (old_id, new_id); ``references`` lists (child table, column).
    Returns each updated table with a boolean ``__changed`` column.
    """
    m = id_map.select("old_id", "new_id").dropDuplicates(["old_id"])
    out = {}
    for table, col in [(parent, "id")] + references:
        df = tables[table]
        joined = df.join(m, df[col] == m["old_id"], "left")
        changed = F.col("new_id").isNotNull() & ~F.col("new_id").eqNullSafe(F.col(col))
        out[table] = joined.select(*[F.coalesce(F.col("new_id"), df[c]).alias(c) if c == col
                                     else df[c] for c in df.columns],
                                   changed.alias("__changed"))
    return out


def restrict_delete(ids: dict[str, DataFrame], children: dict[str, DataFrame],
                    keys: list[tuple[str, str, str]]) -> DataFrame:
    """Requested parent deletes that referencing rows forbid, with the child row count."""
    frames = []
    for child, col, parent in keys:
        if parent in ids and child in children:
            requested = ids[parent].select(F.col("id").alias(col)).distinct()
            refs = (children[child].filter(F.col(col).isNotNull())
                    .groupBy(col).agg(F.count(F.lit(1)).alias("child_rows")))
            frames.append(requested.join(refs, col, "inner")
                          .select(F.lit(parent).alias("table_name"), F.col(col).alias("id"),
                                  F.lit(child).alias("blocked_by"), "child_rows"))
    return _union(frames)
