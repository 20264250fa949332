"""Integrity jobs: the declared rules of the stored tables, checked as Spark jobs."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.operators import deletes, firms, integrity
from mfgflow.plans.common import Tables
from mfgflow.sources.schema import (CODE_RANGES, FOREIGN_KEYS, NON_NEGATIVE, NULLABLE,
                                    PRIMARY_KEY_TABLES, RESTRICTING_KEYS, SCHEMAS, STORED_TABLES,
                                    TEXT_LIMITS)
from mfgflow.sources.tables import durable, run_dir


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (table, not-null column): number of rows holding NULL."""
    return integrity.not_null_counts(Tables(spark, data_dir).many(*STORED_TABLES))


def _not_null_sql() -> str:
    parts = []
    for table in STORED_TABLES:
        for col in SCHEMAS[table].fieldNames():
            if col not in NULLABLE.get(table, set()):
                parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                             f"COUNT(*) AS null_rows FROM {table} WHERE {col} IS NULL HAVING COUNT(*) > 0")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (table, column that must be >= 0): number of rows below zero."""
    tables = sorted({t for t, _ in NON_NEGATIVE})
    return integrity.negative_counts(Tables(spark, data_dir).many(*tables))


CHECK_NON_NEGATIVE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS negative_rows "
    f"FROM {t} WHERE {c} < 0 HAVING COUNT(*) > 0" for t, c in NON_NEGATIVE)


def check_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (table, column, code) outside its allowed range: number of rows."""
    return integrity.code_violations(Tables(spark, data_dir).many(*[t for t, _, _, _ in CODE_RANGES]))


CHECK_CODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS INTEGER) AS code, "
    f"COUNT(*) AS rows FROM {t} WHERE {c} NOT BETWEEN {lo} AND {hi} GROUP BY {c}"
    for t, c, lo, hi in CODE_RANGES)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring on more than one row of a table keyed by id."""
    return integrity.primary_key_violations(Tables(spark, data_dir).many(*PRIMARY_KEY_TABLES))


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, COUNT(*) AS copies FROM {t} GROUP BY id "
    f"HAVING COUNT(*) > 1 OR id IS NULL" for t in PRIMARY_KEY_TABLES)


def check_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms repeating a firm's name (ignoring case and accents) or business number."""
    return integrity.unique_violations(Tables(spark, data_dir)["company"])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to parent rows that do not exist, per declared foreign key."""
    names = sorted({c for c, _, _ in FOREIGN_KEYS} | {p for _, _, p in FOREIGN_KEYS})
    return integrity.foreign_key_violations(Tables(spark, data_dir).many(*names))


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, {col} AS missing_id, COUNT(*) AS rows "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL) "
    f"GROUP BY {col}" for c, col, p in FOREIGN_KEYS)


def flagged_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored row breaking at least one rule, with its list of (rule, detail).

    One pass per table: the per-column rules are plain predicates, and the key rules are
    left joins against small id sets (repeated ids, losing unique ids, parent ids).
    """
    repeated = {t: tables[t].groupBy("id").count().filter("count > 1").select("id")
                .withColumn("__dup", F.lit(True)) for t in PRIMARY_KEY_TABLES}
    losers = (integrity.unique_violations(tables["company"]).select("id").distinct()
              .withColumn("__loser", F.lit(True)))
    frames = []
    for table in STORED_TABLES:
        df = tables[table]
        cols = SCHEMAS[table].fieldNames()
        flags = [(F.col(c).isNull(), "not_null", c) for c in cols
                 if c not in NULLABLE.get(table, set())]
        flags += [(F.col(c) < 0, "non_negative", c) for t, c in NON_NEGATIVE if t == table]
        flags += [(~F.col(c).between(lo, hi), "code", c) for t, c, lo, hi in CODE_RANGES if t == table]
        if table in repeated:
            df = df.join(repeated[table], "id", "left")
            flags.append((F.col("__dup").isNotNull() | F.col("id").isNull(), "primary_key", "id"))
        if table == "company":
            df = df.join(losers, "id", "left")
            flags.append((F.col("__loser").isNotNull(), "unique", "company_name/business_no"))
        for child, col, parent in FOREIGN_KEYS:
            if child == table:
                marker = f"__fk_{col}"
                ids = tables[parent].select(F.col("id").alias(col)).distinct().withColumn(marker, F.lit(True))
                df = df.join(ids, col, "left")
                flags.append((F.col(col).isNotNull() & F.col(marker).isNull(), "foreign_key", col))
        key = (F.col("id").cast("string") if "id" in cols
               else F.to_json(F.struct(*[c for c in cols if c.endswith("_id")])))
        arr = F.array_compact(F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"),
                                                              F.lit(detail).alias("detail")))
                                        for cond, rule, detail in flags]))
        frames.append(df.select(F.lit(table).alias("table_name"), key.alias("row_key"),
                                arr.alias("violations"))
                      .filter(F.size("violations") > 0))
    return reduce(lambda a, b: a.unionByName(b), frames)


def integrity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One summary of every integrity rule broken across the stored tables.

    Writes the row-level violations (table, rule, row key, detail) and the summary of
    rows breaking each kind of rule per table.
    """
    t = Tables(spark, data_dir)
    folder = out_dir or run_dir(spark, "integrity_report")
    rows = durable(flagged_rows(t.many(*STORED_TABLES)).withColumn("row_no", F.monotonically_increasing_id()))
    (rows.select("table_name", "row_no", "row_key", F.explode("violations").alias("v"))
     .select("table_name", "v.rule", "row_key", "v.detail", "row_no")
     .write.mode("errorifexists").parquet(os.path.join(folder, "violations")))
    summary = (rows.select("table_name",
                           F.explode(F.array_distinct(F.transform("violations", lambda v: v["rule"])))
                           .alias("rule"))
               .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violating_rows")))
    path = os.path.join(folder, "summary")
    summary.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every table under its declared schema; quarantine rows breaking a text limit.

    Kept rows are written as conformed tables and quarantined ones with the table name
    and the first offending column. Counts come from the written tables.
    """
    t = Tables(spark, data_dir)
    folder = out_dir or run_dir(spark, "load_raw_tables")
    counts = []
    for table in SCHEMAS:
        df = t[table]
        limits = TEXT_LIMITS.get(table, {})
        offending = F.lit(None).cast("string")
        for col, limit in reversed(list(limits.items())):
            offending = F.when(F.coalesce(F.char_length(col) > limit, F.lit(False)), F.lit(col)).otherwise(offending)
        kept, quarantined = (os.path.join(folder, part, table) for part in ("conformed", "quarantine"))
        df.filter(offending.isNull()).write.mode("errorifexists").parquet(kept)
        (df.filter(offending.isNotNull())
         .select(F.lit(table).alias("table_name"), offending.alias("column_name"),
                 F.to_json(F.struct(*df.columns)).alias("row"))
         .write.mode("errorifexists").parquet(quarantined))
        counts.append(spark.read.schema(df.schema).parquet(kept).agg(F.count("*").alias("rows_kept")).crossJoin(
            spark.read.schema("row string").parquet(quarantined).agg(F.count("*").alias("rows_quarantined")))
            .select(F.lit(table).alias("table_name"), (F.col("rows_kept") + F.col("rows_quarantined")).alias("rows_read"),
                    "rows_kept", "rows_quarantined"))
    path = os.path.join(folder, "summary")
    reduce(lambda a, b: a.unionByName(b), counts).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _limit_sql() -> str:
    parts = []
    for table in SCHEMAS:
        limits = TEXT_LIMITS.get(table, {})
        bad = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in limits.items()) or "false"
        parts.append(f"SELECT '{table}' AS table_name, COUNT(*) AS rows_read, "
                     f"COUNT(*) FILTER (WHERE NOT ({bad})) AS rows_kept, "
                     f"COUNT(*) FILTER (WHERE {bad}) AS rows_quarantined FROM {table}")
    return "\nUNION ALL\n".join(parts)


LOAD_RAW_TABLES_SQL = _limit_sql()

MATERIAL_RENUMBER_OFFSET = 1_000_000_000
MATERIAL_REFERENCES = [("inventory", "material_id"), ("bom", "material_id"),
                       ("purchase_line", "material_id")]


def cascade_update(spark: SparkSession, data_dir: str, id_map: DataFrame | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Renumber material ids and carry the new ids into every referencing table.

    By default every packaging material (category 3) gets its id plus one billion. The
    four updated tables are written; the result counts the changed rows per table.
    """
    t = Tables(spark, data_dir)
    if id_map is None:
        id_map = (t["material"].filter(F.col("category") == 3)
                  .select(F.col("id").alias("old_id"),
                          (F.col("id") + MATERIAL_RENUMBER_OFFSET).alias("new_id")))
    updated = integrity.cascade_update(t.many("material", *[c for c, _ in MATERIAL_REFERENCES]),
                                       "material", id_map, MATERIAL_REFERENCES)
    folder = out_dir or run_dir(spark, "cascade_update")
    counts = []
    for table, df in updated.items():
        df = durable(df)
        df.drop("__changed").write.mode("errorifexists").parquet(os.path.join(folder, table))
        counts.append(df.groupBy().agg(F.count(F.when(F.col("__changed"), 1)).alias("rows_changed"))
                      .select(F.lit(table).alias("table_name"), "rows_changed"))
    return reduce(lambda a, b: a.unionByName(b), counts)


CASCADE_UPDATE_SQL = """
WITH m AS (SELECT DISTINCT id AS old_id FROM material WHERE category = 3)
SELECT 'material' AS table_name, COUNT(*) FILTER (WHERE id IN (SELECT old_id FROM m)) AS rows_changed FROM material
UNION ALL SELECT 'inventory', COUNT(*) FILTER (WHERE material_id IN (SELECT old_id FROM m)) FROM inventory
UNION ALL SELECT 'bom', COUNT(*) FILTER (WHERE material_id IN (SELECT old_id FROM m)) FROM bom
UNION ALL SELECT 'purchase_line', COUNT(*) FILTER (WHERE material_id IN (SELECT old_id FROM m)) FROM purchase_line
"""


def cascade_delete(spark: SparkSession, data_dir: str, order_ids: DataFrame | None = None,
                   purchase_ids: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Purge orders and purchases with their lines; by default cancelled ones.

    The four tables are written without the deleted rows; the result counts deleted and
    remaining rows per table.
    """
    t = Tables(spark, data_dir)
    tables = t.many("sales_order", "order_line", "purchase", "purchase_line")
    if order_ids is None:
        order_ids = tables["sales_order"].filter(F.col("status") == 6).select("id")
    if purchase_ids is None:
        purchase_ids = tables["purchase"].filter(F.col("status") == 3).select("id")
    remaining = integrity.cascade_delete(tables, order_ids, purchase_ids)
    folder = out_dir or run_dir(spark, "cascade_delete")
    counts = []
    for table, df in remaining.items():
        path = os.path.join(folder, table)
        df.write.mode("errorifexists").parquet(path)
        before, left = tables[table].count(), spark.read.parquet(path).count()
        counts.append((table, before - left, left))
    return spark.createDataFrame(counts, "table_name string, rows_deleted long, rows_left long")


CASCADE_DELETE_SQL = """
WITH o AS (SELECT id FROM sales_order WHERE status = 6), p AS (SELECT id FROM purchase WHERE status = 3)
SELECT 'sales_order' AS table_name, COUNT(*) FILTER (WHERE id IN (SELECT id FROM o)) AS rows_deleted,
       COUNT(*) FILTER (WHERE id IS NULL OR id NOT IN (SELECT id FROM o)) AS rows_left FROM sales_order
UNION ALL SELECT 'order_line', COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM o)),
       COUNT(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM o)) FROM order_line
UNION ALL SELECT 'purchase', COUNT(*) FILTER (WHERE id IN (SELECT id FROM p)),
       COUNT(*) FILTER (WHERE id IS NULL OR id NOT IN (SELECT id FROM p)) FROM purchase
UNION ALL SELECT 'purchase_line', COUNT(*) FILTER (WHERE purchase_id IN (SELECT id FROM p)),
       COUNT(*) FILTER (WHERE purchase_id IS NULL OR purchase_id NOT IN (SELECT id FROM p)) FROM purchase_line
"""


def restrict_delete(spark: SparkSession, data_dir: str,
                    ids: dict[str, DataFrame] | None = None) -> DataFrame:
    """Requested deletes that referencing rows forbid; by default every parent id."""
    t = Tables(spark, data_dir)
    parents = sorted({p for _, _, p in RESTRICTING_KEYS})
    if ids is None:
        ids = {p: t[p].select("id") for p in parents}
    children = t.many(*sorted({c for c, _, _ in RESTRICTING_KEYS}))
    return integrity.restrict_delete(ids, children, RESTRICTING_KEYS)


RESTRICT_DELETE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS table_name, c.{col} AS id, '{c}' AS blocked_by, COUNT(*) AS child_rows "
    f"FROM {c} c WHERE c.{col} IN (SELECT id FROM {p}) GROUP BY c.{col}"
    for c, col, p in RESTRICTING_KEYS)


def delete_with_dependents(spark: SparkSession, data_dir: str, requested: dict[str, DataFrame] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Delete rows of any table with everything that depends on them, but nothing still needed.

    ``requested`` has the ids to delete per table. By default the first factory closes: it, its
    orders, and every partner, product and material that nothing else needs. Writes every table
    without the deleted rows. Returns each id that was requested or taken along, with the
    tables whose staying rows block it and the number of rows that go with it directly.
    """
    t = Tables(spark, data_dir)
    tables = t.many(*STORED_TABLES, "courier", "vendor", "employee")
    if requested is None:
        closing = t["factory"].agg(F.min("id").alias("id"))
        requested = {"factory": closing, "sales_order": t["sales_order"].join(closing.select(F.col("id").alias("factory_id")), "factory_id", "left_semi")}
        requested |= {name: t[name] for name in ("company", "courier", "vendor", "product", "material")}
    deletion = deletes.Deletion(tables, requested)
    folder = out_dir or run_dir(spark, "delete_with_dependents")
    found = []
    for name in tables:
        deletion.staying(name).select(tables[name].columns).write.mode("errorifexists").parquet(os.path.join(folder, name))
        verdicts = deletion.verdicts(name)
        if verdicts is not None:
            deleted = F.size("blocked_by") == 0
            found.append(verdicts.join(deletion.dependents(name), "id", "left").select(
                F.lit(name).alias("table_name"), "id", deleted.alias("deleted"), "blocked_by",
                F.when(deleted, F.coalesce("n_dependents", F.lit(0))).otherwise(0).cast("long").alias("n_dependents")))
    return reduce(DataFrame.unionByName, found)


def merge_duplicate_firms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge firms that were registered more than once, and move their orders to the one that stays.

    Writes ``company`` with one row per firm and ``sales_order`` with the new customer ids. Returns
    each id that doesn't stay, the id that replaces it, and how many orders moved.
    """
    t = Tables(spark, data_dir)
    merged = durable(firms.duplicate_firms(t["company"]))
    folder = out_dir or run_dir(spark, "merge_duplicate_firms")
    t["company"].join(merged, "id", "left_anti").distinct().select(t["company"].columns).write.mode("errorifexists").parquet(
        os.path.join(folder, "company"))
    moves = merged.select(F.col("id").alias("customer_id"), "kept_id")
    orders = t["sales_order"].join(moves, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
    orders.select(t["sales_order"].columns).write.mode("errorifexists").parquet(os.path.join(folder, "sales_order"))
    counts = t["sales_order"].groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("n"))
    return merged.join(counts, "id", "left").select("id", "kept_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_orders"))
