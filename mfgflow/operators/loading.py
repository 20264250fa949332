"""Loading rows into declared tables: omitted-column defaults and type conformance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mfgflow.sources.schema import (CODE_RANGES, DEFAULTS, NON_NEGATIVE, NULLABLE, OTHER_SCHEMAS,
                                    SCHEMAS, TEXT_LIMITS)


def schema_of(table: str) -> T.StructType:
    return SCHEMAS.get(table) or OTHER_SCHEMAS[table]


def fill_defaults(rows: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Rows with every declared column: omitted ones get their default, else NULL.

    An explicit NULL in a given column stays NULL; only absent columns are filled.
    ``now`` (default ``current_timestamp()``) stands for the insert time.
    """
    now = F.current_timestamp() if now is None else now
    present = set(rows.columns)
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in schema_of(table).fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            fill = now if value == "now" else F.lit(value)
            cols.append(fill.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def conform_types(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those that fit the declared types and those that do not.

    Every declared column is cast with ``try_cast``; a row is rejected when a non-NULL
    value does not convert (bad number or date, integer out of range), when a text is
    longer than its limit in characters, or when a code is outside its range. Returns
    ``(ok, rejects)``; rejects carry the raw row and the first offending column.
    """
    fields = schema_of(table).fields
    limits = TEXT_LIMITS.get(table, {})
    ranges = {c: (lo, hi) for t, c, lo, hi in CODE_RANGES if t == table}
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in fields if f.name in rows.columns}
    problem = F.lit(None).cast("string")
    for f in reversed(fields):
        if f.name not in rows.columns:
            continue
        raw, value = F.col(f.name), typed[f.name]
        bad = raw.isNotNull() & value.isNull()
        if f.name in limits:
            bad = bad | F.coalesce(F.char_length(value) > limits[f.name], F.lit(False))
        if f.name in ranges:
            lo, hi = ranges[f.name]
            bad = bad | F.coalesce(~value.between(lo, hi), F.lit(False))
        problem = F.when(bad, F.lit(f.name)).otherwise(problem)
    tagged = rows.withColumn("__problem", problem)
    ok = fill_defaults(tagged.filter(F.col("__problem").isNull())
                       .select(*[typed[c].alias(c) for c in typed]), table)
    rejects = (tagged.filter(F.col("__problem").isNotNull())
               .select(F.to_json(F.struct(*rows.columns)).alias("row"),
                       F.col("__problem").alias("column_name")))
    return ok, rejects


def load_text_rows(rows: DataFrame, table: str, load_time: Column, row_col: str = "row") -> DataFrame:
    """Rows delivered as JSON objects of text values, as typed columns with their bad columns.

    Each row may omit other columns: an omitted one takes its declared default, while an
    explicit null stays null. ``bad_columns`` names, in alphabetical order, every column whose
    text isn't a value of its type, that is null but must not be, that is too long or negative,
    or that holds an unknown code. It is empty for rows that fit. A row that isn't a JSON object
    counts as one that omits everything. Each row is read once, without a shuffle.
    """
    given = F.coalesce(F.from_json(row_col, "map<string,string>"), F.create_map().cast("map<string,string>"))
    limits, defaults, nullable = TEXT_LIMITS.get(table, {}), DEFAULTS.get(table, {}), NULLABLE.get(table, set())
    ranges = {c: (lo, hi) for t, c, lo, hi in CODE_RANGES if t == table}
    rows = rows.withColumn("__given", given)
    values, bad = {}, {}
    for field in schema_of(table).fields:
        name, default = field.name, defaults.get(field.name)
        omitted = (load_time if default == "now" else F.lit(default)).cast(field.dataType)
        text = F.try_element_at("__given", F.lit(name))
        value = F.when(F.map_contains_key("__given", name), text.try_cast(field.dataType)).otherwise(omitted)
        wrong = [text.isNotNull() & value.isNull()]
        if name not in nullable:
            wrong.append(value.isNull())
        if name in limits:
            wrong.append(F.char_length(value) > limits[name])
        if (table, name) in NON_NEGATIVE:
            wrong.append(value < 0)
        if name in ranges:
            wrong.append(~value.between(*ranges[name]))
        values[name] = value
        # A comparison with null is null, which is no fault of its own.
        bad[name] = F.when(F.coalesce(F.array_max(F.array(*wrong)), F.lit(False)), F.lit(name))
    return rows.select(row_col, *[v.alias(c) for c, v in values.items()],
                       F.array_compact(F.array(*[bad[c] for c in sorted(bad)])).alias("bad_columns"))
