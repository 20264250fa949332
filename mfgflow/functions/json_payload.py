"""Column functions for the JSON bodies of API calls.

A call body is a JSON object of named arguments. Its payload member is either an object
``{id: qty}`` or an array of ids. All parsing stays in Spark's JSON functions:

- ``from_json(text, 'map<string,string>')`` gives NULL for text that is not a JSON object,
  keeps nested values as their JSON text, and silently keeps only the last of repeated
  keys;
- ``json_object_keys`` lists every key, repeats included, which is how repeats are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"


def parse_object(text: Column) -> Column:
    """map<string,string> of a JSON object's members; NULL when the text is not an object.

    Text behind the object makes it none: within brackets, it would be one element.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone, F.from_json(text, "map<string,string>"))


def member(obj: Column, name: str) -> Column:
    """Raw JSON text of a member (numbers keep their digits, strings lose their quotes)."""
    return F.try_element_at(obj, F.lit(name))


def has_member(obj: Column, name: str) -> Column:
    return F.map_contains_key(obj, F.lit(name))


def as_integer(text: Column) -> Column:
    """The text as a 64-bit integer when it is one (quoted integers included); else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def is_integer(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull(), F.lit(False))


def json_kind(text: Column) -> Column:
    """'object', 'array', 'null' or 'scalar' for the raw JSON text of a member; NULL if absent."""
    trimmed = F.ltrim(text)
    return (F.when(text.isNull(), F.lit("null"))
            .when(trimmed.startswith("{"), F.lit("object"))
            .when(trimmed.startswith("["), F.lit("array"))
            .otherwise(F.lit("scalar")))


def holds(body: Column, name: Column | str, shape: Column | str) -> Column:
    """Whether a payload member of a body is an object or an array, as ``shape`` says.

    Only a typed parse tells an object from a string that holds an object's text.
    """
    name, shape = (F.lit(x) if isinstance(x, str) else x for x in (name, shape))
    typed = F.from_json(body, "products map<string,string>, materials map<string,string>, factories array<string>")
    found = F.lit(False)
    for member_name, kind in sorted(set(PAYLOADS.values())):
        found = F.when((name == member_name) & (shape == kind), typed[member_name].isNotNull()).otherwise(found)
    return found


def object_keys(text: Column) -> Column:
    """All keys of a JSON object in order, repeats included."""
    return F.json_object_keys(text)


def object_entries(text: Column) -> Column:
    """array<struct<key,value>> of a JSON object (one entry per distinct key)."""
    return F.map_entries(F.from_json(text, "map<string,string>"))


def array_elements(text: Column) -> Column:
    """Elements of a JSON array as text, NULL elements kept."""
    return F.from_json(text, "array<string>")


def add_screen(df: DataFrame, payload_name: Column | str, payload_shape: Column | str,
               body: str = "body") -> DataFrame:
    """Add the first problem with each call body and its payload, and the payload size.

    Adds ``__obj`` (parsed body), ``__payload`` (raw payload text), ``__reason`` and
    ``__n_items``. ``payload_shape`` is 'object' or 'array'. Reasons, first that applies:
    'malformed' (body not a JSON object), 'wrong_shape' (payload present and not null but
    not of the expected shape), 'repeated_key', 'bad_id' (key or element not an integer),
    'bad_qty' (object value not an integer); otherwise NULL. ``__n_items`` counts every
    payload entry, repeats included; 0 for a null, absent or empty payload; NULL for
    'malformed' and 'wrong_shape'.

    Each parse is its own column, computed once per row: the checks below only read
    those columns, instead of re-parsing the body in every branch.
    """
    name = F.lit(payload_name) if isinstance(payload_name, str) else payload_name
    shape = F.lit(payload_shape) if isinstance(payload_shape, str) else payload_shape
    if "__obj" not in df.columns:
        df = df.withColumn("__obj", parse_object(F.col(body)))
    df = df.withColumn("__payload", F.try_element_at(F.col("__obj"), name))
    df = df.withColumn("__kind", json_kind(F.col("__payload")))
    df = df.withColumn("__want", F.when(F.col("__kind").isin("object", "array") & holds(F.col(body), name, shape), shape))
    text = F.col("__payload")
    df = df.withColumns({
        "__keys": F.when(F.col("__want") == "object", object_keys(text)),
        "__values": F.when(F.col("__want") == "object",
                           F.map_values(F.from_json(text, "map<string,string>"))),
        "__elements": F.when(F.col("__want") == "array", array_elements(text)),
    })
    keys, values, elements = F.col("__keys"), F.col("__values"), F.col("__elements")
    is_obj, is_arr = F.col("__want") == "object", F.col("__want") == "array"
    absent = name.isNull() | (F.col("__kind") == "null")
    reason = (F.when(F.col("__obj").isNull(), F.lit("malformed"))
              .when(absent, F.lit(None))
              .when(F.col("__want").isNull(), F.lit("wrong_shape"))
              .when(is_obj & (F.size(keys) != F.size(F.array_distinct(keys))), F.lit("repeated_key"))
              .when(is_obj & F.exists(keys, lambda k: ~is_integer(k)), F.lit("bad_id"))
              .when(is_arr & F.exists(elements, lambda k: ~is_integer(k)), F.lit("bad_id"))
              .when(is_obj & F.exists(values, lambda v: ~is_integer(v)), F.lit("bad_qty")))
    n_items = (F.when(F.col("__obj").isNull(), F.lit(None))
               .when(absent, F.lit(0))
               .when(is_obj, F.size(keys))
               .when(is_arr, F.size(elements)))
    return (df.withColumns({"__reason": reason.cast("string"), "__n_items": n_items.cast("int")})
            .drop("__kind", "__want", "__keys", "__values", "__elements"))


# Payload member and its expected shape per procedure.
PAYLOADS = {
    "order_product": ("products", "object"),
    "order_materials": ("materials", "object"),
    "insert_product_info": ("materials", "object"),
    "add_material_info": ("factories", "array"),
}


def payload_name_of(proc: Column) -> Column:
    lookup = F.create_map(*[x for k, (n, _) in PAYLOADS.items() for x in (F.lit(k), F.lit(n))])
    return F.try_element_at(lookup, proc)


def payload_shape_of(proc: Column) -> Column:
    lookup = F.create_map(*[x for k, (_, s) in PAYLOADS.items() for x in (F.lit(k), F.lit(s))])
    return F.try_element_at(lookup, proc)
