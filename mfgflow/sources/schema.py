"""Declared schemas and constraints of the order database, held as data.

Every reader uses these schemas (no inference), and the integrity jobs read the
constraint lists below instead of hard-coding rules per job.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "factory": _struct(("id", L), ("name", S), ("address", S), ("phone", S)),
    "material": _struct(("id", L), ("category", I), ("origin", S), ("name", S)),
    "product": _struct(("id", L), ("name", S), ("list_price", I)),
    "bom": _struct(("product_id", L), ("material_id", L), ("qty", I)),
    "inventory": _struct(("material_id", L), ("factory_id", L), ("required", L),
                         ("incoming", L), ("on_hand", L)),
    "company": _struct(("id", L), ("company_name", S), ("business_no", S), ("phone", S),
                       ("email", S), ("address", S), ("fax", S)),
    "sales_order": _struct(("id", L), ("customer_id", L), ("courier_id", L), ("factory_id", L),
                           ("payment", L), ("address", S), ("postal_code", S), ("status", I),
                           ("ordered_at", TS), ("manufactured_at", TS), ("shipped_at", TS),
                           ("delivered_at", TS)),
    "order_line": _struct(("order_id", L), ("product_id", L), ("qty", I)),
    "purchase": _struct(("id", L), ("description", S), ("factory_id", L), ("status", I),
                        ("amount", L), ("purchased_at", TS)),
    "purchase_line": _struct(("purchase_id", L), ("vendor_id", L), ("material_id", L), ("qty", I)),
    "status_change": _struct(("seq", L), ("order_id", L), ("purchase_id", L), ("new_status", I),
                             ("factory_id", L), ("ts", TS), ("received_at", TS)),
    "request_log": _struct(("request_id", L), ("ts", TS), ("proc", S), ("body", S)),
}

# Couriers, vendors, staff and weights. No daily job loads or writes them.
OTHER_SCHEMAS: dict[str, T.StructType] = {
    "courier": _struct(("id", L), ("name", S), ("phone", S), ("fee_per_kg", I)),
    "vendor": _struct(("id", L), ("name", S), ("address", S), ("phone", S)),
    "employee": _struct(("id", L), ("factory_id", L), ("title", S), ("family_name", S),
                        ("given_name", S), ("birth_date", T.DateType()), ("home_address", S),
                        ("monthly_salary", I)),
    "product_weight": _struct(("product_id", L), ("grams", I)),
}

# Values a column takes when an insert omits it ("now" is the insert time).
DEFAULTS = {
    "inventory": {"required": 0, "incoming": 0, "on_hand": 0},
    "employee": {"monthly_salary": 0},
    "purchase": {"status": 1, "amount": 0, "purchased_at": "now"},
    "sales_order": {"payment": 0, "status": 1, "ordered_at": "now"},
}

# The ten stored tables whose rules the integrity jobs check.
STORED_TABLES = ["factory", "material", "product", "bom", "inventory", "company",
                 "sales_order", "order_line", "purchase", "purchase_line"]

# Columns that may hold NULL; every other column of the stored tables is declared NOT NULL.
NULLABLE = {
    "company": {"fax"},
    "material": {"origin"},
    "sales_order": {"factory_id", "manufactured_at", "shipped_at", "delivered_at"},
}

# Columns that must be zero or more.
NON_NEGATIVE = [
    ("product", "list_price"), ("inventory", "required"), ("inventory", "incoming"),
    ("inventory", "on_hand"), ("bom", "qty"), ("sales_order", "payment"),
    ("order_line", "qty"), ("purchase_line", "qty"),
]

# Coded columns and their allowed inclusive ranges.
CODE_RANGES = [
    ("material", "category", 1, 3),
    ("purchase", "status", 1, 3),
    ("sales_order", "status", 1, 6),
]

# Tables whose id column is the primary key.
PRIMARY_KEY_TABLES = ["factory", "material", "product", "company", "sales_order", "purchase"]

# Foreign keys: (child table, child column, parent table). Every parent key is its id.
FOREIGN_KEYS = [
    ("inventory", "material_id", "material"),
    ("inventory", "factory_id", "factory"),
    ("bom", "product_id", "product"),
    ("bom", "material_id", "material"),
    ("purchase", "factory_id", "factory"),
    ("purchase_line", "purchase_id", "purchase"),
    ("purchase_line", "material_id", "material"),
    ("sales_order", "customer_id", "company"),
    ("sales_order", "factory_id", "factory"),
    ("order_line", "order_id", "sales_order"),
    ("order_line", "product_id", "product"),
]

# Keys whose parent delete is restricted (no ON DELETE clause): child, column, parent.
RESTRICTING_KEYS = [
    ("purchase_line", "material_id", "material"),
    ("order_line", "product_id", "product"),
    ("sales_order", "factory_id", "factory"),
    ("sales_order", "customer_id", "company"),
]

# The same for couriers and vendors.
PARTNER_RESTRICTING_KEYS = [
    ("sales_order", "courier_id", "courier"),
    ("purchase_line", "vendor_id", "vendor"),
]

# Keys whose rows go with their parent (ON DELETE CASCADE): child, column, parent.
CASCADING_KEYS = [
    ("inventory", "material_id", "material"),
    ("inventory", "factory_id", "factory"),
    ("bom", "product_id", "product"),
    ("bom", "material_id", "material"),
    ("employee", "factory_id", "factory"),
    ("purchase", "factory_id", "factory"),
    ("purchase_line", "purchase_id", "purchase"),
    ("order_line", "order_id", "sales_order"),
]

# Declared text limits in characters.
TEXT_LIMITS = {
    "company": {"company_name": 60, "business_no": 10, "phone": 20, "email": 320,
                "address": 255, "fax": 50},
    "factory": {"name": 60, "address": 255, "phone": 20},
    "material": {"name": 60, "origin": 60},
    "product": {"name": 60},
    "sales_order": {"address": 255, "postal_code": 10},
}

# Display widths of zero-filled ids: factory, vendor and courier ids use 3 digits.
ZEROFILL_WIDTH = {"id": 11, "customer_id": 11, "courier_id": 3, "factory_id": 3}
