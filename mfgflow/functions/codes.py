"""Status codes, their labels, and zero-padded id text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes and their labels.
ORDER_STATUS_LABELS = {1: "receiving", 2: "in_production", 3: "preparing_shipment",
                       4: "in_transit", 5: "delivered", 6: "cancelled"}

# Purchase status codes and their labels.
PURCHASE_STATUS_LABELS = {1: "ordering", 2: "completed", 3: "cancelled"}

# Material category codes and their meaning.
MATERIAL_CATEGORY_LABELS = {1: "fresh", 2: "pantry", 3: "packaging"}

ORDER_RECEIVING, ORDER_IN_PRODUCTION, ORDER_PREPARING, ORDER_IN_TRANSIT = 1, 2, 3, 4
ORDER_DELIVERED, ORDER_CANCELLED = 5, 6
PURCHASE_ORDERING, PURCHASE_RECEIVED, PURCHASE_CANCELLED = 1, 2, 3


def label_of(code: Column, labels: dict[int, str]) -> Column:
    """Label of a code; NULL for a NULL or unknown code."""
    lookup = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, code)


def zerofill(value: Column, width: int) -> Column:
    """Decimal text left-padded with zeros to ``width`` digits.

    Longer numbers are written whole (``lpad`` would cut them) and NULL stays NULL
    (``format_string`` alone would print the text 'null').
    """
    return F.when(value.isNotNull(), F.format_string(f"%0{width}d", value))
