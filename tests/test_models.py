"""What the cancellation model learns from is defined for every order."""

from __future__ import annotations

import datetime as dt
import math

from mfgflow.plans.common import Tables
from mfgflow.plans.models import FEATURES, placement_features
from mfgflow.sources.schema import SCHEMAS


def test_features_of_an_order_worth_less_than_nothing(spark):
    t = Tables(spark, "")
    rows = {"product": {"id": 1, "name": "refund", "list_price": -5}, "order_line": {"order_id": 1, "product_id": 1, "qty": 3},
            "sales_order": {"id": 1, "customer_id": 1, "courier_id": 1, "payment": 0, "address": "", "status": 1,
                            "ordered_at": dt.datetime(2025, 1, 1)}}
    for name in ("product", "order_line", "sales_order", "company"):
        row = rows.get(name)
        t.put(name, spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS[name].names)] if row else [], SCHEMAS[name]))
    features = placement_features(t).first()
    assert features["log_list_value"] == 0 and all(math.isfinite(features[c]) for c in FEATURES)
