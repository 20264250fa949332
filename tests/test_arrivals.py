"""Expected deliveries against what the rest of the feed then delivers."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd

from mfgflow.plans.arrivals import expected_delivery, hours_left_model
from tests import brute

AS_OF = pd.Timestamp("2025-12-01")


def test_error_on_later_deliveries(spark, data_root):
    """The mean error is at most 0.55 times that of expecting every order at the median time."""
    folder = f"{data_root}/sf0.1"
    found = expected_delivery(spark, folder).toPandas().set_index("order_id")
    delivered = {order: ts for _, order, ts, _, new, _, verdict in brute.order_verdicts(folder)
                 if verdict == "accepted" and new == 5 and ts >= AS_OF and order in found.index}
    assert len(delivered) >= 200
    actual = pd.Series(delivered)
    error = (found.expected_at[actual.index] - actual).abs().mean()
    assert error / (actual - actual.median()).abs().mean() <= 0.55
    assert (found.expected_at > AS_OF).all() and found.index.is_unique


def test_later_rows_change_nothing(spark, sf_small, tmp_path):
    for name in os.listdir(sf_small):
        if name not in ("sales_order.parquet", "status_change.parquet"):
            os.symlink(f"{sf_small}/{name}", f"{tmp_path}/{name}")
    for name, column in (("sales_order", "ordered_at"), ("status_change", "ts")):
        rows = pd.read_parquet(f"{sf_small}/{name}.parquet", dtype_backend="pyarrow")
        rows[rows[column] < AS_OF.tz_localize("UTC")].to_parquet(f"{tmp_path}/{name}.parquet", index=False)
    whole, before = (sorted(expected_delivery(spark, str(path)).collect()) for path in (sf_small, tmp_path))
    assert [r[:2] for r in whole] == [r[:2] for r in before] and len(whole) > 0
    assert np.allclose([r[2].timestamp() for r in whole], [r[2].timestamp() for r in before], atol=0.01)


def test_model_of_two_speeds(spark):
    """Half of the orders wait 2 hours for production, half 10; later stages take 1, 2 and 3 hours."""
    start = dt.datetime(2025, 1, 1)
    orders = [[start] + [start + dt.timedelta(hours=wait + h) for h in (0, 1, 3, 6)] for wait in (2, 10)]
    columns = "ordered_at timestamp, started_at timestamp, manufactured_at timestamp, shipped_at timestamp, delivered_at timestamp"
    model = {(r.status, r.hour): (r.hours_in_all, r.hours_after) for r in hours_left_model(spark.createDataFrame(orders, columns)).collect()}
    assert model[1, 0] == model[1, 2] == (6, 6) and model[1, 3] == model[1, 10] == (10, 6)
    assert model[2, 1] == (1, 5) and model[4, 3] == (3, 0) and len(model) == 11 + 2 + 3 + 4
