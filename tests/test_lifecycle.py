"""Lifecycle and stock jobs against a one-change-at-a-time replay in plain Python."""

from __future__ import annotations

import pytest

from mfgflow.plans import lifecycle, stock
from tests import brute

FOLDERS = ["sf0.001", "odd"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_verdicts_match_replay(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = _rows(lifecycle.validate_order_events(spark, d))
    assert got == sorted(brute.order_verdicts(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_purchase_verdicts_match_replay(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = _rows(lifecycle.validate_purchase_events(spark, d))
    assert got == sorted(brute.purchase_verdicts(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_stock_position_matches_replay(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {(r.material_id, r.factory_id): (r.required, r.incoming, r.on_hand)
           for r in stock.stock_position(spark, d).collect()}
    assert got == brute.stock_position(d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_ends_at_position(spark, data_root, folder):
    from pyspark.sql import Window, functions as F
    d = f"{data_root}/{folder}"
    led = stock.stock_ledger(spark, d)
    w = Window.partitionBy("material_id", "factory_id").orderBy(F.desc("ts"), F.desc("kind"),
                                                                F.desc("source_id"))
    last = led.withColumn("rn", F.row_number().over(w)).filter("rn = 1")
    closing = brute.stock_position(d)
    for r in last.collect():
        assert closing[(r.material_id, r.factory_id)] == (r.required, r.incoming, r.on_hand)


def test_rerun_changes_no_order(spark, data_root, tmp_path):
    """On its own output and verdicts, the job moves nothing, whatever it refused before."""
    tables = {name: [f"{data_root}/odd/{name}.parquet"] for name in ("sales_order", "purchase", "status_change")}
    for job, table, verdicts in ((lifecycle.advance_orders, "sales_order", "order_verdicts"),
                                 (lifecycle.advance_purchases, "purchase", "purchase_verdicts")):
        first = job(spark, tables, str(tmp_path / table / "1"))
        assert first.where("n_accepted > 0").count() > 0
        again = job(spark, tables | {table: [str(tmp_path / table / "1" / table)]}, str(tmp_path / table / "2"),
                    str(tmp_path / table / "1" / verdicts))
        assert again.where("n_accepted + n_refused > 0").count() == 0
        before, after = (spark.read.parquet(str(tmp_path / table / k / table)) for k in "12")
        assert before.columns == after.columns and _rows(before) == _rows(after)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_reorder_plan_covers_demand(spark, data_root, scale):
    """Forecasts are closer than 0 or 1 would be, for most pairs and in all, and orders fill exactly the gap."""
    from pyspark.sql import functions as F
    folder = f"{data_root}/{scale}"
    plan = {(r.material_id, r.factory_id): r for r in stock.reorder_plan(spark, folder).collect()}
    assert all(r.order_qty == max(0, r.required + r.forecast - r.on_hand - r.incoming) for r in plan.values())
    actual = (stock.reserve_materials(spark, folder).where("ts >= '2025-12-01' AND ts < '2025-12-29'")
              .groupBy("material_id", "factory_id").agg(F.sum("d_required").alias("qty")).where("qty > 0").collect())
    near = [abs(plan[pair].forecast - r.qty) < r.qty for r in actual if (pair := (r.material_id, r.factory_id)) in plan]
    assert len(near) >= 50 and sum(near) / len(near) >= 0.8
    demand = {(r.material_id, r.factory_id): r.qty for r in actual}
    miss = {name: sum(abs(demand.get(pair, 0) - (r.forecast if guess is None else guess)) for pair, r in plan.items())
            for name, guess in (("forecast", None), ("0", 0), ("1", 1))}
    assert miss["forecast"] < min(miss["0"], miss["1"])
