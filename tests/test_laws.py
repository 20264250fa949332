"""Laws and brute-force checks for jobs whose result has no plain SQL statement."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mfgflow.plans import estimates, exports, lifecycle, models, reports, stock
from tests import brute

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_pack_order_requests_round_trip(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    bodies = {r.order_id: json.loads(r.body) for r in exports.pack_order_requests(spark, d).collect()}
    so = brute.load(d, "sales_order")
    ol = brute.load(d, "order_line")
    assert set(bodies) == set(int(x) for x in so.id)
    expected = defaultdict(lambda: defaultdict(int))
    for r in ol.itertuples():
        if int(r.order_id) in bodies:
            expected[int(r.order_id)][str(int(r.product_id))] += int(r.qty)
    for r in so.itertuples():
        body = bodies[int(r.id)]
        assert body["products"] == dict(expected.get(int(r.id), {}))
        assert body["customer_id"] == (None if pd.isna(r.customer_id) else int(r.customer_id))
        assert body["postal_code"] == (None if r.postal_code is None else r.postal_code)
        assert "postal_code" in body


@pytest.mark.parametrize("folder", FOLDERS)
def test_pack_material_factories(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.material_id: json.loads(r.body) for r in exports.pack_material_factories(spark, d).collect()}
    inv = brute.load(d, "inventory")
    mats = brute.load(d, "material")
    for r in mats.itertuples():
        facs = sorted({int(f) for f in inv[inv.material_id == r.id].factory_id.dropna()})
        body = got[int(r.id)]
        assert body["factories"] == facs
        assert body["name"] == r.name and body["category"] == (None if pd.isna(r.category) else int(r.category))
        assert body["origin"] == r.origin


@pytest.mark.parametrize("folder", FOLDERS)
def test_advance_orders_rerun(spark, data_root, folder, tmp_path):
    """A rerun on the merged table changes only orders where a change refused the first
    time (such as a cancellation during production) is allowed from the final status."""
    d = f"{data_root}/{folder}"
    first = lifecycle.advance_orders(spark, d, str(tmp_path / "a"))
    merged = spark.read.parquet(str(tmp_path / "a" / "sales_order"))
    from mfgflow.operators import lifecycle as ops
    from mfgflow.sources.tables import read_table
    again = ops.order_state(merged.drop("last_change_at", "n_accepted", "n_refused"),
                            ops.validate_order_events(merged, read_table(spark, d, "status_change")))
    cols = ["id", "status", "factory_id", "manufactured_at", "shipped_at", "delivered_at"]
    before = {r.id: tuple(r) for r in first.select(cols).collect()}
    after = {r.id: tuple(r) for r in again.select(cols).collect()}
    assert set(before) == set(after)
    refused = defaultdict(set)
    for seq, oid, ts, c, n, f, v in brute.order_verdicts(d):
        if v != "accepted":
            refused[oid].add(n)
    allowed = {1: {2, 6}, 2: {3}, 3: {4, 6}, 4: {5, 6}}
    for oid in before:
        if before[oid] != after[oid]:
            assert refused[oid] & allowed.get(before[oid][1], set()), oid


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_and_milestones_follow_replay(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    verdicts = brute.order_verdicts(d)
    so = brute.load(d, "sales_order")
    stored = {int(r.id): int(r.status) for r in so.itertuples()}
    acc = defaultdict(list)
    for seq, oid, ts, c, n, f, v in sorted(verdicts, key=lambda x: (x[2], x[0])):
        if v == "accepted":
            acc[oid].append((c, n, ts))
    hist = {r.order_id: (list(r.statuses), list(r.changed_at))
            for r in lifecycle.order_status_history(spark, d).collect()}
    assert set(hist) == set(acc)
    for oid, steps in acc.items():
        assert hist[oid] == ([stored[oid]] + [n for _, n, _ in steps], [t for _, _, t in steps])
    ms = {r.order_id: (r.manufactured_at, r.shipped_at, r.delivered_at)
          for r in lifecycle.stamp_milestones(spark, d).collect()}
    for oid, steps in acc.items():
        want = tuple(next((t for c, n, t in steps if (c, n) == step), None)
                     for step in ((2, 3), (3, 4), (4, 5)))
        if any(w is not None for w in want):
            assert ms[oid] == want
        else:
            assert oid not in ms


def _fulfil_brute(d):
    verdicts = brute.order_verdicts(d)
    starts = sorted([(ts, seq, oid, f) for seq, oid, ts, c, n, f, v in verdicts
                     if v == "accepted" and (c, n) == (1, 2)])
    inv = brute.load(d, "inventory")
    avail = defaultdict(int)
    for r in inv.itertuples():
        avail[(int(r.material_id), int(r.factory_id))] += int(r.on_hand)
    bom = brute.load(d, "bom")
    ol = brute.load(d, "order_line")
    recipe = defaultdict(list)
    for r in bom.itertuples():
        recipe[int(r.product_id)].append((int(r.material_id), int(r.qty)))
    needs = defaultdict(lambda: defaultdict(int))
    for r in ol.itertuples():
        for m, q in recipe.get(int(r.product_id), []):
            needs[int(r.order_id)][m] += int(r.qty) * q
    out = {}
    for ts, seq, oid, f in starts:
        need = needs.get(oid, {})
        ok = all(q <= avail[(m, f)] for m, q in need.items())
        if ok:
            for m, q in need.items():
                avail[(m, f)] -= q
        out[oid] = (f, ok)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_fulfillable_orders(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.order_id: (r.factory_id, r.fulfillable) for r in stock.fulfillable_orders(spark, d).collect()}
    assert got == _fulfil_brute(d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_breaches_are_first_negative_ledger_rows(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    ledger = stock.stock_ledger(spark, d).toPandas().sort_values(["ts", "kind", "source_id"])
    opening = spark.read.parquet(f"{d}/inventory.parquet").toPandas().groupby(["material_id", "factory_id"]).sum()
    short = set(opening[(opening < 0).any(axis=1)].index)
    want = {}
    for r in ledger.itertuples():
        key = (r.material_id, r.factory_id)
        if key not in want and (key in short or r.required < 0 or r.incoming < 0 or r.on_hand < 0):
            want[key] = (r.kind, r.source_id, r.required, r.incoming, r.on_hand)
    got = {(r.material_id, r.factory_id): (r.kind, r.source_id, r.required, r.incoming, r.on_hand)
           for r in stock.stock_breaches(spark, d).collect()}
    assert got == want


def test_estimates_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    so = brute.load(d, "sales_order")
    ol = brute.load(d, "order_line")
    exact = ol.merge(so[["id", "customer_id"]], left_on="order_id", right_on="id").groupby("product_id").customer_id.nunique()
    for r in estimates.approx_distinct_customers_per_product(spark, d).collect():
        assert abs(r.customers - exact[r.product_id]) <= 0.05 * exact[r.product_id]
    counts = ol.groupby("product_id").size().sort_values(ascending=False)
    top = estimates.approx_top_products(spark, d).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    threshold = 1.02 * counts.iloc[19]
    must = set(counts[counts > threshold].index)
    assert must <= {r.product_id for r in top}
    for r in top:
        assert abs(r.lines - counts[r.product_id]) <= 0.02 * counts[r.product_id]


def test_cycle_time_quantiles(spark, data_root):
    d = f"{data_root}/sf0.01"
    times = reports.order_cycle_times(spark, d).toPandas().dropna(subset=["total_hours"])
    got = {r.factory_id: r for r in estimates.approx_cycle_time_quantiles(spark, d).collect()}
    for f, g in times.groupby(times.factory_id.fillna(-1)):
        vals = sorted(g.total_hours)
        r = got[None if f == -1 else int(f)]
        assert r.n == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9


def test_stratified_sample(spark, data_root):
    d = f"{data_root}/sf0.1"
    sample = estimates.stratified_order_sample(spark, d).toPandas()
    so = brute.load(d, "sales_order")
    assert sample.id.is_unique
    assert set(so.status.unique()) == set(sample.status.unique())
    for status, n in so.status.value_counts().items():
        if n >= 10000:
            kept = (sample.status == status).sum()
            assert abs(kept - n * 0.01) <= 5 * math.sqrt(n * 0.01 * 0.99)


def test_cancellation_risk_quality(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.1"
    scores = models.order_cancellation_risk(spark, d, str(tmp_path / "m")).toPandas()
    states = lifecycle.order_states(__import__("mfgflow.plans.common", fromlist=["Tables"]).Tables(spark, d)) \
        .select(F.col("id").alias("order_id"), "status").toPandas()
    h = scores[scores.split == "holdout"].merge(states, on="order_id")
    assert len(h) > 0 and h.p_cancel.between(0, 1).all()
    y = (h.status == 6).astype(int).values
    r = pd.Series(h.p_cancel.values).rank().values
    n1, n0 = y.sum(), len(y) - y.sum()
    auc = (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.55
    assert abs(h.p_cancel.mean() - y.mean()) <= 0.02


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_zero_on_held_out_weeks(spark, data_root, folder):
    err = models.forecast_error(spark, f"{data_root}/{folder}").first()
    assert err.mae_forecast < min(err.mae_zero, err.mae_one)


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_at_line_insert(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    pu = brute.load(d, "purchase")
    placed = {int(r.id): r.purchased_at for r in pu.itertuples()}
    changes = defaultdict(list)
    for seq, pid, ts, c, n, v in brute.purchase_verdicts(d):
        if v == "accepted":
            changes[pid].append((ts, n))
    lines = brute.load(d, "purchase_line")
    want = []
    for r in lines.itertuples():
        pid = int(r.purchase_id)
        if pid not in placed:
            continue
        status = 1
        for ts, n in sorted(changes.get(pid, [])):
            if ts <= placed[pid]:
                status = n
        want.append((pid, int(r.material_id), int(r.qty), status))
    got = [(r.purchase_id, r.material_id, r.qty, r.status_at_insert)
           for r in lifecycle.status_at_line_insert(spark, d).collect()]
    assert sorted(got) == sorted(want)
