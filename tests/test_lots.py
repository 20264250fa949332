"""Lots traced by ranges of units against a replay that moves one lot after the other."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict, deque

import pytest

from mfgflow.operators.lots import trace_lots
from mfgflow.operators.stock import MOVEMENT_COLUMNS
from mfgflow.plans import stock

MOVEMENTS = "material_id long, factory_id long, ts timestamp, kind int, source_id long, d_required long, d_incoming long, d_on_hand long"


def _replay(inventory: list[tuple], movements: list[tuple]) -> Counter:
    """(purchase, material, order, factory) -> units, from queues of lots per pair."""
    opening = defaultdict(int)
    for material, factory, on_hand in inventory:
        opening[material, factory] += on_hand
    queues = {pair: deque([(None, max(0, units))]) for pair, units in opening.items()}
    used: Counter = Counter()
    for material, factory, _, kind, source, _, _, units in sorted(movements, key=lambda m: m[2:5]):
        queue = queues.get((material, factory))
        if queue is None:
            continue
        if kind == 2 and units > 0:
            queue.append((source, units))
        need = -units if kind == 5 else 0
        while need > 0 and queue:
            purchase, there = queue.popleft()
            taken = min(need, there)
            if purchase is not None and taken:
                used[purchase, material, source, factory] += taken
            if there > taken:
                queue.appendleft((purchase, there - taken))
            need -= taken
    return used


def _as_counter(rows) -> Counter:
    return Counter({(r.purchase_id, r.material_id, r.order_id, r.factory_id): r.quantity for r in rows})


@pytest.mark.parametrize("seed", range(4))
def test_equals_replay(spark, seed):
    pick = random.Random(seed)
    start = dt.datetime(2026, 1, 1)
    inventory = [(m, f, pick.choice([-5, 0, 3, 40])) for m in range(3) for f in range(3)] + [(0, 0, 7)]
    movements = []
    for source in range(500):
        kind, units = pick.choice([(2, 30), (5, -12), (5, -12), (3, 0), (4, 0)])
        # Few distinct hours, so many movements share a time; some are of no units or of the wrong sign.
        movements.append((pick.randrange(4), pick.randrange(3), start + dt.timedelta(hours=pick.randrange(24 * (1 + 9 * (seed % 2)))),
                          kind, source, 0, 0, pick.choice([0, 1, units, units, units * 9, -units])))
    expected = _replay(inventory, movements)
    found = trace_lots(spark.createDataFrame([(m, f, 0, 0, u) for m, f, u in inventory],
                                             "material_id long, factory_id long, required long, incoming long, on_hand long"),
                       spark.createDataFrame(movements, MOVEMENTS))
    assert _as_counter(found.collect()) == expected
    assert len(expected) > 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_purchases(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    movements = [tuple(r) for job in (stock.receive_purchases, stock.consume_materials)
                 for r in job(spark, data_dir).select(MOVEMENT_COLUMNS).collect()]
    inventory = spark.read.parquet(f"{data_dir}/inventory.parquet").select("material_id", "factory_id", "on_hand").collect()
    rows = stock.trace_lots(spark, data_dir).collect()
    assert _as_counter(rows) == _replay([tuple(r) for r in inventory], movements)
    assert len(rows) == len({(r.purchase_id, r.material_id, r.order_id) for r in rows}) > 0
    customers = {r.id: r.customer_id for r in spark.read.parquet(f"{data_dir}/sales_order.parquet").collect()}
    assert all(customers[r.order_id] == r.customer_id for r in rows)
