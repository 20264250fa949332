"""Orders supplied from opening stock, decided in rounds, against one order after the other."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from mfgflow.operators.stock import fulfillable_orders


@pytest.mark.parametrize("seed", range(3))
def test_scarce_stock_equals_sequential_replay(spark, seed):
    pick = random.Random(seed)
    start = dt.datetime(2026, 1, 1)
    stock = {(m, f): pick.randrange(40, 400) for m in range(4) for f in range(2) if (m, f) != (3, 1)}
    orders = [(k, pick.randrange(2), start + dt.timedelta(hours=pick.randrange(100)), pick.randrange(10**6)) for k in range(300)]
    # Amounts of very different size, so that small orders still fit where large ones failed.
    needs = {(order, m): pick.choice([0, 1, 2, 5, 30, 90, -1]) for order, *_ in orders[10:] for m in pick.sample(range(4), pick.randint(1, 3))}
    left, expected = dict(stock), []
    for order, factory, *_ in sorted(orders, key=lambda o: o[2:]):
        wanted = {m: q for (o, m), q in needs.items() if o == order}
        fits = all(q <= left.get((m, factory), 0) for m, q in wanted.items())
        for m, q in wanted.items():
            if fits:
                left[m, factory] = left.get((m, factory), 0) - q
        expected.append((order, factory, fits))
    found = fulfillable_orders(spark.createDataFrame(orders, "order_id long, factory_id long, ts timestamp, seq long"),
                               spark.createDataFrame([(o, m, q) for (o, m), q in needs.items()], "order_id long, material_id long, quantity long"),
                               spark.createDataFrame([(m, f, q) for (m, f), q in stock.items()], "material_id long, factory_id long, on_hand long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert 20 < sum(fits for *_, fits in expected) < 280
