"""Reports and stock jobs against SQL over verdicts that a plain-Python replay gives."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from mfgflow.plans import deliveries, lifecycle, purchasing, reports, statements, stock
from tests import brute
from tests.oracle import TABLES, assert_same_rows

CASES = [
    (stock.reserve_materials, statements.RESERVED_MATERIALS), (stock.consume_materials, statements.CONSUMED_MATERIALS),
    (stock.receive_purchases, statements.RECEIVED_MATERIALS), (lifecycle.route_order_transitions, statements.ORDER_ACTIONS),
    (lifecycle.advance_purchases, statements.CURRENT_PURCHASES), (reports.order_cycle_times, statements.HOURS_PER_STAGE),
    (reports.factory_daily_throughput, statements.STEPS_PER_FACTORY_AND_DAY), (reports.customer_order_summary, statements.ORDERS_PER_FIRM),
    (reports.monthly_status_funnel, statements.ORDERS_PER_MONTH_AND_STATUS), (reports.stuck_orders, statements.ORDERS_WITHOUT_PROGRESS),
    (reports.courier_weekly_volume, statements.SHIPMENTS_PER_COURIER_AND_WEEK), (purchasing.open_purchase_backlog, statements.PURCHASES_NOT_RECEIVED),
    (stock.material_shortfall, statements.STOCK_BELOW_RESERVATIONS), (stock.stock_days_of_cover, statements.DAYS_THAT_STOCK_LASTS),
    (stock.weekly_material_demand, statements.MATERIALS_RESERVED_PER_WEEK),
    (purchasing.vendor_lead_times, statements.DAYS_TO_RECEIPT_PER_VENDOR), (deliveries.courier_manifests, statements.ORDERS_TO_COLLECT),
    (deliveries.order_margins, statements.EARNINGS_PER_DELIVERED_ORDER), (stock.transfer_stock, statements.SURPLUS_SENT_TO_FACTORIES),
]


@pytest.fixture(scope="module")
def judged(data_root):
    """The odd tables in DuckDB, with the replayed verdicts beside them."""
    data_dir = f"{data_root}/odd"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    orders = pd.DataFrame(brute.order_verdicts(data_dir), columns=["seq", "order_id", "ts", "old_status", "new_status", "factory_id", "verdict"])
    orders["factory_id"] = orders["factory_id"].astype("Int64")
    purchases = pd.DataFrame(brute.purchase_verdicts(data_dir), columns=["seq", "purchase_id", "ts", "old_status", "new_status", "verdict"])
    for name, rows in (("order_verdict", orders), ("purchase_verdict", purchases)):
        con.register(f"{name}_rows", rows)
        con.execute(f"CREATE TABLE {name} AS SELECT * REPLACE (CAST(ts AS TIMESTAMPTZ) AS ts) FROM {name}_rows")
    con.execute(statements.VIEWS)
    return data_dir, con


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, judged, job, sql):
    data_dir, con = judged
    expected = con.execute(sql).df()
    assert len(expected)
    assert_same_rows(job(spark, data_dir), expected)
