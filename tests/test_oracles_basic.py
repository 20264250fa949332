"""Jobs with a plain SQL statement of their result, checked against DuckDB."""

from __future__ import annotations

import pytest

from mfgflow.plans import demand, exports, feed, lifecycle, pricing, purchasing, reports, stock
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (demand.material_requirements, demand.MATERIAL_REQUIREMENTS_SQL),
    (demand.bom_explosion, demand.BOM_EXPLOSION_SQL),
    (demand.material_where_used, demand.MATERIAL_WHERE_USED_SQL),
    (pricing.priced_order_lines, pricing.PRICED_ORDER_LINES_SQL),
    (pricing.order_totals, pricing.ORDER_TOTALS_SQL),
    (pricing.payment_reconciliation, pricing.PAYMENT_RECONCILIATION_SQL),
    (pricing.order_detail, pricing.ORDER_DETAIL_SQL),
    (purchasing.purchase_totals, purchasing.PURCHASE_TOTALS_SQL),
    (purchasing.purchases_with_lines, purchasing.PURCHASES_WITH_LINES_SQL),
    (purchasing.vendor_supply_volume, purchasing.VENDOR_SUPPLY_VOLUME_SQL),
    (exports.label_statuses, exports.LABEL_STATUSES_SQL),
    (exports.export_zerofill, exports.EXPORT_ZEROFILL_SQL),
    (feed.duplicate_requests, feed.DUPLICATE_REQUESTS_SQL),
    (feed.late_status_events, feed.LATE_STATUS_EVENTS_SQL),
    (feed.clean_status_feed, feed.CLEAN_STATUS_FEED_SQL),
    (lifecycle.purchase_status_diff, lifecycle.PURCHASE_STATUS_DIFF_SQL),
    (reports.top_products_monthly, reports.TOP_PRODUCTS_MONTHLY_SQL),
    (stock.post_purchase_lines, stock.POST_PURCHASE_LINES_SQL),
    (stock.stock_position_as_written, stock.STOCK_POSITION_AS_WRITTEN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
