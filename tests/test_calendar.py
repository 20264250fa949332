"""Calendar buckets are UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from mfgflow.functions.calendar import utc_date, utc_month_start, utc_week_start
from mfgflow.plans import reports
from tests.oracle import assert_same_rows, duckdb_result

UTC = dt.timezone.utc


def _in_zone(spark, zone, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_buckets_of_instants_near_midnight(spark):
    instants = [dt.datetime(2025, 3, 2, 23, 30, tzinfo=UTC),   # a Sunday, late
                dt.datetime(2025, 3, 3, 0, 30, tzinfo=UTC),    # the next Monday, early
                dt.datetime(2025, 2, 28, 23, 59, tzinfo=UTC)]

    def run():
        df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "i int, ts timestamp")
        return [(r.d, r.w, r.m) for r in df.orderBy("i").select(
            utc_date("ts").alias("d"), utc_week_start("ts").alias("w"),
            utc_month_start("ts").alias("m")).collect()]

    expected = [(dt.date(2025, 3, 2), dt.date(2025, 2, 24), dt.date(2025, 3, 1)),
                (dt.date(2025, 3, 3), dt.date(2025, 3, 3), dt.date(2025, 3, 1)),
                (dt.date(2025, 2, 28), dt.date(2025, 2, 24), dt.date(2025, 2, 1))]
    for zone in ("UTC", "America/Los_Angeles", "Asia/Seoul"):
        assert _in_zone(spark, zone, run) == expected


def test_monthly_ranking_in_another_session_zone(spark, data_root):
    d = f"{data_root}/sf0.001"
    got = _in_zone(spark, "America/Los_Angeles",
                   lambda: reports.top_products_monthly(spark, d).toPandas())
    expected = duckdb_result(d, reports.TOP_PRODUCTS_MONTHLY_SQL)

    class Frame:
        def toPandas(self):
            return got
    assert_same_rows(Frame(), expected)
