"""Defaults for omitted columns, type conformance and appends by column name."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from mfgflow.operators.loading import conform_types, fill_defaults
from mfgflow.plans.exports import append_by_name
from mfgflow.plans.imports import import_rows
from mfgflow.sources.schema import SCHEMAS


def test_fill_defaults_only_for_absent_columns(spark):
    rows = spark.createDataFrame([(1, 2, None)], "id long, customer_id long, factory_id long")
    now = F.lit(dt.datetime(2026, 1, 1, 0, 0, 0)).cast("timestamp")
    r = fill_defaults(rows, "sales_order", now).first()
    assert (r.status, r.payment, r.factory_id, r.address) == (1, 0, None, None)
    assert r.ordered_at == dt.datetime(2026, 1, 1)
    inv = fill_defaults(spark.createDataFrame([(5, 1)], "material_id long, factory_id long"), "inventory").first()
    assert (inv.required, inv.incoming, inv.on_hand) == (0, 0, 0)


def test_conform_types_rejects_bad_rows(spark):
    # Raw rows made up for the test, one problem each after the first.
    raw = [("1", "2", None, "salt"), ("x", "2", None, "pepper"), ("3", "5", None, "oil"),
           ("4", "1", None, "n" * 61), ("99999999999999999999", "1", None, "rice")]
    rows = spark.createDataFrame(raw, "id string, category string, origin string, name string")
    ok, rejects = conform_types(rows, "material")
    assert [tuple(r) for r in ok.collect()] == [(1, 2, None, "salt")]
    assert sorted(r.column_name for r in rejects.collect()) == ["category", "id", "id", "name"]


def test_append_by_name_keeps_existing_files(spark, tmp_path):
    path = str(tmp_path / "company")
    first = spark.createDataFrame([(1, "A", "1", "p", "e", "a", "f")], SCHEMAS["company"])
    first.write.parquet(path)
    before = sorted(p.name for p in (tmp_path / "company").glob("*.parquet"))
    new = spark.createDataFrame([("a2", "e2", "p2", "2", "B", 2)],
                                "address string, email string, phone string, business_no string, "
                                "company_name string, id long")
    out = append_by_name(spark, new, path, SCHEMAS["company"])
    assert out.columns == SCHEMAS["company"].fieldNames()
    assert sorted(tuple(r) for r in out.collect()) == [(1, "A", "1", "p", "e", "a", "f"),
                                                       (2, "B", "2", "p2", "e2", "a2", None)]
    after = sorted(p.name for p in (tmp_path / "company").glob("*.parquet"))
    assert set(before) <= set(after)


ORDER = {"id": "1", "customer_id": "2", "courier_id": "3", "factory_id": None, "payment": "9900", "address": "a",
         "postal_code": "04 524", "status": "5", "ordered_at": "2025-03-01 09:00:00", "manufactured_at": None,
         "shipped_at": None, "delivered_at": None}


def test_import_rows_from_text(spark, tmp_path):
    # Deliveries made up for the test: each differs from a good order in what its second part says.
    deliveries = [({}, []), ({"payment": None}, ["payment"]), ({"payment": "9,900", "status": "7"}, ["payment", "status"]),
                  ({"payment": "-1"}, ["payment"]), ({"ordered_at": "2025-02-30 09:00:00"}, ["ordered_at"]),
                  ({"factory_id": "x", "customer_id": "99999999999999999999"}, ["customer_id", "factory_id"]),
                  ({"address": "b" * 256, "postal_code": "1234567890 "}, ["address", "postal_code"]),
                  ({"address": "다" * 255, "note": "unknown columns don't count"}, []), ({"address": None}, ["address"])]
    rows = [ORDER | {"id": str(k)} | change for k, (change, _) in enumerate(deliveries)]
    omits = {k: v for k, v in ORDER.items() if k not in ("payment", "status", "ordered_at", "factory_id")} | {"id": "100"}
    lines = [json.dumps(r) for r in [*rows, omits, {"id": "101"}]] + ["", "no JSON", "[1]"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orders.txt").write_text("\n".join(lines), encoding="utf-8")
    now = dt.datetime(2026, 2, 1, 5, tzinfo=dt.timezone.utc)
    found = {r.id: r for r in import_rows(spark, str(tmp_path / "in"), "sales_order", now, str(tmp_path / "out")).collect()}
    assert [found[k].bad_columns for k in range(len(rows))] == [bad for _, bad in deliveries]
    assert (found[100].payment, found[100].status, found[100].bad_columns) == (0, 1, [])
    good = spark.read.parquet(str(tmp_path / "out" / "sales_order"))
    assert good.schema == SCHEMAS["sales_order"]
    assert {r.id for r in good.collect()} == {0, 7, 100}
    assert good.where("id = 100").selectExpr("unix_seconds(ordered_at)").first()[0] == now.timestamp()
    rejected = {r.row: r.bad_columns for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()}
    assert set(rejected) == set(lines) - {lines[0], lines[7], lines[9]}
    assert rejected["no JSON"] == rejected["[1]"] == ["address", "courier_id", "customer_id", "id", "postal_code"]
