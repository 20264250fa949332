"""Streams equal their batch jobs over several micro-batches and after a restart."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mfgflow.plans import stock
from mfgflow.sources.tables import read_table
from mfgflow.streaming import intake as s_intake
from mfgflow.streaming import status as s_status
from mfgflow.streaming import stock as s_stock

STATIC = ["factory", "material", "product", "bom", "inventory", "company", "sales_order",
          "order_line", "purchase", "purchase_line"]


def split_copy(spark, src: str, dst: str, table: str, order_col: str, parts: int) -> None:
    """Copy the data folder, with ``table`` cut into ``parts`` files in its row order."""
    os.makedirs(dst, exist_ok=True)
    for name in STATIC:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    rows = read_table(spark, src, table).withColumn("__i", F.monotonically_increasing_id())
    pdf = rows.toPandas().sort_values("__i").drop(columns="__i")
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder)
    for field in read_table(spark, src, table).schema.fields:
        kind = field.dataType.simpleString()
        if kind in ("bigint", "int"):
            pdf[field.name] = pdf[field.name].astype("Int64" if kind == "bigint" else "Int32")
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime64"):
            pdf[c] = pdf[c].dt.tz_localize("UTC")
    step = -(-len(pdf) // parts)
    for k in range(parts):
        chunk = pdf.iloc[k * step:(k + 1) * step]
        path = os.path.join(folder, f"part-{k:04d}.parquet")
        chunk.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def log_split(spark, data_root, tmp_path_factory):
    dst = str(tmp_path_factory.mktemp("log_split"))
    split_copy(spark, f"{data_root}/sf0.001", dst, "request_log", "request_id", 4)
    shutil.copy(f"{data_root}/sf0.001/status_change.parquet", f"{dst}/status_change.parquet")
    return dst


@pytest.fixture(scope="module")
def feed_split(spark, data_root, tmp_path_factory):
    dst = str(tmp_path_factory.mktemp("feed_split"))
    split_copy(spark, f"{data_root}/sf0.001", dst, "status_change", "seq", 5)
    shutil.copy(f"{data_root}/sf0.001/request_log.parquet", f"{dst}/request_log.parquet")
    return dst


def test_stream_intake_restart_repeats_nothing(spark, log_split, tmp_path):
    out = str(tmp_path / "s")
    first = _rows(s_intake.stream_order_intake(spark, log_split, out, max_files_per_trigger=1))
    again = _rows(s_intake.stream_order_intake(spark, log_split, out, max_files_per_trigger=1))
    assert first == again


def _non_late(spark, folder):
    feed = read_table(spark, folder, "status_change")
    return feed.filter(F.unix_seconds("received_at") - F.unix_seconds("ts") <= 86400)


def test_stream_order_status_equals_batch(spark, feed_split, data_root, tmp_path):
    streamed = s_status.stream_order_status(spark, feed_split, str(tmp_path / "o"), max_files_per_trigger=1)
    so = read_table(spark, f"{data_root}/sf0.001", "sales_order")
    from mfgflow.operators.lifecycle import validate_order_events
    batch = validate_order_events(so, _non_late(spark, f"{data_root}/sf0.001"))
    assert _rows(streamed) == _rows(batch)


def test_stream_status_of_a_feed_out_of_order(spark, data_root, tmp_path):
    """No on-time change is lost, though the feed jumps back in time between batches."""
    from mfgflow.operators.lifecycle import order_state, validate_order_events
    folder = str(tmp_path / "data")
    split_copy(spark, f"{data_root}/odd", folder, "status_change", "seq", 4)
    streamed = s_status.stream_order_status(spark, folder, str(tmp_path / "o"), max_files_per_trigger=1)
    orders = read_table(spark, f"{data_root}/odd", "sales_order")
    batch = validate_order_events(orders, _non_late(spark, f"{data_root}/odd"))
    assert _rows(streamed) == _rows(batch)
    current = spark.read.parquet(str(tmp_path / "o" / "output" / "current_status"))
    latest = current.groupBy("order_id").agg(F.max_by("status", "batch_id"))
    expected = order_state(orders, batch).where("n_accepted + n_refused > 0").select("id", "status")
    assert _rows(latest) == _rows(expected)


def test_stream_purchase_status_equals_batch(spark, feed_split, data_root, tmp_path):
    streamed = s_status.stream_purchase_status(spark, feed_split, str(tmp_path / "p"), max_files_per_trigger=1)
    pu = read_table(spark, f"{data_root}/sf0.001", "purchase")
    from mfgflow.operators.lifecycle import validate_purchase_events
    batch = validate_purchase_events(pu, _non_late(spark, f"{data_root}/sf0.001"))
    assert _rows(streamed) == _rows(batch)


def test_stream_stock_equals_batch(spark, feed_split, data_root, tmp_path):
    streamed = s_stock.stream_stock(spark, feed_split, str(tmp_path / "k"), max_files_per_trigger=1)
    batch = stock.stock_position(spark, f"{data_root}/sf0.001", str(tmp_path / "b"))
    assert _rows(streamed) == _rows(batch)


def test_orders_are_numbered_as_they_arrive(spark, log_split, tmp_path):
    """Newest calls first: ids follow the arrival, in one batch, in several and after a restart."""
    data, feed = str(tmp_path / "data"), str(tmp_path / "data" / "request_log.parquet")
    shutil.copytree(log_split, data)
    arrived = []
    for k, part in enumerate(sorted(os.listdir(feed), reverse=True)):
        rows = pd.read_parquet(f"{feed}/{part}", dtype_backend="pyarrow").iloc[::-1]
        rows.to_parquet(f"{feed}/{part}", index=False)
        os.utime(f"{feed}/{part}", (1_700_000_000 + k, 1_700_000_000 + k))
        arrived.extend(rows.request_id)
    place = {request: k for k, request in reversed(list(enumerate(arrived)))}
    results = [s_intake.stream_order_intake(spark, data, str(tmp_path / str(files)), max_files_per_trigger=files).collect()
               for files in (None, 1, 1)]
    accepted = sorted((r.order_id, place[r.request_id]) for r in results[0] if r.order_id)
    assert len(accepted) > 100 and [p for _, p in accepted] == sorted(p for _, p in accepted)
    assert accepted[-1][0] - accepted[0][0] == len(accepted) - 1
    assert sorted(results[0]) == sorted(results[1]) == sorted(results[2])
