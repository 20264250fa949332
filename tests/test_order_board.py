"""The live order board equals the orders that one run over the whole feed leaves."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from mfgflow.operators.lifecycle import order_state, validate_order_events
from mfgflow.sources.tables import read_table
from mfgflow.streaming.board import stream_order_board
from tests.test_streaming import _rows, split_copy


def _counts(spark, data_dir):
    orders = read_table(spark, data_dir, "sales_order")
    state = order_state(orders, validate_order_events(orders, read_table(spark, data_dir, "status_change")))
    return _sorted(state.groupBy("factory_id", "status").agg(F.count(F.lit(1))))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder, parts", [("sf0.001", 1), ("sf0.001", 6), ("odd", 4)])
def test_board_equals_batch(spark, data_root, tmp_path, folder, parts):
    data = str(tmp_path / "data")
    split_copy(spark, f"{data_root}/{folder}", data, "status_change", "seq", parts)
    board = _sorted(stream_order_board(spark, data, str(tmp_path / "out"), max_files_per_trigger=1))
    assert board == _counts(spark, data)
    assert sum(n for *_, n in board) == read_table(spark, data, "sales_order").count()


def test_restart_goes_on_with_new_changes(spark, data_root, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    split_copy(spark, f"{data_root}/odd", data, "status_change", "seq", 4)
    feed, later = f"{data}/status_change.parquet", str(tmp_path / "later")
    os.makedirs(later)
    # Later-stamped changes come first: the rest of the feed corrects what they did.
    for part in ("part-0000.parquet", "part-0001.parquet"):
        shutil.move(f"{feed}/{part}", f"{later}/{part}")
    assert _sorted(stream_order_board(spark, data, out, max_files_per_trigger=1)) == _counts(spark, data)
    for part in os.listdir(later):
        shutil.copy(f"{later}/{part}", f"{feed}/{part}")
    assert _sorted(stream_order_board(spark, data, out, max_files_per_trigger=1)) == _counts(spark, data)
    again = _rows(stream_order_board(spark, data, out, max_files_per_trigger=1).selectExpr("sum(n_orders)"))
    assert again == [(read_table(spark, data, "sales_order").count(),)]
