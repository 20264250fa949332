"""Lines are dealt to tasks by their number, and none is lost."""

from __future__ import annotations

import pytest

from mfgflow.operators import relational
from mfgflow.plans import stock
from mfgflow.sources.tables import durable, shared_dir


def test_many_lines_get_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "LINES_PER_TASK", 50)
    lines = spark.range(1000).selectExpr("id % 100 AS order_id", "id AS product_id", "1 AS qty")
    found = relational.lines_of_orders(lines, spark.range(0, 100, 2).toDF("order_id"))
    assert sorted(found.collect()) == sorted(lines.where("order_id % 2 = 0").collect())
    assert found.rdd.getNumPartitions() >= 20


def test_lines_move_only_once(spark, monkeypatch):
    monkeypatch.setattr(relational, "LINES_PER_TASK", 50)
    lines = spark.range(1000).selectExpr("id % 100 AS order_id", "id AS product_id", "1 AS qty")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = relational.lines_of_orders(lines, spark.range(0, 100, 2).toDF("order_id"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2


def test_saved_tables_can_be_computed_in_smaller_tasks(spark):
    size, merging = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions."
    settings = {size: "64m", merging + "parallelismFirst": "false", merging + "minPartitionSize": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        totals = spark.range(20000).selectExpr("id % 5000 AS key").groupBy("key").count()
        merged, small = durable(totals), durable(totals, "1k")
        assert spark.conf.get(size) == "64m"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(small.inputFiles()) > len(merged.inputFiles())
    assert sorted(small.collect()) == sorted(merged.collect())


def test_saved_tables_can_be_read_in_smaller_tasks(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 6400, 1, 128).write.parquet(path)
    rows = spark.read.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    merged, small = durable(rows), durable(rows, "1k")
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    assert len(small.inputFiles()) == 128 > len(merged.inputFiles())
    assert sorted(small.collect()) == sorted(merged.collect())


@pytest.mark.parametrize("job", ["reserve_materials", "consume_materials", "stock_ledger", "stock_breaches",
                                 "material_shortfall", "trace_lots"])
def test_stock_jobs_finish_their_work_in_small_tasks(spark, sf_small, job):
    """What they return is saved already, so the reader's task sizes don't apply to their joins."""
    files = getattr(stock, job)(spark, sf_small).inputFiles()
    assert files and all(shared_dir(spark) in name for name in files)
