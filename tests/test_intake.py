"""Intake jobs against a request-at-a-time reading of the call rules in plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mfgflow.functions.json_payload import add_screen

FOLDERS = ["sf0.001", "odd"]


def test_screen_edge_bodies(spark):
    # Bodies made up for the test: each shape the screen must tell apart.
    bodies = [
        ('{"products": {"1": 2, "1": 3}}', "repeated_key", 2),
        ('{"products": {"1": 2', "malformed", None),
        ('[1, 2]', "malformed", None),
        ('{"products": [13]}', "wrong_shape", None),
        ('{"products": {"1": 1.5}}', "bad_qty", 1),
        ('{"products": {"x": 1}}', "bad_id", 1),
        ('{"products": {"1": "3", "2": 0}}', None, 2),
        ('{"products": null}', None, 0),
        ('{"products": {}}', None, 0),
        ('{"customer_id": 1}', None, 0),
        ('{"products": {"\\u0031": 4}}', None, 1),
        ('{"products": "{\\"1\\": 2}"}', "wrong_shape", None),
        ('{"products": {"1": 2}} trailing', "malformed", None),
        ('{"products": {"1": 2}}, {}', "malformed", None),
    ]
    df = spark.createDataFrame([(b,) for b, _, _ in bodies], "body string")
    df = df.withColumn("i", F.monotonically_increasing_id())
    got = add_screen(df, "products", "object").orderBy("i").collect()
    assert [(r["__reason"], r["__n_items"]) for r in got] == [(r, n) for _, r, n in bodies]
