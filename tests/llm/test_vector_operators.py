"""Search and near-dedup of embeddings against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from mfgflow.llm.components import connected_components
from mfgflow.llm.embedding_dedup import near_embeddings
from mfgflow.llm.top_k import SEGMENTS, segment_statistics, top_inner_products
from tests.llm.corpora import in_order

SCHEMA = "vec_id bigint, embedding array<float>, label int, block string, links double"


def _vectors(size: int = 12) -> list[tuple]:
    make = np.random.default_rng(4)
    rows = []
    for k in range(150):
        vector = make.normal(size=size)
        if k % 3 == 1:
            vector = np.array(rows[-1][1]) * 2 + make.normal(size=size) * 0.05 * (k % 4)
        rows.append((k * 5, vector.astype(np.float32).tolist(), k % 2, "b", None))
    odd = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, [1.0, 2.0]]
    return (rows + [(1000 + k, v, 1, None, 1.0) for k, v in enumerate(odd)] + [(1100, rows[0][1], None, "b", 0.0)]
            + [(1200 + k, rows[9][1], 1, "b", 0.0) for k in range(20)])


def _usable(v) -> bool:
    return bool(v) and None not in v and bool(np.isfinite(v).all())


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_top_inner_products(spark, block_rows):
    rows = _vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = top_inner_products(table, table.where("vec_id % 100 = 0"), k=4, block_rows=block_rows, block_queries=2)
    whole = {r[0]: np.floor(1024 * np.array(r[1], np.float64)).astype(int) for r in rows if _usable(r[1])}
    expected = []
    for query in (i for i in whole if i % 100 == 0):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items()
                        if i != query and len(v) == len(whole[query]))
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:4], 1)]
    assert in_order(found.collect()) == in_order(expected)


def test_segment_statistics_bound_products():
    vectors = np.random.default_rng(2).normal(size=(200, 37))
    for segments in SEGMENTS:
        statistics = segment_statistics(vectors, segments)
        assert (statistics @ statistics.T >= vectors @ vectors.T - 1e-9).all()


@pytest.mark.parametrize("tile_rows", [2048, 16])
def test_near_embeddings(spark, tile_rows):
    rows = _vectors()
    found = near_embeddings(spark.createDataFrame(rows, SCHEMA), tile_rows=tile_rows)
    good = [r for r in rows if _usable(r[1]) and any(r[1]) and r[2] is not None]
    links = {r[0]: set() for r in rows}
    for a in good:
        for b in good:
            if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.98:
                    links[a[0]].add(b[0])
    expected = []
    for start, near in links.items():
        reached, todo = {start}, [start]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        expected.append((start, len(near), min(reached), min(reached) == start))
    assert in_order(found.collect()) == in_order(expected)
    assert sum(r[1] for r in expected) > 400


def test_components_of_long_paths(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(50, 90), (90, 70), (60, 60), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert in_order(found.collect()) == in_order([(k, 0) for k in range(41)] + [(50, 50), (70, 50), (90, 50)])


def test_components_around_hubs(spark):
    """Most edges touch one of two nodes, the largest and the smallest of their components."""
    edges = [(9999, k) for k in range(10, 1500)] + [(5, k) for k in range(2000, 3500)] + [(4000, 4001), (1499, 4002)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    expected = [(k, 10) for k in [*range(10, 1500), 4002, 9999]] + [(k, 5) for k in [5, *range(2000, 3500)]]
    assert in_order(found.collect()) == in_order([*expected, (4000, 4000), (4001, 4000)])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_inner_products(none, none).collect() == []
    assert near_embeddings(none).collect() == []
