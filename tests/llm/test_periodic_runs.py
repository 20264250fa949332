"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from mfgflow.llm.periodic_runs import find_runs, periodic_runs
from tests.llm.corpora import documents, in_order, texts


def _runs(words: list) -> list[tuple[int, int, int]]:
    """(start, end, period) of every stretch of two periods or more, each with its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((*span, period) for span, period in found.items())


def _loops(pick: random.Random, depth: int, letters: int) -> list[int]:
    """Made-up words: copies within copies, with words in between."""
    if not depth:
        return [pick.randrange(letters) for _ in range(pick.randint(1, 5))]
    part = _loops(pick, depth - 1, letters)
    part = part * pick.randint(1, 8) + part[:pick.randint(0, len(part))]
    return (part + [pick.randrange(letters) for _ in range(pick.randint(0, 3))])[:150]


@pytest.mark.parametrize("seed", range(40))
def test_finds_all_runs(seed):
    pick = random.Random(seed)
    docs = [[w for _ in range(pick.randint(0, 3)) for w in _loops(pick, pick.randint(0, 3), pick.choice([2, 3, 30]))]
            for _ in range(30)]
    docs[3:6] = [], [1], docs[0]
    found = find_runs(np.array(sum(docs, []), np.int64), np.array([len(d) for d in docs]))
    expected, before = [], 0
    for doc in docs:
        expected += [(before + start, before + end, period) for start, end, period in _runs(doc)]
        before += len(doc)
    assert sorted(zip(*(x.tolist() for x in found))) == sorted(expected)


def test_runs_longer_than_the_largest_blocks():
    unit = np.random.default_rng(1).integers(0, 1 << 40, 9000)
    words = np.concatenate([unit, unit, unit[:100], [-1 + (1 << 41)], np.zeros(30_000, np.int64)])
    start, end, period = find_runs(np.unique(words, return_inverse=True)[1], np.array([len(words)]))
    assert list(zip(start, end, period)) == [(0, 18_100, 9000), (18_101, 48_101, 1)]


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 300])
def test_texts_collapse(spark, chunk_bytes):
    rows = texts() + [(2000 + k, f" {'one two\tthree ' * k}end\n{'a ' * 12}") for k in range(8)]
    expected = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [r for r in _runs(words) if r[1] - r[0] >= 12] if len(words) < 5000 else []
        again = {k for start, end, period in runs for k in range(start + period, end)}
        expected.append((doc, text, 7, [(s, e - s, p) for s, e, p in sorted(runs, key=lambda r: (r[0], r[2]))],
                         " ".join(w for k, w in enumerate(words) if k not in again)))
    docs = documents(spark, rows).selectExpr("*", "1 AS runs")
    found = periodic_runs(docs, chunk_bytes=chunk_bytes).select("doc_id", "text", "grp", "runs", "collapsed")
    got = [(*r[:3], [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert in_order(got) == in_order(expected)
    assert periodic_runs(docs.limit(0)).collect() == []
