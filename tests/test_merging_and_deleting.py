"""Deletes with their dependents, merged firms and chosen factories against plain replays."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from mfgflow.operators.firms import lowest_of_group
from mfgflow.plans import integrity, lifecycle, stock
from mfgflow.sources.schema import CASCADING_KEYS, PARTNER_RESTRICTING_KEYS, RESTRICTING_KEYS
from tests.brute import load

TABLES = ["factory", "material", "product", "bom", "inventory", "company", "sales_order", "order_line", "purchase",
          "purchase_line", "courier", "vendor", "employee"]
FOLDERS = ["sf0.001", "odd"]


def _gone(tables: dict, requested: dict[str, set]) -> dict[str, pd.Series]:
    """Which rows go: give up blocked requests until none is left."""
    requested = {t: set(ids) for t, ids in requested.items()}
    while True:
        gone = {t: (df["id"].isin(requested.get(t, ())) if "id" in df else pd.Series(False, df.index)) for t, df in tables.items()}
        for _ in TABLES:
            for child, column, parent in CASCADING_KEYS:
                gone[child] |= tables[child][column].isin(tables[parent]["id"][gone[parent]])
        blocked = [(parent, needed) for child, column, parent in RESTRICTING_KEYS + PARTNER_RESTRICTING_KEYS
                   for needed in requested.get(parent, set()) & set(tables[child][column][~gone[child]].dropna())]
        if not blocked:
            return gone
        for table, needed in blocked:
            requested[table].discard(needed)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("case", ["closing a factory", "anything"])
def test_delete_with_dependents(spark, data_root, tmp_path, folder, case):
    data_dir = f"{data_root}/{folder}"
    tables = {t: load(data_dir, t) for t in TABLES}
    if case == "anything":
        pick = random.Random(3)
        wanted = {t: {int(i) for i in sorted(set(tables[t]["id"])) if pick.random() < 0.6} | {-5} for t in TABLES if "id" in tables[t]}
        wanted["sales_order"] = {int(i) for i in tables["sales_order"]["id"] if i % 50}
        given = {t: spark.createDataFrame([(i,) for i in ids], "id long") for t, ids in wanted.items()}
    else:
        first = int(tables["factory"]["id"].min())
        wanted = {t: set(tables[t]["id"]) for t in ("company", "courier", "vendor", "product", "material")}
        wanted |= {"factory": {first}, "sales_order": set(tables["sales_order"]["id"][tables["sales_order"]["factory_id"] == first])}
        given = None
    found = integrity.delete_with_dependents(spark, data_dir, given, str(tmp_path / "out")).collect()
    gone = _gone(tables, wanted)
    staying = {t: df[~gone[t]] for t, df in tables.items()}
    expected = []
    for t in TABLES:
        if "id" not in tables[t]:
            continue
        for i in set(tables[t]["id"][gone[t]]) | (wanted.get(t, set()) & set(tables[t]["id"])):
            blocked = sorted({c for c, column, p in RESTRICTING_KEYS + PARTNER_RESTRICTING_KEYS if p == t and i in set(staying[c][column])}
                             ) if i in set(staying[t]["id"]) else []
            n = 0 if blocked else sum(int((tables[c][column] == i).sum()) for c, column, p in CASCADING_KEYS if p == t)
            expected.append((t, int(i), not blocked, blocked, n))
    assert sorted(map(tuple, found)) == sorted(expected)
    for t in TABLES:
        assert spark.read.parquet(str(tmp_path / "out" / t)).count() == len(staying[t]), t
    assert {True, False} <= {r.deleted for r in found}


def test_long_chains_have_one_lowest_id(spark):
    pick = random.Random(1)
    chain = list(range(1, 200))
    pick.shuffle(chain)
    links = [(max(a, b), min(a, b)) for a, b in zip(chain, chain[1:])] + [(900, 800), (900, 850), (850, 800)]
    found = lowest_of_group(spark.createDataFrame(links, "id long, kept_id long")).collect()
    assert sorted(map(tuple, found)) == [(k, 1) for k in range(2, 200)] + [(850, 800), (900, 800)]
    assert lowest_of_group(spark.createDataFrame([], "id long, kept_id long")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_duplicate_firms(spark, data_root, tmp_path, folder):
    company, orders = load(f"{data_root}/{folder}", "company"), load(f"{data_root}/{folder}", "sales_order")
    fold = lambda s: "".join(c for c in unicodedata.normalize("NFD", s.casefold()) if not unicodedata.combining(c))
    low = {int(i): int(i) for i in company.id}
    changed = True
    while changed:
        changed = False
        for key in (company.company_name.map(fold, na_action="ignore"), company.business_no):
            for _, ids in company.id.groupby(key):
                least = min(low[i] for i in ids)
                changed |= any(low[i] != least for i in ids)
                low |= {int(i): least for i in ids}
    moved = Counter(int(c) for c in orders.customer_id.dropna())
    expected = sorted((i, k, moved[i]) for i, k in low.items() if i != k)
    found = integrity.merge_duplicate_firms(spark, f"{data_root}/{folder}", str(tmp_path / "a"))
    assert sorted(map(tuple, found.collect())) == expected and expected
    left = spark.read.parquet(str(tmp_path / "a" / "company"))
    assert left.count() == len(set(low.values()))
    after = spark.read.parquet(str(tmp_path / "a" / "sales_order")).toPandas().set_index("id").customer_id
    assert after.to_dict() == {i: low.get(c, c) for i, c in zip(orders.id, orders.customer_id)}
    assert integrity.merge_duplicate_firms(spark, {"company": [str(tmp_path / "a" / "company")],
                                                   "sales_order": [str(tmp_path / "a" / "sales_order")]}).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_choose_factory(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    lifecycle.advance_orders(spark, data_dir, str(tmp_path / "o"))
    orders = spark.read.parquet(str(tmp_path / "o" / "sales_order")).where("status = 1 AND factory_id IS NULL").toPandas()
    lines, bom = load(data_dir, "order_line"), load(data_dir, "bom")
    needs = lines[lines.order_id.isin(orders.id)].merge(bom, on="product_id")
    needs = needs.assign(q=needs.qty_x.astype(int) * needs.qty_y).groupby(["order_id", "material_id"]).q.sum()
    free = {(r.material_id, r.factory_id): r.on_hand - r.required for r in stock.stock_position(spark, data_dir, str(tmp_path / "s")).collect()}
    factories, expected = sorted(load(data_dir, "factory").id), []
    per_order = defaultdict(dict)
    for (order, material), q in needs.items():
        if q > 0:
            per_order[order][material] = q
    for order in orders.id:
        short = {f: sum(q > free.get((m, f), 0) for m, q in per_order[order].items()) for f in factories}
        best = min(factories, key=lambda f: (short[f], f))
        expected.append((order, best, len(per_order[order]), short[best]))
    assert sorted(map(tuple, stock.choose_factory(spark, data_dir).collect())) == sorted(expected)
    assert len({r[1] for r in expected}) > 1
