"""Plain-Python statements of the lifecycle and stock rules, for checking the Spark jobs.

They load whole tables into pandas and replay them one change at a time, the way the
rules are worded; only small test tables go through them.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd

ORDER_ALLOWED = {(1, 2), (2, 3), (3, 4), (4, 5), (1, 6), (3, 6), (4, 6)}


def load(data_dir: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None) is not None:
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def _none(v):
    return None if pd.isna(v) else v


def order_verdicts(data_dir: str) -> list[tuple]:
    so = load(data_dir, "sales_order")
    sc = load(data_dir, "status_change")
    stored = {int(r.id): (int(r.status), _none(r.factory_id)) for r in so.itertuples()}
    feed = sc[sc.order_id.notna()].drop_duplicates(subset=["seq"])
    feed = feed[feed.order_id.isin(list(stored))]
    out = []
    for oid, g in feed.sort_values(["ts", "seq"]).groupby("order_id", sort=False):
        status, factory = stored[int(oid)]
        for r in g.itertuples():
            n, ef = int(r.new_status), _none(r.factory_id)
            c = status
            if n == c:
                verdict = "noop"
            elif c == 2 and n == 6:
                verdict = "cancel_in_production"
            elif c == 1 and n == 2 and ef is None and factory is None:
                verdict = "no_factory"
            elif (c, n) in ORDER_ALLOWED:
                verdict = "accepted"
            else:
                verdict = "illegal"
            if verdict == "accepted":
                if c == 1 and n == 2 and ef is not None:
                    factory = int(ef)
                status = n
            out.append((int(r.seq), int(oid), r.ts.to_pydatetime(), c, n,
                        None if factory is None else int(factory), verdict))
    return out


def purchase_verdicts(data_dir: str) -> list[tuple]:
    pu = load(data_dir, "purchase")
    sc = load(data_dir, "status_change")
    stored = {int(r.id): int(r.status) for r in pu.itertuples()}
    feed = sc[sc.purchase_id.notna()].drop_duplicates(subset=["seq"])
    feed = feed[feed.purchase_id.isin(list(stored))]
    out = []
    for pid, g in feed.sort_values(["ts", "seq"]).groupby("purchase_id", sort=False):
        status = stored[int(pid)]
        for r in g.itertuples():
            n, c = int(r.new_status), status
            if n == c:
                verdict = "noop"
            elif c == 1 and n in (2, 3):
                verdict = "accepted"
                status = n
            else:
                verdict = "illegal"
            out.append((int(r.seq), int(pid), r.ts.to_pydatetime(), c, n, verdict))
    return out


def stock_position(data_dir: str) -> dict:
    """Closing (required, incoming, on_hand) per listed (material, factory)."""
    inv = load(data_dir, "inventory")
    bom = load(data_dir, "bom")
    ol = load(data_dir, "order_line")
    pl = load(data_dir, "purchase_line")
    pu = load(data_dir, "purchase")
    bal = defaultdict(lambda: [0, 0, 0])
    for r in inv.itertuples():
        b = bal[(int(r.material_id), int(r.factory_id))]
        b[0] += int(r.required); b[1] += int(r.incoming); b[2] += int(r.on_hand)
    recipe = defaultdict(list)
    for r in bom.itertuples():
        recipe[int(r.product_id)].append((int(r.material_id), int(r.qty)))
    lines = defaultdict(list)
    for r in ol.itertuples():
        lines[int(r.order_id)].append((int(r.product_id), int(r.qty)))
    need = {}

    def needs(oid):
        if oid not in need:
            acc = defaultdict(int)
            for pid, q in lines.get(oid, []):
                for mid, rq in recipe.get(pid, []):
                    acc[mid] += q * rq
            need[oid] = acc
        return need[oid]

    for seq, oid, ts, c, n, factory, verdict in order_verdicts(data_dir):
        if verdict != "accepted" or (c, n) not in ((1, 2), (2, 3)):
            continue
        for mid, q in needs(oid).items():
            key = (mid, factory)
            if key in bal:
                if (c, n) == (1, 2):
                    bal[key][0] += q
                else:
                    bal[key][0] -= q
                    bal[key][2] -= q
    pfactory = {int(r.id): int(r.factory_id) for r in pu.itertuples()}
    ptot = defaultdict(lambda: defaultdict(int))
    for r in pl.itertuples():
        ptot[int(r.purchase_id)][int(r.material_id)] += int(r.qty)
    for seq, pid, ts, c, n, verdict in purchase_verdicts(data_dir):
        if verdict != "accepted":
            continue
        for mid, q in ptot.get(pid, {}).items():
            key = (mid, pfactory[pid])
            if key in bal:
                bal[key][1] -= q
                if n == 2:
                    bal[key][2] += q
    return {k: tuple(v) for k, v in bal.items()}


# ---- intake -------------------------------------------------------------------------

import json
import re

INT_RE = re.compile(r"^-?[0-9]+$")


class _Repeated(Exception):
    pass


def _pairs(pairs):
    return pairs


def parse_body(body):
    """(object as list of pairs, or None when the body is not a JSON object)."""
    try:
        value = json.loads(body, object_pairs_hook=_pairs)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, list) and all(isinstance(p, tuple) for p in value) else None


def _is_obj(v):
    return isinstance(v, list) and all(isinstance(p, tuple) and len(p) == 2 for p in v)


def as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and INT_RE.match(v):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


def member(obj, name, default="__absent__"):
    found = default
    for k, v in obj:
        if k == name:
            found = v
    return found


def screen(proc, body):
    payload = {"order_product": ("products", "object"), "order_materials": ("materials", "object"),
               "insert_product_info": ("materials", "object"),
               "add_material_info": ("factories", "array")}.get(proc)
    obj = parse_body(body)
    if obj is None:
        return "malformed", None
    if payload is None:
        return None, 0
    name, shape = payload
    p = member(obj, name, None)
    if p is None:
        return None, 0
    if shape == "object" and not _is_obj(p):
        return "wrong_shape", None
    if shape == "array" and (not isinstance(p, list) or (p and _is_obj(p) and p != [])):
        return "wrong_shape", None
    if shape == "array":
        if any(as_int(x) is None for x in p):
            return "bad_id", len(p)
        return None, len(p)
    keys = [k for k, _ in p]
    if len(keys) != len(set(keys)):
        return "repeated_key", len(keys)
    if any(as_int(k) is None for k in keys):
        return "bad_id", len(keys)
    if any(as_int(v) is None for _, v in p):
        return "bad_qty", len(keys)
    return None, len(keys)


def distinct_calls(data_dir, proc=None):
    log = load(data_dir, "request_log").drop_duplicates(subset=["request_id"])
    if proc:
        log = log[log.proc == proc]
    return log.sort_values("request_id")


def place_orders(data_dir):
    """request_id -> (order_id, customer_id, payment, n_lines, accepted)."""
    company = set(int(x) for x in load(data_dir, "company").id.dropna())
    prices = {int(r.id): int(r.list_price) for r in load(data_dir, "product").itertuples()}
    next_id = int(load(data_dir, "sales_order").id.max())
    out = {}
    for r in distinct_calls(data_dir, "order_product").itertuples():
        reason, _ = screen("order_product", r.body)
        obj = parse_body(r.body)
        cust = as_int(member(obj, "customer_id", None)) if obj is not None else None
        if reason is None:
            p = member(obj, "products", None) or []
            items = [(as_int(k), as_int(v)) for k, v in p]
            courier = as_int(member(obj, "courier_id", None))
            addr = member(obj, "address", None)
            postal = member(obj, "postal_code", None)
            postal = None if postal is None else str(postal)
            payment = sum(q * prices.get(i, 0) for i, q in items)
            if any(q < 0 for _, q in items):
                reason = "x"
            elif any(q > 2147483647 for _, q in items):
                reason = "x"
            elif any(i not in prices for i, _ in items):
                reason = "x"
            elif cust not in company:
                reason = "x"
            elif courier is None:
                reason = "x"
            elif addr is not None and len(str(addr)) > 255:
                reason = "x"
            elif postal is not None and len(postal) > 10:
                reason = "x"
            elif payment < 0:
                reason = "x"
        if reason is None:
            next_id += 1
            out[int(r.request_id)] = (next_id, cust, payment, len(items), True)
        else:
            out[int(r.request_id)] = (None, cust, None, None, False)
    return out
