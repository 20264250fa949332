"""Order and purchase lifecycles: replaying requested status changes with verdicts.

Order rules (status codes in ``functions.codes``): 1->2 (needs a factory), 2->3, 3->4,
4->5, and cancellation 1->6, 3->6, 4->6 are accepted; the same status is a 'noop';
2->6 is 'cancel_in_production'; 1->2 without any factory is 'no_factory'; everything
else is 'illegal', so 5 and 6 are final and codes outside 1..6 never pass. Purchase
rules: 1->2 and 1->3 are accepted, the same status is a 'noop', the rest 'illegal'.

Only accepted changes move the status, so a change's verdict depends on every earlier
change of its order. An order only moves forward, through at most four statuses (1, 2,
3, 4) before it ends in 5 or 6, and at each status the accepted change is the first
later change that is an allowed exit from it. The replay therefore makes one pass per
status, each a ``min`` over the candidate changes after the previous accepted one, and a
join that gives each change the status before it. The ``min`` is combined inside each task
first, so an order with a large share of the feed is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfgflow.sources.tables import SMALL_TASKS, durable

# Allowed order exits from each status, and purchase exits.
ORDER_EXITS = {1: (2, 6), 2: (3,), 3: (4, 6), 4: (5, 6)}
PURCHASE_EXITS = {1: (2, 3)}


def order_changes(status_change: DataFrame) -> DataFrame:
    return (status_change.filter(F.col("order_id").isNotNull())
            .select("seq", "order_id", "ts", "new_status",
                    F.col("factory_id").alias("event_factory")))


def purchase_changes(status_change: DataFrame) -> DataFrame:
    return (status_change.filter(F.col("purchase_id").isNotNull())
            .select("seq", "purchase_id", "ts", "new_status"))


def _exit_passes(changes: DataFrame, start: DataFrame, exits: dict, allowed) -> DataFrame:
    """Accepted changes per entity by passes over the statuses, in lifecycle order.

    ``changes``: one row per change with the entity key ``__k``, ``__pos`` (a struct of
    (ts, seq)), ``new_status`` and any ``__x_*`` columns to carry. ``start``: one row per
    entity with ``__k`` and its starting ``__status``. ``exits`` maps a status to its
    allowed next statuses, and ``allowed(s)`` is the extra row condition of an exit.

    An entity only moves forward, so the pass for status ``s`` runs once: the entities at
    ``s`` are those that start there plus those the previous pass moved there, and for
    each the accepted change is the earliest later change whose new status is an allowed
    exit. That is a ``min`` per entity, combined inside each task before the shuffle, so
    an entity with a huge share of the changes costs no more than any other. Returns one
    row per entity with accepted changes: ``__exits``, an array of at most one struct
    (__pos, new_status, __x_*) per status, in order.
    """
    carried = [c for c in changes.columns if c.startswith("__x_")]
    pos_type = changes.schema["__pos"].dataType
    arriving = None
    found = []
    for s, targets in sorted(exits.items()):
        here = start.filter(F.col("__status") == s).select(
            "__k", F.lit(None).cast(pos_type).alias("__at"))
        if arriving is not None:
            here = here.unionByName(arriving.filter(F.col("__e.new_status") == s)
                                    .select("__k", F.col("__e.__pos").alias("__at")))
        first = (changes.filter(F.col("new_status").isin(*targets) & allowed(s))
                 .join(here, "__k", "inner")
                 .filter(F.col("__at").isNull() | (F.col("__pos") > F.col("__at")))
                 .groupBy("__k").agg(F.min(F.struct("__pos", "new_status", *carried)).alias("__e")))
        # One row per entity that moved: saving it keeps later passes from recomputing it.
        first = durable(first, SMALL_TASKS)
        found.append(first)
        arriving = first
    all_exits = found[0]
    for f in found[1:]:
        all_exits = all_exits.unionByName(f)
    # At most one accepted change per status: the per-entity array is bounded.
    return all_exits.groupBy("__k").agg(F.array_sort(F.collect_list("__e")).alias("__exits"))


def _status_before(pos, start_status):
    """Status before a change: the new status of the last accepted change before it."""
    earlier = F.filter(F.coalesce(F.col("__exits"), F.array()), lambda e: e["__pos"] < pos)
    return F.coalesce(F.try_element_at(earlier, F.lit(-1))["new_status"], start_status)


def _is_accepted(pos):
    return F.coalesce(F.exists(F.col("__exits"), lambda e: e["__pos"] == pos), F.lit(False))


def _orders_by_passes(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Order replay by four passes of partial minima (see ``_exit_passes``)."""
    changes = (durable(changes.dropDuplicates(["seq"]), SMALL_TASKS)  # every pass reads them
               .withColumns({"__k": F.col("order_id"), "__pos": F.struct("ts", "seq"),
                             "__x_factory": F.col("event_factory")}))
    has_factory = F.col("event_factory").isNotNull() | F.col("stored_factory").isNotNull()

    def allowed(s):
        return (F.col("new_status") != 2) | has_factory if s == 1 else F.lit(True)

    start = orders.select(F.col("order_id").alias("__k"), F.col("stored_status").alias("__status"))
    exits = _exit_passes(changes, start, ORDER_EXITS, allowed)
    df = changes.join(exits, "__k", "left")
    pos, n = F.col("__pos"), F.col("new_status")
    # The factory is set by the accepted move to production (1->2) if it names one.
    to_production = F.try_element_at(F.filter(F.coalesce(F.col("__exits"), F.array()),
                                              lambda e: (e["new_status"] == 2) & (e["__pos"] <= pos)),
                                     F.lit(1))
    df = df.withColumns({"old_status": _status_before(pos, F.col("stored_status")),
                         "__accepted": _is_accepted(pos),
                         "__set": to_production["__x_factory"]})
    factory_after = F.coalesce(F.col("__set"), F.col("stored_factory"))
    c = F.col("old_status")
    verdict = (F.when(n == c, F.lit("noop"))
               .when((c == 2) & (n == 6), F.lit("cancel_in_production"))
               .when((c == 1) & (n == 2) & F.col("event_factory").isNull()
                     & F.col("stored_factory").isNull(), F.lit("no_factory"))
               .when(F.col("__accepted"), F.lit("accepted"))
               .otherwise(F.lit("illegal")))
    return df.select("seq", "order_id", "ts", F.col("old_status").cast("int"),
                     F.col("new_status").cast("int"), factory_after.alias("factory_id"),
                     verdict.alias("verdict"))


def _purchases_by_passes(changes: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase replay by one pass of partial minima (see ``_exit_passes``)."""
    changes = (changes.dropDuplicates(["seq"])
               .withColumns({"__k": F.col("purchase_id"), "__pos": F.struct("ts", "seq")}))
    start = purchases.select(F.col("purchase_id").alias("__k"), F.col("stored_status").alias("__status"))
    exits = _exit_passes(changes, start, PURCHASE_EXITS, lambda s: F.lit(True))
    df = changes.join(exits, "__k", "left")
    pos, n = F.col("__pos"), F.col("new_status")
    df = df.withColumns({"old_status": _status_before(pos, F.col("stored_status")),
                         "__accepted": _is_accepted(pos)})
    verdict = (F.when(n == F.col("old_status"), F.lit("noop"))
               .when(F.col("__accepted"), F.lit("accepted"))
               .otherwise(F.lit("illegal")))
    return df.select("seq", "purchase_id", "ts", F.col("old_status").cast("int"),
                     F.col("new_status").cast("int"), verdict.alias("verdict"))


def validate_order_events(sales_order: DataFrame, status_change: DataFrame) -> DataFrame:
    """Verdict for every change of a known order, replayed in (ts, seq) order.

    Columns: seq, order_id, ts, old_status, new_status, factory_id (the order's factory
    after the change), verdict. Changes of unknown orders are left out; exact repeats of
    a change count once.
    """
    orders = sales_order.select(F.col("id").alias("order_id"),
                                F.col("status").alias("stored_status"),
                                F.col("factory_id").alias("stored_factory"))
    changes = order_changes(status_change).join(orders, "order_id", "inner")
    return _orders_by_passes(changes, orders)


def validate_purchase_events(purchase: DataFrame, status_change: DataFrame) -> DataFrame:
    """Verdict for every change of a known purchase, replayed in (ts, seq) order.

    Columns: seq, purchase_id, ts, old_status, new_status, verdict.
    """
    purchases = purchase.select(F.col("id").alias("purchase_id"),
                                F.col("status").alias("stored_status"))
    changes = purchase_changes(status_change).join(purchases, "purchase_id", "inner")
    return _purchases_by_passes(changes, purchases)


def order_state(sales_order: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Stored orders brought up to date by their accepted changes.

    One row per order: status after its last accepted change, factory set by an accepted
    1->2 change carrying one, milestone times from accepted 2->3, 3->4 and 4->5 changes
    (else the stored values), the ts of the last accepted change, and the counts of
    accepted and refused changes. The per-order aggregate is partial, so a busy order is
    combined map-side before the shuffle.
    """
    acc = F.col("verdict") == "accepted"
    o, n = F.col("old_status"), F.col("new_status")
    per_order = (verdicts.groupBy("order_id")
                 .agg(F.max_by(F.when(acc, n), F.when(acc, F.struct("ts", "seq"))).alias("__status"),
                      F.max(F.when(acc & (o == 1) & (n == 2), F.col("factory_id"))).alias("__factory"),
                      F.max(F.when(acc & (o == 2) & (n == 3), F.col("ts"))).alias("__made"),
                      F.max(F.when(acc & (o == 3) & (n == 4), F.col("ts"))).alias("__shipped"),
                      F.max(F.when(acc & (o == 4) & (n == 5), F.col("ts"))).alias("__delivered"),
                      F.max(F.when(acc, F.col("ts"))).alias("last_change_at"),
                      F.sum(acc.cast("int")).alias("n_accepted"),
                      F.sum((~acc).cast("int")).alias("n_refused")))
    so = sales_order.withColumnRenamed("id", "order_id")
    joined = so.join(per_order, "order_id", "left")
    return joined.select(
        F.col("order_id").alias("id"), "customer_id", "courier_id",
        F.coalesce("__factory", "factory_id").alias("factory_id"), "payment", "address",
        "postal_code", F.coalesce("__status", "status").cast("int").alias("status"), "ordered_at",
        F.coalesce("__made", "manufactured_at").alias("manufactured_at"),
        F.coalesce("__shipped", "shipped_at").alias("shipped_at"),
        F.coalesce("__delivered", "delivered_at").alias("delivered_at"),
        "last_change_at",
        F.coalesce("n_accepted", F.lit(0)).cast("int").alias("n_accepted"),
        F.coalesce("n_refused", F.lit(0)).cast("int").alias("n_refused"))


def purchase_state(purchase: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Stored purchases brought up to date: status, received_at and change counts."""
    acc = F.col("verdict") == "accepted"
    per = (verdicts.groupBy("purchase_id")
           .agg(F.max_by(F.when(acc, F.col("new_status")),
                         F.when(acc, F.struct("ts", "seq"))).alias("__status"),
                F.max(F.when(acc & (F.col("new_status") == 2), F.col("ts"))).alias("received_at"),
                F.sum(acc.cast("int")).alias("n_accepted"),
                F.sum((~acc).cast("int")).alias("n_refused")))
    p = purchase.withColumnRenamed("id", "purchase_id")
    joined = p.join(per, "purchase_id", "left")
    return joined.select(
        F.col("purchase_id").alias("id"), "description", "factory_id",
        F.coalesce("__status", "status").cast("int").alias("status"), "amount", "purchased_at",
        "received_at",
        F.coalesce("n_accepted", F.lit(0)).cast("int").alias("n_accepted"),
        F.coalesce("n_refused", F.lit(0)).cast("int").alias("n_refused"))


def stamp_milestones(verdicts: DataFrame) -> DataFrame:
    """Manufactured, shipped and delivered times set by accepted changes, per order."""
    acc = F.col("verdict") == "accepted"
    o, n = F.col("old_status"), F.col("new_status")
    step = acc & (((o == 2) & (n == 3)) | ((o == 3) & (n == 4)) | ((o == 4) & (n == 5)))
    return (verdicts.filter(step).groupBy("order_id")
            .agg(F.max(F.when(o == 2, F.col("ts"))).alias("manufactured_at"),
                 F.max(F.when(o == 3, F.col("ts"))).alias("shipped_at"),
                 F.max(F.when(o == 4, F.col("ts"))).alias("delivered_at")))


def route_transitions(verdicts: DataFrame) -> DataFrame:
    """Tag each accepted order change with the action it triggers."""
    o, n = F.col("old_status"), F.col("new_status")
    action = (F.when((o == 1) & (n == 2), F.lit("reserve"))
              .when((o == 2) & (n == 3), F.lit("consume"))
              .when((o == 3) & (n == 4), F.lit("ship"))
              .when((o == 4) & (n == 5), F.lit("deliver"))
              .otherwise(F.lit("none")))
    return (verdicts.filter(F.col("verdict") == "accepted")
            .select("seq", "order_id", "old_status", "new_status", action.alias("action")))


def status_history(sales_order: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Statuses each order went through and the time of each accepted change.

    An order has at most four accepted changes, so the per-order list is bounded.
    """
    acc = (verdicts.filter(F.col("verdict") == "accepted")
           .groupBy("order_id")
           .agg(F.array_sort(F.collect_list(F.struct("ts", "seq", "new_status"))).alias("__steps")))
    stored = sales_order.select(F.col("id").alias("order_id"), F.col("status").alias("__stored"))
    return (acc.join(stored, "order_id", "inner")
            .select("order_id",
                    F.concat(F.array(F.col("__stored")),
                             F.transform("__steps", lambda x: x["new_status"])).alias("statuses"),
                    F.transform("__steps", lambda x: x["ts"]).alias("changed_at")))


def latest_status_snapshot(snapshot: DataFrame, status_change: DataFrame) -> DataFrame:
    """A purchase snapshot whose status is the latest requested one, without validation."""
    latest = (purchase_changes(status_change).groupBy("purchase_id")
              .agg(F.max_by("new_status", F.struct("ts", "seq")).alias("__latest")))
    joined = snapshot.join(latest, snapshot["id"] == latest["purchase_id"], "left")
    return joined.select(*[F.coalesce("__latest", "status").cast("int").alias("status")
                           if c == "status" else snapshot[c] for c in snapshot.columns])


REPLAY = ("struct<status: int, factory_id: bigint, verdicts: array<struct<seq: bigint, ts: timestamp, "
          "old_status: int, new_status: int, factory_id: bigint, verdict: string>>>")


def replay_changes(changes: Column, status: Column, factory: Column, exits: dict[int, tuple[int, ...]]) -> Column:
    """Replay one entity's changes within its row: final status and factory, and every verdict.

    ``changes`` is an array of (ts, seq, new_status, factory_id) structs in any order, each
    change once; ``exits`` gives the rules of orders or purchases. For histories that are
    already together, such as a stream's state. Whole tables are replayed by
    ``validate_order_events``, which never gathers an entity's changes.
    """
    start = F.struct(status.alias("status"), factory.alias("factory_id"), F.array().alias("verdicts")).cast(REPLAY)

    def step(now: Column, change: Column) -> Column:
        old, new = now["status"], change["new_status"]
        starts = (old == 1) & (new == 2) & F.lit(exits is ORDER_EXITS)
        factory = F.when(starts, F.coalesce(change["factory_id"], now["factory_id"])).otherwise(now["factory_id"])
        allowed = reduce(or_, [(old == s) & new.isin(*targets) for s, targets in exits.items()])
        verdict = (F.when(new == old, "noop").when((old == 2) & (new == 6) & F.lit(exits is ORDER_EXITS), "cancel_in_production")
                   .when(starts & factory.isNull(), "no_factory").when(allowed, "accepted").otherwise("illegal"))
        accepted = verdict == "accepted"
        return F.struct(F.when(accepted, new).otherwise(old).alias("status"), factory.alias("factory_id"),
                        F.concat(now["verdicts"], F.array(F.struct(
                            change["seq"].alias("seq"), change["ts"].alias("ts"), old.alias("old_status"), new.alias("new_status"),
                            factory.alias("factory_id"), verdict.alias("verdict")))).alias("verdicts"))
    return F.aggregate(F.array_sort(changes), start, step)
