"""Stock accounting: movements from accepted changes, balances, ledger and breaches.

A movement is ``(material_id, factory_id, ts, kind, source_id, d_required, d_incoming,
d_on_hand)``. Kinds: 1 purchase line posted while its purchase is being ordered,
2 purchase received, 3 purchase cancelled, 4 order enters production (reserve),
5 order finishes production (consume). Balances are sums over an append-only movement
table, so batch and streaming jobs share this logic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mfgflow.operators.relational import lines_of_orders, material_requirements, purchase_totals
from mfgflow.sources.tables import durable

MOVEMENT_COLUMNS = ["material_id", "factory_id", "ts", "kind", "source_id",
                    "d_required", "d_incoming", "d_on_hand"]
KIND_LINE_POSTED, KIND_RECEIVED, KIND_CANCELLED, KIND_RESERVE, KIND_CONSUME = 1, 2, 3, 4, 5
BALANCES = ["required", "incoming", "on_hand"]


def _movements(df: DataFrame, kind: int, required, incoming, on_hand) -> DataFrame:
    return df.select("material_id", "factory_id", "ts", F.lit(kind).cast("int").alias("kind"),
                     F.col("source_id").cast("long"),
                     required.cast("long").alias("d_required"),
                     incoming.cast("long").alias("d_incoming"),
                     on_hand.cast("long").alias("d_on_hand"))


def order_movements(order_verdicts: DataFrame, order_line: DataFrame, bom: DataFrame) -> DataFrame:
    """Reserve (1->2) and consume (2->3) movements of the accepted order changes.

    Both steps need the same material requirements, so they are computed once: order
    lines are reduced to the orders taking either step (shuffled once by order id, which
    the grouping and the join back to the steps reuse), exploded through the recipes and
    summed per (order, material). A reservation raises ``required`` at the order's
    factory; finishing production lowers ``required`` and ``on_hand`` by the same amount.
    """
    o, n = F.col("old_status"), F.col("new_status")
    steps = (order_verdicts
             .filter((F.col("verdict") == "accepted") & (((o == 1) & (n == 2)) | ((o == 2) & (n == 3))))
             .select("order_id", "factory_id", "ts", (o == 1).alias("__reserve")))
    lines = lines_of_orders(order_line, steps.select("order_id").distinct())
    needs = material_requirements(lines, bom)
    q = F.col("quantity")
    reserve = F.col("__reserve")
    return (steps.join(needs, "order_id", "inner")
            .select("material_id", "factory_id", "ts",
                    F.when(reserve, KIND_RESERVE).otherwise(KIND_CONSUME).cast("int").alias("kind"),
                    F.col("order_id").cast("long").alias("source_id"),
                    F.when(reserve, q).otherwise(-q).cast("long").alias("d_required"),
                    F.lit(0).cast("long").alias("d_incoming"),
                    F.when(reserve, F.lit(0)).otherwise(-q).cast("long").alias("d_on_hand")))


def reserve_movements(order_verdicts: DataFrame, order_line: DataFrame, bom: DataFrame) -> DataFrame:
    """Order 1->2: raise ``required`` at the order's factory by its material needs."""
    return order_movements(order_verdicts.filter((F.col("old_status") == 1) & (F.col("new_status") == 2)),
                           order_line, bom)


def consume_movements(order_verdicts: DataFrame, order_line: DataFrame, bom: DataFrame) -> DataFrame:
    """Order 2->3: release the reservation and take the materials out of stock."""
    return order_movements(order_verdicts.filter((F.col("old_status") == 2) & (F.col("new_status") == 3)),
                           order_line, bom)


def line_posting_movements(purchase_line: DataFrame, purchase: DataFrame) -> DataFrame:
    """Each line of a known purchase, entered while it was ordering, as incoming stock."""
    p = purchase.select(F.col("id").alias("purchase_id"), "factory_id",
                        F.col("purchased_at").alias("ts"))
    lines = purchase_line.join(p, "purchase_id", "inner").withColumnRenamed("purchase_id", "source_id")
    return _movements(lines, KIND_LINE_POSTED, F.lit(0), F.col("qty"), F.lit(0))


def receipt_movements(purchase_verdicts: DataFrame, purchase: DataFrame,
                      purchase_line: DataFrame) -> DataFrame:
    """Accepted purchase changes: to 2 moves incoming to on hand, to 3 releases incoming."""
    acc = (purchase_verdicts.filter(F.col("verdict") == "accepted")
           .select("purchase_id", "ts", "new_status"))
    p = purchase.select(F.col("id").alias("purchase_id"), "factory_id")
    totals = purchase_totals(purchase_line.join(acc.select("purchase_id"), "purchase_id", "left_semi"))
    df = (acc.join(p, "purchase_id", "inner").join(totals, "purchase_id", "inner")
          .withColumnRenamed("purchase_id", "source_id"))
    q = F.col("quantity")
    received = F.col("new_status") == 2
    return df.select("material_id", "factory_id", "ts",
                     F.when(received, KIND_RECEIVED).otherwise(KIND_CANCELLED).cast("int").alias("kind"),
                     F.col("source_id").cast("long"),
                     F.lit(0).cast("long").alias("d_required"),
                     (-q).cast("long").alias("d_incoming"),
                     F.when(received, q).otherwise(F.lit(0)).cast("long").alias("d_on_hand"))


def opening_balances(inventory: DataFrame) -> DataFrame:
    """One row per (material, factory) listed in inventory, its rows summed."""
    return (inventory.groupBy("material_id", "factory_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in BALANCES]))


def stock_position(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Closing balances: opening plus every movement at a listed pair; others change nothing."""
    opening = opening_balances(inventory)
    deltas = (movements.groupBy("material_id", "factory_id")
              .agg(F.sum("d_required").alias("__r"), F.sum("d_incoming").alias("__i"),
                   F.sum("d_on_hand").alias("__o")))
    joined = opening.join(deltas, ["material_id", "factory_id"], "left")
    return joined.select(
        "material_id", "factory_id",
        (F.col("required") + F.coalesce("__r", F.lit(0))).cast("long").alias("required"),
        (F.col("incoming") + F.coalesce("__i", F.lit(0))).cast("long").alias("incoming"),
        (F.col("on_hand") + F.coalesce("__o", F.lit(0))).cast("long").alias("on_hand"))


def stock_ledger(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Balances after every movement at a listed pair, in (ts, kind, source_id) order.

    A running sum per (material, factory) would put a busy pair's whole history in one
    task. The sum is split by day instead: each (pair, day) is summed with a partial
    aggregate, a pair's days (a few hundred rows) get their prefix sums, and the running
    sum inside each (pair, day) starts from that prefix. Day windows of one pair run in
    parallel, and the result is the same as one running sum per pair.
    """
    opening = opening_balances(inventory)
    moves = (movements.join(opening.select("material_id", "factory_id"), ["material_id", "factory_id"], "left_semi")
             .withColumn("__day", F.to_date("ts")))
    pair = ["material_id", "factory_id"]
    daily = (moves.groupBy(*pair, "__day")
             .agg(*[F.sum(f"d_{c}").alias(f"__day_{c}") for c in BALANCES]))
    before_day = Window.partitionBy(*pair).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    starts = (daily.join(opening, pair, "inner")
              .select(*pair, "__day",
                      *[(F.col(c) + F.coalesce(F.sum(f"__day_{c}").over(before_day), F.lit(0)))
                        .alias(f"__start_{c}") for c in BALANCES]))
    within = (Window.partitionBy(*pair, "__day").orderBy("ts", "kind", "source_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (moves.join(starts, [*pair, "__day"], "inner")
            .select(*pair, "ts", "kind", "source_id",
                    *[(F.col(f"__start_{c}") + F.sum(f"d_{c}").over(within)).cast("long").alias(c)
                      for c in BALANCES]))


def stock_breaches(ledger: DataFrame, opening: DataFrame) -> DataFrame:
    """Per pair, the first ledger row after which any balance is below zero.

    Where a balance was below zero from the start, that is the pair's first row.
    """
    negative = (F.col("required") < 0) | (F.col("incoming") < 0) | (F.col("on_hand") < 0)
    short = opening.where(negative).select("material_id", "factory_id", F.lit(True).alias("short"))
    ledger = ledger.join(short, ["material_id", "factory_id"], "left")
    negative = negative | F.col("short").isNotNull()
    order_key = F.struct("ts", "kind", "source_id")
    first = (ledger.filter(negative).groupBy("material_id", "factory_id")
             .agg(F.min_by(F.struct("ts", "kind", "source_id", *BALANCES), order_key).alias("__f")))
    return first.select("material_id", "factory_id", "__f.ts", "__f.kind", "__f.source_id",
                        "__f.required", "__f.incoming", "__f.on_hand")


def expected_reservations(reserved: DataFrame, keys: list[str], periods: int) -> DataFrame:
    """Quantity that a coming period should reserve per key, from those of the last ``periods``.

    The number of reservations a period times their typical size. A few huge orders would
    drown that, so quantities above nine tenths of their key's count as if they were just that
    high. Materials in rare demand get the small share that a period of theirs reserves.
    """
    high = reserved.groupBy(*keys).agg(F.percentile_approx("d_required", 0.9).alias("high"))
    return (reserved.join(high, keys).groupBy(*keys)
            .agg((F.sum(F.least("d_required", "high")) / periods).alias("expected")))


def as_written_receipts(purchase: DataFrame, status_change: DataFrame,
                        purchase_line: DataFrame) -> DataFrame:
    """Per material, what the original triggers add to on hand at every factory holding it.

    Each purchase's changes are replayed from its stored status without validation; a
    change to 2 from a different status adds the purchase's totals again, each time.

    A change's predecessor is found without ordering a whole purchase in one task: within
    each (purchase, day) a running window gives the previous change, and the first
    change of a day takes the last change of the purchase's previous day with changes,
    from a summary of one row per (purchase, day).
    """
    changes = (status_change.filter(F.col("purchase_id").isNotNull())
               .select("seq", "purchase_id", "ts", "new_status").dropDuplicates(["seq"]))
    p = purchase.select(F.col("id").alias("purchase_id"), F.col("status").alias("stored_status"))
    df = changes.join(p, "purchase_id", "inner").withColumn("__day", F.to_date("ts"))
    days = (df.groupBy("purchase_id", "__day")
            .agg(F.max_by("new_status", F.struct("ts", "seq")).alias("__last_of_day")))
    by_day = Window.partitionBy("purchase_id").orderBy("__day")
    days = days.select("purchase_id", "__day",
                       F.lag("__last_of_day").over(by_day).alias("__before_day"))
    within = Window.partitionBy("purchase_id", "__day").orderBy("ts", "seq")
    prev = F.coalesce(F.lag("new_status").over(within), F.col("__before_day"), F.col("stored_status"))
    receipts = (df.join(days, ["purchase_id", "__day"], "inner")
                .withColumn("__prev", prev)
                .filter((F.col("new_status") == 2) & ~F.col("__prev").eqNullSafe(F.lit(2)))
                .groupBy("purchase_id").agg(F.count(F.lit(1)).alias("times")))
    totals = purchase_totals(purchase_line)
    return (receipts.join(totals, "purchase_id", "inner")
            .groupBy("material_id")
            .agg(F.sum(F.col("times") * F.col("quantity")).alias("gain")))


def stock_position_as_written(inventory: DataFrame, gains: DataFrame) -> DataFrame:
    """Inventory pairs summed, each inventory row gaining its material's receipts."""
    rows = (inventory.join(gains, "material_id", "left")
            .withColumn("on_hand", F.col("on_hand") + F.coalesce("gain", F.lit(0))))
    return (rows.groupBy("material_id", "factory_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in BALANCES]))


def best_supplied_factories(needs: DataFrame, orders: DataFrame, position: DataFrame, factory: DataFrame) -> DataFrame:
    """Per order the factory where the fewest of its materials are short; ties go to the smaller id.

    ``needs``: (order_id, material_id, quantity); ``position``: balances per pair, of which on hand
    less required is free. Each order is judged alone. Only factories that can supply a material
    meet the orders that need it. An order that none can help at all gets the first factory.
    """
    free = (position.join(factory.select(F.col("id").alias("factory_id")).distinct(), "factory_id", "left_semi")
            .select("material_id", "factory_id", (F.col("on_hand") - F.col("required")).alias("free")).where("free > 0"))
    needs = needs.where("quantity > 0")
    supplied = (needs.join(free, "material_id").where("quantity <= free").groupBy("order_id", "factory_id").agg(F.count("*").alias("n"))
                .groupBy("order_id").agg(F.max(F.struct("n", (-F.col("factory_id")).alias("rank"))).alias("best")))
    wanted = needs.groupBy("order_id").agg(F.count("*").alias("n_materials"))
    first = factory.agg(F.min("id").alias("first"))
    n_materials = F.coalesce("n_materials", F.lit(0))
    return (orders.select("order_id").join(wanted, "order_id", "left").join(supplied, "order_id", "left").crossJoin(F.broadcast(first))
            .select("order_id", F.coalesce(-F.col("best.rank"), "first").alias("factory_id"), n_materials.cast("int").alias("n_materials"),
                    (n_materials - F.coalesce("best.n", F.lit(0))).cast("int").alias("n_short")))


def _sums_before(rows: DataFrame, amounts: dict[str, Column]) -> DataFrame:
    """Add to each row what earlier rows of its (material, factory) sum up to, by (ts, seq).

    Sums run within a day, and start from those of the days before.
    """
    pair, earlier = ["material_id", "factory_id"], (Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"__{c}": amount for c, amount in amounts.items()}).withColumn("__day", F.to_date("ts"))
    by_day = Window.partitionBy(*pair).orderBy("__day").rowsBetween(*earlier)
    days = (rows.groupBy(*pair, "__day").agg(*[F.sum(f"__{c}").alias(c) for c in amounts])
            .select(*pair, "__day", *[F.coalesce(F.sum(c).over(by_day), F.lit(0)).alias(f"__days_{c}") for c in amounts]))
    within = Window.partitionBy(*pair, "__day").orderBy("ts", "seq").rowsBetween(*earlier)
    sums = {c: F.coalesce(F.sum(f"__{c}").over(within), F.lit(0)) + F.col(f"__days_{c}") for c in amounts}
    return rows.join(days, [*pair, "__day"]).withColumns(sums).drop("__day", *[f"__{c}" for c in amounts], *[f"__days_{c}" for c in amounts])


def fulfillable_orders(reservations: DataFrame, needs: DataFrame, opening: DataFrame) -> DataFrame:
    """Decide in production order which orders the opening stock can fully supply.

    ``reservations``: (order_id, factory_id, ts, seq) of each order's accepted 1->2 change.
    ``needs``: (order_id, material_id, quantity). ``opening``: (material_id, factory_id,
    on_hand). An order takes all its needs if each is at most what is left at its
    factory, else nothing; each order sees what earlier ones left.

    Each order waits for the ones before it, but most can be decided at once. An order surely
    fits if there is enough even when all undecided orders before it take theirs, and surely
    fails if there is too little even when none of them does. Rounds of this settle the rest;
    every round settles the first open order of each factory at least, and stock that is
    plentiful or gone settles nearly all in the first. The sums behind it run per material,
    factory and day, so the orders of one factory are spread over many tasks.
    """
    rows = (reservations.join(needs, "order_id")
            .join(opening.select("material_id", "factory_id", F.col("on_hand").alias("opening")), ["material_id", "factory_id"], "left")
            .select("factory_id", "ts", "seq", "order_id", "material_id", F.col("quantity").alias("need"),
                    F.coalesce("opening", F.lit(0)).alias("opening"), F.lit(False).alias("fits")))
    needy, need = needs.select("order_id").distinct(), F.col("need")
    while True:
        # A recipe or a line of less than nothing gives materials back.
        rows = _sums_before(rows, {"taken": F.when(F.col("fits"), need).otherwise(0),
                                   "most": F.when(F.col("fits"), 0).otherwise(F.greatest(need, F.lit(0))),
                                   "least": F.when(F.col("fits"), 0).otherwise(F.least(need, F.lit(0)))})
        left = F.col("opening") - F.col("taken")
        order = Window.partitionBy("order_id")
        rows = durable(rows.withColumns({"fails": ~F.col("fits") & F.max(need > left - F.col("least")).over(order),
                                         "fits": F.col("fits") | F.min(need <= left - F.col("most")).over(order)})
                       .where("NOT fails").drop("fails", "taken", "most", "least"))
        if rows.where("NOT fits").isEmpty():
            break
    supplied = rows.select("order_id").distinct().withColumn("fits", F.lit(True))
    return (reservations.join(needy.withColumn("needy", F.lit(True)), "order_id", "left").join(supplied, "order_id", "left")
            .select("order_id", "factory_id", (F.col("needy").isNull() | F.col("fits").isNotNull()).alias("fulfillable")))
