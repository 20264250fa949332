"""Mixing sources to target weights: a curriculum whose source weights change over time.

Training time runs from 0 to 1. Each source has a weight at its start and at its end, and
in between the weight changes in a straight line. The integral over the whole time gives
the source's target in words; the integral up to a time, its cumulative demand. A
document's words fill its source's demand in a fixed random order, repeated as often as
the target asks, and the time at which demand reaches a document is its training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mfgflow.llm.storage import corpus, save

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit(key: Column) -> Column:
    """A 64-bit hash as a number from 0 up to 1."""
    return F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``sources`` (source, source_size) with weights by the order of their names, null last.

    The names are ranked within ranges of the sorted names, so no task gets them all.
    """
    ranged = save(sources.repartitionByRange(F.col("source").asc_nulls_last())
                  .withColumn("part", F.spark_partition_id()))
    part = Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())
    before = (ranged.groupBy("part").count().alias("a")
              .join(ranged.groupBy("part").count().alias("b"), F.col("b.part") < F.col("a.part"), "left")
              .groupBy("a.part").agg(F.coalesce(F.sum("b.count"), F.lit(0)).alias("before")))
    place = F.col("before") + F.row_number().over(part) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return ranged.join(before, "part").select("source", "source_size", weight.alias("weight"))


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds ``target``: the source's share, by weight, of the words of all sources.

    No target exceeds ``max_repeats`` times its source's size; what a full source can't
    take is shared out again among the others by weight until none is above its limit.
    """
    sources = save(sources.withColumn("full", F.col("source_size") * max_repeats))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:  # the level, words a unit of weight, only rises, and each turn fills a source
        full = F.col("full") <= level * F.col("weight")
        taken, weight = sources.agg(F.sum(F.when(full, F.col("full")).otherwise(0)),
                                    F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        if not weight or (total - taken) / weight <= level:
            break
        level = (total - taken) / weight
    return sources.withColumn("target", F.least(F.col("full").cast("double"), F.col("weight") * level)).drop("full")


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", size: Column | None = None, ramp: float = 0.5,
             max_repeats: int = 3, part_docs: int = 2000) -> DataFrame:
    """Every row with its columns and its part in the mix.

    Adds ``size`` (the words of the text, or what the column ``size`` says),
    ``source_size``, ``target`` (words that the mix should take from the source), ``taken``
    (words of the document that it takes, repeats counted) and ``positions``, the training time
    of each time it is taken; columns of these names are replaced. Over the training, a source's
    weight goes from 1 - ``ramp`` to 1 + ``ramp`` times its mean if its weight is above the
    middle one, and the other way if below.

    A source takes whole passes over its documents and then, in the same order, the rest of
    its target. Texts stay whole: the document within which the target ends is taken if that
    is at least as near to the target as leaving it out. Null sources
    are one source, null or empty texts have no words and are never taken, and rows with
    the same id are documents of their own. The order depends on ids and sizes only.
    """
    added = ("size", "source_size", "target", "taken", "positions")
    others = [c for c in docs.columns if c not in added]
    size = word_count(text_col) if size is None else size
    sized = docs.select(*(F.col(f"`{c}`") for c in others), size.alias("size"), F.col(source_col).alias("_source"),
                        F.xxhash64(F.col(id_col), F.lit(7)).alias("_order"))
    # Sums need no texts. Saved, they are known to be small where they meet the documents
    # again, which then stay where they are.
    slim = save(sized.select("_source", "_order", "size"))
    sources = save(slim.groupBy(F.col("_source").alias("source")).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs")))
    targets = source_targets(cyclic_weights(sources.select("source", "source_size")), max_repeats)
    targets = save(targets.join(sources.select(F.col("source").alias("_name"), "docs"), F.expr("source <=> _name")).select(
        "_name", "source_size", F.col("weight").alias("_weight"), "target",
        (F.col("docs") / part_docs).cast("long").alias("_last_part")))
    # A large source is summed in parts of its random order, each small enough for a task.
    part = (unit(F.col("_order")) * (F.col("_last_part") + 1)).cast("long")
    in_parts = lambda rows: rows.join(targets, F.expr("_source <=> _name")).withColumn("_part", part)
    sums = in_parts(slim).groupBy("_name", "_part").agg(F.sum("size").alias("part_size"))
    starts = save(sums.select(F.col("_name").alias("_of"), F.col("_part").alias("_at"), (
        F.sum("part_size").over(Window.partitionBy("_name").orderBy("_part")) - F.col("part_size")).alias("_start")))
    within = Window.partitionBy("_name", "_part").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = in_parts(sized).join(starts, F.expr("_name <=> _of AND _part = _at")).withColumn("_before", before)

    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    reached = 2 * (rest - F.col("_before")) >= F.col("size")
    times = F.when(F.col("size") > 0, passes + reached.cast("long")).otherwise(0)
    # Demand up to time t is target * (t + slope * (t * t - t)); its inverse gives the position.
    slope = ramp * F.signum(F.col("_weight") - 2.0)
    position = lambda k: F.when(slope == 0, done(k)).otherwise(
        (slope - 1 + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * done(k))) / (2 * slope))
    done = lambda k: F.least(F.lit(1.0), (k * F.col("source_size") + F.col("_before")) / F.col("target"))
    return placed.select(
        *(F.col(f"`{c}`") for c in others), "size", "source_size", "target",
        (F.col("size") * times).alias("taken"),
        F.when(times > 0, F.transform(F.sequence(F.lit(0), times - 1), position))
        .otherwise(F.array().cast("array<double>")).alias("positions"))


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: documents with their own columns, sorted by training position.

    A document that is taken several times has as many rows. Options are those of ``plan_mix``.
    """
    plan = plan_mix(docs, text_col=text_col, **options)
    return plan.select("*", F.explode("positions").alias("position")).orderBy("position", F.xxhash64(text_col)).select(*docs.columns)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, targets and words taken per document of the corpus, in training order.

    Documents that the mix leaves out come last, in random order.
    """
    docs = save(corpus(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("words")))
    plan = plan_mix(docs, size=F.col("words"))
    return plan.select("doc_id", "size", "source_size", "target", "taken",
                       F.get("positions", F.lit(0)).alias("first_position")).orderBy(
        F.coalesce("first_position", 1 + unit(F.xxhash64("doc_id"))))
