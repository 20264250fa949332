"""Embedding near-dedup by tiled comparison in the order of principal components.

Vectors of one label are compared in tiles of bounded size. A tile adds up inner products
over the leading principal components first. What the other components can still add is
at most the product of the two vectors' remaining norms, so most pairs are given up after
a few components. Vectors that differ by more than the threshold allows in the first
component alone are never put into one tile.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.llm.components import connected_components
from mfgflow.llm.storage import corpus, save
from mfgflow.llm.vectors import as_matrix, is_usable

STEPS = (8, 16, 32)  # numbers of leading components after which pairs are given up


def _principal_axes(vectors: DataFrame) -> np.ndarray | None:
    """The axes, as columns, of vectors of the most frequent length."""
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return None
    same = vectors.where(F.size("vector") == length[0]).select(array_to_vector("vector").alias("vector"))
    return PCA(k=length[0], inputCol="vector", outputCol="turned").fit(same).pc.toArray()


def _link_tile(axes: np.ndarray, least: float):
    def link(tile: pa.Table) -> pa.Table:
        vectors, ids, copies, side = (as_matrix(tile["vector"]), *(
            tile[c].combine_chunks().to_numpy() for c in ("id", "copies", "side")))
        norms = np.linalg.norm(vectors, axis=1)
        turned = vectors / norms[:, None] @ (axes if len(axes) == vectors.shape[1] else np.eye(vectors.shape[1]))
        rest = np.sqrt(np.maximum(0, np.cumsum(turned[:, ::-1] ** 2, axis=1)[:, ::-1]))
        left, right = (np.flatnonzero(side != 1), np.flatnonzero(side != 0))
        steps = [s for s in STEPS if s < vectors.shape[1]] or [1]
        product = turned[left, :steps[0]] @ turned[right, :steps[0]].T
        reach = product + np.outer(rest[left, steps[0]], rest[right, steps[0]]) if steps[0] < vectors.shape[1] else product
        i, j = np.nonzero(reach >= least - 1e-9)
        product = product[i, j]
        i, j = left[i], right[j]
        product, i, j = product[ids[i] != ids[j]], i[ids[i] != ids[j]], j[ids[i] != ids[j]]
        for done, to in zip(steps, [*steps[1:], vectors.shape[1]]):
            product = product + np.einsum("nd,nd->n", turned[i, done:to], turned[j, done:to])
            more = rest[i, to] * rest[j, to] if to < vectors.shape[1] else 0.0
            near = product + more >= least - 1e-9
            product, i, j = product[near], i[near], j[near]
        near = np.einsum("nd,nd->n", vectors[i], vectors[j]) / (norms[i] * norms[j]) >= least
        i, j = i[near], j[near]
        links = np.bincount(i, copies[j], len(ids)) + np.where(side == 2, 0, np.bincount(j, copies[i], len(ids)))
        # Enough links to connect what the tile connects: a vector's first one, unless its
        # end was reached already.
        parent = list(range(len(ids)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        kept = []
        for a, b in zip(i.tolist(), j.tolist()):
            x, y = root(a), root(b)
            if x != y:
                parent[x] = y
                kept.append((a, b))
        kept = np.array(kept, np.int64).reshape(-1, 2)
        linked = np.flatnonzero(links)
        none = np.full(len(linked), None)
        return pa.table({"a": pa.array(np.concatenate([ids[linked], ids[kept[:, 0]]])),
                         "b": pa.array(np.concatenate([none, ids[kept[:, 1]]]), pa.int64()),
                         "links": pa.array(np.concatenate([links[linked], np.zeros(len(kept))]).astype(np.int64))})
    return link


def near_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    least_cosine: float = 0.98, tile_rows: int = 2048) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link if their labels are equal and not null and their cosine, in double
    precision, is ``least_cosine`` or more. The component is the smallest id that links
    reach, and the vector of that id is kept. Vectors that are null, empty or zero or hold
    null or non-finite components link with nothing, nor do those without an id; only
    vectors of one length are compared. Equal vectors are compared once. Rows that repeat
    an id are vectors of their own. Other columns are left out; ids are long integers.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.transform(vector_col, lambda x: x.cast("double")).alias("vector"))
    usable = rows.where(is_usable("vector") & F.exists("vector", lambda x: x != 0)
                        & F.col("label").isNotNull() & F.col("id").isNotNull())
    distinct = save(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    axes = _principal_axes(distinct)
    if axes is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    # Unit vectors that link are at most this far apart, in all components and in the first.
    width = math.sqrt(2 - 2 * least_cosine) + 1e-9
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    first = F.array(*map(F.lit, (axes[:, 0] if len(axes) else axes).tolist()))
    along_first = F.aggregate(F.zip_with("vector", first, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    leading = F.when(F.size("vector") == len(axes), along_first / norm).otherwise(0.0)
    placed = distinct.withColumn("strip", F.floor(leading / width)).withColumn("length", F.size("vector"))
    strip = ["label", "length", "strip"]
    sizes = save(placed.groupBy(strip).agg(F.ceil(F.count("*") * 2 / tile_rows).alias("blocks")))
    # Each block meets the later blocks of its strip, itself, and all of the next strip.
    placed = placed.join(sizes, strip).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    beside = lambda step, name: sizes.select(
        "label", "length", (F.col("strip") - step).alias("strip"), F.col("blocks").alias(name))
    placed = placed.join(beside(1, "above"), strip, "left").join(beside(-1, "below"), strip, "left")
    tile = lambda low, i, high, j, side: F.struct(*(x.cast("long").alias(n) for x, n in zip(
        (low, i, high, j, F.lit(side)), ("low", "i", "high", "j", "side"))))
    here, block = F.col("strip"), F.col("block")
    each = lambda n: F.when(F.coalesce(n, F.lit(0)) > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(
        F.array().cast("array<bigint>"))
    tiles = F.concat(
        F.transform(each(F.col("blocks")), lambda o: F.when(o == block, tile(here, block, here, block, 2))
                    .when(o > block, tile(here, block, here, o, 0)).otherwise(tile(here, o, here, block, 1))),
        F.transform(each(F.col("above")), lambda o: tile(here, block, here + 1, o, 0)),
        F.transform(each(F.col("below")), lambda o: tile(here - 1, o, here, block, 1)))
    dealt = placed.select("label", "length", "id", "copies", "vector", F.explode(tiles).alias("tile")).select(
        "label", "length", "id", "copies", "vector", "tile.*")
    links = save(dealt.groupBy("label", "length", "low", "i", "high", "j").applyInArrow(
        _link_tile(axes, least_cosine), "a bigint, b bigint, links bigint"))

    counts = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("others"))
    components = connected_components(links.where("b IS NOT NULL").select("a", "b"))
    classes = (distinct.withColumnRenamed("id", "rep").join(counts, "rep", "left")
               .join(components, F.col("rep") == F.col("node"), "left")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def embedding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings, within their labels."""
    return near_embeddings(corpus(spark, data_dir, "embeddings"))
