"""Exact top-k search by multi-resolution segment statistics.

Vectors are cut into segments, few and long ones first, then more and shorter ones. The
means and deviations of two vectors' segments bound their distance from below and so their
inner product from above. Only candidates whose bound reaches the k-th best score so far
go on to the finer segments, and only the survivors of all get their exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mfgflow.llm.storage import corpus, group_of
from mfgflow.llm.vectors import as_matrix, is_usable

SEGMENTS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that the inner product of
    two vectors' statistics is never below that of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.hstack([np.column_stack([p.mean(1), p.std(1)]) * np.sqrt(p.shape[1]) for p in parts])


def _search_block(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if candidates.num_rows and queries.num_rows:
            ids, query_ids = (t["id"].combine_chunks().to_numpy() for t in (candidates, queries))
            values, wanted = as_matrix(candidates["vector"]), as_matrix(queries["vector"])
            whole, wanted_whole = values.astype(np.int64), wanted.astype(np.int64)
            levels = [(segment_statistics(values, s), segment_statistics(wanted, s)) for s in SEGMENTS]
            for q, own in enumerate(query_ids):
                left = np.flatnonzero(ids != own)
                for statistics, of_query in levels:
                    bounds = statistics[left] @ of_query[q]
                    if len(left) > k:  # the k-th best of any k scores is a score to reach
                        best = left[np.argpartition(-bounds, k - 1)[:k]]
                        reach = (whole[best] @ wanted_whole[q]).min()
                        left = left[bounds >= reach - 1e-9 * (1 + abs(bounds))]
                scores = whole[left] @ wanted_whole[q]
                best = np.lexsort((ids[left], -scores))[:k]
                found.append(np.column_stack([np.full(len(best), own), ids[left][best], scores[best]]))
        rows = np.concatenate([*found, np.zeros((0, 3), np.int64)]).astype(np.int64)
        return pa.table({name: pa.array(rows[:, i]) for i, name in enumerate(("query_id", "id", "score"))})
    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10, scale: int = 1024, block_rows: int = 8192, block_queries: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, for each query.

    Components are multiplied by ``scale`` and rounded down to integers, below 2^24 or so,
    so that scores are exact. Returns query_id, ``rank`` from 1, the row's id and its
    ``score``; ties go to the smaller id. Rows with the query's id are left out, and
    repeated rows are rows of their own. Vectors that are null or empty or hold null or
    non-finite components take no part, nor do rows without an id; only vectors of one
    length are compared. A query with fewer than ``k`` candidates gets them all.

    Rows and queries are both dealt into blocks, and a task compares one block of rows with
    one block of queries.
    """
    def prepared(df: DataFrame) -> DataFrame:
        whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return df.where(is_usable(vector_col) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.size(vector_col).alias("length"))

    asked = prepared(queries).dropDuplicates(["id", "length"])
    n_rows, n_queries = 1 + vectors.count() // block_rows, 1 + queries.count() // block_queries
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = prepared(vectors).select("*", group_of("id", n_rows).alias("block"), every(n_queries).alias("part"))
    asked = asked.select("*", every(n_rows).alias("block"), group_of("id", n_queries).alias("part"))
    keys = ["block", "part", "length"]
    found = rows.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(
        _search_block(k), "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = corpus(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
