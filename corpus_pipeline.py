"""From crawled documents to training tokens, stage by stage.

Each stage takes the documents that its predecessor kept and returns those that it keeps,
with the same columns; the last one returns their tokens, in training order. Every stage's
documents are written as Parquet to the shared folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mfgflow.llm.line_dedup import drop_common_lines
from mfgflow.llm.mixing import mixed_documents
from mfgflow.llm.ngram_join import near_duplicates
from mfgflow.llm.quality import score_quality, train_quality_model
from mfgflow.llm.storage import corpus, save
from mfgflow.llm.tokens import encode_texts


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, taught by the folder's labels, rejects."""
    model = train_quality_model(docs, corpus(spark, data_dir, "labels"))
    return score_quality(docs, model).where("score >= 0.5").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; the documents stay."""
    return _measured(drop_common_lines(docs)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Different texts that share an id, or have none, are documents of their own. Of rows
    that repeat both id and text, one stays.
    """
    keyed = docs.withColumn("_key", F.xxhash64(F.struct("doc_id", F.col("text").isNull()), "text"))
    groups = near_duplicates(keyed, "_key").select("_key", "component_id").distinct()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    first = save(groups.join(keyed.select("_key", "doc_id"), "_key").groupBy("component_id").agg(
        F.min(rank)["_key"].alias("_key")).select("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents to their sources' target weights, repeats as rows, in training order."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document: ``doc_id``, ``n_tokens``, ``tokens``, ``position``.

    The rows are sorted by ``position``, which counts documents from 0 in training order:
    that of the rows in the Parquet files from which ``docs`` is read.
    """
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    # Names of files count up; where a number outgrows its zeros, the name gets longer.
    until = F.sum("rows").over(Window.orderBy(F.length("file"), "file"))
    starts = save(rows.groupBy("file").agg(F.count("*").alias("rows")).select("file", (until - F.col("rows")).alias("start")))
    placed = rows.join(F.broadcast(starts), "file").select(
        F.struct("doc_id", (F.col("start") + F.col("row")).alias("position")).alias("place"), "text")
    return save(encode_texts(placed, "place")).select(
        "place.doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "place.position").orderBy("position")


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with their length as it is now, if they have a column for it."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = corpus(spark, data_dir, "documents")
    *stages, (_, last) = STAGES
    for _, stage in stages:
        docs = save(stage(spark, docs, data_dir))
    return last(spark, docs, data_dir)
