"""Quality classifier: positive-unlabelled learning over byte and word statistics.

Only trusted good documents teach the model; bad ones needn't be labelled. It is a
logistic model that minimises the non-negative unbiased risk: the loss of trusted
documents as good ones, plus the loss of unlabelled web text as bad ones less the part
that the good documents among it cause. That part follows from the class prior, the share
of good documents, which is estimated from the labels at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.llm.storage import corpus


class Model(NamedTuple):
    """A fitted classifier: how features are scaled, their weights and the intercept."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        z = self._scaled(features) @ self.weights + self.intercept
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)


def text_features(text: bytes | None) -> np.ndarray:
    """How often each byte occurs (square roots of the shares), and how words vary."""
    data = np.frombuffer(text or b"", np.uint8)
    words = (text or b"").split()
    distinct = len(set(words)) / max(1, len(words))
    length = np.log1p(len(words)) / 10
    return np.concatenate([np.sqrt(np.bincount(data, minlength=256) / max(1, len(data))),
                           [distinct, length, distinct * length, min(3, len(data) / max(1, len(words)) / 10)]])


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500,
        rate: float = 0.02, penalty: float = 1e-3) -> Model:
    """Minimise the non-negative risk by Adam over all rows.

    Where the estimated loss on bad documents falls below zero, the model has begun to
    learn single unlabelled rows by heart; the step then goes back up that part.
    """
    model = Model(unlabelled.mean(0), unlabelled.std(0) + 1e-3, np.zeros(trusted.shape[1]), 0.0)
    x = np.vstack([model._scaled(trusted), model._scaled(unlabelled)])
    good = np.arange(len(x)) < len(trusted)
    share = np.where(good, prior / len(trusted), 1 / len(unlabelled))
    weights, first, second = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
        as_bad = np.where(good, -share, share)
        bad_risk = -(as_bad * np.log(1 - score + 1e-12)).sum()
        pull = as_bad * score
        pull = pull - good * share * (1 - score) if bad_risk >= 0 else -pull
        gradient = np.append(x.T @ pull + penalty * weights[:-1], pull.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model._replace(weights=weights[:-1], intercept=float(weights[-1]))


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray, guess: float) -> float:
    """Share of good documents among unlabelled text.

    A model fitted with the guess ranks the texts. Where it ranks nearly all trusted
    documents but hardly any bad ones, the share of unlabelled texts that get there over
    the share of trusted ones is the prior.
    """
    model = fit(trusted, unlabelled, guess)
    trusted_scores = model.scores(trusted)
    least = np.quantile(trusted_scores, 0.03)
    share = (model.scores(unlabelled) >= least).mean() / (trusted_scores >= least).mean()
    return float(np.clip(share, 0.01, 0.99))


def held_out(doc_id: Column | str) -> Column:
    """Documents whose labels are kept for judging: one in three by their id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _feature_rows(texts: DataFrame) -> np.ndarray:
    """Features of a bounded set of texts, on the driver."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["x"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(measure, "x array<double>").toArrow()
    return np.array(rows["x"].combine_chunks().flatten()).reshape(rows.num_rows, -1)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> Model | None:
    """Fit the classifier on documents (doc_id, text) and labels (doc_id, quality 0 or 1).

    Held-out documents are not used. At most ``max_rows`` trusted and ``max_rows``
    unlabelled documents are, those with the smallest hashes of their ids; the first guess
    of the class prior is the share of good ones among all labels. Returns None if no trusted document has a row.
    """
    usable = labels.where(~held_out("doc_id") & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = usable.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    texts = docs.select("doc_id", "text")

    def sample(ids: DataFrame) -> np.ndarray:
        ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        return _feature_rows(texts.join(F.broadcast(ids), "doc_id", "left_semi"))

    if not prior:
        return None
    trusted = sample(usable.where("quality = 1").select("doc_id"))
    unlabelled = sample(texts.where(~held_out("doc_id")).select("doc_id"))
    if not len(trusted) or not len(unlabelled):
        return None
    return fit(trusted, unlabelled, class_prior(trusted, unlabelled, min(prior, 0.99)))


def score_quality(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """All rows and columns, and ``score``: how likely the text is a good one, 0 to 1.

    ``score`` replaces a column of that name. A null text scores as an empty one. Without
    a model every score is 0.5.
    """
    others = [c for c in docs.columns if c != "score"]
    if model is None:
        return docs.select(*(F.col(f"`{c}`") for c in others), F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(text.as_py()) for text in batch.column(1)]
            scores = model.scores(np.array(features)) if features else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["row", "score"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"),
                       F.col(text_col).cast("binary").alias("text"))
    scored = rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return scored.select(*(F.col(f"row.`{c}`").alias(c) for c in others), "score")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict per document of the corpus."""
    docs = corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, corpus(spark, data_dir, "labels"))
    slim = docs.select("doc_id", "text")
    return score_quality(slim, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
