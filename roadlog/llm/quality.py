"""Telling well-formed documents from junk with positive-unlabelled learning.

Trusted good documents and unlabelled web text are enough: the classifier
minimises the non-negative unbiased risk, in which the risk on unknown junk is
the risk of calling unlabelled text junk less the part that good documents, by
their estimated share, contribute to it.  That difference is kept from falling
below zero, where the model would only be fitting its sample.

Documents are described by character and word statistics of their whole text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlog.llm.labelled import bounded_sample, held_out
from roadlog.llm.staging import table
from roadlog.session import ship_with_tasks

ship_with_tasks(__name__)

#: Rows of trusted and of unlabelled text that a model is fitted on.
MAX_ROWS = 10_000
ACCEPTED = 0.7
#: ASCII characters one by one, all others together, and five word statistics.
FEATURES = 129 + 5


def describe(text: str | None) -> np.ndarray:
    """Statistics of a whole text; all zero for a null or empty one."""
    out = np.zeros(FEATURES, dtype=np.float32)
    if not text:
        return out
    codes = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.bincount(np.minimum(codes, 128), minlength=129)
    out[:129] = np.sqrt(counts / len(codes))
    words = text.split()
    if words:
        n = len(words)
        out[129] = len(set(words)) / n
        out[130] = sum(map(str.__eq__, words, words[1:])) / n
        out[131] = min(20.0, (len(text) - n + 1) / n) / 20
        out[132] = sum(map(str.isupper, words)) / n
        out[133] = sum(map(str.isalpha, words)) / n
    return out


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
        steps: int = 1500, rate: float = 0.05, decay: float = 1e-4) -> dict:
    """Linear model that minimises the non-negative unbiased logistic risk.

    ``prior`` is the share of good documents in unlabelled text.  The returned
    dict holds weights, offset and the scaling of the features.
    """
    everything = np.concatenate([positive, unlabelled])
    mean, spread = everything.mean(0), everything.std(0) + 1e-3
    p, u = (positive - mean) / spread, (unlabelled - mean) / spread
    w, b = np.zeros(p.shape[1]), 0.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        at_p, at_u = _sigmoid(p @ w + b), _sigmoid(u @ w + b)
        junk_risk = np.logaddexp(0, u @ w + b).mean() - prior * np.logaddexp(0, p @ w + b).mean()
        junk = np.append(u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p),
                         at_u.mean() - prior * at_p.mean())
        good = prior * np.append(p.T @ (at_p - 1) / len(p), (at_p - 1).mean())
        # Below zero the step undoes the overfitting instead of following it.
        slope = good + junk if junk_risk >= 0 else -junk
        slope[:-1] += decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        change = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - change[:-1], b - change[-1]
    return {"w": w / spread, "b": float(b - mean @ (w / spread))}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> dict | None:
    """Fit on at most ``max_rows`` trusted and as many unlabelled documents.

    The class prior is the share of good ones among labelled documents.
    Held-out documents are not used.  Without trusted documents there is no model.
    """
    known = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    ids = docs.select("doc_id").where(~held_out(F.col("doc_id")))
    trusted = bounded_sample(known.where("quality = 1").join(ids, "doc_id", "left_semi").select("doc_id"),
                             "doc_id", max_rows)
    web = bounded_sample(ids.join(known, "doc_id", "left_anti"), "doc_id", max_rows)
    picked = trusted.withColumn("good", F.lit(True)).union(web.withColumn("good", F.lit(False)))

    def features(frames):
        for frame in frames:
            yield pd.DataFrame({"good": frame["good"], "x": [describe(t) for t in frame["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked.dropDuplicates(["doc_id"])), "doc_id")
            .mapInPandas(features, "good boolean, x array<float>").toPandas())
    x, good = np.array(rows["x"].tolist(), dtype=np.float64), rows["good"].to_numpy(dtype=bool)
    if not good.any():
        return None
    return fit(x[good], x[~good] if not good.all() else x[good], float(prior))


def score_documents(docs: DataFrame, model: dict | None, keep: list[str],
                    at_least: float | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``quality_score``, 0 to 1, 1 for good.

    With ``at_least`` only documents that reach it come back.  A null text is
    scored as an empty one.  Without a model every score is 1.
    """
    text_kept = "text" in keep
    schema = T.StructType([f for f in docs.schema if f.name in keep]
                          + [T.StructField("quality_score", T.DoubleType())])

    def score(frames):
        for frame in frames:
            x = np.array([describe(t) for t in frame["text"]]).reshape(len(frame), FEATURES)
            scores = _sigmoid(x @ model["w"] + model["b"]) if model else np.ones(len(frame))
            frame = (frame if text_kept else frame.drop(columns="text")).assign(quality_score=scores)
            yield frame if at_least is None else frame[scores >= at_least]

    return docs.select(*dict.fromkeys([*schema.names[:-1], "text"])).mapInPandas(score, schema)


def keep_good(docs: DataFrame, labels: DataFrame, at_least: float = ACCEPTED) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    plain = docs.withColumnsRenamed({"quality_score": "input_quality_score"})
    found = score_documents(plain, train(plain, labels), plain.columns, at_least).drop("quality_score")
    return found.withColumnsRenamed({"input_quality_score": "quality_score"})


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with whether it was held out of training."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(docs, train(docs, table(spark, root, "labels")), ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"))
