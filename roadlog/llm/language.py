"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted, hashed n-grams of
one to three characters.  It is trained with follow-the-regularised-leader under
an elastic-net penalty, which leaves most weights at zero, and its scores are
then calibrated with a temperature on documents kept aside.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.llm.labelled import bounded_sample, held_out
from roadlog.llm.staging import table
from roadlog.session import ship_with_tasks

ship_with_tasks(__name__)

BUCKETS = 1 << 15
#: Documents that the weights are fitted on; document frequencies come from all.
MAX_ROWS = 5000
SCALE = 64.0
UNKNOWN = "und"

_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint32)


def ngrams(text: str) -> np.ndarray:
    """Hash buckets of every run of one to three characters of the whole text.

    Case is ignored and whatever stands between ASCII letters counts as a space.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    codes = codes[1:][(codes[1:] != 32) | (codes[:-1] != 32)]
    grams, found = codes, []
    for n in range(1, 4):
        mixed = (grams + np.uint32(n)) * np.uint32(0x9E3779B1)
        found.append(mixed >> np.uint32(17))
        grams = grams[:-1] * np.uint32(0x85EBCA6B) + codes[n:]
    return np.concatenate(found)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket over all ``texts``."""
    def count(frames):
        total, docs = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                seen = np.zeros(BUCKETS, dtype=bool)
                seen[ngrams(text)] = True
                total[:-1] += seen
                docs += 1
        total[-1] = docs
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    rows = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    df = np.zeros(BUCKETS + 1)
    for bucket, n in rows:
        df[bucket] = n
    return np.log((1 + df[-1]) / (1 + df[:-1])) + 1


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
        alpha: float = 0.3, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights (bucket, class) by follow-the-regularised-leader.

    ``rows`` are sparse documents: buckets and their TF-IDF values.  ``l1`` and
    ``l2`` are the elastic-net penalties.
    """
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z, n):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            error = softmax(x @ w)
            error[labels[i]] -= 1
            slope = x[:, None] * error
            grown = n[at] + slope ** 2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(z, n)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which ``labels`` are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def calibration_split(labels: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the documents to fit weights on, and of a fifth of each label to calibrate with.

    ``places`` are hashes of the documents' ids, so the order of storage doesn't matter.
    """
    order = np.lexsort((places, labels))
    sizes = np.bincount(labels)
    rank = np.arange(len(labels)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    aside = rank < np.repeat(sizes // 5, sizes)
    return order[~aside], order[aside]


def train(docs: DataFrame, max_rows: int = MAX_ROWS) -> dict | None:
    """Learn from the ``text`` and ``lang`` of documents that aren't held out.

    The sample has at most ``max_rows`` documents, of which a fifth of each language
    only sets the temperature.  Without a labelled document there is no model.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    idf = document_frequencies(known)

    def count(frames):
        for frame in frames:
            found = [np.unique(ngrams(t), return_counts=True) for t in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"], "place": frame["place"], "at": [a.astype(np.int32) for a, _ in found],
                                "tf": [(c / c.sum()).astype(np.float32) for _, c in found]})

    ids = bounded_sample(known.select("doc_id").distinct(), "doc_id", max_rows)
    sample = (known.join(F.broadcast(ids), "doc_id").select("lang", "text", F.xxhash64("doc_id").alias("place"))
              .mapInPandas(count, "lang string, place long, at array<int>, tf array<float>").toPandas())
    if sample.empty:
        return None
    langs, labels = np.unique(sample["lang"].astype(str), return_inverse=True)
    rows = [(np.asarray(a), np.asarray(t) * idf[a] * SCALE) for a, t in zip(sample["at"], sample["tf"])]
    fitted, aside = calibration_split(labels, sample["place"].to_numpy())
    w = fit([rows[i] for i in fitted], labels[fitted], len(langs))
    logits = np.array([x @ w[at] for at, x in (rows[i] for i in aside)]).reshape(-1, len(langs))
    return {"langs": [str(x) for x in langs], "w": (w * idf[:, None] * SCALE).astype(np.float32),
            "t": temperature(logits, labels[aside])}


def predict(docs: DataFrame, model: dict | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(text, model):
        if not model or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found = ngrams(text)
        p = softmax(np.bincount(found, minlength=BUCKETS) @ model["w"] / len(found) / model["t"])
        best = int(p.argmax())
        return model["langs"][best], float(p[best])

    def run(frames):
        for frame in frames:
            found = [label(t, shared.value) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found]}).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with whether it was held out of training."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    return predict(docs, train(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
