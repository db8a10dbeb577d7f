"""Language of a text: averaged hashed subword embeddings with a linear softmax.

Subwords are the byte triples of the lower-cased letters, words set off by spaces.  The
model is trained by stochastic gradient descent in numpy on a bounded sample.  Its
probabilities are calibrated on rows kept out of the descent, which also set the
probability below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import arrays
from lakeward.llm.samples import fold, labelled_sample
from lakeward.session import lake_table

BUCKETS = 1 << 16
WIDTH = 16
LETTERS = np.full(256, 32, np.uint32)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # logit that each subword bucket adds to each language
    bias: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per document; without subwords only the bias speaks."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(offsets[1:] > offsets[:-1])
        if len(filled):
            buckets = subwords(data)
            for i in range(len(self.languages)):
                total[filled, i] = np.add.reduceat(self.table[i][buckets], offsets[filled], dtype=np.float64)
        logits = (total / np.maximum(np.diff(offsets), 1)[:, None] + self.bias) * self.sharpness
        shares = np.exp(logits - logits.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)


def subwords(data: np.ndarray) -> np.ndarray:
    """Bucket of the byte triple that ends at each position."""
    text = LETTERS[data]
    triple = text.copy()
    triple[1:] |= text[:-1] << 8
    triple[2:] |= text[:-2] << 16
    return (triple * np.uint32(2654435761)) >> np.uint32(16)


def train(texts: list[str | None], languages: list[str], epochs: int = 4, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Fit the model; every fifth text only calibrates it."""
    names = sorted(set(languages))
    truth = np.array([names.index(x) for x in languages], int)
    rng = np.random.default_rng(seed)
    embed, weights, bias = rng.normal(0, 0.1, (BUCKETS, WIDTH)), rng.normal(0, 0.3, (WIDTH, len(names))), np.zeros(len(names))
    found = []
    for text in texts:
        buckets, counts = np.unique(subwords(np.frombuffer((text or "").encode(), np.uint8)), return_counts=True)
        found.append((buckets, counts / max(counts.sum(), 1)))
    learn = np.flatnonzero(np.arange(len(texts)) % 5 > 0)
    for epoch in range(epochs):
        for i in rng.permutation(learn):
            buckets, share = found[i]
            mean = share @ embed[buckets]
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[truth[i]] -= 1
            step = rate / (1 + epoch)
            back = weights @ error
            # Steps are scaled by the size of their inputs, which keeps them stable as weights grow.
            weights -= step * np.outer(mean, error) / (1 + mean @ mean)
            bias -= 0.01 * step * error
            embed[buckets] -= step * share[:, None] * back / (share @ share * (1 + (weights ** 2).sum()))
    model = LanguageModel(names, np.ascontiguousarray((embed @ weights).T.astype(np.float32)), bias)
    kept = [i for i in range(0, len(texts), 5)]
    if kept and len(names) > 1:
        encoded = [(texts[i] or "").encode() for i in kept]
        data, offsets = np.frombuffer(b"".join(encoded), np.uint8), np.append(0, np.cumsum([len(x) for x in encoded]))
        loss = {}
        for sharpness in (0.25, 0.5, 1, 2, 4, 8):
            model.sharpness = sharpness
            shares = model.probabilities(data, offsets)
            loss[sharpness] = -np.log(np.maximum(shares[np.arange(len(kept)), truth[kept]], 1e-9)).mean()
        model.sharpness = min(loss, key=loss.get)
        shares = model.probabilities(data, offsets)
        right = shares.argmax(axis=1) == truth[kept]
        model.threshold = float(np.quantile(shares.max(axis=1)[right], 0.01)) if right.any() else 0.0
    return model


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in arrays.chunks(batches, limit=1 << 19):
            shares = model.probabilities(*arrays.text_bytes(batch.column("text")))
            best = shares.argmax(axis=1)
            score = shares.max(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("written"), pa.array(names[best], pa.string()), pa.array(score), pa.array(score >= model.threshold)], ["doc_id", "written", "lang_pred", "score", "confident"])

    return run


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and confident, one row per input row.

    A text that is null or has no letter is ``und`` with score 0; so is every text when the
    model has seen no language.  A prediction that isn't ``confident`` falls below the
    calibrated probability and may be rejected.  Only the text counts.
    """
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    rows = docs.select("doc_id", "text", written.alias("written"))
    if not model.languages:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("confident"))
    out = rows.mapInArrow(_predict(model), "doc_id long, written boolean, lang_pred string, score double, confident boolean")
    return out.select("doc_id", F.when(F.col("written"), F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(F.col("written"), F.col("score")).otherwise(0.0).alias("score"), (F.col("written") & F.col("confident")).alias("confident"))


def document_languages(spark: SparkSession, root: str, rows: int = 800) -> DataFrame:
    """Language of every document, learned from at most ``rows`` documents of each language.

    Documents of one fold in three are held out of learning.
    """
    docs = lake_table(spark, root, "documents")
    labels = docs.where("lang is not null").where(fold("doc_id", 3) != 1).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, labels, rows)
    found = predict_languages(docs, train(list(sample["text"]), list(sample["label"])))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "confident")
