"""Toxic texts: a small convolutional classifier over hashed word embeddings, in numpy.

A word's embedding is the sum of those of the word and of its first four and seven bytes, so
unseen compounds of a known stem still speak.  Filters one, two and three words wide slide
over the whole text; each keeps its largest response, and a logistic layer weighs them.
The first embedding column starts as the log-odds of each bucket, the rest at random.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import arrays
from lakeward.llm.samples import fold, labelled_sample
from lakeward.session import lake_table, small_batches

BUCKETS = 1 << 16
WIDTH = 8
STEMS = (4, 7)
WIDTHS = (1, 2, 3)
FILTERS = 4
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BREAKS = np.isin(np.arange(256), np.r_[0:97, 123:128])


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and its stems, and the first word of each document."""
    data = LOWER[data]
    starts, ends, first = arrays.word_spans(data, offsets, BREAKS)
    parts = [arrays.span_hashes(data, starts, np.minimum(ends, starts + n)) for n in STEMS]
    parts.append(arrays.span_hashes(data, starts, ends))
    mask = np.uint64(BUCKETS - 1)
    return np.stack([(x + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40) & mask for i, x in enumerate(parts)], axis=1).astype(np.int32), first


@dataclass
class ToxicityModel:
    embed: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, embedding, filter)
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.5})

    def responses(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; words past a document's end count as zero."""
        words = sum(self.embed[column] for column in buckets.T)
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
        out = np.empty((len(words), len(WIDTHS) * FILTERS), np.float32)
        for k, kernel in enumerate(self.filters):
            part = words @ kernel[0]
            for j in range(1, len(kernel)):
                near = words[j:] @ kernel[j]
                near[left[:-j] <= j] = 0
                part[:-j] += near
            out[:, k * FILTERS:(k + 1) * FILTERS] = part
        return out + self.shift

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        buckets, first = word_buckets(data, offsets)
        pooled = np.zeros((len(offsets) - 1, len(self.weights)), np.float32)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            pooled[filled] = np.maximum(np.maximum.reduceat(self.responses(buckets, first), first[filled], axis=0), 0)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30).astype(np.float64)))


def _joined(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts as byte arrays with offsets, a quarter of a million bytes or one text at a time."""
    for batch in arrays.chunks([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})], limit=1 << 18):
        yield arrays.text_bytes(batch.column("text"))


def _best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """Threshold with the fewest errors, midway between the scores around it."""
    order = np.argsort(scores)
    scores, toxic = scores[order], toxic[order]
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum((1 - toxic)[::-1])[::-1], 0)
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[0.0], scores, [1.0]])
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def train(texts: list[str | None], toxic: list[int], languages: list[str | None], epochs: int = 2, rate: float = 0.05, seed: int = 0) -> ToxicityModel:
    """Fit the classifier, then set one threshold per language and one for all others."""
    rng, truth = np.random.default_rng(seed), np.asarray(toxic, float)
    parts = [word_buckets(*part) for part in _joined(texts)]
    buckets = np.concatenate([p[0] for p in parts]) if parts else np.zeros((0, len(STEMS) + 1), np.int32)
    first = np.append(0, np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))) if parts else np.zeros(1, np.int64)
    del parts
    seen = np.zeros((2, BUCKETS))
    for i, label in enumerate(toxic):
        seen[int(label)][np.unique(buckets[first[i]:first[i + 1]])] += 1
    # Smoothed by the share of each class, so that a bucket never seen has log-odds 0.
    size = np.array([[len(truth) - truth.sum() + 2], [truth.sum() + 2]])
    odds = np.subtract(*np.log((seen + 2 * size / size.sum()) / size)[::-1])
    embed = rng.normal(0, 0.01, (BUCKETS, WIDTH)).astype(np.float32)
    embed[:, 0] = odds
    filters = [rng.normal(0, 0.05, (n, WIDTH, FILTERS)).astype(np.float32) for n in WIDTHS]
    for kernel in filters:
        kernel[:, 0, :] += 1 / len(kernel)
    count = len(WIDTHS) * FILTERS
    model = ToxicityModel(embed, filters, np.full(count, -2, np.float32), np.full(count, 0.2, np.float32), -2.0)
    if not truth.sum():
        model.weights[:] = 0  # no text can be told to be toxic: all get the same low score
    for epoch in range(epochs if 0 < truth.sum() < len(truth) else 0):
        for i in rng.permutation(len(texts)):
            own = buckets[first[i]:first[i + 1]]
            if not len(own):
                continue
            response = model.responses(own, np.array([0, len(own)]))
            at = response.argmax(axis=0)
            pooled = np.maximum(response[at, np.arange(count)], 0)
            error = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.bias, -30, 30))) - truth[i]
            step = rate / (1 + epoch) * error
            back = np.where(pooled > 0, step * model.weights, 0).astype(np.float32)
            model.weights -= (step * pooled).astype(np.float32) * 0.1
            model.bias -= step
            model.shift -= back
            for c in np.flatnonzero(back):
                kernel = model.filters[c // FILTERS]
                for j, word in enumerate(own[at[c]:at[c] + len(kernel)]):
                    vector = model.embed[word].sum(axis=0)
                    model.embed[word] -= back[c] * kernel[j, :, c % FILTERS]
                    kernel[j, :, c % FILTERS] -= 0.01 * back[c] * vector
    if 0 < truth.sum() < len(truth):
        scores = np.concatenate([model.scores(*part) for part in _joined(texts)])
        middle = np.clip(_best_threshold(scores, truth), 1e-6, 1 - 1e-6)
        model.bias -= float(np.log(middle / (1 - middle)))  # the best common threshold becomes 0.5
        scores = np.concatenate([model.scores(*part) for part in _joined(texts)])
        for language in set(languages) - {None}:
            own = np.array([x == language for x in languages])
            if 0 < truth[own].sum() < own.sum():
                model.thresholds[language] = _best_threshold(scores[own], truth[own])
    return model


def _score(model: ToxicityModel, text: str = "text"):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches, text, limit=1 << 19):
            scores = model.scores(*arrays.text_bytes(batch.column(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity (0 to 1) of every whole text; null and empty texts get the model's base score."""
    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, text string, toxicity double").select("doc_id", "toxicity")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang and others) whose score stays below their language's threshold."""
    small_batches(docs.sparkSession)
    # Columns go by their place while they are scored, so that any name can occur.
    names = [f"c{i}" for i in range(len(docs.columns))]
    text, lang = (names[docs.columns.index(c)] for c in ("text", "lang"))
    placed = docs.toDF(*names)
    scored = placed.mapInArrow(_score(model, text), placed.withColumn("toxicity", F.lit(0.0)).schema)
    limit = F.lit(model.thresholds[None])
    for language, threshold in model.thresholds.items():
        if language is not None:
            limit = F.when(F.col(lang) == language, threshold).otherwise(limit)
    return scored.where(F.col("toxicity") < limit).drop("toxicity").toDF(*docs.columns)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 2000) -> ToxicityModel:
    """Train on at most ``rows`` toxic and as many clean documents of ``labels`` (doc_id, toxic)."""
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").alias("label"))
    languages = docs.select("doc_id", "lang").where("doc_id is not null")
    sample = labelled_sample(docs, labels.join(languages, "doc_id"), rows)
    lang = [x if isinstance(x, str) else None for x in sample["lang"]] if len(sample) else []
    return train(list(sample["text"]), [int(x) for x in sample["label"]], lang)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels; one fold in five is held out."""
    docs, labels = lake_table(spark, root, "documents"), lake_table(spark, root, "labels")
    scored = score_toxicity(docs, fit(docs, labels.where(fold("doc_id", 5) != 0)))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
