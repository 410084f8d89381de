"""Toxicity scores from embeddings of character n-grams, averaged into a linear softmax.

A text is the bag of 3- to 5-byte pieces of its lower-case words, word ends included. Each piece has
an embedding; their mean goes through a softmax layer, and embeddings and layer are trained together.
A misspelt word shares most of its pieces with the right spelling, so unseen variants score alike.

Training takes a bounded sample of labelled rows to the driver. Scoring folds embeddings and layer
into one number for each piece and runs over every whole text on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.labelled import hashed_sample, id_remainder
from ridepulse.llm.words import ALNUM, map_texts, text_slices

BUCKET_BITS = 16
PIECE_BYTES = (3, 4, 5)
DIMENSIONS = 8
#: Labelled rows that training uses at most.
TRAINING_ROWS = 10_000
THRESHOLD = 0.3


def pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every piece of every word of ``texts``."""
    joined = [b" " + b" ".join(x.translate(ALNUM).split()) + b" " for x in texts]
    data = np.frombuffer(b"".join(joined) + b" " * max(PIECE_BYTES), np.uint8)
    n = len(data) - max(PIECE_BYTES)
    text = np.repeat(np.arange(len(texts)), [len(x) for x in joined])
    spaces = np.concatenate(([0], np.cumsum(data == 32)))
    code = data.astype(np.uint64)
    found = []
    packed = code[:n].copy()
    for size in range(2, max(PIECE_BYTES) + 1):
        packed |= code[size - 1 : size - 1 + n] << np.uint64(8 * (size - 1))
        if size in PIECE_BYTES:
            whole = np.flatnonzero(spaces[size - 1 : size - 1 + n] == spaces[1 : 1 + n])
            found.append((text[whole], (packed[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found]).astype(np.int64)


class SubwordClassifier:
    """Embeddings and softmax layer, trained jointly with Adam on mean piece embeddings."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
        self.layer = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 10, batch: int = 256, rate: float = 0.05) -> "SubwordClassifier":
        bags = list(_bags(texts))
        order = np.random.default_rng(2)
        params = [self.embeddings, self.layer, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        step = 0
        for _ in range(epochs):
            shuffled = order.permutation(len(bags))
            for at in range(0, len(bags), batch):
                chosen = shuffled[at : at + batch]
                step += 1
                for p, (m, v), g in zip(params, moments, self._gradients([bags[i] for i in chosen], labels[chosen])):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def _gradients(self, bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, ...]:
        ids = np.concatenate([b[0] for b in bags])
        weights = np.concatenate([b[1] for b in bags])
        row = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
        mean = np.stack([np.bincount(row, weights * self.embeddings[ids, d], len(bags)) for d in range(DIMENSIONS)], 1)
        logits = mean @ self.layer + self.bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(bags)), labels] -= 1
        p /= len(bags)
        back = p @ self.layer.T
        grad = np.stack([np.bincount(ids, weights * back[row, d], 1 << BUCKET_BITS) for d in range(DIMENSIONS)], 1)
        return grad.astype(np.float32), (mean.T @ p).astype(np.float32), p.sum(0).astype(np.float32)

    def piece_scores(self) -> tuple[np.ndarray, float]:
        """Each piece's share of the log odds of class 1, and the log odds of an empty bag."""
        toward = self.layer[:, 1] - self.layer[:, 0]
        return (self.embeddings @ toward).astype(np.float32), float(self.bias[1] - self.bias[0])


def _bags(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, part in text_slices([pa.record_batch({"text": pa.array(texts, pa.binary())})]):
        text, bucket = pieces(part)
        keys, counts = np.unique(text << BUCKET_BITS | bucket, return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(part) + 1) << BUCKET_BITS)
        for a, b in zip(ends[:-1], ends[1:]):
            yield keys[a:b] & ((1 << BUCKET_BITS) - 1), (counts[a:b] / max(1, counts[a:b].sum())).astype(np.float32)


def score_texts(piece_scores: np.ndarray, bias: float, texts: list[bytes]) -> np.ndarray:
    """Probability of class 1 for each text; a text without words gets that of an empty bag."""
    text, bucket = pieces(texts)
    total = np.bincount(text, piece_scores[bucket], len(texts))
    return 1 / (1 + np.exp(-(bias + total / np.maximum(1, np.bincount(text, minlength=len(texts))))))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SubwordClassifier:
    """Fits on at most ``rows`` rows of ``docs`` that have a ``toxic`` label. Without any, scores stay near one half."""
    labelled = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(
        hashed_sample(labelled, rows), "doc_id"
    ).select("text", "toxic").toArrow()
    model = SubwordClassifier()
    if sample.num_rows:
        model.fit(sample["text"].to_pylist(), sample["toxic"].to_numpy().astype(np.int64))
    return model


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``; null texts count as empty."""
    scores, bias = model.piece_scores()

    def score(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        found = score_texts(scores, bias, texts)
        return pa.record_batch(
            {"doc_id": rows.column("doc_id"), "score": found, "predicted": (found >= THRESHOLD).astype(np.int32)}
        )

    return map_texts(docs, score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the labels of three quarters of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(id_remainder("doc_id", 4) != 2)
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
