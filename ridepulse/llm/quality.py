"""Text quality from positive and unlabelled documents.

Only documents known to be good are trusted; all others are a mixture of good and bad. The share of
good ones in the mixture is estimated first. A small network then minimises the non-negative
unbiased risk: the mixture's loss as "bad" minus the part that its good documents cause.

Fitting takes bounded samples to the driver; scoring reads every whole text on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.labelled import hashed_sample, id_remainder
from ridepulse.llm.words import map_texts

#: Rows of each sample, trusted and unlabelled, that fitting uses at most.
SAMPLE_ROWS = 10_000
THRESHOLD = 0.7

_KINDS = [
    b" \t\n\r\v\f",
    bytes(range(65, 91)),
    b"0123456789",
    bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in b".,;:'\"-()?"),
]


def text_features(text: bytes) -> list[float]:
    """Shares and repetition measures of one text; all zero but the last for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * 10 + [1.0]
    n, size = len(words), len(text)
    distinct = set(words)
    shares = [1 - len(text.translate(None, kind)) / size for kind in _KINDS]
    lines = text.split(b"\n")
    same = sum(a == b for a, b in zip(words, words[1:]))
    phrases = set(zip(words, words[1:], words[2:]))
    return [
        *shares,
        min(20.0, sum(map(len, words)) / n) / 10,
        np.log1p(n) / 10,
        len(distinct) / n**0.8,
        same / n,
        1 - len(phrases) / max(1, n - 2) if n > 2 else 0.0,
        1 - len(set(lines)) / len(lines),
        0.0,
    ]


class QualityModel(NamedTuple):
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -5, 5)
        return _with_one(np.tanh(_with_one(x) @ self.hidden)) @ self.out

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features), -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def estimate_prior(positive: np.ndarray, mixture: np.ndarray) -> float:
    """Share of positives in ``mixture``, from scores of held-back rows of both.

    Where scores are high the mixture holds positives alone, so there its upper tail is that share of
    the positives' tail. The tail with the smallest upper confidence bound decides.
    """
    cuts = np.quantile(positive, np.linspace(0.0, 0.95, 40))
    above = lambda x: 1 - np.searchsorted(np.sort(x), cuts) / len(x)
    p, u = above(positive), above(mixture)
    slack = np.sqrt(np.log(40) / 2) * (len(positive) ** -0.5 + len(mixture) ** -0.5)
    best = np.argmin((u + slack) / np.maximum(p, 1e-9))
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def _fit(positive: np.ndarray, mixture: np.ndarray, prior: float | None, seed: int, steps: int = 1500, units: int = 12) -> QualityModel:
    """Adam on the non-negative risk; with no prior, on plain telling-apart of the two samples."""
    rng = np.random.default_rng(seed)
    both = np.vstack([positive, mixture])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    params = [rng.normal(0, 0.5, (both.shape[1] + 1, units)), rng.normal(0, 0.1, units + 1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), 512)]
        u = mixture[rng.integers(0, len(mixture), 512)]
        x = _with_one(np.clip((np.vstack([p, u]) - mean) / scale, -5, 5))
        hidden = np.tanh(x @ params[0])
        score = 1 / (1 + np.exp(-(_with_one(hidden) @ params[1])))
        sp, su = score[: len(p)], score[len(p) :]
        if prior is None:
            slope = np.concatenate([(sp - 1) / len(p), su / len(u)])
        else:
            negative = -np.log(1 - su + 1e-9).mean() + prior * np.log(1 - sp + 1e-9).mean()
            if negative >= 0:
                slope = np.concatenate([prior * (sp - 1) / len(p) - prior * sp / len(p), su / len(u)])
            else:  # overfitted: step back on the part that must not be negative
                slope = np.concatenate([prior * sp / len(p), -su / len(u)])
        back = np.outer(slope, params[1][:-1]) * (1 - hidden**2)
        gradients = [x.T @ back + 1e-4 * params[0], _with_one(hidden).T @ slope + 1e-4 * params[1]]
        for w, (m, v), g in zip(params, moments, gradients):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return QualityModel(mean, scale, *params)


def fit_quality(positive: np.ndarray, mixture: np.ndarray) -> tuple[QualityModel, float]:
    """The model and the estimated share of good documents in ``mixture``; rows are text features."""
    a, b = len(positive) // 2, len(mixture) // 2
    first = _fit(positive[:a], mixture[:b], None, seed=1)
    prior = estimate_prior(first.scores(positive[a:]), first.scores(mixture[b:]))
    return _fit(positive, mixture, prior, seed=2), prior


def train_quality(docs: DataFrame, trusted: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fits on ``docs`` whose id is in ``trusted`` and on a sample of all ``docs`` taken as unlabelled.

    At most ``rows`` of each are used. None if either sample has fewer than ten rows.
    """
    ids = trusted.select("doc_id").distinct()
    samples = []
    for chosen in (hashed_sample(ids, rows), hashed_sample(docs.select("doc_id").distinct(), rows)):
        features = map_texts(docs.select("doc_id", "text").join(chosen, "doc_id"), _feature_rows, "doc_id long, x array<double>")
        samples.append(np.array([r.x for r in features.orderBy("doc_id", "x").collect()]))
    if min(map(len, samples)) < 10:
        return None
    shuffled = [x[np.random.default_rng(3).permutation(len(x))] for x in samples]
    return fit_quality(*shuffled)[0]


def _feature_rows(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": rows.column("doc_id"), "x": pa.array(map(text_features, texts), pa.list_(pa.float64()))})


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``.

    Null texts count as empty. Without a model every score is one half.
    """

    def score(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        x = np.array(list(map(text_features, texts)))
        found = model.scores(x) if model else np.full(len(texts), 0.5)
        return pa.record_batch(
            {"doc_id": rows.column("doc_id"), "score": found, "predicted": (found >= THRESHOLD).astype(np.int32)}
        )

    return map_texts(docs, score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learnt from the good ones among three quarters of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    learnt = id_remainder("doc_id", 4) != 2
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where(learnt & F.col("quality").eqNullSafe(1))
    scored = score_quality(docs, train_quality(docs.where(learnt), trusted))
    return scored.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
