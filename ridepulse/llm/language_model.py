"""Scores texts with a word bigram model smoothed by interpolated modified Kneser-Ney.

Spark counts words and pairs of words over the whole training text. The counts become sorted hash
arrays that the scoring tasks map into memory. A word's key is a 64-bit hash; a pair's key joins the
upper 32 bits of both words' hashes, mixed reversibly so that the pairs of a frequent word spread over
all shards. Two words whose upper halves are equal, one in 430 at ten million different words, share
their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.hash_arrays import HashArrays, new_folder, shard_of, write_shard
from ridepulse.llm.labelled import id_remainder
from ridepulse.llm.stored import stored
from ridepulse.llm.words import LOWER, STEP_BYTES, WordRuns, map_texts, mixed, text_slices, unmixed

#: Keys of what stands before a text's first word and after its last.
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Training tokens for each shard of the arrays.
SHARD_TOKENS = 1_000_000
#: Bytes of text whose words are looked up together. Each lookup visits all shards, so few lookups keep
#: scoring in proportion to the text.
_SCORED_BYTES = STEP_BYTES * 8
#: Distinct words and pairs that a task holds before it passes their counts on.
_COUNTED = 2_500_000
_LOW = np.uint64((1 << 32) - 1)


class Discounts(NamedTuple):
    """What counts of one, two, and three or more give up to words not seen there."""

    one: float
    two: float
    more: float

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self])[np.minimum(counts, 3).astype(np.int64)]


def discounts(n: list[int]) -> Discounts:
    """From the numbers of entries counted once to four times; halves where these don't allow an estimate."""
    if min(n) == 0:
        return Discounts(0.5, 0.5, 0.5)
    y = n[0] / (n[0] + 2 * n[1])
    return Discounts(*(float(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k)) for k in (1, 2, 3)))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens, an end after each text's words; each token's text; keys of the tokens before."""
    runs = WordRuns(texts, LOWER)
    at = np.arange(runs.first[-1])
    keys = np.insert(runs.hashes(at, at + 1), runs.first[1:], END)
    before = np.append(START, keys[:-1])
    ends = np.cumsum(runs.counts + 1)
    before[ends[:-1]] = START
    return keys, np.repeat(np.arange(len(texts)), runs.counts + 1), before


def tokens_in_steps(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``tokens`` gives, made from a few texts at a time to take less memory."""
    step = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))) // (STEP_BYTES * 2)
    begins = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist()]
    found = []
    for begin, end in zip(begins, [*begins[1:], len(texts)]):
        keys, text, before = tokens(texts[begin:end])
        found.append((keys, text + begin, before))
    keys, text, before = map(np.concatenate, zip(*found))
    return keys, text, before


def pair_keys(before: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mixed(before >> np.uint64(32) << np.uint64(32) | keys >> np.uint64(32))


class WordModel(NamedTuple):
    """Where the arrays are, and the numbers that all lookups need."""

    words: str
    pairs: str
    shards: int
    tokens: int
    distinct: int
    pair_discounts: Discounts
    unseen: float

    def arrays(self) -> tuple[HashArrays, HashArrays]:
        return (
            HashArrays(self.words, self.shards, ("count", "lower", "total", "left")),
            HashArrays(self.pairs, self.shards, ("count",)),
        )


@lru_cache(maxsize=1)
def _mapped_arrays(model: WordModel) -> tuple[HashArrays, HashArrays]:
    """The arrays of the model last used; all tasks of a process share them."""
    return model.arrays()


def _summed(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts."""
    keys, n = (np.concatenate(x) for x in zip(*counted))
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[begin], np.add.reduceat(n, begin)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Counts ``n`` of words (``pair`` false) and of pairs of neighbours by ``key``, summed over several MB of text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[tuple[np.ndarray, np.ndarray]] = []
        pairs: list[tuple[np.ndarray, np.ndarray]] = []

        def report() -> Iterator[pa.RecordBatch]:
            for pair, counted in ((False, words), (True, pairs)):
                keys, n = _summed(counted)
                counted.clear()
                yield pa.record_batch({"pair": np.full(len(keys), pair), "key": keys.view(np.int64), "n": n})

        for _, texts in text_slices(batches, STEP_BYTES * 4):
            keys, _, before = tokens(texts)
            words.append(np.unique(keys, return_counts=True))
            pairs.append(np.unique(pair_keys(before, keys), return_counts=True))
            if sum(len(k) for k, _ in words + pairs) > _COUNTED:
                yield from report()
        if words:
            yield from report()

    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "pair boolean, key long, n long")


_NUMBERS = ("n", "kinds", "n1", "n2", "n3", "n4")
_COUNTS_SCHEMA = "role string, key long, " + ", ".join(f"{c} long" for c in _NUMBERS)


def _numbers(role: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    zeros = np.zeros(len(keys), np.int64)
    return pa.table({"role": pa.repeat(role, len(keys)), "key": keys.astype(np.uint64).view(np.int64)} | {c: columns.get(c, zeros) for c in _NUMBERS})


def _in_order(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order, and their counts."""
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["n"].to_numpy()[order]


def _keep_pairs(folder: str, shard: int, keys: np.ndarray, n: np.ndarray) -> pa.Table:
    """Writes one shard of pairs; returns its totals by first word, and in how many pairs each word is second."""
    write_shard(folder, shard, {"key": keys, "count": n.astype(np.uint32)})
    halves = unmixed(keys)
    order = np.argsort(halves)
    halves, n = halves[order], n[order]
    first, begin = np.unique(halves >> np.uint64(32), return_index=True)
    second, kinds = np.unique(halves & _LOW, return_counts=True)
    totals = {f"n{i}": np.add.reduceat((n == i).astype(np.int64), begin) for i in range(1, 5)}
    totals |= {"n": np.add.reduceat(n, begin), "kinds": np.diff(np.append(begin, len(keys)))}
    return pa.concat_tables([_numbers("first", first, **totals), _numbers("second", second, kinds=kinds)])


def train(docs: DataFrame) -> WordModel:
    """Counts all texts of ``docs`` and writes the model's arrays; null texts count as empty."""
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = 1 + size // 6 // SHARD_TOKENS
    pairs_folder, words_folder = new_folder(spark, "word-pairs"), new_folder(spark, "words")

    def count_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys, n = _in_order(rows.filter(pc.field("n") > 0))
        return _keep_pairs(pairs_folder, key[0].as_py(), keys, n) if key[1].as_py() else _numbers("word", keys, n=n)

    counted = count_tokens(docs).withColumn("shard", shard_of(F.col("key"), shards).cast("long"))
    # A row that counts nothing, so that shards without words are written too.
    every = spark.range(shards).select(F.explode(F.array(F.lit(False), F.lit(True))).alias("pair"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("n"), F.col("id").alias("shard"))
    counted = counted.union(every)
    # Spark sums before a shard is loaded whole, in the same shuffle: each word and pair then comes once.
    counted = counted.repartition("shard", "pair").groupBy("shard", "pair", "key").agg(F.sum("n").alias("n"))
    numbers = stored(counted.groupBy("shard", "pair").applyInArrow(count_shard, _COUNTS_SCHEMA), "word-counts")
    words = numbers.where("role = 'word'").select("key", "n")
    first = numbers.where("role = 'first'").groupBy(F.col("key").alias("half")).agg(
        F.sum("n").alias("total"), *(F.sum(c).alias(c) for c in ("kinds", "n1", "n2"))
    )
    second = numbers.where("role = 'second'").groupBy(F.col("key").alias("half")).agg(F.sum("kinds").alias("follows"))

    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    seen = numbers.where("role = 'first'").agg(*(F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(1, 5))).first()
    spread = second.agg(*(F.count(F.when(F.col("follows") == i, 1)) for i in range(1, 5)), F.count("*"), F.coalesce(F.sum("follows"), F.lit(0))).first()
    of_pairs, of_words = discounts(list(seen)), discounts(list(spread[:4]))
    freed = of_words.one * spread[0] + of_words.two * spread[1] + of_words.more * (spread[4] - spread[0] - spread[1])
    unseen = (freed / spread[5] if spread[5] else 1.0) / (total[1] + 1)

    less = lambda c, d: F.when(c == 1, d.one).when(c == 2, d.two).when(c > 2, d.more).otherwise(0.0)
    follows, more = F.coalesce("follows", F.lit(0)), F.col("kinds") - F.col("n1") - F.col("n2")
    start = spark.createDataFrame([(int(START.view(np.int64)), 0)], "key long, n long")
    entries = (
        words.union(start).withColumn("half", F.shiftrightunsigned("key", 32)).join(first, "half", "left").join(second, "half", "left")
        .select(
            shard_of(F.col("key"), shards).cast("long").alias("shard"), "key", F.col("n").cast("double").alias("count"),
            ((follows - less(follows, of_words)) / max(1, spread[5]) + unseen).alias("lower"),
            F.coalesce("total", F.lit(0)).cast("double").alias("total"),
            F.coalesce((F.col("n1") * of_pairs.one + F.col("n2") * of_pairs.two + more * of_pairs.more) / F.col("total"), F.lit(1.0)).alias("left"),
        )
    )

    entries = entries.unionByName(spark.range(shards).select(F.col("id").alias("shard")), allowMissingColumns=True)

    def keep_words(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.filter(pc.field("key").is_valid())
        keys = rows["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        columns = {c: rows[c].to_numpy()[order] for c in ("count", "lower", "total", "left")}
        write_shard(words_folder, key[0].as_py(), {"key": keys[order]} | columns)
        return pa.table({"rows": [len(keys)]})

    entries.groupBy("shard").applyInArrow(keep_words, "rows long").agg(F.sum("rows")).first()
    return WordModel(words_folder, pairs_folder, shards, total[0], total[1], of_pairs, unseen)


def score(docs: DataFrame, model: WordModel) -> DataFrame:
    """Tokens, known tokens and two log10 probabilities for every row of ``docs``.

    ``base_score`` is that of single words with a tenth added to each count; ``score`` is the model's.
    A null or empty text has one token, its end.
    """

    def rate(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        words, pairs = _mapped_arrays(model)
        keys, text, before = tokens_in_steps(texts)
        distinct, at = np.unique(np.append(keys, before), return_inverse=True)
        count, lower, total, left = words.find(distinct)
        lower = np.where(lower > 0, lower, model.unseen)
        word, previous = at[: len(keys)], at[len(keys) :]
        both, pair = np.unique(pair_keys(before, keys), return_inverse=True)
        (together,) = pairs.find(both)
        together = (together - model.pair_discounts.of(together))[pair]
        met = total[previous] > 0
        p = np.where(met, together / np.maximum(total[previous], 1) + left[previous] * lower[word], lower[word])
        base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
        by_text = lambda x: np.bincount(text, x, len(texts))
        return pa.record_batch({
            "doc_id": rows.column("doc_id"),
            "n_tokens": np.bincount(text, minlength=len(texts)),
            "n_known": by_text(count[word] > 0).astype(np.int64),
            "base_score": by_text(base[word]),
            "score": by_text(np.log10(p)),
        })

    return map_texts(docs, rate, "doc_id long, n_tokens long, n_known long, base_score double, score double", _SCORED_BYTES)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all ``documents`` under a model of nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = id_remainder("doc_id", 10).eqNullSafe(0)
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
