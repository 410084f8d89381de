"""Packs documents into training sequences of a fixed number of tokens, best fit first.

Documents longer than a sequence are cut; the pieces are then known by their lengths alone. The
planner fills sequences from the counts of each length, largest first, always into the fullest
sequence that still has room. Its plan is small however many pieces there are: runs of equal
sequences. Pieces are numbered within their length, and a join on length and number gives each its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.llm.stored import stored
from ridepulse.llm.tokens import WordEncoder, vocabulary_path
from ridepulse.llm.words import STEP_BYTES, map_texts

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, chunk long, place long"


class Slots(NamedTuple):
    """Places for pieces number ``first`` to ``last`` (not included) of one length.

    ``per_sequence`` of them stand side by side from ``offset`` in each sequence from ``sequence_id`` on.
    """

    length: int
    first: int
    last: int
    sequence_id: int
    offset: int
    per_sequence: int


def plan_slots(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Iterator[Slots]:
    """Best fit, longest first, over counts: ``counts[length]`` pieces of each length up to ``size``."""
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first id, how many)
    sequences = 0
    for length in sorted(counts, reverse=True):
        first, last = 0, counts[length]
        while first < last:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                fit = size // length
                needed = -(-(last - first) // fit)
                room[size] = [(sequences, needed)]
                sequences += needed
                free = size
            start, many = room[free].pop()
            if not room[free]:
                del room[free]
            fit = min(free // length, last - first)
            used = min(many, (last - first) // fit)
            if used < many:
                room.setdefault(free, []).append((start + used, many - used))
            yield Slots(length, first, first + used * fit, start, size - free, fit)
            first += used * fit
            if free > fit * length:
                room.setdefault(free - fit * length, []).append((start, used))


def token_pieces(docs: DataFrame, vocabulary_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``size`` tokens of every document, each ended by one end-of-text token.

    ``chunk`` is the task that made the piece and ``place`` its number among that task's pieces of the
    same length. A null text is empty: one piece that holds the end-of-text token alone.
    """
    encoder: list[WordEncoder] = []  # the task's own, so that an idle worker holds no words
    seen: dict[int, np.ndarray] = {}

    def cut(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        if not encoder:
            encoder.append(WordEncoder(vocabulary_file))
        chunk = TaskContext.get().partitionId()
        if chunk not in seen:
            seen.clear()
            seen[chunk] = np.zeros(size + 1, np.int64)
        out: list[list[int]] = [[] for _ in range(7)]
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder[0].encode(texts)):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at : at + 4 * size]
                length = len(part) // 4
                for column, value in zip(out, (doc_id, piece, at // 4, length, zlib.crc32(part), chunk, seen[chunk][length])):
                    column.append(value)
                seen[chunk][length] += 1
        return pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int32() if i == 1 else pa.int64()) for i, x in enumerate(out)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "chunk", "place"],
        )

    return map_texts(docs, cut, PIECE_SCHEMA, STEP_BYTES * 4)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` with ``length``, ``chunk`` and ``place``.

    (length, chunk, place) must be unique, with places from 0 without gaps. Only the counts by length,
    at most ``size`` numbers, reach the driver.
    """
    spark = pieces.sparkSession
    counts = stored(pieces.groupBy("length", "chunk").count(), "piece-counts")
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(
        list(plan_slots(totals, size)),
        "slot_length long, first long, last long, first_sequence long, first_offset long, per_sequence long",
    )
    number = F.col("base") + F.col("place")
    within = F.col("number") - F.col("first")
    return (
        pieces.join(bases, ["length", "chunk"])
        .withColumn("number", number)
        .join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(within / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + within % F.col("per_sequence") * F.col("length"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, vocabulary_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cuts and packs all ``docs``. Rows that repeat, with or without the same id, are packed one by one."""
    return pack(stored(token_pieces(docs, vocabulary_file, size), "token-pieces"), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_path())
