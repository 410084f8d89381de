"""Removes passages of many words that already stand in a document with a smaller id.

Every run of ``WINDOW_WORDS`` words is a suffix cut at that depth; those with equal words are one deep
node of the suffix tree, and the node's smallest document keeps its copy. The suffixes are split by
content: each window belongs to one of its own short n-grams, its anchor, and neighbouring windows with
the same anchor form a segment. Documents that share a passage share its segments, so most windows are
settled by comparing segments. Only where an anchor has different segments, at the ends of a shared
passage, are the windows' own nodes compared. All comparisons are minima by key: one passage in every
third document is combined before it is shuffled and never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.id_filter import may_be_among
from ridepulse.llm.stored import stored
from ridepulse.llm.words import PLAIN, WordRuns, map_texts, text_slices

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
#: Bits of a window's smallest n-gram hash that give way to its position, so that the first of equals wins.
_PLACE_BITS = np.uint64(28)


def _versions(runs: WordRuns) -> np.ndarray:
    """A hash of each whole text, to tell apart texts that share an id."""
    return runs.hashes(runs.first[:-1], runs.first[1:]).view(np.int64)


def anchors(runs: WordRuns, text: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """First word of the anchor of each window (``text``, ``begin``): its n-gram with the smallest hash."""
    if not len(begin):
        return begin
    n = int(runs.first[-1]) - ANCHOR_WORDS + 1
    at = np.arange(n)
    low = (runs.hashes(at, at + ANCHOR_WORDS) >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    span, width = WINDOW_WORDS - ANCHOR_WORDS + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if span > width:
        low = np.minimum(low[: -(span - width)], low[span - width :])
    return (low[begin] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def segments(docs: DataFrame) -> DataFrame:
    """Runs of windows with one anchor: hashes of anchor and of all words covered, place and number of windows."""

    def cut(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch | None:
        runs = WordRuns(texts, PLAIN)
        text, begin = runs.windows(WINDOW_WORDS)
        if not len(begin):
            return None
        anchor = anchors(runs, text, begin)
        starts = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
        count = np.diff(np.append(starts, len(begin)))
        first, text = begin[starts], text[starts]
        return pa.record_batch({
            "anchor": runs.hashes(anchor[starts], anchor[starts] + ANCHOR_WORDS).view(np.int64),
            "segment": runs.hashes(first, first + count + WINDOW_WORDS - 1).view(np.int64),
            "doc_id": rows.column("doc_id").take(pa.array(text)),
            "version": _versions(runs)[text],
            "start": first - runs.first[text],
            "windows": count,
        })

    return map_texts(docs, cut, "anchor long, segment long, doc_id long, version long, start long, windows long")


def _spans_by_document(spans: DataFrame) -> DataFrame:
    """Spans of each document in one list; their number is bounded by the document's own words."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "words", "anchor")).alias("spans"))


def _own_spans(batch: pa.RecordBatch, runs: WordRuns) -> Iterator[tuple[int, dict]]:
    """(text index, span) of the spans that belong to the texts themselves, not to others with their id."""
    versions = _versions(runs).tolist()
    for i, spans in enumerate(batch.column("spans").to_pylist()):
        for span in spans or ():
            if span["version"] == versions[i]:
                yield i, span


def _window_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        runs = WordRuns(texts, PLAIN)
        found = [(i, s["anchor"], s["version"], s["start"], s["words"]) for i, s in _own_spans(rows, runs)]
        if found:
            text, anchor, version, start, count = np.array(found, np.int64).T
            each = np.repeat(np.arange(len(found)), count)
            start = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            begin = runs.first[text[each]] + start
            yield pa.record_batch({
                "anchor": anchor[each],
                "node": runs.hashes(begin, begin + WINDOW_WORDS).view(np.int64),
                "doc_id": rows.column("doc_id").take(pa.array(text[each])),
                "version": version[each],
                "start": start,
            })


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of words that windows repeated from smaller ids cover."""
    found = stored(segments(docs), "segments")
    distinct = stored(found.groupBy("anchor", "segment").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")), "distinct-segments")
    repeated = found.join(distinct.where("rows > 1"), ["anchor", "segment"]).where("doc_id > first").select(
        "doc_id", "version", "start", (F.col("windows") + WINDOW_WORDS - 1).alias("words"), "anchor"
    )
    unsettled = distinct.join(distinct.groupBy("anchor").count().where("count > 1"), "anchor").select(
        "anchor", "segment", F.col("first").alias("doc_id")
    )
    places = found.join(unsettled, ["anchor", "segment", "doc_id"]).withColumnRenamed("windows", "words")
    places = stored(_spans_by_document(places), "unsettled-segments")
    texts = docs.where(may_be_among(places.select("doc_id"))(F.col("doc_id")))
    texts = texts.select("doc_id", F.col("text").cast("binary").alias("text")).join(places, "doc_id")
    nodes = stored(texts.mapInArrow(_window_nodes, "anchor long, node long, doc_id long, version long, start long"), "window-nodes")
    first = nodes.groupBy("anchor", "node").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    inside = nodes.join(first, ["anchor", "node"]).where("doc_id > first").select(
        "doc_id", "version", "start", F.lit(WINDOW_WORDS).cast("long").alias("words"), "anchor"
    )
    return _spans_by_document(repeated.union(inside))


def remove_repeats(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``docs`` with its number of words, of removed words, and the words ``kept``.

    ``kept`` joins the remaining words by single spaces. Repeats within one document, and among rows
    that share an id, stay. Rows without an id or text lose nothing. ``carried`` names further columns
    of ``docs`` to pass through.
    """

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            runs = WordRuns(texts, PLAIN)
            change = np.zeros(runs.first[-1] + 1, np.int64)
            for i, span in _own_spans(rows, runs):
                change[runs.first[i] + span["start"]] += 1
                change[runs.first[i] + span["start"] + span["words"]] -= 1
            removed = np.cumsum(change) > 0
            kept, counts = [], []
            for words, begin in zip(runs.words, runs.first.tolist()):
                gone = removed[begin : begin + len(words)]
                counts.append(int(gone.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)] if counts[-1] else words))
            columns = [rows.column(c) for c in ("doc_id", *carried)]
            columns += [pa.array(runs.counts), pa.array(counts, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *carried, "n_words", "n_removed", "kept"])

    schema = T.StructType([docs.schema[c] for c in ("doc_id", *carried)])
    schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    texts = docs.select("doc_id", *carried, F.col("text").cast("binary").alias("text"))
    spans = stored(repeated_spans(docs), "repeated-spans")
    changed = F.coalesce(may_be_among(spans.select("doc_id"))(F.col("doc_id")), F.lit(False))
    others = texts.where(~changed).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    joined = texts.where(changed).join(spans, "doc_id", "left").select(others.columns)
    return joined.union(others).mapInArrow(keep, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passage removal leaves of all ``documents``: word counts and a digest of the kept words."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
