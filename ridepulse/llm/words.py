"""Words of texts as bytes, and hashes of runs of consecutive words, a batch at a time.

Two ways to cut a text into words are in use. ``PLAIN`` keeps every character and splits at
ASCII white space. ``ALNUM`` also lower-cases A-Z and treats every ASCII character but digits
and letters as a separator; characters beyond ASCII belong to words. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPPER = bytes(range(65, 91))
PLAIN: bytes | None = None
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
ALNUM = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in LOWER
)

#: Bytes of text that one step handles at once; a longer text makes a step of its own.
STEP_BYTES = 1 << 19


def text_slices(batches: Iterable[pa.RecordBatch], step: int = STEP_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts Arrow batches into slices of about ``step`` bytes and gives each with its texts (null: empty).

    Only one slice's texts are copied at a time.
    """
    for batch in batches:
        start = size = 0
        cuts = []
        for i, length in enumerate(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()):
            if size and size + length > step:
                cuts.append(i)
                size = 0
            size += length
        for end in [*cuts, batch.num_rows]:
            if end > start:
                rows = batch.slice(start, end - start)
                yield rows, [x or b"" for x in rows.column("text").to_pylist()]
            start = end


def map_texts(docs: DataFrame, per_slice: Callable[[pa.RecordBatch, list[bytes]], pa.RecordBatch | None], schema: str, step: int = STEP_BYTES, whole_rows: bool = False) -> DataFrame:
    """Applies ``per_slice`` to slices of (``doc_id``, ``text`` as UTF-8 bytes); other columns are not read.

    With ``whole_rows``, ``per_slice`` must return a row for each it gets; a column ``row`` then holds
    that row of ``docs`` with all its columns. Only ids and texts leave Spark's memory for this.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, step):
            out = per_slice(rows, texts)
            if out is not None and out.num_rows:
                yield out

    def beside(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for doc_id, text in batches:
            rows = pa.record_batch({"doc_id": doc_id, "text": text})
            found = [per_slice(*x) for x in text_slices([rows], step)] or [per_slice(rows, [])]
            yield pa.concat_arrays([x.to_struct_array() for x in found])

    if not whole_rows:
        return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
    # Marked so that a filter on what is found doesn't make Spark compute it twice.
    found = F.arrow_udf(beside, T.StructType.fromDDL(schema)).asNondeterministic()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.withColumn("found", found("row.doc_id", F.col("row.text").cast("binary"))).select("found.*", "row")


_FACTORS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly; different numbers stay different."""
    for factor in _FACTORS:
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def unmixed(x: np.ndarray) -> np.ndarray:
    """The numbers that ``mixed`` turned into ``x``."""
    for factor in reversed(_FACTORS):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(pow(factor, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        n = max(n, STEP_BYTES + (STEP_BYTES >> 2))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class WordRuns:
    """The words of several texts in one buffer, with 64-bit hashes of any run of whole words.

    ``first[i]`` is the index of text ``i``'s first word in the buffer; ``first[-1]`` counts all words.
    """

    def __init__(self, texts: list[bytes], table: bytes | None):
        words = [(x.translate(table) if table else x).split() for x in texts]
        self.words = words
        self.counts = np.fromiter(map(len, words), np.int64, len(words))
        self.first = np.concatenate(([0], np.cumsum(self.counts)))
        joined = b" ".join(b" ".join(w) for w in words if w) + b" "
        data = np.frombuffer(joined, np.uint8)
        if self.first[-1]:
            self.starts = np.concatenate(([0], np.flatnonzero(data == 32) + 1))
        else:
            self.starts = np.zeros(1, np.int64)
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
        self._at = sums[self.starts]
        self._down = down[self.starts]

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the runs from word ``begin`` up to word ``end`` (not included)."""
        return mixed((self._at[end] - self._at[begin]) * self._down[begin])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(text index, first word) of every run of ``size`` words that lies within one text."""
        n = np.maximum(self.counts - size + 1, 0)
        text = np.repeat(np.arange(len(n)), n)
        ahead = np.concatenate(([0], np.cumsum(n)))[:-1]
        return text, np.arange(n.sum()) - ahead[text] + self.first[:-1][text]
