"""Language of texts from piece probabilities, summed over all ways to cut a word into pieces.

Each language is a unigram model over the pieces of one fixed public vocabulary. A word's probability
is the sum over every segmentation of the product of its pieces' probabilities, which a forward
pass gives without listing them; expectation maximisation fits the piece probabilities the same way.
The passes run on arrays of distinct words, for all languages at once.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.labelled import id_remainder
from ridepulse.llm.words import ALNUM, STEP_BYTES, map_texts

UNDETERMINED = "und"
#: A word of more bytes is scored as runs of this many.
RUN_BYTES = 24
#: Bytes of text of each language that training uses, about, and the most languages: the commonest ones.
BYTES_PER_LANGUAGE, LANGUAGES = 2_500_000, 200
#: Runs are padded to one of these lengths, so that few passes cover all of them.
_PADDED = (5, 7, 9, 11, 13, 16, 20, RUN_BYTES)
#: Words kept, and new words scored together.
_KNOWN_WORDS, _LOT = 200_000, 10_000
_LETTER = re.compile(rb"[A-Za-z]")


def vocabulary_pieces(model_file: str) -> list[bytes]:
    """Pieces of a SentencePiece model as lower-case bytes with a space for a word's start, and all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {bytes([b]) for b in range(1, 256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if piece == piece.lower():
                pieces.add(piece)
    return sorted(pieces)


#: Makes a piece's key: a polynomial of its bytes, so that a longer piece's key follows from its beginning's.
_KEY_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _longer(keys: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return (keys + byte + np.uint64(1)) * _KEY_FACTOR


class PieceTable:
    """Finds pieces and their beginnings by 64-bit keys; keys that share a slot move on to a further level."""

    BITS = 19

    def __init__(self, pieces: list[bytes]):
        ids = {p[:n]: 0 for p in pieces for n in range(1, len(p) + 1)} | {p: i for i, p in enumerate(pieces, 1)}
        keys, known = np.zeros(len(ids), np.uint64), {b"": np.zeros(1, np.uint64)}
        for i, piece in enumerate(sorted(ids)):
            known[piece] = _longer(known[piece[:-1]], np.array([piece[-1]], np.uint64))
            keys[i] = known[piece][0]
        of = np.array([ids[p] for p in sorted(ids)], np.int32)
        left = np.arange(len(keys))
        self.levels = []
        while len(left):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.levels) * 0x632BE59BD9B4E019 & (1 << 64) - 1)
            slot = (keys[left] * factor) >> np.uint64(64 - self.BITS)
            _, first = np.unique(slot, return_index=True)
            held, found = np.zeros(1 << self.BITS, np.uint64), np.full(1 << self.BITS, -1, np.int32)
            held[slot[first]], found[slot[first]] = keys[left[first]], of[left[first]]
            self.levels.append((factor, held, found))
            left = np.delete(left, first)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key's piece from 1; 0 for what only begins one, -1 if there is neither."""
        result = np.full(len(keys), -1, np.int32)
        for factor, held, found in self.levels:
            slot = (keys * factor) >> np.uint64(64 - self.BITS)
            result = np.where(held[slot] == keys, found[slot], result)
        return result


class LanguageModel(NamedTuple):
    languages: list[str]
    pieces: list[bytes]
    #: One row for each piece after a first row of zeros, one column for each language.
    probabilities: np.ndarray


def _runs(word: bytes) -> list[bytes]:
    word = b" " + word
    return [word[i : i + RUN_BYTES] for i in range(0, len(word), RUN_BYTES)]


def _padded(run: bytes) -> int:
    return next(n for n in _PADDED if len(run) <= n)


def _spans(runs: list[bytes], size: int, table: PieceTable) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """Which runs, of at most ``size`` bytes, have a piece at each (begin, end), and the pieces."""
    data = np.array(runs, f"S{size}").view(np.uint8).reshape(len(runs), size).T.astype(np.uint64)
    lengths = np.fromiter(map(len, runs), np.int64, len(runs))
    spans = {}
    for begin in range(size):
        rows, end = np.flatnonzero(lengths > begin), begin
        keys = np.zeros(len(rows), np.uint64)
        while len(rows):
            keys = _longer(keys, data[end, rows])
            end += 1
            piece = table.find(keys)
            whole = piece > 0
            if whole.any():
                spans[begin, end] = rows[whole], piece[whole]
            # Only what begins a longer piece, within its run, goes on.
            on = (piece >= 0) & (lengths[rows] > end)
            rows, keys = rows[on], keys[on]
    return spans


def _forward(spans: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]], p: np.ndarray, count: int, size: int) -> np.ndarray:
    """Probability of each run's first i bytes, summed over segmentations."""
    reach = np.zeros((size + 1, count, p.shape[1]))
    reach[0] = 1
    for (begin, end), (rows, piece) in sorted(spans.items(), key=lambda x: x[0][1]):
        reach[end, rows] += reach[begin, rows] * p[piece]
    return reach


def word_log_probabilities(words: list[bytes], table: PieceTable, p: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability in each language."""
    out = np.zeros((len(words), p.shape[1]))
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    below = 0
    for size in _PADDED:
        chosen = np.flatnonzero((sizes > below) & (sizes <= size))
        below = size
        if len(chosen):
            runs = [b" " + words[i] for i in chosen]
            reach = _forward(_spans(runs, size, table), p, len(runs), size)
            out[chosen] = np.log(reach[sizes[chosen], np.arange(len(runs))] + 1e-300)
    for i in np.flatnonzero(sizes > RUN_BYTES):
        for run in _runs(words[i]):
            reach = _forward(_spans([run], len(run), table), p, 1, len(run))
            out[i] += np.log(reach[-1, 0] + 1e-300)
    return out


def fit_languages(texts: Iterable[tuple[str, bytes]], pieces: list[bytes], rounds: int = 3) -> LanguageModel:
    """Piece probabilities of each language among ``texts`` (language, text) by expectation maximisation."""
    counts: dict[str, Counter] = {}
    for language, text in texts:
        counts.setdefault(language, Counter()).update(run for w in text.translate(ALNUM).split() for run in _runs(w))
    languages = sorted(counts)
    table = PieceTable(pieces)
    by_size: dict[int, list[bytes]] = {}
    for run in set().union(*counts.values()):
        by_size.setdefault(_padded(run), []).append(run)
    groups = [
        (size, np.array(list(map(len, runs))), _spans(runs, size, table), np.array([[counts[x][run] for x in languages] for run in runs], float))
        for size, runs in by_size.items()
    ]
    shape = (len(pieces) + 1, len(languages))
    p = np.full(shape, 1 / len(pieces))
    p[0] = 0
    for _ in range(rounds if languages else 0):
        expected = np.full(shape, 0.05)
        for size, ends, spans, weight in groups:
            row = np.arange(len(ends))
            before = _forward(spans, p, len(ends), size)
            share = weight / (before[ends, row] + 1e-300)
            after = np.zeros_like(before)
            after[ends, row] = 1
            for (begin, end), (rows, piece) in sorted(spans.items(), key=lambda x: -x[0][0]):
                following = p[piece] * after[end, rows]
                after[begin, rows] += following
                used = before[begin, rows] * following * share[rows]
                for k in range(len(languages)):
                    expected[:, k] += np.bincount(piece, used[:, k], len(expected))
        expected[0] = 0
        p = expected / expected.sum(0)
    return LanguageModel(languages, pieces, p)


class LanguageScorer:
    """Scores texts with one model, keeping the log probabilities of words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = PieceTable(model.pieces)
        self.known: dict[bytes, int] = {}
        self.logs = np.zeros((_KNOWN_WORDS, len(model.languages)))

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each language for each text, all languages being equally likely before."""
        words = [x.translate(ALNUM).split() for x in texts]
        new = list(set().union(*words).difference(self.known))
        if len(self.known) + len(new) > _KNOWN_WORDS:
            self.known = {}
            new = list(set().union(*words))
            self.logs = np.zeros((max(_KNOWN_WORDS, len(new)), len(self.model.languages)))
        begin, end = len(self.known), len(self.known) + len(new)
        self.known.update(zip(new, range(begin, end)))
        for start in range(0, len(new), _LOT):
            lot = word_log_probabilities(new[start : start + _LOT], self.table, self.model.probabilities)
            self.logs[begin + start : begin + start + len(lot)] = lot
        total = np.array([self.logs[list(map(self.known.__getitem__, w))].sum(0) for w in words])
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def has_letter(text: bytes) -> bool:
    return bool(_LETTER.search(text)) or any(map(str.isalpha, text.decode(errors="replace")))


def language_sample(docs: DataFrame, size: int = BYTES_PER_LANGUAGE, languages: int = LANGUAGES) -> DataFrame:
    """About ``size`` bytes of whole texts of each of the commonest ``languages``, chosen by a hash of ``doc_id``.

    A language with less text gives all of it.
    """
    known = docs.where("lang is not null and text is not null")
    found = known.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")).orderBy(F.desc("bytes"), "lang").limit(languages)
    share = found.select("lang", (size / F.greatest("bytes", F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    return known.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", F.col("text").cast("binary").alias("text"))


def train_languages(docs: DataFrame, vocabulary_file: str) -> LanguageModel:
    """Learns from the ``text`` and ``lang`` of ``docs``; rows lacking either are passed over."""
    rows = language_sample(docs).toArrow()
    return fit_languages(zip(rows["lang"].to_pylist(), rows["text"].to_pylist()), vocabulary_pieces(vocabulary_file))


def predict_languages(docs: DataFrame, model: LanguageModel, whole_rows: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every row of ``docs``, and on request the ``row``.

    A text that is null or has no letter gets ``und`` and score 0, as does every text if the model
    has no language. Equal probabilities go to the alphabetically first language.
    """
    scorer: list[LanguageScorer] = []

    def predict(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        if not scorer:
            scorer.append(LanguageScorer(model))
        readable = np.array([bool(model.languages) and has_letter(x) for x in texts])
        best, score = np.zeros(len(texts), int), np.zeros(len(texts))
        if readable.any():
            found = scorer[0].posteriors([x for x, ok in zip(texts, readable) if ok])
            best[readable], score[readable] = found.argmax(1), found.max(1)
        names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, readable)]
        return pa.record_batch({"doc_id": rows.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": score})

    return map_texts(docs, predict, "doc_id long, lang_pred string, score double", STEP_BYTES * 2, whole_rows)


def rows_with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds a letter; this needs no model."""

    def check(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch({"readable": [has_letter(x) for x in texts]})

    return map_texts(docs, check, "readable boolean", STEP_BYTES * 2, whole_rows=True).where("readable").select("row.*")


def vocabulary_path(folder: str | None = None) -> str:
    """The SentencePiece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all ``documents``, learnt from two thirds of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_languages(docs.where(id_remainder("doc_id", 3) != 1), vocabulary_path())
    found = predict_languages(docs, model)
    return found.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
