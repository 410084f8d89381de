"""Finds licence notices in texts with ordered signature rules.

A text is read as lower-case words. Rules are regular expressions tried only where their keyword
occurs. Detections lying inside one of higher priority, or inside a longer one of equal priority,
are dropped, so "apache license version 2 0" reports the version and not the bare name as well.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridepulse.llm.license_rules import Rule, license_rules
from ridepulse.llm.words import ALNUM, map_texts

#: Phrases that always count, with their labels.
BASE_PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}

#: Confidence that a detection of each priority names the text's licence.
CONFIDENCE = {1: 0.4, 2: 0.7, 3: 0.9, 4: 1.0}

SCAN_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, detections array<struct<label:string, first_word:long, n_words:long>>"
)


class Detection(NamedTuple):
    begin: int
    end: int
    priority: int
    order: int
    label: str


class LicenseScanner:
    """Applies rules to word text; compiled once per worker."""

    def __init__(self, rules: Sequence[Rule]):
        by_keyword: dict[bytes, list] = defaultdict(list)
        for order, rule in enumerate(rules):
            pattern = re.compile(b"(?<![^ ])(?:%s)(?![^ ])" % rule.pattern.encode())
            by_keyword[rule.keyword.encode()].append((order, rule, pattern))
        self.by_keyword = dict(by_keyword)

    def detections(self, text: bytes) -> list[Detection]:
        """Detections that no other one suppresses, in text order; ``text`` is words joined by spaces."""
        found = [
            Detection(m.start(), m.end(), rule.priority, order, rule.label)
            for keyword, rules in self.by_keyword.items()
            if keyword in text
            for order, rule, pattern in rules
            for m in pattern.finditer(text)
        ]
        return list(_uncontained(found))


def _uncontained(found: list[Detection]) -> Iterator[Detection]:
    """Sweeps by start, longest first. A span is inside an earlier one if it ends no later than that one;
    the furthest end so far for each priority is therefore enough to decide."""
    furthest: dict[int, int] = {}
    found.sort(key=lambda d: (d.begin, -d.end, -d.priority, d.order))
    for d in found:
        if all(end < d.end for priority, end in furthest.items() if priority >= d.priority):
            yield d
        furthest[d.priority] = max(furthest.get(d.priority, 0), d.end)


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    """Byte offsets at which whole words of ``text`` spell ``phrase``."""
    at = text.find(phrase)
    while at >= 0:
        end = at + len(phrase)
        if (at == 0 or text[at - 1] == 32) and (end == len(text) or text[end] == 32):
            yield at
        at = text.find(phrase, at + 1)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with counts, labels and the detections.

    Null and empty texts give zero counts, null word positions, empty labels and score 0. Repeated
    rows are scanned each on their own. ``score`` is the confidence of the surest detection.
    """
    rules = license_rules() if rules is None else rules
    scanner: list[LicenseScanner] = []

    def scan(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        if not scanner:
            scanner.append(LicenseScanner(rules))
        out = []
        for doc_id, raw in zip(rows.column("doc_id").to_pylist(), texts):
            words = raw.translate(ALNUM).split()
            text = b" ".join(words)
            word_at = lambda offset: text.count(b" ", 0, offset)
            base = [(word_at(at), label) for phrase, label in BASE_PHRASES.items() for at in _places(text, phrase)]
            found = scanner[0].detections(text)
            base_labels = {label for _, label in base}
            starts = [start for start, _ in base]
            out.append({
                "doc_id": doc_id,
                "n_words": len(words),
                "n_base": len(base),
                "first_word": min(starts, default=None),
                "last_word": max(starts, default=None),
                "base_labels": ",".join(sorted(base_labels)),
                "labels": ",".join(sorted(base_labels | {d.label for d in found})),
                "score": max([CONFIDENCE[d.priority] for d in found] + [CONFIDENCE[2]] * bool(base), default=0.0),
                "detections": [
                    {"label": d.label, "first_word": word_at(d.begin), "n_words": text.count(b" ", d.begin, d.end) + 1}
                    for d in found
                ],
            })
        return pa.RecordBatch.from_pylist(out, schema=_ARROW)

    return map_texts(docs, scan, SCAN_SCHEMA)


_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("detections", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))),
])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence scan of the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
