"""Bounded samples of labelled documents for fitting classifiers, and the split that keeps some rows out.

A document is held out by the CRC-32 of its id as text, so a row's part never depends on other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def hashed_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of ``doc_id``: the same rows on every run and machine."""
    return rows.orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(limit)
