"""Round trips of made-up web captures through WARC files."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridepulse.llm import archives

LONG = "<p>лист</p>" * 50_000
#: Captures with copies, empty and null payloads, odd addresses, and one repeated row.
ROWS = [
    (1, "http://a.example/1", "same"), (2, "http://a.example/2", "same"), (9, None, "same"), (3, "http://a.example/ü b\r\nX: y", ""),
    (4, "", None), (5, "http://a.example/5", LONG), (-6, "http://a.example/6", "a\r\n\r\nb"), (7, "x", "own"), (7, "x", "own"),
    (None, "n", "same"), (None, "n", "alone"), (None, "m", "alone"), (2**63 - 1, "z", "last"), (-(2**63), "z", "first"),
]


@pytest.fixture(scope="module")
def captures(spark):
    schema = "record_id long, uri string, payload string, digest string, bytes string, part string"
    return spark.createDataFrame([(*r, "a", "b", "c") for r in ROWS], schema)


def expected(rows, least_bytes=0):
    found = []
    for record_id, _, payload in rows:
        data = (payload or "").encode()
        ids = [i for i, _, p in rows if (p or "") == (payload or "") and i is not None]
        first = max(ids, default=record_id)
        revisit = record_id != first and len(data) >= least_bytes
        found.append((record_id, len(data), "revisit" if revisit else "response", first if revisit else None, None if revisit else data))
    return Counter(found)


def read(spark, folder):
    rows = archives.read_archive(spark, folder).collect()
    return Counter((r.record_id, r.payload_bytes, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in rows)


@pytest.mark.parametrize("least_bytes, range_bytes", [(0, 1 << 25), (4, 100_000), (5, 1)])
def test_round_trip(spark, captures, tmp_path, least_bytes, range_bytes):
    manifest = archives.write_archive(captures, str(tmp_path / "w"), least_bytes, 300, range_bytes)
    assert read(spark, str(tmp_path / "w")) == expected(ROWS, least_bytes)
    assert manifest.agg(F.sum("records")).first()[0] == len(ROWS)


def test_files_are_equal_however_rows_are_dealt(spark, captures, tmp_path):
    found = []
    for i, rows in enumerate([captures.coalesce(1), captures.repartition(5, "payload")]):
        folder = tmp_path / str(i)
        archives.write_archive(rows, str(folder), 0, 400, 200_000)
        found.append({f.name: hashlib.sha256(f.read_bytes()).digest() for f in folder.glob("*.gz")})
    assert found[0] == found[1] and len(found[0]) > 2
    assert not [f for f in os.listdir(folder) if f.endswith(".open")]


def test_files_the_manifest_does_not_name_are_ignored(spark, captures, tmp_path):
    archives.write_archive(captures, str(tmp_path / "w"))
    (tmp_path / "w" / "000000-00000.warc.gz.lost.open").write_bytes(b"half")
    (tmp_path / "w" / "999999-00000.warc.gz").write_bytes(b"half")
    assert read(spark, str(tmp_path / "w")) == expected(ROWS)


def test_no_captures(spark, captures, tmp_path):
    archives.write_archive(captures.limit(0), str(tmp_path / "w"))
    assert archives.read_archive(spark, str(tmp_path / "w")).count() == 0


def test_broken_payloads_are_noticed():
    record = gzip.decompress(archives.capture_record(1, "u", b"payload"))
    (fields, block), = archives.read_records(io.BytesIO(record))
    assert archives._capture(fields, block)["payload"] == b"payload"
    with pytest.raises(ValueError, match="another digest"):
        archives._capture(fields, block.replace(b"payload", b"pay1oad"))
    with pytest.raises(ValueError, match="cut short"):
        list(archives.read_records(io.BytesIO(record[:-6])))


@pytest.mark.parametrize("record_id", [None, 0, 1, -1, 2**63 - 1, -(2**63)])
def test_names_hold_ids(record_id):
    assert archives.id_in_name(archives.record_name(record_id, b"\xff" * 20)) == record_id
