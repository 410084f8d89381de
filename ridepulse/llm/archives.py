"""Writes web captures as WARC files that come out the same, byte for byte, whatever machines write them.

Captures are sorted by id and cut into ranges of about equal size. A task writes one range: each record is a gzip
member of its own, with headers and digest made anew, and a file ends once it has reached its compressed size. Files
get their final names only when complete, and count only when the manifest, written last, names them. A task
that is lost or runs twice leaves at most files that no manifest names, or replaces a file with an equal one.

Of captures with equal payloads, one keeps it; the others are revisits that name it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.stored import stored
from ridepulse.sources.storage import shared_root

#: Compressed bytes at which a file ends.
FILE_BYTES = 1 << 30
#: Payload bytes of a range, and the most ranges; beyond, ranges grow. A task writes one, a record at a time.
RANGE_BYTES, MOST_RANGES = 1 << 25, 10_000
#: Ids read to choose the ranges' limits, about so many for each range; which ones their hash decides.
_SAMPLED_IDS = 20
#: Payloads held by more than this share of captures are joined by broadcast: there are fewer than its inverse.
_COMMON_SHARE = 1 / 1000
#: Date of capture where none is known.
CAPTURED = "1970-01-01T00:00:00Z"

_READ_BYTES, _BATCH_BYTES = 1 << 20, 1 << 24
_MANIFEST = "manifest"
_FILE_SCHEMA = "file string, records long, bytes long"
_RECORD_SCHEMA = "record_id long, uri string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary, file string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_name(record_id: int | None, digest: bytes) -> str:
    """A UUID of the kind left to its user: holds a record's id and the start of its payload's digest."""
    number = (record_id or 0) % (1 << 64)
    start = int.from_bytes(digest[:7]) << 1 | (record_id is None)
    return str(uuid.UUID(int=start >> 9 << 80 | 8 << 76 | (start & 511) << 67 | (number >> 62) << 64 | 2 << 62 | number & (1 << 62) - 1))


def id_in_name(name: str) -> int | None:
    """The record id that ``record_name`` put into a name."""
    value = uuid.UUID(name).int
    if value >> 67 & 1:
        return None
    number = (value >> 64 & 3) << 62 | value & (1 << 62) - 1
    return number - (1 << 64) if number >> 63 else number


def _record(kind: str, name: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{name}>"), *fields, ("Content-Length", str(len(block)))]
    lines = "".join(f"{key}: {value}\r\n" for key, value in head)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def capture_record(record_id: int | None, uri: str | None, payload: bytes, refers_to: int | None = None, captured: str = CAPTURED) -> bytes:
    """One compressed record: a response with its payload, or a revisit of the record ``refers_to``, which holds an equal one."""
    digest = hashlib.sha1(payload).digest()
    name = record_name(record_id, digest)
    target = quote(uri, safe="!#$%&'()*+,/:;=?@[]~") if uri else f"urn:uuid:{name}"
    fields = [
        ("WARC-Date", captured), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{_base32(digest)}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<urn:uuid:{record_name(refers_to, digest)}>")]
    else:
        block += payload
    fields.append(("WARC-Block-Digest", f"sha1:{_base32(hashlib.sha1(block).digest())}"))
    return _record("response" if refers_to is None else "revisit", name, fields, block)


class ArchiveFiles:
    """Writes records to numbered files of one range, each under a temporary name until it is complete."""

    def __init__(self, folder: str, part: int, file_bytes: int):
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.part, self.file_bytes, self.number, self.out = part, file_bytes, 0, None

    def add(self, record: bytes) -> Iterator[dict]:
        """Writes a record; gives name, records and bytes of the file that it completed, if any."""
        if self.out is None:
            self.name = f"{self.part:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/{self.name}.{uuid.uuid4().hex}.open"
            self.out, self.records, self.size = self.system.open_output_stream(self.temporary, compression=None), 0, 0
            about = b"software: ridepulse\r\nformat: WARC File Format 1.1\r\n"
            name = str(uuid.uuid5(uuid.NAMESPACE_URL, self.name))
            self._write(_record("warcinfo", name, [("WARC-Date", CAPTURED), ("WARC-Filename", self.name), ("Content-Type", "application/warc-fields")], about))
        self._write(record)
        self.records += 1
        if self.size >= self.file_bytes:
            yield from self.close()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> Iterator[dict]:
        if self.out is not None:
            self.out.close()
            self.system.move(self.temporary, f"{self.folder}/{self.name}")
            yield {"file": self.name, "records": self.records, "bytes": self.size}
            self.out, self.number = None, self.number + 1


def _revisits(keys: DataFrame, n: int, least_bytes: int) -> DataFrame:
    """``record_id``, ``digest`` and ``refers_to`` of captures whose payload stands in one with a larger id."""
    equal = keys.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.count("*").alias("times"))
    equal = stored(equal.where("times > 1 and refers_to is not null"), "equal-payloads")
    common = equal.where(F.col("times") > n * _COMMON_SHARE)
    rare = keys.join(F.broadcast(common.select("digest")), "digest", "left_anti").join(equal, "digest")
    found = keys.join(F.broadcast(common), "digest").unionByName(rare)
    return found.where(~F.col("record_id").eqNullSafe(F.col("refers_to"))).select("record_id", "digest", "refers_to").distinct()


def _range_limits(keys: DataFrame, n: int, ranges: int) -> np.ndarray:
    """First ids of all ranges but the first; the same for the same captures."""
    share = int(min(1.0, _SAMPLED_IDS * ranges / max(n, 1)) * (1 << 30)) + 1
    sample = keys.where(F.pmod(F.xxhash64("record_id"), F.lit(1 << 30)) < share).where("record_id is not null")
    rows = sample.groupBy("record_id").agg(F.sum("bytes").alias("bytes")).orderBy("record_id").toPandas()
    passed = rows["bytes"].cumsum() - rows["bytes"]
    place = np.searchsorted(passed, np.arange(1, ranges) / ranges * rows["bytes"].sum())
    return np.unique(rows["record_id"].to_numpy(np.int64)[place[place < len(rows)]])


def write_archive(captures: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Writes ``captures`` (``record_id``, ``uri``, ``payload``) to WARC files in the new ``folder``; returns its manifest.

    ``folder`` must be within reach of all machines. Payloads are text or binary, null ones empty. Of equal
    payloads of at least ``least_bytes``, that with the largest id is written whole, the others as revisits.
    Rows that share the largest id are all written whole, as are equal payloads of which none has an id. Rows
    without a URI are named by their record.
    """
    rows = captures.select(F.col("record_id").cast("long"), F.col("uri").cast("string"), F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    keys = stored(rows.select("record_id", "digest", F.octet_length("payload").cast("long").alias("bytes")), "captures")
    n, size = keys.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    limits = _range_limits(keys, n, min(MOST_RANGES, 1 + size // range_bytes))
    ranges = len(limits) + 1

    @F.pandas_udf("int")
    def range_of(record_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, record_id.to_numpy(), side="right").astype(np.int32))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, note = None, (None, None, None)
        for batch in batches:
            for part, record_id, digest, refers_to, uri, payload in zip(*(c.to_pylist() for c in batch.columns)):
                if payload is None:
                    note = record_id, digest, refers_to
                    continue
                files = files or ArchiveFiles(folder, part, file_bytes)
                refers_to = note[2] if note[:2] == (record_id, digest) else None
                for done in files.add(capture_record(record_id, uri, payload, refers_to)):
                    yield pa.RecordBatch.from_pylist([done])
        if files:
            for done in files.close():
                yield pa.RecordBatch.from_pylist([done])

    # A revisit's note sorts before its capture, so no join carries payloads.
    notes = _revisits(keys, n, least_bytes).select("record_id", "digest", "refers_to", F.lit(None).cast("string").alias("uri"), F.lit(None).cast("binary").alias("payload"))
    both = notes.unionByName(rows.withColumn("refers_to", F.lit(None).cast("long")))
    spread = F.pmod(F.xxhash64("digest"), F.lit(ranges)).cast("int")
    both = both.select(F.when(F.col("record_id").isNull(), spread).otherwise(range_of(F.coalesce("record_id", F.lit(0)))).alias("part"), "record_id", "digest", "refers_to", "uri", "payload")
    ordered = both.repartitionById(ranges, F.col("part")).sortWithinPartitions("record_id", "digest", F.col("payload").isNotNull(), "uri")
    ordered.mapInArrow(write, _FILE_SCHEMA).write.parquet(f"{folder}/{_MANIFEST}")
    return captures.sparkSession.read.schema(_FILE_SCHEMA).parquet(f"{folder}/{_MANIFEST}")


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of every record in an unpacked WARC file."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        fields = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().partition(":")
            fields[key.strip().lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]) or file.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def _capture(fields: dict[str, str], block: bytes) -> dict:
    """What a response or revisit says of its capture; a payload must have the digest that its record states."""
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    whole = fields["warc-type"] == "response"
    if whole and _base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"record {fields['warc-record-id']} has a payload of another digest")
    return {
        "record_id": id_in_name(fields["warc-record-id"][1:-1]), "uri": fields["warc-target-uri"], "record_type": fields["warc-type"],
        "payload_bytes": int(head.lower().split(b"content-length:")[1].split()[0]), "payload_digest": digest,
        "refers_to": None if whole else id_in_name(fields["warc-refers-to"][1:-1]), "payload": payload if whole else None,
    }


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every capture in the files that ``folder``'s manifest names, with the ``file`` it lies in.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for revisits too; their ``payload`` is
    null, and ``refers_to`` is the id of the record that has it. Without ``payloads``, they are checked and left out.
    """
    schema = pa.schema([("record_id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("file", pa.string())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, held = [], 0
            with io.BufferedReader(system.open_input_stream(f"{path}/{name}", compression="gzip"), _READ_BYTES) as file:
                for fields, block in read_records(file):
                    if fields["warc-type"] not in ("response", "revisit"):
                        continue
                    row = _capture(fields, block) | {"file": name} | ({} if payloads else {"payload": None})
                    rows.append(row)
                    held += 1000 + len(row["payload"] or b"")
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema(_FILE_SCHEMA).parquet(f"{folder}/{_MANIFEST}").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, _RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all ``pages`` in a new folder and reads them back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = f"{shared_root(spark)}/pages-{uuid.uuid4().hex}"
    write_archive(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), folder)
    found = read_archive(spark, folder, payloads=False)
    return found.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "uri", "file")
