"""Groups vectors around centroids in whole numbers, so that every run gives the same groups.

Vectors are stored in chunks. A chunk cuts the dimensions into blocks and keeps, for each block, a dictionary of
its distinct subvectors and every vector's code in it. In each round a chunk works out the squared distance of
every distinct subvector to every centroid once; a vector's distance is the sum of those its codes name. Sums
for the next centroids come from counts of codes in the same way. Nothing is rounded, and a round shuffles a few
numbers of each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.stored import stored
from ridepulse.llm.vectors import totals, usable, whole_numbers

DIMENSIONS = 64
CENTROIDS = 8
ROUNDS = 10
#: Vectors of a chunk. Codes fit 16 bits.
CHUNK_ROWS = 1 << 15
#: Neighbouring blocks become one while its dictionary has at most this share of the chunk's vectors.
_DICTIONARY_SHARE = 1 / 8

_CHUNK_SCHEMA = "vec_id array<long>, widths array<int>, entries array<int>, subvectors binary, codes binary"
_RESULT_SCHEMA = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def subvector_blocks(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cuts the columns of ``x`` into blocks: the distinct subvectors of each, and their codes by row.

    Starts with single dimensions and joins neighbours while few distinct subvectors come of it.
    """
    blocks = []
    for column in x.T:
        values, codes = np.unique(column, return_inverse=True)
        blocks.append((values[:, None], codes))
    limit = len(x) * _DICTIONARY_SHARE
    at = 0
    while at + 1 < len(blocks):
        (left, left_codes), (right, right_codes) = blocks[at : at + 2]
        if max(len(left), len(right)) <= limit:
            both, codes = np.unique(left_codes * len(right) + right_codes, return_inverse=True)
            if len(both) <= limit:
                blocks[at : at + 2] = [(np.hstack([left[both // len(right)], right[both % len(right)]]), codes)]
                continue
        at += 1
    return blocks


def encoded(vectors: DataFrame, size: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Chunks of usable ``vectors`` (``vec_id``, ``embedding``) as dictionaries and codes."""

    def chunk(ids: list[np.ndarray], rows: list[np.ndarray]) -> pa.RecordBatch:
        blocks = subvector_blocks(np.concatenate(rows))
        ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
        return pa.record_batch({
            "vec_id": pa.array([pa.concat_arrays(ids).to_pylist()], longs),
            "widths": pa.array([[e.shape[1] for e, _ in blocks]], ints),
            "entries": pa.array([[len(e) for e, _ in blocks]], ints),
            "subvectors": pa.array([b"".join(e.tobytes() for e, _ in blocks)], pa.binary()),
            "codes": pa.array([b"".join(c.astype(np.uint16).tobytes() for _, c in blocks)], pa.binary()),
        })

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, held = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                part = batch.slice(start, chunk_rows)
                if held + part.num_rows > chunk_rows:
                    yield chunk(ids, rows)
                    ids, rows, held = [], [], 0
                ids.append(part.column("vec_id"))
                rows.append(whole_numbers(part.column("embedding"), size))
                held += part.num_rows
        if held:
            yield chunk(ids, rows)

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(encode, _CHUNK_SCHEMA)


class _Chunk:
    """One chunk's blocks, and what a round needs of them."""

    def __init__(self, row: dict):
        self.ids = row["vec_id"]
        self.blocks = []
        values, codes = np.frombuffer(row["subvectors"], np.int64), np.frombuffer(row["codes"], np.uint16)
        dimension = 0
        for i, (width, entries) in enumerate(zip(row["widths"], row["entries"])):
            own, values = values[: width * entries].reshape(entries, width), values[width * entries :]
            self.blocks.append((slice(dimension, dimension + width), own, codes[i * len(self.ids) : (i + 1) * len(self.ids)]))
            dimension += width

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, the smaller of equal ones, and its squared distance."""
        distance = np.zeros((len(self.ids), len(centroids)), np.int64)
        for dimensions, subvectors, codes in self.blocks:
            apart = subvectors[:, None, :] - centroids[None, :, dimensions]
            distance += np.einsum("ecd,ecd->ec", apart, apart)[codes]
        cluster = distance.argmin(axis=1)
        return cluster, distance[np.arange(len(distance)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Componentwise sums of the vectors of each cluster."""
        parts = []
        for _, subvectors, codes in self.blocks:
            times = np.bincount(cluster * len(subvectors) + codes, minlength=k * len(subvectors))
            parts.append(times.reshape(k, -1) @ subvectors)
        return np.hstack(parts)


def _chunks(batch: pa.RecordBatch) -> Iterator[_Chunk]:
    for i in range(batch.num_rows):
        yield _Chunk(batch.slice(i, 1).to_pylist()[0])


def first_centroids(vectors: DataFrame, size: int, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids, with the seed, have the smallest hashes; equal ids go by their components."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    chosen = vectors.where("vec_id is not null").orderBy(order, "embedding").limit(k).select("embedding").toArrow()
    return whole_numbers(chosen["embedding"], size)


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, size: int = DIMENSIONS, seed: int = 3) -> DataFrame:
    """Every usable row of ``vectors`` (``vec_id``, ``embedding``) with its cluster after ``rounds`` rounds.

    ``distance`` is the squared distance to the cluster's centroid in steps of 1/1024, ``cluster_inertia`` and
    ``inertia`` its sums over the cluster and over all; ``centroid_sha256`` names the centroid by its components.
    Vectors that are null, of another length than ``size`` or with broken components are left out. Repeated rows
    count each time. Rows without an id are grouped but start no cluster. With fewer than ``k`` vectors there are
    as many clusters as vectors; clusters left empty keep their centroid. No usable vector gives no rows.
    """
    vectors = vectors.where(usable(F.col("embedding"), size)).select("vec_id", "embedding")
    centroids = first_centroids(vectors, size, k, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    chunks, k = stored(encoded(vectors, size), "vector-chunks"), len(centroids)

    def round_sums(batch: pa.RecordBatch) -> np.ndarray:
        """Number of vectors, inertia and componentwise sums for each cluster."""
        found = np.zeros((k, 2 + size), np.int64)
        for chunk in _chunks(batch):
            cluster, distance = chunk.nearest(centroids)
            found[:, 0] += np.bincount(cluster, minlength=k)
            np.add.at(found[:, 1], cluster, distance)
            found[:, 2:] += chunk.sums(cluster, k)
        return found.ravel()

    for _ in range(rounds):
        found = np.array(totals(chunks, round_sums), object).reshape(k, 2 + size)
        moved = np.array([row[2:] // row[0] if row[0] else old for row, old in zip(found, centroids)]).astype(np.int64)
        if (moved == centroids).all():
            break  # every further round would give the same
        centroids = moved
    inertia = [int(x) for x in np.array(totals(chunks, round_sums), object).reshape(k, 2 + size)[:, 1]]
    names = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (c for batch in batches for c in _chunks(batch)):
            cluster, distance = chunk.nearest(centroids)
            yield pa.record_batch({
                "vec_id": pa.array(chunk.ids, pa.int64()), "cluster": cluster.astype(np.int32), "distance": distance,
                "cluster_inertia": np.array(inertia)[cluster], "inertia": np.full(len(cluster), sum(inertia)),
                "centroid_sha256": pa.array(names[cluster].tolist()),
            })

    return chunks.mapInArrow(assign, _RESULT_SCHEMA)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all ``embeddings``."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
