"""Nearest vectors by inner product: a neighbour graph built by NN-descent, searched greedily.

Each distinct vector is a node. Every round joins a node's neighbours with their neighbours and keeps the
nearest; a neighbour's neighbour is likely near. Links also count backwards, so each round groups them by the
node they point to. Vectors and lists of neighbours lie in sorted arrays in the folder that all machines share.
Tasks map them into memory, so a round shuffles links and no vectors, and an executor lost costs its tasks only.

Copies of a vector share one node, which remembers as many of them, smallest ids first, as an answer can hold.
"""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.llm.hash_arrays import MappedArrays, new_folder, write_shard
from ridepulse.llm.stored import stored

NEIGHBOURS = 20
#: Links that a node keeps to its nearest, and slots for these and for links from other nodes.
LINKS, SLOTS = 24, 48
#: Nodes that a search keeps in view; it ends when it has followed the links of all of them.
BEAM = 256
#: Rounds go on until fewer than this share of links are new.
SETTLED = 0.1
SHARD_ROWS = 20_000
#: Tasks of a round for each shard.
_PARTS = 8
#: A node's number is its shard's number, then its row there in this many bits.
_ROW_BITS = 24
_ROW = (1 << _ROW_BITS) - 1
_LINKS_SCHEMA = "shard long, node array<long>, other array<long>, place array<long>, fresh long"
_FOUND_SCHEMA = "query_id long, rank int, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class NodeArrays:
    """Arrays with a row for each node, mapped shard by shard."""

    def __init__(self, folder: str):
        self.arrays = MappedArrays(folder)

    def shard(self, shard: int, name: str) -> np.ndarray:
        return self.arrays.of(f"{shard}-{name}")

    def rows(self, nodes: np.ndarray, name: str) -> np.ndarray:
        """Rows of ``nodes``, which are in ascending order."""
        parts = np.split(nodes, np.flatnonzero(np.diff(nodes >> _ROW_BITS)) + 1)
        return np.concatenate([self.shard(int(p[0]) >> _ROW_BITS, name)[p & _ROW] for p in parts])


class Graph(NamedTuple):
    """Folders of the nodes and of their lists, and the number of shards."""

    nodes: str
    lists: str
    shards: int


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _store_nodes(vectors: DataFrame, k: int, shard_rows: int) -> tuple[str, int]:
    """Writes vectors and ids of all nodes; returns the folder and the number of shards."""
    spark = vectors.sparkSession
    copies = vectors.groupBy("embedding", "vec_id").agg(F.count("*").alias("times"))
    order = Window.partitionBy("embedding").orderBy("vec_id")
    first = copies.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1)
    first = stored(first.select("vec_id", "embedding", F.least("times", F.lit(k)).alias("times"), F.xxhash64("embedding").alias("key")), "vectors")
    shards = 1 + first.count() // shard_rows
    folder = new_folder(spark, "vector-nodes")

    def write(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("vec_id", "ascending")])
        x, keys = _matrix(rows["embedding"]), rows["key"].to_numpy()
        begin = np.flatnonzero(np.append(True, (x[1:] != x[:-1]).any(axis=1)))
        write_shard(folder, key[0].as_py(), {
            "vector": x[begin], "key": keys[begin], "copies": np.column_stack([begin, np.append(begin[1:], len(x))]),
            "id": rows["vec_id"].to_numpy(), "times": rows["times"].to_numpy(),
        })
        return pa.table({"nodes": [len(begin)]})

    first.groupBy(F.pmod("key", F.lit(shards)).alias("shard")).applyInArrow(write, "nodes long").agg(F.sum("nodes")).first()
    return folder, shards


def _random_links(nodes: NodeArrays, own: np.ndarray, shards: int) -> np.ndarray:
    """Links from each of ``own`` to random nodes of at most 32 shards."""
    rng = np.random.default_rng(int(own[0]))
    chosen = rng.integers(0, shards, 32)
    sizes = np.array([len(nodes.shard(int(s), "key")) for s in chosen])
    at = rng.integers(0, len(chosen), (len(own), LINKS))
    return chosen[at] << _ROW_BITS | (rng.random(at.shape) * sizes[at]).astype(np.int64)


def _nearer_links(nodes: NodeArrays, lists: NodeArrays, own: np.ndarray) -> tuple[np.ndarray, int]:
    """The nearest among neighbours and their neighbours for each of ``own`` (-1: none), and how many are new."""
    links, fresh = np.full((len(own), LINKS), -1), 0
    for i, (node, x, near) in enumerate(zip(own, nodes.rows(own, "vector"), lists.rows(own, "links"))):
        near = np.unique(near[near >= 0])
        reached = np.unique(np.append(lists.rows(near, "links"), near))
        reached = reached[(reached >= 0) & (reached != node)]
        if not len(reached):
            continue
        scores = nodes.rows(reached, "vector") @ x
        best = np.argpartition(-scores, LINKS)[:LINKS] if len(reached) > LINKS else np.arange(len(reached))
        best = reached[best[np.argsort(-scores[best])]]
        links[i, : len(best)] = best
        fresh += len(np.setdiff1d(best, near, assume_unique=True))
    return links, fresh


def _by_shard(own: np.ndarray, links: np.ndarray, fresh: int) -> pa.RecordBatch:
    """Links both ways, those backwards placed last, in one row for each shard that takes some.

    The shard of ``own`` gets a row even without links.
    """
    at, place = np.nonzero(links >= 0)
    if not len(at):
        none = pa.array([[]], pa.list_(pa.int64()))
        return pa.record_batch({"shard": own[:1] >> _ROW_BITS, "node": none, "other": none, "place": none, "fresh": [0]})
    node, other = own[at], links[at, place]
    back = np.lexsort((place, other))
    to = other[back]
    back = back[np.arange(len(to)) - np.searchsorted(to, to) < SLOTS]
    node, other, place = np.append(node, other[back]), np.append(other, node[back]), np.append(place, place[back] + LINKS)
    order = np.argsort(node >> _ROW_BITS, kind="stable")
    shards, begin = np.unique(node[order] >> _ROW_BITS, return_index=True)
    cut = lambda x: pa.array(np.split(x[order], begin[1:]), pa.list_(pa.int64()))
    counted = np.zeros(len(shards), np.int64)
    counted[:1] = fresh
    return pa.record_batch({"shard": shards, "node": cut(node), "other": cut(other), "place": cut(place), "fresh": counted})


def _descend(spark: SparkSession, nodes_folder: str, shards: int, lists_folder: str | None) -> tuple[str, float]:
    """One round, from random links if there are none; returns the new lists' folder and the share of new links."""
    folder = new_folder(spark, "vector-links")

    def improve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, lists = NodeArrays(nodes_folder), NodeArrays(lists_folder or "")
        for part in (p for batch in batches for p in batch.column("id").to_pylist()):
            shard, part = divmod(part, _PARTS)
            size = len(nodes.shard(shard, "key"))
            own = np.arange(size * part // _PARTS, size * (part + 1) // _PARTS) + (shard << _ROW_BITS)
            if len(own):
                found = _nearer_links(nodes, lists, own) if lists_folder else (_random_links(nodes, own, shards), 0)
                yield _by_shard(own, *found)

    def write(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        node, other, place = (rows[c].combine_chunks().flatten().to_numpy() for c in ("node", "other", "place"))
        order = np.lexsort((other, place, node))
        node, other = node[order], other[order]
        slot = np.arange(len(node)) - np.searchsorted(node, node)
        held = slot < SLOTS
        links = np.full((len(NodeArrays(nodes_folder).shard(shard, "key")), SLOTS), -1)
        links[node[held] & _ROW, slot[held]] = other[held]
        write_shard(folder, shard, {"links": links})
        return pa.table({"fresh": [sum(rows["fresh"].to_pylist())], "links": [len(links) * LINKS]})

    parts = spark.range(0, shards * _PARTS, 1, shards * _PARTS)
    written = parts.mapInArrow(improve, _LINKS_SCHEMA).groupBy("shard").applyInArrow(write, "fresh long, links long")
    fresh, links = written.agg(F.sum("fresh"), F.sum("links")).first()
    return folder, fresh / links


def build_graph(vectors: DataFrame, k: int = NEIGHBOURS, shard_rows: int = SHARD_ROWS) -> Graph:
    """The neighbour graph of usable ``vectors`` (``vec_id``, ``embedding``), all of one length and at least one."""
    spark = vectors.sparkSession
    nodes, shards = _store_nodes(vectors, k, shard_rows)
    lists, _ = _descend(spark, nodes, shards, None)
    fresh = 1.0
    while fresh > SETTLED:
        before = lists
        lists, fresh = _descend(spark, nodes, shards, before)
        shutil.rmtree(before)  # the round before wrote it, and nothing reads it again
    return Graph(nodes, lists, shards)


def _follow_links(nodes: NodeArrays, lists: NodeArrays, x: np.ndarray, start: int) -> np.ndarray:
    """Nodes nearest to ``x``: follows the links of the nearest nodes met until none of them leads nearer."""
    best, followed = np.array([start]), np.zeros(1, bool)
    scores = nodes.rows(best, "vector") @ x
    while not followed.all():
        reached = np.unique(lists.rows(np.sort(best[~followed]), "links"))
        reached = np.setdiff1d(reached[reached >= 0], best, assume_unique=True)
        followed[:] = True
        if len(reached):
            best, followed = np.append(best, reached), np.append(followed, np.zeros(len(reached), bool))
            scores = np.append(scores, nodes.rows(reached, "vector") @ x)
            if len(best) > BEAM:
                kept = np.argpartition(-scores, BEAM)[:BEAM]
                best, followed, scores = best[kept], followed[kept], scores[kept]
    return np.sort(best)


def search(queries: DataFrame, graph: Graph, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest found for each of ``queries``, without rows of its own id; equal scores go by id.

    A search starts at the query's own node, or for a vector without one at the node whose hash is next.
    Scores are summed in double precision and in one order, so equal vectors get equal scores.
    """

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, lists = NodeArrays(graph.nodes), NodeArrays(graph.lists)
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for query, x, key in zip(rows["vec_id"].to_pylist(), _matrix(rows["embedding"]), rows["key"].to_pylist()):
                keys = nodes.shard(key % graph.shards, "key")
                start = min(int(np.searchsorted(keys, key)), len(keys) - 1)
                near = _follow_links(nodes, lists, x, (key % graph.shards) << _ROW_BITS | start)
                scores = (nodes.rows(near, "vector").astype(np.float64) * x.astype(np.float64)).sum(axis=1)
                ids, of = [], []
                for node, score, (begin, end) in zip(near.tolist(), scores, nodes.rows(near, "copies").tolist()):
                    times = nodes.shard(node >> _ROW_BITS, "times")[begin:end]
                    ids.append(np.repeat(nodes.shard(node >> _ROW_BITS, "id")[begin:end], times))
                    of.append(np.full(len(ids[-1]), score))
                ids, of = np.concatenate(ids), np.concatenate(of)
                ids, of = ids[ids != query], of[ids != query]
                order = np.lexsort((ids, -of))[:k]
                yield pa.record_batch({
                    "query_id": np.full(len(order), query), "rank": np.arange(1, len(order) + 1, dtype=np.int32),
                    "vec_id": ids[order], "score": of[order],
                })

    return queries.select("vec_id", "embedding", F.xxhash64("embedding").alias("key")).mapInArrow(answer, _FOUND_SCHEMA)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` found to have the largest inner product with each of ``queries``.

    Both have ``vec_id`` and ``embedding``. A query meets only vectors of its own length and none with
    its own id; rows that repeat are found as often as they stand there. Of queries that share an id, the
    smallest vector is asked. Rows without an id and unusable vectors take no part.
    """
    def kept(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")

    vectors, queries = kept(vectors), kept(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    found = vectors.sparkSession.createDataFrame([], _FOUND_SCHEMA)
    for (length,) in vectors.select(F.size("embedding")).distinct().collect():
        same = F.size("embedding") == length
        found = found.union(search(queries.where(same), build_graph(vectors.where(same), k, shard_rows), k))
    return found


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth id among all ``embeddings``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
