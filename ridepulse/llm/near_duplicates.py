"""Groups near-duplicate documents by an exact Jaccard join on word n-grams.

Documents with equal n-gram sets are one class and take part once. In a global order of n-grams, with
those of many documents last, two sets as similar as asked for must share some of their first few.
Two that do are candidates if parity bits of both sets, whose differences never outnumber the sets' own,
allow the similarity. Candidates form small clusters, and in each cluster whole sets are joined with a
prefix tree. Clusters too large for one task
are cut into blocks. Each block is first joined with the cluster's smallest document; what links to it, as
most copies of one text do, is linked for good. Only the other documents meet all blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.components import connected_components
from ridepulse.llm.id_filter import may_be_among
from ridepulse.llm.stored import broadcast_if_small, stored
from ridepulse.llm.words import LOWER, WordRuns, map_texts, text_slices

NGRAM_WORDS = 5
#: Smallest similarity of linked documents, in hundredths.
SIMILARITY = 75

#: N-grams that stand last in the order: at most so many, the commonest ones found. Any choice gives
#: the same links; a good one keeps boilerplate from making candidates.
COMMON_NGRAMS = 100_000
#: N-grams that a task counts together, and the count at which one is reported as common.
_COUNTED, _REPORTED = 4_000_000, 4
#: Bits cut from the hashes by which documents meet. What is left takes less room; n-grams that it confuses
#: only add candidates, which are then compared by whole hashes.
_CUT_BITS = 16
#: Documents sharing an n-gram up to which all pairs among them are counted; beyond, their parity bits are compared.
PAIRED_DOCUMENTS = 40
#: 64-bit numbers of parity bits that one step compares.
_COMPARED = 1 << 20
#: Sets, and n-grams in them, that make a block. A task joins two blocks at most.
BLOCK_SETS, BLOCK_NGRAMS = 1_000, 400_000


def ngram_sets(texts: list[bytes], size: int = NGRAM_WORDS) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words none."""
    runs = WordRuns(texts, LOWER)
    text, begin = runs.windows(size)
    hashes = runs.hashes(begin, begin + size)
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    for i in np.flatnonzero((runs.counts > 0) & (runs.counts < size)):
        sets[i] = runs.hashes(runs.first[i : i + 1], runs.first[i + 1 : i + 2])
    return sets


def prefix_length(n: int, similarity: int = SIMILARITY) -> int:
    """How many first n-grams of a set of ``n`` must hold one of any similar set's."""
    return n - -(-similarity * n // 100) + 1 if n else 0


def parity_bits(grams: np.ndarray) -> np.ndarray:
    """For each of at least ``2 * len(grams)`` slots, a power of two, whether an odd number of n-grams fall there.

    Two sets differ in at least as many n-grams as their bits do. Half as many slots give the first half of
    these bits xor the second.
    """
    slots = 1 << max(7, (2 * len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def common_ngrams(docs: DataFrame, limit: int = COMMON_NGRAMS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the n-grams found in most documents, at most ``limit``, and each one's place from the commonest."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def report() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= _REPORTED
            return pa.record_batch({"ngram": keys[often].view(np.int64), "n": counts[often]})

        for _, texts in text_slices(batches):
            found = ngram_sets(texts)
            held += found
            size += sum(map(len, found))
            if size > _COUNTED:
                yield report()
                held, size = [], 0
        if held:
            yield report()

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "ngram long, n long")
    top = counted.groupBy("ngram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ngram").limit(limit)
    found = top.select("ngram").toArrow()["ngram"].to_numpy().view(np.uint64)
    place = np.argsort(found)
    return found[place], place


def set_prefixes(docs: DataFrame, common: np.ndarray, place: np.ndarray) -> DataFrame:
    """Each document's set size, two hashes that stand for its whole set, its parity bits, and its first n-grams."""

    def describe(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        sizes, keys, bits, rare, shared = [], [], [], [], []
        for grams in ngram_sets(texts):
            n = prefix_length(len(grams))
            at = np.searchsorted(common, grams)
            is_common = common[np.minimum(at, len(common) - 1)] == grams if len(common) else np.zeros(len(grams), bool)
            first = grams[~is_common][:n]
            sizes.append(len(grams))
            with np.errstate(over="ignore"):
                keys.append((int(grams.sum()), int((grams * (grams >> np.uint64(7) | np.uint64(1))).sum())) if len(grams) else (0, 0))
            rare.append((first >> np.uint64(_CUT_BITS)).view(np.int64))
            last = grams[is_common][np.argsort(-place[at[is_common]])]
            shared.append(last[: n - len(first)].view(np.int64))
            bits.append(parity_bits(grams))
        key = np.array(keys, np.uint64).view(np.int64)
        lists = pa.list_(pa.int64())
        return pa.record_batch({
            "doc_id": rows.column("doc_id"), "n": pa.array(sizes, pa.int64()), "key1": key[:, 0], "key2": key[:, 1],
            "bits": pa.array(bits, lists), "rare": pa.array(rare, lists), "shared": pa.array(shared, lists),
        })

    return map_texts(docs, describe, "doc_id long, n long, key1 long, key2 long, bits array<long>, rare array<long>, shared array<long>")


def _pairs_by_ngram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs among the rows of each n-gram; rows come sorted by n-gram and id.

    If an n-gram has more than ``PAIRED_DOCUMENTS`` rows, rows with ``na`` 0 list its documents: each is ``b``
    of such a row, or ``a`` of one with ``nb`` 1. Only the latest rows of one n-gram are kept in memory.
    """
    left = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        ngram, doc, n = (np.concatenate([a, batch.column(i).to_numpy()]) for i, a in enumerate(left))
        begins = np.flatnonzero(np.append(True, ngram[1:] != ngram[:-1]))
        place = np.arange(len(ngram)) - np.repeat(begins, np.diff(np.append(begins, len(ngram))))
        new = np.arange(len(ngram)) >= len(left[0])
        found = []
        for back in range(1, min(PAIRED_DOCUMENTS, int(place.max(initial=0))) + 1):
            later = np.flatnonzero((place >= back) & (place < PAIRED_DOCUMENTS) & new)
            found.append((ngram[later], doc[later - back], doc[later], n[later - back], n[later]))
            over = np.flatnonzero((place == PAIRED_DOCUMENTS) & new)
            found.append((ngram[over], doc[over], doc[over - back], 0 * over, 0 * over + (back == 1)))
        if found:
            full = np.flatnonzero((place > PAIRED_DOCUMENTS) & new)
            found.append((ngram[full], doc[full - 1], doc[full], 0 * full, 0 * full))
            yield pa.record_batch(dict(zip(("ngram", "a", "b", "na", "nb"), map(np.concatenate, zip(*found)))))
        keep = slice(max(begins[-1], len(ngram) - PAIRED_DOCUMENTS - 1), None) if len(ngram) else slice(0)
        left = [ngram[keep], doc[keep], n[keep]]


def _close_groups(doc: np.ndarray, n: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all documents whose bits allow similarity, directly or through others; fewer than documents."""
    rest = np.arange(len(doc))
    while len(rest) > 1:
        first, waiting, rest = rest[0], rest[:1], rest[1:]
        # Each document reached is compared with those not reached yet, so that many copies of one text take few steps.
        while len(waiting) and len(rest):
            many = 1 if len(waiting) == 1 else max(1, _COMPARED // (len(rest) * bits.shape[1]))
            now, waiting = waiting[:many], waiting[many:]
            differ = np.bitwise_count(bits[now, None] ^ bits[rest]).sum(2, dtype=np.int64)
            close = (differ * (100 + SIMILARITY) <= (n[now, None] + n[rest]) * (100 - SIMILARITY)).any(0)
            found, rest = rest[close], rest[~close]
            waiting = np.append(waiting, found)
            yield np.full(len(found), doc[first]), doc[found]


def _links_by_ngram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the documents of each n-gram and number of bits, by which the rows come sorted."""
    held: list[pa.RecordBatch] = []

    def links() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        doc, n = rows["doc_id"].to_numpy(), rows["n"].to_numpy()
        bits = pa.concat_arrays([x.flatten() for x in rows["bits"].chunks]).to_numpy().view(np.uint64).reshape(len(doc), -1)
        found = [x for x in _close_groups(doc, n, bits) if len(x[0])]
        if found:
            yield pa.record_batch(dict(zip("ab", map(np.concatenate, zip(*found)))))

    last = None
    for batch in batches:
        keys = np.stack([batch.column("ngram").to_numpy(), batch.column("size").to_numpy()], 1)
        begins = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()] if len(keys) else []
        for begin, end in zip(begins, [*begins[1:], len(keys)]):
            key = tuple(keys[begin].tolist())
            if key != last and held:
                yield from links()
                held.clear()
            last = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield from links()


def _halved(bits: Column) -> Column:
    """Parity bits for half as many slots."""
    half = (F.size(bits) / 2).cast("int")
    return F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _close_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose parity bits allow similarity."""
    pairs = stored(pairs, "pairs")
    for x in "ab":
        of = sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n{x}"), F.col("bits").alias(f"bits_{x}"))
        pairs = stored(of.join(broadcast_if_small(pairs), x), "pairs")
    # Similar sets are of such sizes that one has at most twice the other's bits; for others the sum is null.
    shorter = lambda x, y: F.when(F.size(x) > F.size(y), _halved(F.col(x))).otherwise(F.col(x))
    differ = F.zip_with(shorter("bits_a", "bits_b"), shorter("bits_b", "bits_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(differ, F.lit(0), lambda x, y: x + y)
    return pairs.where(differ * (100 + SIMILARITY) <= (F.col("na") + F.col("nb")) * (100 - SIMILARITY)).select("a", "b").distinct()


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join any two similar sets, directly or through others."""
    rare = sets.select(F.explode("rare").alias("ngram"), "doc_id", "n").repartition("ngram")
    pairs = rare.sortWithinPartitions("ngram", "doc_id").mapInArrow(_pairs_by_ngram, "ngram long, a long, b long, na long, nb long")
    pairs = stored(pairs.where("na = 0 or least(na, nb) * 100 >= greatest(na, nb) * %d" % SIMILARITY), "ngram-pairs")
    counted = pairs.where("na > 0").groupBy("a", "b", "na", "nb").count()
    # Beyond the n-grams counted here, two sets can share at most what follows the first ones of one of them.
    # Sets that share a frequent n-gram among the first ones are compared below.
    rest = F.greatest("na", "nb") * SIMILARITY / 100
    enough = (F.col("count") + rest) * (100 + SIMILARITY) >= (F.col("na") + F.col("nb")) * SIMILARITY

    members = F.explode(F.when(F.col("nb") == 1, F.array("a", "b")).otherwise(F.array("b"))).alias("doc_id")
    frequent = pairs.where("na = 0").select("ngram", members).union(sets.select(F.explode("shared").alias("ngram"), "doc_id"))
    frequent = stored(frequent, "frequent-ngrams")
    firsts = frequent.groupBy("ngram").agg(F.min("doc_id").alias("a"))
    starred = stored(frequent.join(firsts, "ngram").where("doc_id > a").select("ngram", "a", F.col("doc_id").alias("b")), "frequent-ngrams")
    close = stored(_close_pairs(counted.where(enough).select("a", "b").union(starred.select("a", "b")).distinct(), sets), "close-pairs")

    # Where all documents of an n-gram are close to its first one, they are linked already.
    apart = stored(starred.join(close, ["a", "b"], "left_anti").select("ngram").distinct(), "open-ngrams")
    # With its own bits a set meets those with as many or twice as many, with half of them those with fewer.
    levels = F.explode(F.array("bits", _halved(F.col("bits")))).alias("bits")
    rows = frequent.join(apart, "ngram", "left_semi").join(sets.select("doc_id", "n", "bits"), "doc_id")
    rows = rows.select("ngram", "doc_id", "n", levels).withColumn("size", F.size("bits"))
    rows = rows.repartition("ngram", "size").sortWithinPartitions("ngram", "size")
    return close.union(rows.mapInArrow(_links_by_ngram, "a long, b long"))


def similar_sets(sets: list[np.ndarray], similarity: int = SIMILARITY) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the indexes of all similar ones, itself included, from a walk through a prefix tree.

    Sets are written as n-grams from the commonest to the rarest, so that they share beginnings; in sorted
    order this is the tree, depth first. Going down a node adds one to the overlap of every set that
    holds its n-gram, going back up takes it away: shared beginnings are counted once. A subtree is left
    when what remains of its longest set cannot bring any other set's overlap to the similarity.
    """
    sizes = np.array([len(s) for s in sets])
    grams, found, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(grams), np.int64)
    order[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    owner = np.repeat(np.arange(len(sets)), sizes)
    rank = order[found]
    several = counts[found] > 1
    by_gram = np.lexsort((owner[several], rank[several]))
    cuts = np.flatnonzero(np.diff(rank[several][by_gram])) + 1
    holders = np.split(owner[several][by_gram], cuts)  # the n-grams held by several sets have the first ranks
    by_set = rank[several][np.lexsort((rank[several], owner[several]))]
    paths = [p.tolist() for p in np.split(by_set, np.cumsum(np.bincount(owner[several], minlength=len(sets)))[:-1])]
    overlap = np.zeros(len(sets), np.int64)
    down: list[int] = []
    for i in sorted(range(len(sets)), key=paths.__getitem__):
        path = paths[i]
        keep = 0
        for x, y in zip(down, path):
            if x != y:
                break
            keep += 1
        for gram in down[keep:]:
            overlap[holders[gram]] -= 1
        del down[keep:]
        needed = -(-similarity * (sizes[i] + sizes) // (100 + similarity))
        needed[i] = np.iinfo(np.int64).max
        for depth in range(keep, len(path)):
            if depth % 32 == 0 and (overlap + len(path) - depth < needed).all():
                break
            overlap[holders[path[depth]]] += 1
            down.append(path[depth])
        else:
            yield i, np.flatnonzero(overlap >= needed)


def _links_in_block(table: pa.Table) -> pa.Table:
    """Links that join each component of a task's documents to its smallest id. A document may stand there twice."""
    ids = table.column("doc_id").to_pylist()
    sets: list[np.ndarray] = []
    for batch in table.select(["text"]).to_batches():
        for _, texts in text_slices([batch]):
            sets += ngram_sets(texts)
    order = sorted(range(len(ids)), key=ids.__getitem__)
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    root = list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def link(i: int, j: int) -> None:
        i, j = top(i), top(j)
        root[max(i, j)] = min(i, j)

    for i in range(1, len(ids)):
        if ids[i] == ids[i - 1]:
            link(i, i - 1)
    for i, similar in similar_sets(sets) if any(map(len, sets)) else ():
        for j in similar.tolist():
            link(i, j)
    linked = sorted({(ids[top(i)], x) for i, x in enumerate(ids) if ids[top(i)] != x})
    return pa.table({"a": pa.array([a for a, _ in linked], pa.int64()), "b": pa.array([b for _, b in linked], pa.int64())})


def _joined(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Links among the documents that ``places`` (``id``, ``component``, ``i``, ``j``) brings together."""
    members = docs.where(may_be_among(places.select("id"))(F.col("doc_id")))
    texts = members.select("doc_id", F.col("text").cast("binary").alias("text")).join(broadcast_if_small(places), F.col("doc_id") == F.col("id")).drop("id")
    return texts.groupBy("component", "i", "j").applyInArrow(_links_in_block, "a long, b long")


def _blocks(condition: Column) -> Column:
    """How many blocks the rows of a group that meet ``condition`` need."""
    rows = F.when(condition, F.col("n"))
    return F.ceil(F.greatest(F.count(rows) / BLOCK_SETS, F.coalesce(F.sum(rows), F.lit(0)) / BLOCK_NGRAMS)).cast("int")


def exact_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar documents of each cluster (``id``, ``component``, ``n``).

    ``component`` is the cluster's smallest id, and ``n`` the size of a document's set.
    """
    clusters = stored(clusters.join(clusters.groupBy("component").agg(_blocks(F.lit(True)).alias("blocks")), "component"), "clusters")
    large = clusters.where("blocks > 1")
    own = clusters.select("id", "component", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("i"))
    firsts = large.where("id = component").select("id", "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"))
    first_places = stored(own.union(firsts).distinct().withColumn("j", F.col("i")), "block-places")
    links = stored(_joined(docs, first_places), "block-links")

    # Documents linked to the first one need not meet each other again. The rest stand in the first blocks.
    to_first = links.join(large.where("id = component").select(F.col("id").alias("a")), "a").select(F.col("b").alias("id")).distinct()
    rest = large.join(to_first.withColumn("linked", F.lit(True)), "id", "left").withColumn("rest", F.col("linked").isNull() & F.expr("id > component"))
    sizes = rest.groupBy("component").agg(_blocks(F.col("rest")).alias("resting"), _blocks(~F.col("rest")).alias("others"))
    placed = rest.drop("blocks").join(sizes.where("resting > 0"), "component")
    block = F.when(F.col("rest"), F.pmod(F.xxhash64("id", F.lit(1)), "resting")).otherwise(F.col("resting") + F.pmod(F.xxhash64("id", F.lit(1)), "others"))
    met = F.when(F.col("rest"), F.col("resting") + F.col("others")).otherwise(F.col("resting"))
    placed = placed.select("id", "component", block.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
    placed = stored(placed.select("id", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")), "block-pairs")
    return links if placed.isEmpty() else links.union(_joined(docs, placed))


def _without_copies(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``sets`` but those whose class has a smaller id. Only rows that may be copies are shuffled."""
    key = ["key1", "key2", "n"]
    copies = stored(sets.select("doc_id", *key).join(classes.where("rows > 1"), key).where("doc_id > first").select("doc_id", *key), "ngram-copies")
    copied = may_be_among(copies.select("doc_id"))(F.col("doc_id"))
    return sets.where(~copied).union(sets.where(copied).join(broadcast_if_small(copies), ["doc_id", *key], "left_anti").select(sets.columns))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents link when their sets' intersection is at least 75 hundredths of their union.
    ``component_id`` is the smallest id that links reach, the row's own included. Texts that are null or
    have no words link with nothing. Rows that share an id count as linked. A row
    without an id belongs to the group of a text with equal n-grams, or to none (null).
    """
    sets = stored(set_prefixes(docs, *common_ngrams(docs)), "ngram-sets")
    classes = stored(sets.where("n > 0 and doc_id is not null").groupBy("key1", "key2", "n").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")), "ngram-classes")
    clusters = connected_components(candidate_links(_without_copies(sets.where("doc_id is not null"), classes)))
    sizes = sets.groupBy(F.col("doc_id").alias("id")).agg(F.max("n").alias("n"))
    found = connected_components(exact_links(docs, clusters.join(sizes, "id")))
    of_class = classes.join(found, classes["first"] == found["id"], "left").select(
        "key1", "key2", "n", F.coalesce("component", "first").alias("component")
    )
    return sets.select("doc_id", "n", "key1", "key2").join(of_class, ["key1", "key2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
