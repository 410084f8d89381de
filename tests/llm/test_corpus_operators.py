"""Corpus operators on small made-up texts, against plain versions and round trips.

Every table holds odd rows: null and empty texts, repeated rows, a null id, a very long text.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridepulse.llm import (
    components, contamination, hash_arrays, id_filter, language, language_model, licenses, near_duplicates, nearest_vectors,
    packing, quality, repeated_passages, tokens, toxicity,
)
from ridepulse.llm.stored import stored

#: Made-up words; a low vocabulary makes texts share n-grams by chance too.
WORDS = [a + b for a in ("ka", "Lo", "mi", "zé", "tu") for b in ("ra", "ne", "so", "Du", "x")]
LONG = "long text " * 20_000


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """(doc_id, text) with exact copies, near copies, and a shared passage of 80 words."""
    rng = random.Random(5)
    passage = prose(rng, 80)
    rows = []
    for i in range(40):
        words = prose(rng, rng.choice([3, 30, 120, 300]))
        if i % 5 == 0:
            words[10:10] = passage
        rows.append((i, " ".join(words)))
        near = list(words)
        near[len(near) // 2] = "other"
        rows.append((100 + i, "  ".join(near)))
        rows.append((200 + i, rows[-2][1]))
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, LONG), (304, LONG), (303, LONG), (None, "kara lone"), (305, "One")]
    rng.shuffle(rows)
    return rows


def lower(text: str) -> bytes:
    return bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())


def test_near_duplicates_equal_all_pairs(corpus, texts_table):
    sets = {}
    for i, text in corpus:
        w = lower(text).split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a is not None and b is not None and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = near_duplicates.near_duplicates(texts_table(corpus)).collect()
    assert len(found) == len(corpus)
    for r in found:
        assert r.n_shingles == len(sets[r.doc_id])
        if r.doc_id is not None:
            assert r.component_id == root[r.doc_id], r


def test_clusters_of_several_blocks_equal_all_pairs(texts_table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    monkeypatch.setattr(near_duplicates, "PAIRED_DOCUMENTS", 5)
    rng = random.Random(9)
    rows, shared = [], prose(rng, 45)
    for group in range(12):  # all hold one passage, so all are candidates of each other
        words = shared + prose(rng, 25)
        for copy in range(rng.choice([1, 4, 12])):
            changed = [w if rng.random() > 0.015 else "new" + w for w in words]
            rows.append((len(rows), " ".join(changed)))
    order = list(range(len(rows)))
    rng.shuffle(order)
    rows = [(i, text) for i, (_, text) in zip(order, rows)]
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and least[a] > least[b]:
                    least[a] = least[b]
                    changed = True
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(texts_table(rows)).collect()}
    assert found == least and len(set(least.values())) > 5


def test_a_frequent_passage_alone_makes_no_candidates(texts_table):
    rng = random.Random(3)
    passage = prose(rng, 60)  # made up, as are all texts here
    texts = [" ".join(passage + prose(rng, rng.choice([40, 70, 90]))) for _ in range(150)]
    rows = list(enumerate(texts + [texts[7] + " end", texts[8] + " end"]))
    common = near_duplicates.common_ngrams(texts_table(rows))
    links = near_duplicates.candidate_links(near_duplicates.set_prefixes(texts_table(rows), *common))
    assert {tuple(sorted(x)) for x in links.collect()} == {(7, 150), (8, 151)}


def test_parity_bits_differ_no_more_than_their_sets():
    rng = np.random.default_rng(2)
    for n in (1, 60, 64, 500):
        a = rng.integers(0, 1 << 63, n).astype(np.uint64)
        b = np.append(a[n // 10 :], rng.integers(0, 1 << 63, 5).astype(np.uint64))
        x, y = near_duplicates.parity_bits(a), near_duplicates.parity_bits(b)
        if len(y) > len(x):
            y = y[: len(x)] ^ y[len(x) :]
        assert 0 < np.bitwise_count((x ^ y).view(np.uint64)).sum() <= n // 10 + 5


@pytest.mark.parametrize("documents", [30, 41, 1000])
def test_links_of_a_shared_ngram_grow_with_its_documents(documents):
    batch = pa.record_batch({"ngram": np.full(documents, 7), "doc_id": np.arange(documents), "n": np.full(documents, 100)})
    pairs = sum(b.num_rows for b in near_duplicates._pairs_by_ngram([batch.slice(i, 100) for i in range(0, documents, 100)]))
    most = near_duplicates.PAIRED_DOCUMENTS
    assert pairs == min(documents, most) * (min(documents, most) - 1) // 2 + (documents > most) * most + max(0, documents - most - 1)


def test_prefix_tree_finds_every_similar_set():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 60, 60).astype(np.uint64)
    sets = [np.unique(np.append(rng.choice(base, rng.integers(40, 60), False), rng.integers(0, 99, 3).astype(np.uint64))) for _ in range(60)]
    sets += [np.zeros(0, np.uint64), sets[0]]
    want = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and len(a) and len(b)
            and 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))}
    got = {(i, j) for i, near in near_duplicates.similar_sets(sets) for j in near.tolist() if i != j and len(sets[i])}
    assert want and got == want


def test_repeated_passages_equal_window_by_window_removal(corpus, texts_table):
    rows = [r for r in corpus if r[0] is not None]
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        w = (text or "").split()
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    found = repeated_passages.remove_repeats(texts_table(corpus)).collect()
    assert len(found) == len(corpus)
    texts, some = dict(rows), 0
    for r in found:
        if r.doc_id is None:
            assert r.n_removed == 0
            continue
        w = (texts[r.doc_id] or "").split()
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < r.doc_id:
                gone.update(range(k, k + 50))
        some += bool(gone)
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert some > 10


def test_benchmark_windows_mark_their_words(spark, texts_table):
    item = "One two three four five six seven eight nine ten eleven"
    docs = texts_table([(1, f"zero {item.upper()}! end"), (2, "two three four five"), (3, None), (4, "x y"), (None, item), (5, LONG), (1, "else")])
    items = spark.createDataFrame([(7, item), (8, "X, y"), (9, None), (10, ""), (7, item)], "item_id long, text string")
    found = {(r.doc_id, r.n_words): r for r in contamination.contamination(docs, items).collect()}
    assert len(found) == 7
    assert (found[1, 13].n_hit, found[1, 13].n_items, found[1, 13].items_sha256) == (11, 1, hashlib.sha256(b"7").hexdigest())
    assert found[None, 11].contaminated and found[4, 2].n_hit == 2
    assert not any(found[k].contaminated for k in ((2, 4), (3, 0), (5, 40_000), (1, 1)))


def test_benchmark_windows_are_found_in_repeated_rows(spark, texts_table):
    item = "one two three four five six seven eight nine ten"
    docs = texts_table([(1, item), (1, item), (None, f"x {item}"), (None, f"x {item}"), (None, f"x {item}"), (2, "one ten"), (2, "one ten")])
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = contamination.contamination(docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_hit, r.n_items) for r in found) == [(0, 10, 1)] * 3 + [(1, 10, 1)] * 2 + [(2, 0, 0)] * 2


def test_proximity_matches_allow_another_order(spark, texts_table):
    docs = texts_table([(1, "alpha gamma beta"), (2, "alpha x x x x x beta gamma")])
    items = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    near = contamination.matches(docs, items, slack=2).where("size(found) > 0")
    assert [r.doc_id for r in near.collect()] == [1]
    assert contamination.matches(docs, items).where("size(found) > 0").count() == 0


def test_packing_gives_back_every_token(corpus, texts_table):
    encoder = tokens.WordEncoder(tokens.vocabulary_path())
    found = packing.pack_documents(texts_table(corpus), tokens.vocabulary_path()).collect()
    want = Counter()
    for i, text in corpus:
        ids = encoder.whole.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at : at + 2048], "<u4")
            want[i, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= 1 + math.ceil(1.1 * sum(ends.values()) / 2048)


def test_word_ids_equal_the_library_on_odd_texts():
    encoder = tokens.WordEncoder(tokens.vocabulary_path())
    odd = ["It's 3²½ fi ΣΑΣ İstanbul <|endoftext|>", "don't 's''t", "é é\xa0a", "\x1c a\x00b", "", "ª µ ß 中文 ☃"]
    want = [np.array(encoder.whole.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in odd]
    assert encoder.encode([x.encode() for x in odd]) == want


def test_license_rules_and_suppression(texts_table):
    docs = texts_table([
        (1, "Licensed under the Apache License, Version 2.0."), (2, "MIT-License, mit license"), (3, None), (4, "mitt license"),
        (5, "GNU General Public License, version 3"), (6, LONG),
    ])
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [d.label for d in found[1].detections] == ["apache"] and (found[1].n_base, found[1].first_word) == (1, 3)
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].labels) == (2, 0, 2, "mit")
    assert (found[3].n_words, found[3].first_word, found[3].labels, found[3].score) == (0, None, "", 0.0)
    assert found[4].labels == "" and found[6].n_words == 40_000
    assert found[5].base_labels == "gpl" and found[5].labels == "gpl,gpl-3.0"


@pytest.mark.parametrize("text, label", [
    (b"gnu general public license v3 0", "gpl-3.0"), (b"gnu lesser general public license v2 1", "lgpl-2.1"), (b"apache license v2 0", "apache-2.0"),
    (b"mozilla public license v 2 0", "mpl-2.0"), (b"unauthorized copying of this file is prohibited", "proprietary"),
    (b"spdx license identifier mit", "mit"), (b"the expat license", "mit"), (b"asl 2 0", "apache"), (b"psf license", "python"), (b"licence ouverte", "etalab"),
    (b"the software is provided as is without warranty of any kind express or implied", "mit"),
])
def test_license_names_and_passages_are_found_without_other_hints(text, label):
    assert label in {d.label for d in licenses.LicenseScanner(licenses.license_rules()).detections(text)}


def test_language_model_counts_and_sums_to_one(corpus, texts_table):
    docs = texts_table(corpus)
    model = language_model.train(docs)
    words = Counter(w for _, t in corpus for w in [*lower(t).split(), None])
    total, distinct = sum(words.values()), len(words)
    assert (model.tokens, model.distinct) == (total, distinct)
    for r in language_model.score(docs, model).where("doc_id < 300").collect():
        w = [*lower(dict(corpus)[r.doc_id]).split(), None]
        base = sum(math.log10((words[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w)
        assert (r.n_tokens, r.n_known) == (len(w), len(w)) and r.base_score == pytest.approx(base) and r.score > base
    texts = [w.encode() for w in words if False] + [w for w in words if w]
    keys = np.unique(np.append(language_model.tokens(texts)[0], language_model.END))
    after = language_model.tokens([b"long"])[0][:1]
    word, pair = model.arrays()
    _, lower_order, _, _ = word.find(keys)
    _, _, seen, left = word.find(after)
    both = language_model.pair_keys(np.repeat(after, len(keys)), keys)
    order = np.argsort(both)
    together = np.zeros(len(keys))
    (together[order],) = pair.find(both[order])
    p = (together - model.pair_discounts.of(together)) / seen + left * lower_order
    assert p.sum() + left[0] * model.unseen == pytest.approx(1, abs=1e-6)


def test_pairs_of_a_frequent_word_spread_over_shards(texts_table, monkeypatch):
    docs = texts_table([(i, " ".join(f"the w{i}x{k}" for k in range(50))) for i in range(20)])
    whole = {r.doc_id: r.score for r in language_model.score(docs, language_model.train(docs)).collect()}
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 100)
    model = language_model.train(docs)
    sizes = [len(np.load(os.path.join(model.pairs, f))) for f in os.listdir(model.pairs) if f.endswith("-key.npy")]
    assert len(sizes) > 10 and max(sizes) < sum(sizes) / 4
    assert {r.doc_id: r.score for r in language_model.score(docs, model).collect()} == pytest.approx(whole)


def test_lookups_need_few_open_files_and_all_shards(texts_table, monkeypatch):
    docs = texts_table([(i, f"one two w{i}") for i in range(30)])
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 1)
    model = language_model.train(docs)
    assert model.shards > 40  # more shards than words: some are empty
    keys = np.unique(language_model.tokens([b"one two w1 w2 absent"])[0])
    monkeypatch.setattr(hash_arrays, "OPEN_ARRAYS", 3)
    words, _ = model.arrays()
    assert sorted(words.find(keys)[0].tolist()) == [0, 1, 1, 30, 30, 30]
    assert words.arrays.of.cache_info().currsize == 3
    os.rename(model.words, model.words + "-gone")
    with pytest.raises(FileNotFoundError):
        model.arrays()[0].find(keys)


def test_arrays_stay_mapped_between_lookups(texts_table, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 1)
    model = language_model.train(texts_table([(i, f"one two w{i}") for i in range(200)]))
    keys = np.unique(language_model.tokens([" ".join(f"w{i}" for i in range(200)).encode()])[0])
    words, _ = model.arrays()
    first, again = words.find(keys), words.find(keys)
    assert all(map(np.array_equal, first, again))
    used = words.arrays.of.cache_info()
    assert used.misses == used.currsize > 256


def test_words_looked_up_together_keep_their_texts():
    texts = [b"one two " * 100_000, b"", b"two three " * 120_000, b"one"] * 2
    assert all(map(np.array_equal, language_model.tokens(texts), language_model.tokens_in_steps(texts)))


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    x[50:90] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [None] * 8), (504, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 300, 20))
    for q, ids in found.items():
        scores = (x.astype(float) * x[q].astype(float)).sum(1)
        assert ids == sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:20]


def test_nearest_vectors_found_across_shards_among_copies(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3_000, 24)).astype(np.float32)
    x[::3] = x[0]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(1, x[1].tolist())], "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0"), shard_rows=400).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == 150
    hits = 0
    for q, rows in found.groupby("query_id"):
        scores = (x.astype(float) * x[q].astype(float)).sum(1)
        assert np.allclose(rows["score"], scores[rows["vec_id"]], rtol=0, atol=1e-12)
        best = sorted((i for i in range(3_000) if i != q), key=lambda i: (-scores[i], i))[:20]
        hits += len(set(best) & set(rows["vec_id"]))
        if q % 3 == 0:
            assert rows.sort_values("rank")["vec_id"].tolist() == best
    assert hits / len(found) > 0.95


def test_single_vector_has_no_neighbours(spark):
    vectors = spark.createDataFrame([(20, [1.0, 2.0]), (20, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest(vectors, vectors).count() == 0


def _auc(scores, labels):
    ranks = np.argsort(np.argsort(scores))
    good = labels == 1
    return (ranks[good].sum() - good.sum() * (good.sum() - 1) / 2) / good.sum() / (~good).sum()


@pytest.mark.parametrize("job, label, least", [(toxicity.document_toxicity, "toxic", 0.9), (quality.document_quality, "quality", 0.95)])
def test_classifiers_rank_held_out_labels(spark, job, label, least):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", label)
    rows = job(spark, data_dir).where("held_out").join(truth, "doc_id").toPandas()
    assert _auc(rows["score"].to_numpy(), rows[label].to_numpy()) > least


def test_languages_of_held_out_texts(spark, sf001, texts_table):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).where("held_out").join(truth, "doc_id").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.95
    model = language.fit_languages([("a", b"kara kara"), ("b", b"zone zone")], language.vocabulary_pieces(language.vocabulary_path()))
    found = language.predict_languages(texts_table([(1, "kara"), (2, None), (3, "12 !"), (4, "zone" * 40), (5, "")]), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "a", 2: "und", 3: "und", 4: "b", 5: "und"}


def test_segmentations_are_summed():
    table = language.PieceTable([b" ", b"a", b"b", b"ab", b" a"])
    p = np.array([[0], [0.1], [0.2], [0.3], [0.25], [0.15]])
    (log,) = language.word_log_probabilities([b"ab"], table, p)[0]
    assert math.exp(log) == pytest.approx(0.1 * 0.2 * 0.3 + 0.1 * 0.25 + 0.15 * 0.3)


def test_components_and_id_filter(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (9, 8), (5, 5), (4, 3)] + [(100 + i, 101 + i) for i in range(30)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8} | {i: 100 for i in range(100, 131)}
    among = id_filter.may_be_among(spark.range(0, 3000, 3))
    kept = {r.id for r in spark.range(3000).where(among(id_filter.F.col("id"))).collect()}
    assert set(range(0, 3000, 3)) <= kept and len(kept) < 1100


def test_rows_not_among_many_or_few_ids(spark):
    table = spark.createDataFrame([(i, f"t{i}") for i in [*range(50), 7, 8]] + [(None, "none")], "id long, text string")
    ids = spark.range(0, 50, 7)
    for few in (0, 100):
        kept = id_filter.rows_not_among(table, ids, few)
        assert kept.columns == table.columns
        assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in table.collect() if r.id is None or r.id % 7)


def test_encoders_of_a_process_share_their_tokenizers():
    one, other = (tokens.WordEncoder(tokens.vocabulary_path()) for _ in range(2))
    assert one.whole is other.whole and one.parts is other.parts and one.known is not other.known


def test_empty_tables(spark, texts_table):
    docs = texts_table([])
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert contamination.contamination(docs, items).count() == 0
    assert packing.pack_documents(docs, tokens.vocabulary_path()).count() == 0
    assert language_model.score(docs, language_model.train(docs)).count() == 0
    assert licenses.scan_licenses(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest(vectors, vectors).count() == 0


def test_final_stops_do_not_make_new_words():
    encoder = tokens.WordEncoder(tokens.vocabulary_path())
    # Made-up text with stops after letters, digits, accents and other marks.
    text = "Kara, kara. kara 7. 7, it's. (kara). kara... é. a.b. ., . kara.\nkara,"
    expected = encoder.whole.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == expected
    assert b"kara" in encoder.known and not {b"kara.", b"kara,", b"7."} & set(encoder.known)


def test_stored_hands_long_texts_on_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = [r.bytes for r in stored(texts.mapInArrow(sizes, "bytes long"), "batch-sizes").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
