"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def unbounded_batches(spark):
    """Leaves the shared session without the bound that stages set."""
    yield
    spark.conf.unset(BATCH_BYTES)


def test_readable_texts_stay_when_no_row_names_its_language(spark, texts_table):
    docs = texts_table([(1, "kara lone"), (2, "12 !"), (3, None), (4, "é"), (None, "One"), (5, "")]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_readable(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"kara lone", "é", "One"}


def test_missing_languages_are_filled_in(spark, texts_table):
    texts = {"aa": "kara kane kaso", "bb": "mitu mizo mire"}
    rows = [(i, texts[lang], lang) for i, lang in enumerate(["aa", "bb"] * 4)] + [(8, "kane kara", None), (9, "mire mitu", None), (10, "12", "aa")]
    docs = spark.createDataFrame([(i, lang, text, "x") for i, text, lang in rows], "doc_id long, lang string, text string, row string")
    kept = corpus_pipeline.keep_readable(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: lang or {8: "aa", 9: "bb"}[i] for i, _, lang in rows if i != 10}


def test_passages_are_cut_and_benchmark_documents_dropped(spark, texts_table, tmp_path):
    passage, own, item = (" ".join(f"{x}{i}" for i in range(60)) for x in "pqr")
    docs = texts_table([(1, f"{passage} one"), (2, f"two {passage} end"), (3, passage), (4, f"a {item} b"), (5, own), (6, None)])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: f"{passage} one", 2: "two end", 4: f"a {item} b", 5: own, 6: None}
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {1, 2, 3, 5, 6}
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == {1, 2, 3, 4, 5, 6} and len({r.sequence_id for r in packed}) == 1


def test_near_duplicates_are_told_apart_by_row(spark, texts_table):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    docs = texts_table([(9, a), (1, a), (1, b), (1, c), (1, c), (None, c), (None, d), (None, d), (None, f"{d} more"), (None, "one")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text[:2]) for r in kept.collect())
    assert found == [(0, "d0"), (0, "on"), (1, "a0"), (1, "b0"), (1, "c0")]


def test_texts_that_stay_are_not_shuffled(spark, texts_table):
    docs = texts_table([(i, " ".join(f"{i // 2}w{k}" for k in range(40))) for i in range(20)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to send around
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id for r in kept.collect()} == set(range(0, 20, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_readable, corpus_pipeline.cut_repeated_passages])
def test_python_gets_small_batches_when_the_caller_computes_a_stage(spark, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10_000).alias("text"), F.lit(None).cast("string").alias("lang"))
    found = [r.bytes for r in stage(spark, docs, "").select("text").mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 5_000_000


def test_a_bound_that_the_session_sets_stays(spark, texts_table):
    spark.conf.set(BATCH_BYTES, 1 << 20)
    corpus_pipeline.keep_readable(spark, texts_table([(1, "kara")]).withColumn("lang", F.lit(None).cast("string")), "")
    assert int(spark.conf.get(BATCH_BYTES)) == 1 << 20
