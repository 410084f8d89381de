"""Finds passages of benchmark items in documents with a positional inverted index.

Items are cut into windows of ten words. For the rarest words of all windows, counted over the whole
corpus, the index stores every place where they stand. A window can only begin where the lists of its
two rarest words, each moved back by the word's place in the window, agree. Those few places are then
compared with the document's words, in order or, for proximity matches, in any order close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.stored import stored

WINDOW_WORDS = 10
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; characters beyond ASCII belong to words. None for null."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (``phrase``, its ``terms``) with the ids of the items that contain them.

    An item with fewer words is one window; an item without words has none.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    each = words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), F.lit(size)).alias("terms")
    )
    return each.groupBy("terms").agg(F.collect_set("item_id").alias("items")).select(
        F.array_join("terms", " ").alias("phrase"), "terms", "items"
    )


def _term_places(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(words_of(F.col("text"))).alias("place", "term"))


def rarest_terms(docs: DataFrame, windows: DataFrame, lists: int) -> DataFrame:
    """``term``, ``phrase`` and ``offset`` of the ``lists`` rarest words of each window that can occur in ``docs``."""
    terms = windows.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    terms = stored(terms, "window-terms")
    counts = _term_places(docs).select("term").join(terms.select("term").distinct(), "term").groupBy("term").count()
    ranked = terms.join(counts, "term").groupBy("phrase", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias("ranked")
    )
    rarest = ranked.where("size(ranked) = size").select("phrase", F.explode(F.slice("ranked", 1, lists)).alias("r"))
    return stored(rarest.select("r.term", "phrase", "r.offset"), "rarest-terms")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: every ``place`` of every word in ``terms``, with its document."""
    return stored(_term_places(docs).join(terms.select("term").distinct(), "term"), "postings")


def matches(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, slack: int | None = None) -> DataFrame:
    """Each row of ``docs`` with ``n_words`` and ``found``: start, length and items of windows in its text.

    With ``slack`` a window also matches where all its words stand, in any order, within that many words
    of its place; its rarest word stands in its own place.
    """
    windows = stored(item_windows(items, size), "item-windows")
    lists = 2 if slack is None else 1
    rarest = rarest_terms(docs, windows, lists)
    needed = rarest.groupBy("phrase").agg(F.count("*").alias("needed"))
    begins = (
        postings(docs, rarest).join(rarest, "term")
        .withColumn("start", F.col("place") - F.col("offset"))
        .groupBy("doc_id", "version", "phrase", "start").count()
        .where(F.lit(True) if slack is not None else F.col("start") >= 0)
    )
    # Rows with equal ids and texts count together, so a place can have a multiple of what is needed.
    places = begins.join(needed, "phrase").where("count >= needed").join(windows, "phrase")
    by_text = places.groupBy(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version")).agg(F.collect_list(F.struct("start", "terms", "items")).alias("places"))

    texts = docs.withColumn("version", F.xxhash64("text"))
    same = (F.col("version") == F.col("of_version")) & F.col("doc_id").eqNullSafe(F.col("of_id"))
    joined = texts.join(by_text, same, "left").withColumn("words", words_of(F.col("text")))

    def stands(place: Column) -> Column:
        length = F.size(place["terms"])
        if slack is None:
            return F.slice("words", place["start"] + 1, length) == place["terms"]
        begin = F.greatest(place["start"] - slack, F.lit(0))
        near = F.slice("words", begin + 1, place["start"] + length + slack - begin)
        return F.size(F.array_except(place["terms"], near)) == 0

    found = F.filter(F.coalesce("places", F.array().cast(by_text.schema["places"].dataType)), stands)
    spans = F.transform(found, lambda p: F.struct(p["start"], F.size(p["terms"]).alias("length"), p["items"]))
    return joined.select(*docs.columns, F.size("words").cast("long").alias("n_words"), spans.alias("found"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row of ``docs``: its words, those inside benchmark windows, and the items they come from.

    Null and empty texts have no words and no hits. Items that share an id count once; items without
    an id mark words but are not listed.
    """
    found = matches(docs.select("doc_id", "text"), items)
    covered = F.array_distinct(F.flatten(F.transform("found", lambda f: F.sequence(f["start"], f["start"] + f["length"] - 1))))
    ids = F.array_distinct(F.flatten(F.transform("found", lambda f: f["items"])))
    counted = found.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), ids.alias("ids"))
    names = F.array_join(F.sort_array(F.transform("ids", lambda i: i.cast("string"))), ",")
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all ``documents``."""
    return contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
