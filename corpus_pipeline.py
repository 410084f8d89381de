"""Prepares a corpus for training: from raw ``documents`` to packed sequences of tokens.

Each stage takes what the one before kept, written as Parquet and read again, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import contamination, language, near_duplicates, packing, repeated_passages, tokens
from ridepulse.llm.id_filter import rows_not_among
from ridepulse.llm.stored import bound_batches, stored


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told because they hold no letter; fills in missing languages.

    Where no row names its language, none can be learnt, and all texts with a letter stay.
    """
    bound_batches(spark)
    model = language.train_languages(docs, language.vocabulary_path())
    if not model.languages:
        return language.rows_with_letters(docs)
    found = language.predict_languages(docs, model, whole_rows=True)
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*(lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Every row counts as a document of its own, also where rows share an id or have none. Of equal ids the
    first row stays; a row without an id stays if no row of its group has one.
    """
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("row")), "keyed-documents")
    groups = near_duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "row.text"))
    members = stored(groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "row.doc_id"), "row_key"), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first"))
    # What goes is less than what stays, and texts that stay need not be shuffled.
    others = stored(members.select("row_key").join(first.select("first.row_key"), "row_key", "left_anti"), "other-rows")
    return rows_not_among(keyed, others).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that stand in a document with a smaller id; documents left without words go."""
    bound_batches(spark)
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    found = repeated_passages.remove_repeats(rows, ("row",)).where("n_removed = 0 or n_removed < n_words")
    cut = F.col("n_removed") > 0
    changed = {"text": F.when(cut, F.col("kept")), "n_chars": F.when(cut, F.length("kept").cast("long"))}
    return found.select(
        *(F.coalesce(changed[c], F.col("row")[c]).alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the ``benchmark`` table."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return contamination.matches(rows, items).where(F.size("found") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a sequence of 2,048 tokens."""
    return packing.pack_documents(docs, tokens.vocabulary_path())


STAGES = [
    ("language", keep_readable),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
