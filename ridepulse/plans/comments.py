"""Themes of the free-text comments that riders leave with their ratings, in whatever language.

A few known words start each theme. From the comments that hold one, every other word learns how often it stands
with which theme, and words that nearly always do join it. So a theme grows to spellings and languages that
nobody listed. Everything is counted, so the same comments give the same themes on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.aggregates import ratio
from ridepulse.functions.time import month_start

OTHER_THEME = "other"

#: Words that start each theme, in English, German, Spanish, French and Chinese (single characters there).
THEME_WORDS = {
    "brakes": ("brake", "brakes", "bremse", "bremsen", "freno", "frenos", "frein", "freins", "刹"),
    "lock": ("lock", "unlock", "schloss", "candado", "cadenas", "antivol", "锁"),
    "billing": ("charged", "billed", "refund", "pay", "berechnet", "cobro", "reembolso", "facturé", "费"),
    "location": ("gps", "map", "parking", "karte", "parkplatz", "mapa", "carte", "定", "停"),
    "seat": ("seat", "saddle", "sattel", "asiento", "sillín", "selle", "座"),
    "condition": ("tyre", "tire", "chain", "dirty", "reifen", "kette", "rueda", "cadena", "sale", "chaîne", "pneu", "脏"),
    "praise": ("great", "love", "smooth", "thanks", "toll", "danke", "genial", "gracias", "super", "merci", "谢", "👍"),
}
#: A word joins a theme if at least so many comments hold it, and this share of them belong to the theme.
LEAST_COMMENTS, LEAST_SHARE = 5, 0.8
_WORD = r"\p{IsHan}|👍|\p{L}+"


def words(text: Column | str) -> Column:
    """Distinct lower-case words of a comment; a Chinese character is a word of its own."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def theme_words(held: DataFrame, seeds: dict[str, tuple[str, ...]] = THEME_WORDS) -> DataFrame:
    """``word`` and ``theme``: the starting words and those learnt from ``held`` (``id``, ``word``, each pair once)."""
    known = held.sparkSession.createDataFrame([(w, theme) for theme, ws in seeds.items() for w in ws], "word string, theme string")
    marked = held.join(F.broadcast(known), "word").select("id", "theme").distinct()
    together = held.join(marked, "id").groupBy("word", "theme").agg(F.count(F.lit(1)).alias("_together"))
    often = held.groupBy("word").agg(F.count(F.lit(1)).alias("_comments")).where(F.col("_comments") >= LEAST_COMMENTS)
    learnt = together.join(often, "word").where(F.col("_together") >= LEAST_SHARE * F.col("_comments"))
    # A listed word keeps its theme and takes no other.
    return known.unionByName(learnt.join(F.broadcast(known.select("word")), "word", "left_anti").select("word", "theme"))


def themes_of_comments(feedback: DataFrame) -> DataFrame:
    """``id`` and ``theme`` of every written comment: each theme it touches once, or 'other'.

    ``feedback`` has ``id`` and ``comment``; rows equal in id are copies. Comments that are null or blank
    are not written and have no row.
    """
    written = feedback.where(F.col("comment").rlike(r"\S")).groupBy("id").agg(F.min("comment").alias("comment"))
    held = written.select("id", F.explode(words("comment")).alias("word"))
    found = held.join(theme_words(held), "word").select("id", "theme").distinct()
    return written.select("id").join(found, "id", "left").select("id", F.coalesce("theme", F.lit(OTHER_THEME)).alias("theme"))


def comment_themes(feedback: DataFrame) -> DataFrame:
    """How many comments touch each theme, per author's home market and month, with their mean grade.

    ``share`` is that of the month's written comments in the market. A comment on two matters counts in both
    themes, so shares can add up to more than 1; an author on two sheet lines counts in both markets.
    """
    month = month_start("feedback_time").alias("month")
    ratings = feedback.where(F.col("comment").rlike(r"\S")).select("id", "market", month, "grade").dropDuplicates(["id", "market"])
    by_theme = ratings.join(themes_of_comments(feedback), "id").groupBy("market", "month", "theme").agg(
        F.count(F.lit(1)).alias("comments"), F.avg("grade").alias("avg_grade")
    )
    written = ratings.groupBy(F.col("market").alias("_market"), F.col("month").alias("_month")).agg(F.count(F.lit(1)).alias("written"))
    same = F.col("market").eqNullSafe(F.col("_market")) & F.col("month").eqNullSafe(F.col("_month"))
    return by_theme.join(written, same).select("market", "month", "theme", "comments", "written", ratio("comments", "written").alias("share"), "avg_grade")
