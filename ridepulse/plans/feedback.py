"""Rating reports: weekly volume and quality, ratings by trip segment, complaint tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import labels
from ridepulse.functions.aggregates import count_where, ratio
from ridepulse.functions.time import month_start, week_start
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL

WHITESPACE = " \t\r\n"


def feedback_summary(feedback: DataFrame) -> DataFrame:
    """Weekly ratings per author market: volume, graded, mean grade, share of low
    grades (2 or less) and ratings with a non-blank comment."""
    grade = F.col("grade")
    agg = feedback.groupBy("market", week_start("feedback_date").alias("time_dimension")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count(grade).alias("graded"),
        F.avg(grade).alias("avg_grade"),
        count_where(grade <= 2).alias("_low"),
        count_where(F.btrim(F.col("comment"), F.lit(WHITESPACE)) != "").alias("commented"),
    )
    return agg.select(
        "market", "time_dimension", "ratings", "graded", "avg_grade", ratio("_low", "graded").alias("low_share"), "commented"
    )


def feedback_by_trip_segment(feedback: DataFrame, trips: DataFrame) -> DataFrame:
    """Ratings of rated trips by the trip's market, recency segment and payment type."""
    rated = feedback.where(F.col("orderno").isNotNull() & F.col("grade").isNotNull()).select("orderno", "grade")
    segs = trips.select(
        "order_id",
        "market",
        labels.recency_segment("time_since_join", "time_since_last_trip").alias("trip_type"),
        "trip_payment_type",
    )
    matched = rated.join(segs, rated["orderno"] == segs["order_id"])
    return matched.groupBy("market", "trip_type", "trip_payment_type").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("grade").alias("avg_grade")
    )


def feedback_tag_counts(feedback: DataFrame) -> DataFrame:
    """Mentions and distinct raters of each comma-separated option tag, per market and month."""
    tags = feedback.select(
        "market",
        month_start("feedback_date").alias("time_dimension"),
        "user_id",
        F.explode(F.split(F.col("options"), ",")).alias("_piece"),
    ).withColumn("tag", F.btrim(F.col("_piece"), F.lit(WHITESPACE)))
    return (
        tags.where(F.col("tag") != "")
        .groupBy("market", "time_dimension", "tag")
        .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("user_id").alias("raters"))
    )


FEEDBACK_SUMMARY_SQL = "WITH " + CLEAN_TABLES_SQL + """
SELECT market, CAST(date_trunc('week', feedback_date) AS DATE) AS time_dimension, count(*) AS ratings,
  count(grade) AS graded, avg(grade) AS avg_grade,
  count(*) FILTER (WHERE grade <= 2) / nullif(count(grade), 0) AS low_share,
  count(*) FILTER (WHERE trim(comment, E' \\t\\r\\n') <> '') AS commented
FROM feedback GROUP BY ALL"""

FEEDBACK_BY_TRIP_SEGMENT_SQL = "WITH " + CLEAN_TABLES_SQL + """
SELECT t.market, CASE WHEN t.time_since_join <= 7 THEN 'New User'
    WHEN t.time_since_last_trip <= 28 THEN 'Returning User'
    WHEN t.time_since_last_trip > 28 THEN 'Lapsed User'
    WHEN t.time_since_join > 7 THEN 'First Time User' ELSE 'Other' END AS trip_type,
  t.trip_payment_type, count(*) AS ratings, avg(f.grade) AS avg_grade
FROM feedback f JOIN trips t ON f.orderno = t.order_id
WHERE f.orderno IS NOT NULL AND f.grade IS NOT NULL
GROUP BY ALL"""

FEEDBACK_TAG_COUNTS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
pieces AS (
  SELECT market, CAST(date_trunc('month', feedback_date) AS DATE) AS time_dimension, user_id,
    trim(unnest(string_split(options, ',')), E' \\t\\r\\n') AS tag
  FROM feedback
)
SELECT market, time_dimension, tag, count(*) AS mentions, count(DISTINCT user_id) AS raters
FROM pieces WHERE tag <> '' GROUP BY ALL"""


def rode_again(ratings: DataFrame, rides: DataFrame, window_days: int = 28) -> DataFrame:
    """The ids of ``ratings`` (``id``, ``user_id``, ``feedback_time``) followed by a trip within ``window_days``.

    Trips are reduced to a rider's days with the time of each day's last trip. Days and ratings meet in
    stretches of the calendar as long as the window, a rating in the two that its window touches. So the
    rows that meet stay few for each rating, and a rider who rides every day is split over many keys.
    """
    stretch = lambda day: F.floor(F.unix_date(day) / window_days)
    days = (
        rides.where("user_id is not null")
        .groupBy("user_id", "trip_date")
        .agg(F.max("trip_time").alias("_last"))
        .withColumn("_stretch", stretch("trip_date"))
    )
    rated = ratings.where("user_id is not null").select("id", "user_id", "feedback_time", F.col("feedback_time").cast("date").alias("_day")).distinct()
    rated = rated.withColumn("_stretch", F.explode(F.array(stretch("_day"), stretch("_day") + 1)))
    # The day's last trip is after the rating whenever the day itself is later.
    follows = (F.col("_last") > F.col("feedback_time")) & (F.datediff("trip_date", "_day") <= window_days)
    return rated.join(days, ["user_id", "_stretch"]).where(follows).select("id").distinct()


def return_after_rating(feedback: DataFrame, rides: DataFrame, window_days: int = 28) -> DataFrame:
    """Share of raters who ride again within ``window_days``, by home market and grade.

    Each rating counts once per market of its author. Ratings close to the end of the data count too.
    """
    ratings = feedback.where("user_id is not null").select("market", "grade", "id", "user_id", "feedback_time").dropDuplicates(["market", "id"])
    back = rode_again(ratings, rides, window_days).withColumn("_back", F.lit(1))
    out = ratings.join(back, "id", "left").groupBy("market", "grade").agg(
        F.count(F.lit(1)).alias("ratings"), F.count("_back").alias("returned")
    )
    return out.withColumn("return_rate", ratio("returned", "ratings"))


RETURN_AFTER_RATING_SQL = "WITH " + CLEAN_TABLES_SQL + """,
r AS (SELECT DISTINCT market, grade, id, user_id, feedback_time, feedback_date FROM feedback WHERE user_id IS NOT NULL),
b AS (
  SELECT *, EXISTS (SELECT 1 FROM trips_2018 t WHERE t.user_id = r.user_id AND t.trip_time > r.feedback_time
    AND t.trip_date <= r.feedback_date + 28) AS back FROM r
)
SELECT market, grade, count(*) AS ratings, count(*) FILTER (WHERE back) AS returned,
  count(*) FILTER (WHERE back) / count(*) AS return_rate
FROM b GROUP BY ALL"""
