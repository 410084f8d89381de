"""Following single riders: their events in order, their value, and accounts that several people share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.aggregates import money_collected, sum0
from ridepulse.functions.time import shift_hours
from ridepulse.operators.relational import in_sequence, newest_per_key
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL, USER_RECORD_COLUMNS

#: Events of a rider; of those at the same time, earlier ones in this list come first.
EVENTS = ("download", "card", "trip", "pass", "rating")
EARTH_RADIUS_KM = 6371.0


def _by_hour(time: str) -> dict[str, Column]:
    return {"_date": F.to_date(time), "_hour": F.hour(time)}


def rider_event_log(raw_users: DataFrame, merged_trips: DataFrame, passes: DataFrame, raw_feedback: DataFrame, shift: int = 12) -> DataFrame:
    """Every download, card, trip, pass purchase and rating of each user, numbered in order of time.

    Trips of all years count, each once, as do passes of one type bought at one time. Users whom the
    users export lacks are kept; events without a user or a time are left out.
    """
    newest = newest_per_key(raw_users.select(*USER_RECORD_COLUMNS, "bindtime"), "userid", "createtime")
    no_source = F.lit(None).cast("long")
    sources = {
        "download": newest.select("userid", shift_hours("createtime", shift), no_source),
        "card": newest.select("userid", "bindtime", no_source),
        "trip": merged_trips.select("user_id", "trip_time", "order_id").distinct(),
        "pass": passes.select("user_id", "create_time", "pass_type").distinct().select("user_id", "create_time", no_source),
        "rating": raw_feedback.select("userid", "feedback_time", "id").distinct(),
    }
    log = None
    for rank, event in enumerate(EVENTS):
        rows = sources[event].toDF("user_id", "event_time", "source_id").withColumns({"event": F.lit(event), "_rank": F.lit(rank)})
        log = rows if log is None else log.unionByName(rows)
    log = log.where("user_id is not null and event_time is not null")
    numbered = in_sequence(
        log, ["user_id"], _by_hour("event_time"), ["event_time", "_rank", "source_id"], "event_number", {"previous_event": "event"}
    )
    return numbered.select("user_id", "event_number", "event_time", "event", "source_id", "previous_event")


def _score_floors(riders: DataFrame, measures: dict[str, Column], scores: int) -> DataFrame:
    """One row: for each measure, the smallest value of every score that riders reach.

    A value's score rises with the share of riders below it. Riders are first counted by value, so the
    windows run over different values, cut into ranges of 1,024.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), value.cast("long").alias("value")) for name, value in measures.items())))
    counts = riders.select(pairs.alias("p")).groupBy("p.measure", "p.value").agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.floor(F.col("value") / 1024))
    in_range = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("measure", "range").agg(F.sum("n").alias("n"))
    lower = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "measure", "range", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("below"), F.sum("n").over(Window.partitionBy("measure")).alias("riders")
    )
    below = F.col("below") + F.coalesce(F.sum("n").over(in_range), F.lit(0))
    scored = counts.join(ranges, ["measure", "range"]).withColumn("score", F.floor(below * scores / F.col("riders")))
    floors = scored.groupBy("measure", "score").agg(F.min("value").alias("floor"))
    return floors.agg(
        *(F.collect_list(F.when(F.col("measure") == name, F.struct("floor", "score"))).alias(f"_{name}") for name in measures)
    )


def rider_value_scores(rides: DataFrame, purchases: DataFrame, scores: int = 5) -> DataFrame:
    """Each rider's days since the last trip, trips and money spent, each also as a score from 1 to ``scores``.

    The best score goes to the fifth of riders with the best values; riders with equal values get equal
    scores. Money is that of trips and passes.
    """
    today = rides.agg(F.max("trip_date").alias("_today"))  # one row
    ridden = rides.where("user_id is not null").groupBy("user_id").agg(
        F.max("trip_date").alias("_last"), F.count(F.lit(1)).alias("trips"), money_collected().alias("_paid")
    )
    bought = purchases.groupBy("user_id").agg(sum0("money").alias("_passes"))
    riders = ridden.join(bought, "user_id", "left").crossJoin(F.broadcast(today)).select(
        "user_id", F.datediff("_today", "_last").alias("recency_days"), "trips",
        F.round(F.col("_paid") + F.coalesce("_passes", F.lit(0.0)), 2).alias("spent"),
    )
    measures = {"recency": -F.col("recency_days"), "frequency": F.col("trips"), "money": F.round(F.col("spent") * 100)}

    def score(name: str, value: Column) -> Column:
        reached = F.filter(f"_{name}", lambda f: f["floor"] <= value.cast("long"))
        return (F.array_max(F.transform(reached, lambda f: f["score"])) + 1).cast("int").alias(f"{name}_score")

    floors = _score_floors(riders, measures, scores)
    return riders.crossJoin(F.broadcast(floors)).select(*riders.columns, *(score(name, value) for name, value in measures.items()))


def distance_km(lat: Column, lng: Column, to_lat: Column, to_lng: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    a, b = F.radians(lat), F.radians(to_lat)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(to_lng - lng) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def shared_account_suspects(rides: DataFrame, min_distance: float = 1.0, max_speed: float = 100.0) -> DataFrame:
    """Accounts with trips that start too far apart, too soon after each other, for one person.

    A hop leads from one start to the account's next. It is impossible if it is longer than
    ``min_distance`` km and than what ``max_speed`` km/h covers in its time. Starts without a usable
    place are left out.
    """
    start = ["trip_time", "order_id", "startlat", "startlng"]
    placed = (F.abs("startlat") <= 90) & (F.abs("startlng") <= 180) & ~((F.col("startlat") == 0) & (F.col("startlng") == 0))
    starts = rides.select("user_id", *start).dropna().where(placed).distinct()
    before = {"_time": "trip_time", "_lat": "startlat", "_lng": "startlng"}
    hops = in_sequence(starts, ["user_id"], _by_hour("trip_time"), start, "_number", before)
    second = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    hours = (F.datediff("trip_time", "_time") * 86400 + second("trip_time") - second("_time")) / 3600
    distance = distance_km(F.col("_lat"), F.col("_lng"), F.col("startlat"), F.col("startlng"))
    impossible = F.count_if((distance > min_distance) & (distance > hours * max_speed))
    accounts = hops.groupBy("user_id").agg(F.count(F.lit(1)).alias("starts"), impossible.alias("impossible_hops"))
    return accounts.where("impossible_hops > 0").withColumn("impossible_share", F.col("impossible_hops") / (F.col("starts") - 1))


RIDER_EVENT_LOG_SQL = "WITH " + CLEAN_TABLES_SQL + """,
cards AS (
  SELECT userid, bindtime FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY createtime DESC NULLS LAST,
      state DESC NULLS LAST, is_bind_card DESC NULLS LAST, user_city DESC NULLS LAST,
      total_trips DESC NULLS LAST, first_trip DESC NULLS LAST, last_trip DESC NULLS LAST,
      bindtime DESC NULLS LAST) AS rn
    FROM rider_export WHERE userid IS NOT NULL)
  WHERE rn = 1
),
events AS (
  SELECT user_id, download_date AS event_time, 'download' AS event, NULL::BIGINT AS source_id, 1 AS place FROM users_base
  UNION ALL SELECT userid, bindtime, 'card', NULL, 2 FROM cards
  UNION ALL SELECT DISTINCT user_id, trip_time, 'trip', order_id, 3 FROM merged_trips
  UNION ALL SELECT user_id, create_time, 'pass', NULL, 4 FROM (SELECT DISTINCT user_id, pass_type, create_time FROM passes)
  UNION ALL SELECT userid, feedback_time, 'rating', id, 5 FROM (SELECT DISTINCT id, userid, feedback_time FROM ride_feedback)
)
SELECT user_id, row_number() OVER w AS event_number, event_time, event, source_id, lag(event) OVER w AS previous_event
FROM events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY event_time, place, source_id)"""

RIDER_VALUE_SCORES_SQL = "WITH " + CLEAN_TABLES_SQL + """,
ridden AS (
  SELECT user_id, CAST((SELECT max(trip_date) FROM trips_2018) - max(trip_date) AS INTEGER) AS recency_days, count(*) AS trips,
    sum(coalesce(balance, 0) + coalesce(credit_balance, 0) + coalesce(receipts, 0)) AS paid
  FROM trips_2018 WHERE user_id IS NOT NULL GROUP BY user_id
),
bought AS (
  SELECT user_id, sum(money) AS money FROM (SELECT DISTINCT * EXCLUDE (market) FROM passes) GROUP BY user_id
),
riders AS (
  SELECT user_id, recency_days, trips, round(paid + coalesce(money, 0), 2) AS spent FROM ridden LEFT JOIN bought USING (user_id)
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY trips) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS money_score
FROM riders"""

SHARED_ACCOUNT_SUSPECTS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
starts AS (
  SELECT DISTINCT user_id, order_id, trip_time, startlat AS lat, startlng AS lng FROM trips_2018
  WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND startlat BETWEEN -90 AND 90 AND startlng BETWEEN -180 AND 180
    AND NOT (startlat = 0 AND startlng = 0)
),
hops AS (
  SELECT user_id, lat, lng, lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0,
    (epoch(trip_time) - epoch(lag(trip_time) OVER w)) / 3600 AS hours
  FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY trip_time, order_id, lat, lng)
),
measured AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
    + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lng - lng0) / 2), 2)))) AS km
  FROM hops
)
SELECT user_id, count(*) AS starts, count(*) FILTER (km > 1 AND km > 100 * hours) AS impossible_hops,
  count(*) FILTER (km > 1 AND km > 100 * hours) / (count(*) - 1) AS impossible_share
FROM measured GROUP BY user_id HAVING count(*) FILTER (km > 1 AND km > 100 * hours) > 0"""
