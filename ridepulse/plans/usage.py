"""Trip usage reports: payment mix, recency segments, riding patterns and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import labels
from ridepulse.functions.aggregates import count_distinct_with_null, ratio
from ridepulse.functions.predicates import ANY, matches
from ridepulse.operators.relational import null_safe_join, with_group_total
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL, TRIP_TIE_BREAK
from ridepulse.plans.tables import TRIP_PERIOD, period


def _scoped(trips: DataFrame, market: str | None, by_market: bool) -> tuple[DataFrame, list[str]]:
    if by_market:
        return trips, ["market"]
    return trips.where(matches("market", market)), []


def trip_mix(trips: DataFrame, grain: str = "week", market: str | None = ANY, by_market: bool = False) -> DataFrame:
    """Trips, riders and share of the period's trips per payment type.

    Aggregates first, then puts the period total on the few aggregated rows.
    """
    rows, mkeys = _scoped(trips, market, by_market)
    keys = mkeys + ["time_dimension"]
    agg = rows.groupBy(*mkeys, F.col(period(TRIP_PERIOD, grain)).alias("time_dimension"), "trip_payment_type").agg(
        F.count(F.lit(1)).alias("trips"), count_distinct_with_null("user_id").alias("users")
    )
    agg = with_group_total(agg, keys, "trips", "total_trips")
    return agg.select(
        *keys, "trip_payment_type", "trips", "users", "total_trips", ratio("trips", "total_trips").alias("trip_share")
    )


def recency_segment(trips: DataFrame, new_days: int = 7, lapse_days: int = 28) -> DataFrame:
    """Every trip with its rider recency label (New, Returning, Lapsed, First Time, Other)."""
    return trips.select(
        "order_id",
        "user_id",
        "trip_time",
        "market",
        labels.recency_segment("time_since_join", "time_since_last_trip", new_days, lapse_days).alias("trip_type"),
    )


def recency_trips(
    trips: DataFrame,
    grain: str = "week",
    market: str | None = ANY,
    by_market: bool = False,
    new_days: int = 7,
    lapse_days: int = 28,
) -> DataFrame:
    """Trips per period and recency segment, each rider's period labelled by its first trip.

    One aggregate per (market, rider, period) picks the label of the earliest trip
    (by time, then order id) and counts the trips; partial aggregation keeps a heavy
    rider from landing in one task.
    """
    rows, mkeys = _scoped(trips, market, by_market)
    label = labels.recency_segment("time_since_join", "time_since_last_trip", new_days, lapse_days)
    per_rider = rows.groupBy(*mkeys, "user_id", F.col(period(TRIP_PERIOD, grain)).alias("time_dimension")).agg(
        F.min_by(label, F.struct("trip_time", "order_id", *TRIP_TIE_BREAK)).alias("trip_type"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per_rider.groupBy(*mkeys, "time_dimension", "trip_type").agg(F.sum("_n").cast("bigint").alias("trips"))


def hourly_weekday_profile(trips: DataFrame) -> DataFrame:
    """Trips by weekday and start hour per trip market, with riders and the market share."""
    agg = trips.groupBy("market", "start_day", "start_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("user_id").alias("riders")
    )
    agg = with_group_total(agg, ["market"], "trips", "_all")
    return agg.select("market", "start_day", "start_hour", "trips", "riders", ratio("trips", "_all").alias("share"))


def week_over_week_trips(trips: DataFrame) -> DataFrame:
    """Weekly trips per market with the previous week's trips and the growth rate."""
    weekly = trips.groupBy("market", F.col("trip_week").alias("time_dimension")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    prev = weekly.select(
        "market", F.date_add("time_dimension", 7).alias("time_dimension"), F.col("trips").alias("previous_trips")
    )
    both = null_safe_join(weekly, prev, ["market", "time_dimension"], "left")
    previous = F.coalesce(F.col("previous_trips"), F.lit(0)).cast("bigint")
    return both.select(
        "market",
        "time_dimension",
        "trips",
        previous.alias("previous_trips"),
        (ratio("trips", previous) - F.lit(1.0)).alias("change"),
    )


def cross_market_trips(users: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips by rider home market against trip start market.

    Trips are first counted per (rider, trip market); only those small per-rider rows
    meet the user table, so a heavy rider does not skew the join.
    """
    per_rider = (
        trips.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("market").alias("trip_market"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    homes = users.select("user_id", F.col("market").alias("home_market"))
    pairs = per_rider.join(homes, "user_id")
    return pairs.groupBy("home_market", "trip_market").agg(
        F.sum("_n").cast("bigint").alias("trips"), F.count_distinct("user_id").alias("riders")
    )


def riding_streaks(trips: DataFrame) -> DataFrame:
    """Longest and latest run of consecutive riding weeks per rider.

    Works on distinct (rider, week) rows, at most one per calendar week, and numbers
    runs with the gaps-and-islands trick: week index minus row number is constant
    within a run of consecutive weeks.
    """
    weeks = trips.where(F.col("user_id").isNotNull()).select("user_id", "trip_week").distinct()
    w = Window.partitionBy("user_id").orderBy("trip_week")
    runs = weeks.withColumn(
        "_run", F.floor(F.datediff("trip_week", F.lit("2000-01-03")) / 7) - F.row_number().over(w)
    )
    per_run = runs.groupBy("user_id", "_run").agg(
        F.count(F.lit(1)).cast("int").alias("_len"), F.max("trip_week").alias("_end")
    )
    return per_run.groupBy("user_id").agg(
        F.sum("_len").cast("bigint").alias("active_weeks"),
        F.max("_len").alias("longest_streak"),
        F.max_by("_len", "_end").alias("last_streak"),
        F.max("_end").alias("last_week"),
    )


def _mix_sql(by_market: bool) -> str:
    m = "market, " if by_market else ""
    where = "" if by_market else "WHERE market IS NOT NULL"
    return "WITH " + CLEAN_TABLES_SQL + f""",
agg AS (
  SELECT {m}trip_week AS time_dimension, trip_payment_type, count(*) AS trips,
    count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users
  FROM trips {where} GROUP BY ALL
)
SELECT {m}time_dimension, trip_payment_type, trips, CAST(users AS BIGINT) AS users,
  CAST(sum(trips) OVER (PARTITION BY {m}time_dimension) AS BIGINT) AS total_trips,
  trips / sum(trips) OVER (PARTITION BY {m}time_dimension) AS trip_share
FROM agg"""


TRIP_MIX_SQL = _mix_sql(False)
TRIP_MIX_BY_MARKET_SQL = _mix_sql(True)

RECENCY_LABEL_SQL = """CASE WHEN time_since_join <= 7 THEN 'New User'
  WHEN time_since_last_trip <= 28 THEN 'Returning User'
  WHEN time_since_last_trip > 28 THEN 'Lapsed User'
  WHEN time_since_join > 7 THEN 'First Time User' ELSE 'Other' END"""

RECENCY_SEGMENT_SQL = "WITH " + CLEAN_TABLES_SQL + f"""
SELECT order_id, user_id, trip_time, market, {RECENCY_LABEL_SQL} AS trip_type FROM trips"""


def _recency_sql(by_market: bool) -> str:
    m = "market, " if by_market else ""
    where = "" if by_market else "WHERE market IS NOT NULL"
    return "WITH " + CLEAN_TABLES_SQL + f""",
labelled AS (
  SELECT *, {RECENCY_LABEL_SQL} AS label,
    row_number() OVER (PARTITION BY {m}user_id, trip_week ORDER BY trip_time NULLS FIRST, order_id NULLS FIRST,
      payment_method NULLS FIRST, balance NULLS FIRST, credit_balance NULLS FIRST, receipts NULLS FIRST,
      price NULLS FIRST, coupon_name NULLS FIRST, coupon_amount NULLS FIRST, start_city NULLS FIRST,
      startlat NULLS FIRST, startlng NULLS FIRST, coupon_id NULLS FIRST, coupon_type NULLS FIRST) AS rn
  FROM trips {where}
),
firsts AS (SELECT {m}user_id, trip_week, label FROM labelled WHERE rn = 1)
SELECT {m.replace('market', 'l.market')}l.trip_week AS time_dimension, f.label AS trip_type, count(*) AS trips
FROM labelled l JOIN firsts f ON l.user_id IS NOT DISTINCT FROM f.user_id AND l.trip_week = f.trip_week
  {'AND l.market IS NOT DISTINCT FROM f.market' if by_market else ''}
GROUP BY ALL"""


RECENCY_TRIPS_SQL = _recency_sql(False)
RECENCY_TRIPS_BY_MARKET_SQL = _recency_sql(True)

HOURLY_WEEKDAY_PROFILE_SQL = "WITH " + CLEAN_TABLES_SQL + """,
agg AS (SELECT market, start_day, start_hour, count(*) AS trips, count(DISTINCT user_id) AS riders
        FROM trips GROUP BY ALL)
SELECT market, start_day, start_hour, trips, riders, trips / sum(trips) OVER (PARTITION BY market) AS share FROM agg"""

WEEK_OVER_WEEK_TRIPS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
weekly AS (SELECT market, trip_week AS time_dimension, count(*) AS trips FROM trips GROUP BY ALL)
SELECT w.market, w.time_dimension, w.trips, coalesce(p.trips, 0) AS previous_trips,
  w.trips / nullif(coalesce(p.trips, 0), 0) - 1 AS change
FROM weekly w LEFT JOIN weekly p
  ON w.market IS NOT DISTINCT FROM p.market AND p.time_dimension = w.time_dimension - INTERVAL 7 DAY"""

CROSS_MARKET_TRIPS_SQL = "WITH " + CLEAN_TABLES_SQL + """
SELECT u.market AS home_market, t.market AS trip_market, count(*) AS trips, count(DISTINCT t.user_id) AS riders
FROM trips t JOIN users u ON t.user_id = u.user_id
GROUP BY ALL"""

RIDING_STREAKS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
weeks AS (SELECT DISTINCT user_id, trip_week FROM trips WHERE user_id IS NOT NULL),
runs AS (
  SELECT user_id, trip_week,
    (trip_week - DATE '2000-01-03') // 7 - row_number() OVER (PARTITION BY user_id ORDER BY trip_week) AS grp
  FROM weeks
),
per_run AS (SELECT user_id, grp, CAST(count(*) AS INTEGER) AS len, max(trip_week) AS run_end FROM runs GROUP BY ALL)
SELECT user_id, CAST(sum(len) AS BIGINT) AS active_weeks, max(len) AS longest_streak,
  arg_max(len, run_end) AS last_streak, max(run_end) AS last_week
FROM per_run GROUP BY user_id"""


def rider_reactivation(trips: DataFrame, grain: str = "week", lapse_days: int = 28) -> DataFrame:
    """Riders coming back after a break longer than ``lapse_days``, per trip market and
    period of the return: how many riders returned, with how many returning trips, and
    the mean length of the break. One grouped pass over trips; the break is the trip's
    own day gap, so no per-rider window is needed here."""
    back = trips.where(F.col("user_id").isNotNull() & (F.col("time_since_last_trip") > lapse_days))
    return back.groupBy("market", F.col(period(TRIP_PERIOD, grain)).alias("time_dimension")).agg(
        F.count_distinct("user_id").alias("returning_riders"),
        F.count(F.lit(1)).alias("returning_trips"),
        F.avg("time_since_last_trip").alias("mean_gap_days"),
    )


RIDER_REACTIVATION_SQL = "WITH " + CLEAN_TABLES_SQL + """
SELECT market, trip_week AS time_dimension, count(DISTINCT user_id) AS returning_riders,
  count(*) AS returning_trips, avg(time_since_last_trip) AS mean_gap_days
FROM trips WHERE user_id IS NOT NULL AND time_since_last_trip > 28 GROUP BY ALL"""
