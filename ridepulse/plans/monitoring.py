"""Watching reported figures: unusual days of a market, and weeks that late trips change."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.aggregates import money_collected
from ridepulse.operators.relational import attach_market, null_safe_join
from ridepulse.plans import cleaning
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL


def _median(values: list[Column]) -> Column:
    """Median of an even number of columns."""
    ordered, middle = F.array_sort(F.array(*values)), len(values) // 2
    return (ordered[middle - 1] + ordered[middle]) / 2


def daily_market_measures(users_base: DataFrame, rides: DataFrame, market_map: DataFrame) -> DataFrame:
    """Trips, money collected and downloads of every market and day, 0 where there are none.

    Days run from the first with a trip to the last but one; the last may be incomplete.
    """
    # Counted by city first, so that markets are joined to a few rows a day.
    by_city = rides.groupBy("start_city", F.col("trip_date").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("trips"), money_collected().alias("collected"))
    downloads = users_base.groupBy("user_city", F.col("join_date").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("downloads"))
    found = (
        attach_market(by_city, market_map, "start_city").unpivot(["market", "day"], ["trips", "collected"], "measure", "value")
        .unionByName(attach_market(downloads, market_map, "user_city").unpivot(["market", "day"], ["downloads"], "measure", "value"))
        .groupBy("market", "measure", "day").agg(F.sum("value").alias("value"))
    )
    days = by_city.agg(F.min("day").alias("first"), F.date_sub(F.max("day"), 1).alias("last")).where("first <= last")  # one row
    calendar = found.select("market", "measure").distinct().crossJoin(F.broadcast(days)).select("market", "measure", F.explode(F.sequence("first", "last")).alias("day"))
    return null_safe_join(calendar, found, ["market", "measure", "day"], "left").fillna(0.0, ["value"])


def market_kpi_anomalies(measures: DataFrame, weeks: int = 8, spreads: float = 5.0, least_margin: float = 5.0) -> DataFrame:
    """Days on which a market's measure is far from what is usual for that weekday.

    A day is compared with the mean of the 7 days before it. What is usual is the median of that ratio on
    the same weekday of the last ``weeks`` weeks (an even number); the margin is ``spreads`` times their
    median departure from it, but at least ``least_margin``. ``measures`` has a row for every day.
    """
    by_day = Window.partitionBy("market", "measure").orderBy("day")  # as long as the calendar
    week_before = by_day.rowsBetween(-7, -1)
    levels = measures.withColumn("level", F.when(F.count("value").over(week_before) == 7, F.avg("value").over(week_before)))
    ratios = levels.withColumn("ratio", F.when(F.col("level") > 0, F.col("value") / F.col("level")))
    earlier = ratios.withColumns({f"_{w}": F.lag("ratio", 7 * w).over(by_day) for w in range(1, weeks + 1)})
    past = [F.col(f"_{w}") for w in range(1, weeks + 1)]
    judged = earlier.dropna(subset=["ratio", *(f"_{w}" for w in range(1, weeks + 1))]).withColumn("usual", _median(past))
    spread = _median([F.abs(p - F.col("usual")) for p in past])
    bounds = judged.withColumns(
        {"expected": F.col("usual") * F.col("level"), "margin": F.greatest(spreads * spread * F.col("level"), F.lit(least_margin))}
    )
    # The small addition keeps rounding of sums from deciding.
    return bounds.where(F.abs(F.col("value") - F.col("expected")) > F.col("margin") + 0.001).select(
        "market", "measure", "day", "value", "expected", "margin"
    )


def restated_weekly_figures(
    reported: Sequence[DataFrame], late: Sequence[DataFrame], market_map: DataFrame, layouts: Sequence[str | None] | None = None, year: int | None = 2018
) -> DataFrame:
    """Reported market weeks whose trips, riders or money change with ``late`` trip extracts.

    Each extract is read once: a trip counts before if a ``reported`` extract holds it, and after in any
    case. Weeks after the last reported one are left out. ``layouts`` are the time layouts of all extracts.
    """
    extracts = [*reported, *late]
    parsed = [
        cleaning.parse_trip_extract(extract, layout).withColumn("_known", F.lit(place < len(reported)))
        for place, (extract, layout) in enumerate(zip(extracts, layouts or [None] * len(extracts)))
    ]
    merged = reduce(DataFrame.unionByName, parsed).groupBy(*cleaning.MERGED_TRIP_COLUMNS).agg(F.bool_or("_known").alias("_known"))
    rides = cleaning.dated_trips(merged, year)
    known = lambda c: F.when(F.col("_known"), F.col(c))
    by_rider = rides.groupBy("start_city", F.col("trip_week").alias("time_dimension"), "user_id").agg(
        F.count_if("_known").alias("trips_before"), F.count(F.lit(1)).alias("trips_after"),
        money_collected(*map(known, ("balance", "credit_balance", "receipts"))).alias("collected_before"), money_collected().alias("collected_after"),
    )
    sums = ["trips_before", "trips_after", "collected_before", "collected_after"]
    placed = attach_market(by_rider, market_map, "start_city").groupBy("market", "time_dimension", "user_id").agg(*(F.sum(c).alias(c) for c in sums))
    weeks = placed.groupBy("market", "time_dimension").agg(
        *(F.sum(c).alias(c) for c in sums),
        F.count(F.when(F.col("trips_before") > 0, F.col("user_id"))).alias("riders_before"), F.count("user_id").alias("riders_after"),
    )
    last = F.max(F.when(F.col("trips_before") > 0, F.col("time_dimension"))).over(Window.partitionBy())  # a row for each market and week
    changed = "trips_before != trips_after or riders_before != riders_after or abs(collected_before - collected_after) >= 0.005"
    return weeks.withColumn("_last", last).where(F.col("time_dimension") <= F.col("_last")).where(changed).select(
        "market", "time_dimension", "trips_before", "trips_after", "riders_before", "riders_after", "collected_before", "collected_after"
    )


MARKET_KPI_ANOMALIES_SQL = "WITH " + CLEAN_TABLES_SQL + """,
facts AS (
  SELECT market, 'trips' AS measure, trip_date AS day, 1.0::DOUBLE AS value FROM trips
  UNION ALL SELECT market, 'collected', trip_date, coalesce(balance, 0) + coalesce(credit_balance, 0) + coalesce(receipts, 0) FROM trips
  UNION ALL SELECT market, 'downloads', join_date, 1.0 FROM users
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date) - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM trips_2018
),
series AS (
  SELECT g.market, g.measure, c.day, coalesce(sum(f.value), 0) AS value
  FROM (SELECT DISTINCT market, measure FROM facts) g CROSS JOIN calendar c
  LEFT JOIN facts f ON f.market IS NOT DISTINCT FROM g.market AND f.measure = g.measure AND f.day = c.day
  GROUP BY ALL
),
levels AS (
  SELECT s.market, s.measure, s.day, any_value(s.value) AS value, avg(b.value) AS level
  FROM series s JOIN series b ON b.market IS NOT DISTINCT FROM s.market AND b.measure = s.measure AND b.day BETWEEN s.day - 7 AND s.day - 1
  GROUP BY s.market, s.measure, s.day HAVING count(*) = 7 AND avg(b.value) > 0
),
usual AS (
  SELECT n.market, n.measure, n.day, any_value(n.value) AS value, any_value(n.level) AS level,
    median(p.value / p.level) AS usual, list(p.value / p.level) AS ratios
  FROM levels n JOIN levels p ON p.market IS NOT DISTINCT FROM n.market AND p.measure = n.measure
    AND n.day - p.day BETWEEN 1 AND 56 AND (n.day - p.day) % 7 = 0
  GROUP BY n.market, n.measure, n.day HAVING count(*) = 8
),
bounds AS (
  SELECT market, measure, day, value, usual * level AS expected,
    greatest(5, 5 * level * list_median(list_transform(ratios, lambda r: abs(r - usual)))) AS margin
  FROM usual
)
SELECT * FROM bounds WHERE abs(value - expected) > margin + 0.001"""

RESTATED_WEEKLY_FIGURES_SQL = "WITH " + CLEAN_TABLES_SQL + r""",
archived AS (
  SELECT DISTINCT * REPLACE (try_strptime(replace(local_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS local_time)
  FROM (SELECT * FROM ride_archive_q1 UNION ALL BY NAME SELECT * FROM ride_archive_q2)
),
before AS (
  SELECT Market AS market, CAST(date_trunc('week', local_time) AS DATE) AS week, count(*) AS trips, count(DISTINCT user_id) AS riders,
    sum(coalesce(balance, 0) + coalesce(credit_balance, 0) + coalesce(receipts, 0)) AS collected
  FROM archived LEFT JOIN market_map ON start_city = City WHERE year(local_time) = 2018 GROUP BY ALL
),
now AS (
  SELECT market, trip_week AS week, count(*) AS trips, count(DISTINCT user_id) AS riders,
    sum(coalesce(balance, 0) + coalesce(credit_balance, 0) + coalesce(receipts, 0)) AS collected
  FROM trips GROUP BY ALL
)
SELECT n.market, n.week AS time_dimension, coalesce(b.trips, 0) AS trips_before, n.trips AS trips_after,
  coalesce(b.riders, 0) AS riders_before, n.riders AS riders_after,
  coalesce(b.collected, 0) AS collected_before, n.collected AS collected_after
FROM now n LEFT JOIN before b ON b.market IS NOT DISTINCT FROM n.market AND b.week = n.week
WHERE n.week <= (SELECT max(week) FROM before)
  AND (b.trips IS DISTINCT FROM n.trips OR b.riders IS DISTINCT FROM n.riders OR abs(b.collected - n.collected) >= 0.005)"""
