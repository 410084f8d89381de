"""Trips, riders and money by operations region, market and city, with subtotals that count nothing twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.aggregates import money_collected
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL
from ridepulse.plans.tables import TRIP_PERIOD, period

#: Columns that each level names.
LEVELS = {
    "city": ("ops_region", "market", "city"),
    "market": ("ops_region", "market"),
    "region": ("ops_region",),
    "total": (),
}
GROUP_COLUMNS = LEVELS["city"]


def groups_of_cities(market_map: DataFrame) -> DataFrame:
    """Every group at every level that a city's sheet lines place it in, each once: ``_city`` and its ``groups``.

    A city on two lines of one region stands in that region once.
    """
    lines = market_map.select(F.col("City").alias("_city"), F.col("Ops_Region").alias("ops_region"), F.col("Market").alias("market"), F.col("City").alias("city"))
    group = lambda level, named: F.struct(
        F.lit(level).alias("level"), *((F.col(c) if c in named else F.lit(None).cast("string")).alias(c) for c in GROUP_COLUMNS)
    )
    levels = F.array(*(group(level, named) for level, named in LEVELS.items() if named))
    # As long as the sheet has lines for the city.
    return lines.select("_city", F.explode(levels).alias("group")).groupBy("_city").agg(F.collect_set("group").alias("groups"))


def ops_region_rollup(rides: DataFrame, market_map: DataFrame, grain: str = "week") -> DataFrame:
    """Trips, distinct riders and money collected per period, at four levels from city to total.

    ``rides`` holds each trip once. A trip counts once in each group that its start city belongs to, so a
    city on two lines adds its trips to both markets but once to a region they share. Riders are
    distinct at every level. Trips that start in no listed city count in the total alone.
    """
    # First by rider and city: additive sums get small before trips are spread over the levels.
    daily = rides.groupBy(F.col(period(TRIP_PERIOD, grain)).alias("time_dimension"), "start_city", "user_id").agg(
        F.count(F.lit(1)).alias("_trips"), money_collected().alias("_money")
    )
    total = F.array(F.struct(F.lit("total").alias("level"), *(F.lit(None).cast("string").alias(c) for c in GROUP_COLUMNS)))
    joined = daily.join(groups_of_cities(market_map), F.col("start_city") == F.col("_city"), "left")
    placed = joined.withColumn("_group", F.explode(F.when(F.col("groups").isNull(), total).otherwise(F.concat("groups", total))))
    # Then by rider and group, so that riders are counted without a distinct over all trips.
    group = [F.col("_group")[c].alias(c) for c in ("level", *GROUP_COLUMNS)]
    by_rider = placed.groupBy("time_dimension", *group, "user_id").agg(F.sum("_trips").alias("_trips"), F.sum("_money").alias("_money"))
    return by_rider.groupBy("level", "time_dimension", *GROUP_COLUMNS).agg(
        F.sum("_trips").alias("trips"), F.count("user_id").alias("riders"), F.sum("_money").alias("collected")
    )


OPS_REGION_ROLLUP_SQL = "WITH " + CLEAN_TABLES_SQL + """,
t AS (
  SELECT row_number() OVER () AS trip, trip_week AS time_dimension, start_city, user_id,
    coalesce(balance, 0) + coalesce(credit_balance, 0) + coalesce(receipts, 0) AS money
  FROM trips_2018
),
placed AS (
  SELECT DISTINCT 'city' AS level, m.Ops_Region AS ops_region, m.Market AS market, m.City AS city, t.*
    FROM t JOIN market_map m ON t.start_city = m.City
  UNION ALL SELECT DISTINCT 'market', m.Ops_Region, m.Market, NULL, t.* FROM t JOIN market_map m ON t.start_city = m.City
  UNION ALL SELECT DISTINCT 'region', m.Ops_Region, NULL, NULL, t.* FROM t JOIN market_map m ON t.start_city = m.City
  UNION ALL SELECT 'total', NULL, NULL, NULL, t.* FROM t
)
SELECT level, time_dimension, ops_region, market, city, count(*) AS trips, count(DISTINCT user_id) AS riders,
  sum(money) AS collected
FROM placed GROUP BY ALL"""
