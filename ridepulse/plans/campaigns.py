"""Audiences for push campaigns and offers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import labels
from ridepulse.functions.aggregates import money_collected
from ridepulse.operators.relational import attach_market, in_sequence, newest_per_key, null_safe_join
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL, USER_RECORD_COLUMNS

UNKNOWN_MARKET = "Unknown"


def device_tokens(raw_users: DataFrame) -> DataFrame:
    """Device token of each user's newest record, the one that the users table keeps; only usable ones."""
    newest = newest_per_key(raw_users.select(*USER_RECORD_COLUMNS, "pushtoken"), "userid", "createtime")
    return newest.where(F.col("pushtoken").rlike(r"\S")).select(F.col("userid").alias("user_id"), "pushtoken")


def campaign_audience(raw_users: DataFrame, users_base: DataFrame, rides: DataFrame, market_map: DataFrame) -> DataFrame:
    """Registered users who can be reached by push, with home market and today's recency segment.

    Today is the day of the latest trip. The segment is the label that a trip taken today would get.
    A user whose city is on two sheet lines has a row for each; one without a market is 'Unknown'.
    """
    last = rides.where("user_id is not null").groupBy("user_id").agg(F.max("trip_date").alias("last_trip_date"))
    today = rides.agg(F.max("trip_date").alias("_today"))  # one row
    reached = (
        users_base.where("has_registered = 1")
        .join(device_tokens(raw_users), "user_id")
        .join(last, "user_id", "left")
        .crossJoin(F.broadcast(today))
    )
    segment = labels.recency_segment(F.datediff("_today", "join_date"), F.datediff("_today", "last_trip_date"))
    placed = attach_market(reached.withColumn("segment", segment), market_map, "user_city", unknown=UNKNOWN_MARKET)
    return placed.select("user_id", "market", "pushtoken", "last_trip_date", "segment")


def campaign_holdout(audience: DataFrame, control_share: float = 0.1, seed: int = 1) -> DataFrame:
    """Splits an audience into a treated and a control group of the same make-up.

    Within each market and segment exactly ``control_share`` of the users, rounded down, are the control
    group. Users are ranked by a hash of seed and id, so the same audience and seed always give the same
    split. A user with rows in two markets counts in the first by name.
    """
    stratum = ["market", "segment"]
    users = audience.groupBy("user_id").agg(F.min(F.struct(*stratum)).alias("s")).select("user_id", "s.*")
    users = users.withColumn("_draw", F.sha2(F.concat_ws(":", F.lit(str(seed)), "user_id"), 256))
    # A stratum can hold most users: its ranks are worked out in 65,536 slices of the hash.
    ranked = in_sequence(users, stratum, {"_slice": F.substring("_draw", 1, 4)}, ["_draw", "user_id"], "_rank")
    wanted = users.groupBy(*stratum).agg(F.floor(F.count(F.lit(1)) * F.lit(Decimal(str(control_share)))).alias("_controls"))
    group = F.when(F.col("_rank") <= F.col("_controls"), "control").otherwise("treated")
    return null_safe_join(ranked, wanted, stratum).select("user_id", *stratum, group.alias("campaign_group"))


def pass_offer_audience(
    users_base: DataFrame, rides: DataFrame, purchases: DataFrame, pass_type: str = "Monthly Pass", days: int = 30
) -> DataFrame:
    """Registered riders without a valid pass who lately paid more for single rides than a pass costs.

    The period is the last ``days`` days up to the latest trip. The price is that of the newest sale of
    ``pass_type`` with a price; without one there is nobody to make an offer to.
    """
    today = rides.agg(F.max("trip_date").alias("_today"))  # one row, as is the price
    price = (
        purchases.where((F.col("pass_type") == pass_type) & (F.col("price") > 0))
        .agg(F.max(F.struct("create_time", "price")).alias("_sale"))
        .select(F.col("_sale.price").alias("pass_price"))
    )
    covered = purchases.join(F.broadcast(today), F.col("_today").between(F.col("start_date"), F.col("end_date"))).select("user_id")
    recent = rides.join(F.broadcast(today), F.col("trip_date") > F.date_sub("_today", days))
    paid = recent.where("user_id is not null").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trips"), F.round(money_collected(), 2).alias("spent")
    )
    return (
        paid.join(F.broadcast(price), F.col("spent") > F.col("pass_price"))
        .join(users_base.where("has_registered = 1"), "user_id", "left_semi")
        .join(covered, "user_id", "left_anti")
        .select("user_id", "trips", "spent", "pass_price", (F.col("spent") - F.col("pass_price")).alias("saving"))
    )


CAMPAIGN_AUDIENCE_SQL = "WITH " + CLEAN_TABLES_SQL + r""",
today AS (SELECT max(trip_date) AS d FROM trips_2018),
last_trips AS (SELECT user_id, max(trip_date) AS last_trip_date FROM trips_2018 GROUP BY user_id),
tokens AS (
  SELECT userid, pushtoken FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY createtime DESC NULLS LAST,
      state DESC NULLS LAST, is_bind_card DESC NULLS LAST, user_city DESC NULLS LAST,
      total_trips DESC NULLS LAST, first_trip DESC NULLS LAST, last_trip DESC NULLS LAST,
      pushtoken DESC NULLS LAST) AS rn
    FROM rider_export WHERE userid IS NOT NULL)
  WHERE rn = 1 AND regexp_matches(pushtoken, '\S')
),
days AS (
  SELECT u.user_id, coalesce(u.market, 'Unknown') AS market, pushtoken, last_trip_date,
    d - join_date AS since_join, d - last_trip_date AS since_last
  FROM users u JOIN tokens ON userid = u.user_id LEFT JOIN last_trips l ON l.user_id = u.user_id, today
  WHERE has_registered = 1
)
SELECT user_id, market, pushtoken, last_trip_date,
  CASE WHEN since_join <= 7 THEN 'New User' WHEN since_last <= 28 THEN 'Returning User'
    WHEN since_last > 28 THEN 'Lapsed User' WHEN since_join > 7 THEN 'First Time User' ELSE 'Other' END AS segment
FROM days"""

CAMPAIGN_HOLDOUT_SQL = "WITH audience AS (" + CAMPAIGN_AUDIENCE_SQL + """),
members AS (SELECT user_id, min(market) AS market, any_value(segment) AS segment FROM audience GROUP BY user_id),
drawn AS (
  SELECT *, row_number() OVER (PARTITION BY market, segment ORDER BY sha256('1:' || user_id), user_id) AS place,
    count(*) OVER (PARTITION BY market, segment) AS size
  FROM members
)
SELECT user_id, market, segment, CASE WHEN place <= size // 10 THEN 'control' ELSE 'treated' END AS campaign_group
FROM drawn"""

PASS_OFFER_AUDIENCE_SQL = "WITH " + CLEAN_TABLES_SQL + """,
today AS (SELECT max(trip_date) AS d FROM trips_2018),
price AS (
  SELECT price AS pass_price FROM passes WHERE pass_type = 'Monthly Pass' AND price > 0
  ORDER BY create_time DESC, price DESC LIMIT 1
),
paid AS (
  SELECT user_id, count(*) AS trips,
    round(sum(coalesce(balance, 0) + coalesce(credit_balance, 0) + coalesce(receipts, 0)), 2) AS spent
  FROM trips_2018, today WHERE trip_date BETWEEN d - 29 AND d GROUP BY user_id
)
SELECT user_id, trips, spent, pass_price, spent - pass_price AS saving FROM paid, price
WHERE spent > pass_price AND user_id IN (SELECT user_id FROM users_base WHERE has_registered = 1)
  AND NOT EXISTS (SELECT 1 FROM passes p, today WHERE p.user_id = paid.user_id AND d BETWEEN start_date AND end_date)"""
