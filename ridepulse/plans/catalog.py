"""Picker values and per-user lifetime facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.aggregates import sum0
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL


def filter_options(users: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct non-null values offered in the market, payment-type and coupon pickers,
    with their ascending position per kind (the text NULL is a coupon value)."""

    def offered(df: DataFrame, **kinds: str) -> DataFrame:
        pairs = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in kinds.items()]
        # Distinct combinations first: few are left to spread out into one row per kind.
        return df.select(*kinds.values()).distinct().select(F.inline(F.array(*pairs))).where("value is not null")

    of_trips = offered(trips, trip_market="market", payment_type="trip_payment_type", coupon="coupon_name")
    values = offered(users, user_market="market").unionByName(of_trips).distinct()
    # Each kind holds a fixed, small catalogue (markets, payment types, coupons).
    position = F.dense_rank().over(Window.partitionBy("kind").orderBy("value"))
    return values.select("kind", "value", position.cast("int").alias("position"))


def user_lifetime_summary(users: DataFrame, rides: DataFrame, purchases: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per user: trips, first and last trip time, money spent on trips, pass
    purchases and money, ratings and mean grade.

    ``rides`` and ``purchases`` hold each trip and purchase once (see ``RideTables``), so a city on two
    sheet lines doubles neither.
    """
    t = (
        rides.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("trip_time").alias("first_trip_time"),
            F.max("trip_time").alias("last_trip_time"),
            F.sum(
                F.coalesce(F.col("balance"), F.lit(0.0))
                + F.coalesce(F.col("credit_balance"), F.lit(0.0))
                + F.coalesce(F.col("receipts"), F.lit(0.0))
            ).alias("spent"),
        )
    )
    p = (
        purchases.groupBy("user_id")
        .agg(F.count_distinct("create_time").alias("pass_purchases"), sum0("money").alias("pass_money"))
    )
    f = (
        feedback.where(F.col("user_id").isNotNull())
        .select("user_id", "id", "grade")
        .distinct()
        .groupBy("user_id")
        .agg(F.count_distinct("id").alias("ratings"), F.avg("grade").alias("avg_grade"))
    )
    out = users.select("user_id").distinct().join(t, "user_id", "left").join(p, "user_id", "left").join(f, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        "first_trip_time",
        "last_trip_time",
        F.coalesce(F.col("spent"), F.lit(0.0)).alias("spent"),
        F.coalesce(F.col("pass_purchases"), F.lit(0)).cast("bigint").alias("pass_purchases"),
        F.coalesce(F.col("pass_money"), F.lit(0.0)).alias("pass_money"),
        F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"),
        "avg_grade",
    )


FILTER_OPTIONS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
vals AS (
  SELECT DISTINCT 'user_market' AS kind, market AS value FROM users WHERE market IS NOT NULL
  UNION SELECT DISTINCT 'trip_market', market FROM trips WHERE market IS NOT NULL
  UNION SELECT DISTINCT 'payment_type', trip_payment_type FROM trips WHERE trip_payment_type IS NOT NULL
  UNION SELECT DISTINCT 'coupon', coupon_name FROM trips WHERE coupon_name IS NOT NULL
)
SELECT kind, value, CAST(dense_rank() OVER (PARTITION BY kind ORDER BY value) AS INTEGER) AS position FROM vals"""

USER_LIFETIME_SUMMARY_SQL = "WITH " + CLEAN_TABLES_SQL + """,
t AS (
  SELECT user_id, count(*) AS trips, min(trip_time) AS first_trip_time, max(trip_time) AS last_trip_time,
    sum(coalesce(balance, 0) + coalesce(credit_balance, 0) + coalesce(receipts, 0)) AS spent
  FROM (SELECT DISTINCT * EXCLUDE (market) FROM trips) WHERE user_id IS NOT NULL GROUP BY user_id
),
p AS (
  SELECT user_id, count(DISTINCT create_time) AS pass_purchases, coalesce(sum(money), 0) AS pass_money
  FROM (SELECT DISTINCT * EXCLUDE (market) FROM passes) GROUP BY user_id
),
f AS (
  SELECT user_id, count(DISTINCT id) AS ratings, avg(grade) AS avg_grade
  FROM (SELECT DISTINCT user_id, id, grade FROM feedback WHERE user_id IS NOT NULL) GROUP BY user_id
)
SELECT u.user_id, coalesce(t.trips, 0) AS trips, t.first_trip_time, t.last_trip_time, coalesce(t.spent, 0) AS spent,
  coalesce(p.pass_purchases, 0) AS pass_purchases, coalesce(p.pass_money, 0) AS pass_money,
  coalesce(f.ratings, 0) AS ratings, f.avg_grade
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN t USING (user_id) LEFT JOIN p USING (user_id)
LEFT JOIN f USING (user_id)"""
