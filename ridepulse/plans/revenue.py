"""Revenue views: trip value breakdown, money per rider and the weekly market scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import labels
from ridepulse.functions.aggregates import money_collected, ratio, sum0
from ridepulse.functions.predicates import ANY, matches
from ridepulse.operators.relational import null_safe_join
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL
from ridepulse.plans.tables import TRIP_PERIOD, period

REVENUE_PARTS = ("coupons", "pass_value", "free", "collected")


def revenue_breakdown(
    trips: DataFrame, grain: str = "week", market: str | None = ANY, by_market: bool = False
) -> DataFrame:
    """Trip value per period split four ways: coupon amounts, the price of pass rides,
    the price of free rides and money collected (balance, credit and receipts, each
    summed separately). Long form (``payment_type``, ``revenue``) for one market
    pattern, wide form with one column per part when ``by_market``."""
    rows = trips if by_market else trips.where(matches("market", market))
    mkeys = ["market"] if by_market else []
    ptype = F.col("trip_payment_type")
    wide = rows.groupBy(*mkeys, F.col(period(TRIP_PERIOD, grain)).alias("time_dimension")).agg(
        sum0("coupon_amount").alias("coupons"),
        sum0(F.when(ptype == labels.PAYMENT_PASS, F.col("price"))).alias("pass_value"),
        sum0(F.when(ptype == labels.PAYMENT_FREE, F.col("price"))).alias("free"),
        money_collected().alias("collected"),
    )
    if by_market:
        return wide
    return wide.unpivot(["time_dimension"], list(REVENUE_PARTS), "payment_type", "revenue")


def _trip_money(trips: DataFrame, period_col: str) -> DataFrame:
    return trips.groupBy("market", F.col(period_col).alias("time_dimension")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("user_id").alias("riders"),
        money_collected().alias("trip_money"),
    )


def revenue_per_rider_monthly(trips: DataFrame, passes: DataFrame) -> DataFrame:
    """Monthly trip money plus pass money (buyer's home market) per active rider."""
    t = _trip_money(trips, "trip_month")
    p = passes.groupBy("market", F.col("pay_month").alias("time_dimension")).agg(sum0("money").alias("pass_money"))
    both = null_safe_join(t, p, ["market", "time_dimension"], "full")
    riders = F.coalesce(F.col("riders"), F.lit(0)).cast("bigint")
    trip_money = F.coalesce(F.col("trip_money"), F.lit(0.0))
    pass_money = F.coalesce(F.col("pass_money"), F.lit(0.0))
    return both.where(F.col("time_dimension").isNotNull()).select(
        "market",
        "time_dimension",
        riders.alias("riders"),
        trip_money.alias("trip_money"),
        pass_money.alias("pass_money"),
        ratio(trip_money + pass_money, riders).alias("per_rider"),
    )


def _or_zero(c: str, zero) -> Column:
    return F.coalesce(F.col(c), F.lit(zero))


def market_scorecard(users: DataFrame, trips: DataFrame, passes: DataFrame) -> DataFrame:
    """One weekly row per market: downloads, registrations, trips, riders, money
    collected on trips and pass money; zeros where a source has nothing that week."""
    u = users.groupBy("market", F.col("start_week").alias("time_dimension")).agg(
        F.count(F.lit(1)).alias("downloads"), F.sum("has_registered").cast("bigint").alias("registrations")
    )
    t = _trip_money(trips, "trip_week").withColumnRenamed("trip_money", "collected")
    p = passes.groupBy("market", F.col("pay_week").alias("time_dimension")).agg(sum0("money").alias("pass_money"))
    keys = ["market", "time_dimension"]
    both = null_safe_join(null_safe_join(u, t, keys, "full"), p, keys, "full")
    return both.where(F.col("time_dimension").isNotNull()).select(
        *keys,
        _or_zero("downloads", 0).cast("bigint").alias("downloads"),
        _or_zero("registrations", 0).cast("bigint").alias("registrations"),
        _or_zero("trips", 0).cast("bigint").alias("trips"),
        _or_zero("riders", 0).cast("bigint").alias("riders"),
        _or_zero("collected", 0.0).alias("collected"),
        _or_zero("pass_money", 0.0).alias("pass_money"),
    )


REVENUE_BREAKDOWN_BY_MARKET_SQL = "WITH " + CLEAN_TABLES_SQL + """
SELECT market, trip_week AS time_dimension,
  coalesce(sum(coupon_amount), 0) AS coupons,
  coalesce(sum(price) FILTER (WHERE trip_payment_type = 'Pass'), 0) AS pass_value,
  coalesce(sum(price) FILTER (WHERE trip_payment_type = 'Free'), 0) AS free,
  coalesce(sum(balance), 0) + coalesce(sum(credit_balance), 0) + coalesce(sum(receipts), 0) AS collected
FROM trips GROUP BY ALL"""

REVENUE_BREAKDOWN_SQL = "WITH " + CLEAN_TABLES_SQL + """,
wide AS (
  SELECT trip_week AS time_dimension,
    coalesce(sum(coupon_amount), 0) AS coupons,
    coalesce(sum(price) FILTER (WHERE trip_payment_type = 'Pass'), 0) AS pass_value,
    coalesce(sum(price) FILTER (WHERE trip_payment_type = 'Free'), 0) AS free,
    coalesce(sum(balance), 0) + coalesce(sum(credit_balance), 0) + coalesce(sum(receipts), 0) AS collected
  FROM trips WHERE market IS NOT NULL GROUP BY ALL
)
SELECT time_dimension, 'coupons' AS payment_type, coupons AS revenue FROM wide
UNION ALL SELECT time_dimension, 'pass_value', pass_value FROM wide
UNION ALL SELECT time_dimension, 'free', free FROM wide
UNION ALL SELECT time_dimension, 'collected', collected FROM wide"""

REVENUE_PER_RIDER_MONTHLY_SQL = "WITH " + CLEAN_TABLES_SQL + """,
t AS (
  SELECT market, trip_month AS time_dimension, count(DISTINCT user_id) AS riders,
    coalesce(sum(balance), 0) + coalesce(sum(credit_balance), 0) + coalesce(sum(receipts), 0) AS trip_money
  FROM trips GROUP BY ALL
),
p AS (SELECT market, pay_month AS time_dimension, coalesce(sum(money), 0) AS pass_money FROM passes GROUP BY ALL),
keys AS (SELECT market, time_dimension FROM t UNION SELECT market, time_dimension FROM p)
SELECT k.market, k.time_dimension, coalesce(t.riders, 0) AS riders, coalesce(t.trip_money, 0) AS trip_money,
  coalesce(p.pass_money, 0) AS pass_money,
  (coalesce(t.trip_money, 0) + coalesce(p.pass_money, 0)) / nullif(coalesce(t.riders, 0), 0) AS per_rider
FROM (SELECT * FROM keys WHERE time_dimension IS NOT NULL) k
LEFT JOIN t ON k.market IS NOT DISTINCT FROM t.market AND k.time_dimension IS NOT DISTINCT FROM t.time_dimension
LEFT JOIN p ON k.market IS NOT DISTINCT FROM p.market AND k.time_dimension IS NOT DISTINCT FROM p.time_dimension"""

MARKET_SCORECARD_SQL = "WITH " + CLEAN_TABLES_SQL + """,
u AS (SELECT market, start_week AS time_dimension, count(*) AS downloads, sum(has_registered) AS registrations
      FROM users GROUP BY ALL),
t AS (SELECT market, trip_week AS time_dimension, count(*) AS trips, count(DISTINCT user_id) AS riders,
        coalesce(sum(balance), 0) + coalesce(sum(credit_balance), 0) + coalesce(sum(receipts), 0) AS collected
      FROM trips GROUP BY ALL),
p AS (SELECT market, pay_week AS time_dimension, coalesce(sum(money), 0) AS pass_money FROM passes GROUP BY ALL),
keys AS (SELECT market, time_dimension FROM u UNION SELECT market, time_dimension FROM t
         UNION SELECT market, time_dimension FROM p)
SELECT k.market, k.time_dimension, CAST(coalesce(u.downloads, 0) AS BIGINT) AS downloads,
  CAST(coalesce(u.registrations, 0) AS BIGINT) AS registrations, CAST(coalesce(t.trips, 0) AS BIGINT) AS trips,
  CAST(coalesce(t.riders, 0) AS BIGINT) AS riders, coalesce(t.collected, 0) AS collected,
  coalesce(p.pass_money, 0) AS pass_money
FROM (SELECT * FROM keys WHERE time_dimension IS NOT NULL) k
LEFT JOIN u ON k.market IS NOT DISTINCT FROM u.market AND k.time_dimension IS NOT DISTINCT FROM u.time_dimension
LEFT JOIN t ON k.market IS NOT DISTINCT FROM t.market AND k.time_dimension IS NOT DISTINCT FROM t.time_dimension
LEFT JOIN p ON k.market IS NOT DISTINCT FROM p.market AND k.time_dimension IS NOT DISTINCT FROM p.time_dimension"""
