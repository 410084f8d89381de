"""Cohort retention, trips-per-rider histograms, active users and time to first trip.

Cohorts are registered users by home market; their trips count in any market. Trips
are first reduced per rider (distinct active periods, distinct orders), so no join
multiplies a rider's trips by the cohort table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.aggregates import count_distinct_with_null, money_collected, ratio, sum0
from ridepulse.functions.predicates import ANY, matches
from ridepulse.operators.relational import null_safe_join, running_total, with_group_total
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL
from ridepulse.plans.tables import TRIP_PERIOD, USER_PERIOD, period

COHORT_START = "2018-01-01 00:00:00"


def cohort_users(
    users: DataFrame, grain: str, market: str | None, by_market: bool, cohort_start: str = COHORT_START
) -> DataFrame:
    """Registered users who downloaded on or after ``cohort_start``: one row per
    (market if by_market, cohort period, user) with the user's start week and month."""
    p = period(USER_PERIOD, grain)
    rows = users.where(
        (F.col("has_registered") == 1)
        & (F.col("download_date") >= F.lit(cohort_start).cast("timestamp_ntz"))
    )
    if not by_market:
        rows = rows.where(matches("market", market))
    keys = (["market"] if by_market else []) + [F.col(p).alias("time_dimension")]
    return rows.select(*keys, "user_id", "start_week", "start_month").distinct()


def cohort_retention(
    users: DataFrame,
    trips: DataFrame,
    grain: str = "week",
    market: str | None = ANY,
    by_market: bool = False,
    max_offset: int | None = None,
) -> DataFrame:
    """Share of each cohort riding in each later period.

    The offset is in calendar months for the month grain (across years) and in weeks
    from the rider's own start week otherwise. Cells without riders have no row.
    ``max_offset`` cuts the result after sizes and rates are computed.
    """
    keys = (["market"] if by_market else []) + ["time_dimension"]
    cohort = cohort_users(users, grain, market, by_market)
    if grain == "month":
        activity = trips.where(F.col("user_id").isNotNull()).select("user_id", "trip_month").distinct()
        offset = F.months_between("trip_month", "start_month").cast("int")
    else:
        activity = trips.where(F.col("user_id").isNotNull()).select("user_id", "trip_week").distinct()
        offset = (F.datediff("trip_week", "start_week") / 7).cast("int")
    cells = (
        cohort.join(activity, "user_id")
        .withColumn("period_offset", offset)
        .where(F.col("period_offset") >= 0)
        .groupBy(*keys, "period_offset")
        .agg(F.count(F.lit(1)).alias("riders"))
    )
    sizes = cohort.groupBy(*keys).agg(F.count(F.lit(1)).alias("users"))
    out = null_safe_join(cells, sizes, keys)
    if max_offset is not None:
        out = out.where(F.col("period_offset") <= max_offset)
    return out.select(*keys, "period_offset", "riders", "users", ratio("riders", "users").alias("cohort_conversion"))


def trip_distribution(
    users: DataFrame,
    trips: DataFrame,
    grain: str = "week",
    market: str | None = ANY,
    by_market: bool = False,
    null_is_trip: bool = False,
    max_trips: int | None = None,
) -> DataFrame:
    """Histogram of distinct orders per cohort user (from the trips table, any market).

    Users who never rode are in the 0 bucket; ``null_is_trip=True`` counts them as one
    trip instead. Shares sum to 1 per cohort; ``max_trips`` cuts the result after they are computed.
    """
    keys = (["market"] if by_market else []) + ["time_dimension"]
    cohort = cohort_users(users, grain, market, by_market).select(*keys, "user_id")
    per_user = (
        trips.where(F.col("user_id").isNotNull() & F.col("order_id").isNotNull())
        .select("user_id", "order_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )
    none = F.lit(1 if null_is_trip else 0).cast("bigint")
    hist = (
        cohort.join(per_user, "user_id", "left")
        .withColumn("total_trips", F.coalesce(F.col("total_trips"), none))
        .groupBy(*keys, "total_trips")
        .agg(F.count(F.lit(1)).alias("riders"))
    )
    hist = with_group_total(hist, keys, "riders", "total_riders")
    if max_trips is not None:
        hist = hist.where(F.col("total_trips") <= max_trips)
    return hist.select(
        *keys, "total_trips", "riders", "total_riders", ratio("riders", "total_riders").alias("percent_riders")
    )


def active_users(
    users: DataFrame,
    trips: DataFrame,
    grain: str = "week",
    market: str | None = ANY,
    by_market: bool = False,
) -> DataFrame:
    """Active riders per period against cumulative registered users.

    Active riders are distinct user ids of trips in the period (trip market; a null id
    is one rider). Registered users are counted per start period (home market, any
    year) and accumulated in period order. ``inactive_users`` is the difference and is
    not clamped. Periods missing on either side have no rows.
    """
    mkeys = ["market"] if by_market else []
    tp, up = period(TRIP_PERIOD, grain), period(USER_PERIOD, grain)
    t, u = trips, users.where(F.col("has_registered") == 1)
    if not by_market:
        t, u = t.where(matches("market", market)), u.where(matches("market", market))
    active = t.groupBy(*mkeys, F.col(tp).alias("time_dimension")).agg(
        count_distinct_with_null("user_id").alias("active")
    )
    registered = u.groupBy(*mkeys, F.col(up).alias("time_dimension")).agg(F.count(F.lit(1)).alias("registered"))
    registered = running_total(registered, mkeys, "time_dimension", "registered", "total")
    both = null_safe_join(active, registered.drop("registered"), mkeys + ["time_dimension"])
    long = both.select(
        *mkeys,
        "time_dimension",
        F.explode(
            F.array(
                F.struct(F.lit("inactive_users").alias("segment"), (F.col("total") - F.col("active")).alias("users")),
                F.struct(F.lit("active_users").alias("segment"), F.col("active").alias("users")),
            )
        ).alias("_s"),
    )
    return long.select(*mkeys, "time_dimension", "_s.segment", F.col("_s.users").cast("bigint").alias("users"))


def days_to_first_trip(users: DataFrame, trips: DataFrame) -> DataFrame:
    """Registered users by whole days from joining to their first trip, per home market.

    Days may be negative; users without trips or a join date are in the null bucket.
    """
    reg = users.where(F.col("has_registered") == 1).select("market", "user_id", "join_date").distinct()
    first = trips.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("trip_date").alias("_first"))
    rows = reg.join(first, "user_id", "left").withColumn("days", F.datediff("_first", "join_date"))
    hist = rows.groupBy("market", "days").agg(F.count(F.lit(1)).alias("users"))
    hist = with_group_total(hist, ["market"], "users", "_all")
    return hist.select("market", "days", "users", ratio("users", "_all").alias("share"))


def _cohort_sql(by_market: bool, monthly: bool = False, max_offset: int | None = None) -> str:
    m = "market, " if by_market else ""
    cohort_col = "start_month" if monthly else "start_week"
    market_filter = "" if by_market else "AND market IS NOT NULL"
    offset = (
        "CAST(datediff('month', c.start_month, a.trip_month) AS INTEGER)"
        if monthly
        else "CAST((a.trip_week - c.start_week) / 7 AS INTEGER)"
    )
    period_col = "trip_month" if monthly else "trip_week"
    cut = f"WHERE period_offset <= {max_offset}" if max_offset is not None else ""
    join_keys = " AND ".join(["r.time_dimension = s.time_dimension"] + (["r.market IS NOT DISTINCT FROM s.market"] if by_market else []))
    return "WITH " + CLEAN_TABLES_SQL + f""",
cohort AS (
  SELECT DISTINCT {m}{cohort_col} AS time_dimension, user_id, start_week, start_month FROM users
  WHERE has_registered = 1 AND download_date >= TIMESTAMP '2018-01-01 00:00:00' {market_filter}
),
activity AS (SELECT DISTINCT user_id, {period_col} FROM trips WHERE user_id IS NOT NULL),
cells AS (
  SELECT {m.replace('market', 'c.market')}c.time_dimension, {offset} AS period_offset, count(DISTINCT c.user_id) AS riders
  FROM cohort c JOIN activity a ON c.user_id = a.user_id
  WHERE {offset} >= 0
  GROUP BY ALL
),
sizes AS (SELECT {m}time_dimension, count(DISTINCT user_id) AS users FROM cohort GROUP BY ALL)
SELECT {m.replace('market', 'r.market')}r.time_dimension, r.period_offset, r.riders, s.users, r.riders / s.users AS cohort_conversion
FROM cells r JOIN sizes s ON {join_keys}
{cut}"""


COHORT_RETENTION_SQL = _cohort_sql(False)
COHORT_RETENTION_BY_MARKET_SQL = _cohort_sql(True)
COHORT_RETENTION_MONTHLY_SQL = _cohort_sql(False, monthly=True)
COHORT_RETENTION_CHART_SQL = _cohort_sql(False, max_offset=13)


def _distribution_sql(by_market: bool) -> str:
    m = "market, " if by_market else ""
    market_filter = "" if by_market else "AND market IS NOT NULL"
    return "WITH " + CLEAN_TABLES_SQL + f""",
cohort AS (
  SELECT DISTINCT {m}start_week AS time_dimension, user_id FROM users
  WHERE has_registered = 1 AND download_date >= TIMESTAMP '2018-01-01 00:00:00' {market_filter}
),
per_user AS (
  SELECT user_id, count(DISTINCT order_id) AS n FROM trips
  WHERE user_id IS NOT NULL AND order_id IS NOT NULL GROUP BY user_id
),
hist AS (
  SELECT {m.replace('market', 'c.market')}c.time_dimension, CAST(coalesce(p.n, 0) AS BIGINT) AS total_trips,
    count(DISTINCT c.user_id) AS riders
  FROM cohort c LEFT JOIN per_user p ON c.user_id = p.user_id GROUP BY ALL
)
SELECT {m}time_dimension, total_trips, riders,
  CAST(sum(riders) OVER (PARTITION BY {m}time_dimension) AS BIGINT) AS total_riders,
  riders / sum(riders) OVER (PARTITION BY {m}time_dimension) AS percent_riders
FROM hist"""


TRIP_DISTRIBUTION_SQL = _distribution_sql(False)
TRIP_DISTRIBUTION_BY_MARKET_SQL = _distribution_sql(True)


def _active_sql(by_market: bool) -> str:
    m = "market, " if by_market else ""
    market_filter = "" if by_market else "AND market IS NOT NULL"
    trip_filter = "" if by_market else "WHERE market IS NOT NULL"
    join_keys = " AND ".join(["a.time_dimension = r.time_dimension"] + (["a.market IS NOT DISTINCT FROM r.market"] if by_market else []))
    return "WITH " + CLEAN_TABLES_SQL + f""",
active AS (
  SELECT {m}trip_week AS time_dimension,
    count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS active
  FROM trips {trip_filter} GROUP BY ALL
),
reg AS (
  SELECT {m}start_week AS time_dimension, count(*) AS n FROM users
  WHERE has_registered = 1 {market_filter} GROUP BY ALL
),
running AS (
  SELECT {m}time_dimension,
    sum(n) OVER ({'PARTITION BY market ' if by_market else ''}ORDER BY time_dimension NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM reg
)
SELECT {m.replace('market', 'a.market')}a.time_dimension, 'active_users' AS segment, CAST(a.active AS BIGINT) AS users
FROM active a JOIN running r ON {join_keys}
UNION ALL
SELECT {m.replace('market', 'a.market')}a.time_dimension, 'inactive_users' AS segment, CAST(r.total - a.active AS BIGINT) AS users
FROM active a JOIN running r ON {join_keys}"""


ACTIVE_USERS_SQL = _active_sql(False)
ACTIVE_USERS_BY_MARKET_SQL = _active_sql(True)

DAYS_TO_FIRST_TRIP_SQL = "WITH " + CLEAN_TABLES_SQL + """,
reg AS (SELECT DISTINCT market, user_id, join_date FROM users WHERE has_registered = 1),
firsts AS (SELECT user_id, min(trip_date) AS first_day FROM trips WHERE user_id IS NOT NULL GROUP BY user_id),
hist AS (
  SELECT r.market, CAST(f.first_day - r.join_date AS INTEGER) AS days, count(*) AS users
  FROM reg r LEFT JOIN firsts f ON r.user_id = f.user_id GROUP BY ALL
)
SELECT market, days, users, users / sum(users) OVER (PARTITION BY market) AS share FROM hist"""


def cohort_lifetime_value(users: DataFrame, rides: DataFrame, purchases: DataFrame) -> DataFrame:
    """Money that each cohort has brought in per user, week by week after joining, trips and passes together.

    A cohort is a home market and week of joining. ``rides`` and ``purchases`` hold each trip and purchase
    once; money from before the week of joining is left out. Weeks without a trip or purchase have no row.
    """
    cohort = cohort_users(users, "week", None, by_market=True).select("market", "time_dimension", "user_id")
    sizes = cohort.groupBy("market", "time_dimension").agg(F.count(F.lit(1)).alias("users"))
    ridden = rides.groupBy("user_id", F.col("trip_week").alias("_week")).agg(money_collected().alias("trip_money"))
    bought = purchases.where("pay_date is not null").groupBy("user_id", F.col("pay_week").alias("_week")).agg(sum0("money").alias("pass_money"))
    spent = ridden.unionByName(bought, allowMissingColumns=True)
    offset = (F.datediff("_week", "time_dimension") / 7).cast("int")
    weeks = (
        cohort.join(spent, "user_id")
        .where(F.col("_week") >= F.col("time_dimension"))
        .groupBy("market", "time_dimension", offset.alias("period_offset"))
        .agg(sum0("trip_money").alias("trip_money"), sum0("pass_money").alias("pass_money"))
        .withColumn("_money", F.col("trip_money") + F.col("pass_money"))
    )
    total = running_total(weeks, ["market", "time_dimension"], "period_offset", "_money", "_total")
    return null_safe_join(total, sizes, ["market", "time_dimension"]).select(
        "market", "time_dimension", "period_offset", "users", "trip_money", "pass_money", ratio("_total", "users").alias("value_per_user")
    )


COHORT_LIFETIME_VALUE_SQL = "WITH " + CLEAN_TABLES_SQL + """,
c AS (
  SELECT DISTINCT market, start_week, user_id FROM users
  WHERE has_registered = 1 AND download_date >= TIMESTAMP '2018-01-01'
),
n AS (SELECT market, start_week, count(*) AS users FROM c GROUP BY ALL),
m AS (
  SELECT user_id, trip_week AS week, coalesce(balance, 0) + coalesce(credit_balance, 0) + coalesce(receipts, 0) AS trip_money,
    0 AS pass_money FROM trips_2018
  UNION ALL SELECT user_id, pay_week, 0, money FROM (SELECT DISTINCT * EXCLUDE (market) FROM passes) WHERE pay_date IS NOT NULL
),
w AS (
  SELECT market, start_week, CAST((week - start_week) / 7 AS INTEGER) AS period_offset, sum(trip_money) AS trip_money,
    sum(pass_money) AS pass_money FROM c JOIN m USING (user_id) WHERE week >= start_week GROUP BY ALL
)
SELECT w.market, w.start_week AS time_dimension, period_offset, users, trip_money, pass_money,
  sum(trip_money + pass_money) OVER (PARTITION BY w.market, w.start_week ORDER BY period_offset) / users AS value_per_user
FROM w JOIN n ON w.market IS NOT DISTINCT FROM n.market AND w.start_week = n.start_week"""
