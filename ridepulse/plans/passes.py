"""Pass subscription reports: subscriptions, sales, free-week conversion, cash by pay
period, renewal spells and trips covered by a valid pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import labels
from ridepulse.functions.aggregates import count_where, ratio, sum0
from ridepulse.functions.predicates import ANY, matches
from ridepulse.functions.time import week_start
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL
from ridepulse.plans.tables import PAY_PERIOD, SUBSCRIPTION_PERIOD, period

SUBSCRIPTION_KEYS = ("user_id", "user_city", "pass_type", "auto_renew")


def pass_subscriptions(
    passes: DataFrame, market: str | None = ANY, by_market: bool = False, propagate_nulls: bool = False
) -> DataFrame:
    """Collapses purchases and renewals into one row per subscription.

    A subscription is a (user, city, pass type, auto-renew flag); ``passes`` and
    ``pay_periods`` count its distinct creation times, ``revenue`` sums all its money
    into its first start period, and ``current_status`` labels the highest renewal
    status code. Null start dates and free-week flags are ignored; with
    ``propagate_nulls=True`` one null makes the result null instead.
    """
    rows = passes if by_market else passes.where(matches("market", market))
    keys = (["market"] if by_market else []) + list(SUBSCRIPTION_KEYS)
    fw = F.col("freeweek")

    def least(c: str):
        m = F.min(c)
        return F.when(F.count_if(F.col(c).isNull()) == 0, m) if propagate_nulls else m

    min_fw = least("freeweek")
    agg = rows.groupBy(*keys).agg(
        F.count_distinct("create_time").alias("passes"),
        F.count_distinct("create_time").alias("pay_periods"),
        labels.pass_status_label(F.max("autorenew_status")).alias("current_status"),
        least("start_date").alias("day_start"),
        least("start_week").alias("week_start"),
        least("start_month").alias("month_start"),
        least("start_year").alias("year_start"),
        sum0("money").alias("revenue"),
        F.max("price").alias("price"),
        F.max("discount_price").alias("discount_price"),
        F.when(min_fw == 1, F.lit("Yes")).when(min_fw.isNotNull(), F.lit("No")).alias("free_week"),
        (
            F.when(F.count_if(fw.isNull()) == 0, count_where(fw == 2)) if propagate_nulls else count_where(fw == 2)
        ).alias("paid_passes"),
    )
    return agg


def pass_sales(
    subscriptions: DataFrame, grain: str = "week", by_market: bool = False
) -> DataFrame:
    """Subscriptions by first start period and pass type: count, paid conversions,
    buyers, revenue, list and discounted price. A subscription's revenue all falls in
    its first start period (a cohort view, not cash received; see pass_revenue_by_pay_period)."""
    mkeys = ["market"] if by_market else []
    return subscriptions.groupBy(
        *mkeys, F.col(period(SUBSCRIPTION_PERIOD, grain)).alias("time_dimension"), "pass_type"
    ).agg(
        F.count(F.lit(1)).alias("passes"),
        count_where(F.col("paid_passes") > 0).alias("converted"),
        F.count_distinct("user_id").alias("users"),
        sum0("revenue").alias("revenue"),
        sum0("price").alias("full_price"),
        sum0("discount_price").alias("discounted_price"),
    )


def pass_conversion(subscriptions: DataFrame, grain: str = "week", by_market: bool = False) -> DataFrame:
    """Auto-renewing subscriptions that started with a free week, by first start period:
    how many went on to a paid period."""
    rows = subscriptions.where((F.col("auto_renew") == "Yes") & (F.col("free_week") == "Yes"))
    mkeys = ["market"] if by_market else []
    agg = rows.groupBy(*mkeys, F.col(period(SUBSCRIPTION_PERIOD, grain)).alias("time_dimension")).agg(
        F.count(F.lit(1)).alias("passes"), count_where(F.col("paid_passes") > 0).alias("converted")
    )
    return agg.select(
        *mkeys,
        "time_dimension",
        "passes",
        "converted",
        (F.col("passes") - F.col("converted")).alias("non_converts"),
        ratio("converted", "passes").alias("conversion_rate"),
    )


def pass_churn_by_status(passes: DataFrame, market: str | None = ANY) -> DataFrame:
    """Subscriptions that ended, by the week of their last day, final renewal status and pass type.

    A subscription has ended when its last end date lies before the latest payment of all
    passes; those still running, or without any end date, are left out.
    """
    latest = passes.agg(F.max("pay_date").alias("_latest"))
    ended = (
        passes.where(matches("market", market))
        .groupBy(*SUBSCRIPTION_KEYS)
        .agg(
            F.max("end_date").alias("_end"),
            labels.pass_status_label(F.max("autorenew_status")).alias("current_status"),
            count_where(F.col("freeweek") == 2).alias("_paid"),
        )
        .join(F.broadcast(latest), F.col("_end") < F.col("_latest"))
    )
    return ended.groupBy(week_start("_end").alias("time_dimension"), "current_status", "pass_type").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        count_where(F.col("_paid") > 0).alias("paid"),
        F.count_distinct("user_id").alias("users"),
    )


def pass_revenue_by_pay_period(passes: DataFrame, grain: str = "week") -> DataFrame:
    """Pass money received per pay period, pass type and buyer market (cash view)."""
    return passes.groupBy("market", F.col(period(PAY_PERIOD, grain)).alias("time_dimension"), "pass_type").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        sum0("money").alias("money"),
        count_where(F.col("freeweek") == 1).alias("free_weeks"),
    )


def _merge_intervals(df: DataFrame, keys: list[str], gap_days: int) -> DataFrame:
    """Merges (start_date, end_date) rows per ``keys`` into non-overlapping spells.

    A row opens a new spell when it starts more than ``gap_days`` after the greatest
    end of all earlier rows. The window spans one key's passes, a handful per user.
    """
    w = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    prev_end = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn(
        "_new", F.when(prev_end.isNull() | (F.datediff("start_date", prev_end) > gap_days), 1).otherwise(0)
    ).withColumn("_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return flagged.groupBy(*keys, "_spell").agg(
        F.min("start_date").alias("spell_start"),
        F.max("end_date").alias("spell_end"),
        F.count(F.lit(1)).alias("passes"),
    )


def pass_renewal_spells(passes: DataFrame) -> DataFrame:
    """Continuous coverage spells per user and pass type (renewals within a day join up)."""
    rows = (
        passes.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select("user_id", "pass_type", "start_date", "end_date")
        .distinct()
    )
    spells = _merge_intervals(rows, ["user_id", "pass_type"], 1)
    return spells.select("user_id", "pass_type", "spell_start", "spell_end", "passes")


def pass_holder_trips(trips: DataFrame, passes: DataFrame) -> DataFrame:
    """Weekly trips per market by riders holding a valid pass on the trip date, and
    how many of those were paid with the pass.

    Pass validity is merged into disjoint spells per user and cut into calendar months,
    so each trip meets at most one spell through an equi-join on (user, month) plus a
    date range, and is counted once however many passes cover it.
    """
    valid = (
        passes.where(F.col("user_id").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .where(F.col("start_date") <= F.col("end_date"))
        .select("user_id", "start_date", "end_date")
        .distinct()
    )
    spells = _merge_intervals(valid, ["user_id"], 0).where(F.col("spell_start") <= F.col("spell_end"))
    months = spells.select(
        F.col("user_id").alias("_uid"),
        "spell_start",
        "spell_end",
        F.explode(
            F.sequence(F.trunc("spell_start", "month"), F.trunc("spell_end", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("_month"),
    )
    cond = (
        (F.col("user_id") == F.col("_uid"))
        & (F.col("trip_month") == F.col("_month"))
        & (F.col("trip_date") >= F.col("spell_start"))
        & (F.col("trip_date") <= F.col("spell_end"))
    )
    tagged = trips.join(months, cond, "left").withColumn("covered", F.col("_uid").isNotNull())
    return tagged.groupBy("market", F.col("trip_week").alias("time_dimension"), "covered").agg(
        F.count(F.lit(1)).alias("trips"),
        count_where(F.col("trip_payment_type") == labels.PAYMENT_PASS).alias("pass_paid"),
    )


def _subscriptions_cte(by_market: bool) -> str:
    m = "market, " if by_market else ""
    where = "" if by_market else "WHERE market IS NOT NULL"
    return f""",
subs AS (
  SELECT {m}user_id, user_city, pass_type, auto_renew,
    count(DISTINCT create_time) AS passes, count(DISTINCT create_time) AS pay_periods,
    CASE max(autorenew_status) WHEN 0 THEN 'Undefined' WHEN 1 THEN 'Current' WHEN 3 THEN 'Payment Failed'
      WHEN 4 THEN 'Cancelled' END AS current_status,
    min(start_date) AS day_start, min(start_week) AS week_start, min(start_month) AS month_start,
    min(start_year) AS year_start, coalesce(sum(money), 0) AS revenue, max(price) AS price,
    max(discount_price) AS discount_price,
    CASE WHEN min(freeweek) = 1 THEN 'Yes' WHEN min(freeweek) IS NOT NULL THEN 'No' END AS free_week,
    count(*) FILTER (WHERE freeweek = 2) AS paid_passes
  FROM passes {where} GROUP BY ALL
)"""


PASS_SUBSCRIPTIONS_SQL = "WITH " + CLEAN_TABLES_SQL + _subscriptions_cte(False) + " SELECT * FROM subs"


def _sales_sql(by_market: bool) -> str:
    m = "market, " if by_market else ""
    return "WITH " + CLEAN_TABLES_SQL + _subscriptions_cte(by_market) + f"""
SELECT {m}week_start AS time_dimension, pass_type, count(*) AS passes,
  count(*) FILTER (WHERE paid_passes > 0) AS converted, count(DISTINCT user_id) AS users,
  coalesce(sum(revenue), 0) AS revenue, coalesce(sum(price), 0) AS full_price,
  coalesce(sum(discount_price), 0) AS discounted_price
FROM subs GROUP BY ALL"""


PASS_SALES_SQL = _sales_sql(False)
PASS_SALES_BY_MARKET_SQL = _sales_sql(True)

PASS_CONVERSION_SQL = "WITH " + CLEAN_TABLES_SQL + _subscriptions_cte(False) + """
SELECT week_start AS time_dimension, count(*) AS passes, count(*) FILTER (WHERE paid_passes > 0) AS converted,
  count(*) - count(*) FILTER (WHERE paid_passes > 0) AS non_converts,
  count(*) FILTER (WHERE paid_passes > 0) / count(*) AS conversion_rate
FROM subs WHERE auto_renew = 'Yes' AND free_week = 'Yes' GROUP BY ALL"""

PASS_CHURN_BY_STATUS_SQL = "WITH " + CLEAN_TABLES_SQL + _subscriptions_cte(False) + """,
ends AS (
  SELECT user_id, user_city, pass_type, auto_renew, max(end_date) AS last_day
  FROM passes WHERE market IS NOT NULL GROUP BY ALL
)
SELECT CAST(date_trunc('week', last_day) AS DATE) AS time_dimension, s.current_status, s.pass_type,
  count(*) AS subscriptions, count(*) FILTER (WHERE s.paid_passes > 0) AS paid, count(DISTINCT s.user_id) AS users
FROM subs s JOIN ends e ON s.user_id IS NOT DISTINCT FROM e.user_id AND s.user_city IS NOT DISTINCT FROM e.user_city
  AND s.pass_type = e.pass_type AND s.auto_renew IS NOT DISTINCT FROM e.auto_renew
WHERE last_day < (SELECT max(pay_date) FROM passes)
GROUP BY ALL"""

PASS_REVENUE_BY_PAY_PERIOD_SQL = "WITH " + CLEAN_TABLES_SQL + """
SELECT market, pay_week AS time_dimension, pass_type, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
  coalesce(sum(money), 0) AS money, count(*) FILTER (WHERE freeweek = 1) AS free_weeks
FROM passes GROUP BY ALL"""

PASS_RENEWAL_SPELLS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
rows_ AS (
  SELECT DISTINCT user_id, pass_type, start_date, end_date FROM passes
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN max(end_date) OVER w IS NULL OR start_date - max(end_date) OVER w > 1 THEN 1 ELSE 0 END AS new_spell
  FROM rows_
  WINDOW w AS (PARTITION BY user_id, pass_type ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (
  SELECT *, sum(new_spell) OVER (PARTITION BY user_id, pass_type ORDER BY start_date, end_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM flagged
)
SELECT user_id, pass_type, min(start_date) AS spell_start, max(end_date) AS spell_end, count(*) AS passes
FROM numbered GROUP BY user_id, pass_type, spell"""

PASS_HOLDER_TRIPS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
flags AS (
  SELECT t.*, EXISTS (SELECT 1 FROM passes p WHERE p.user_id = t.user_id
    AND p.start_date <= t.trip_date AND t.trip_date <= p.end_date) AS covered
  FROM trips t
)
SELECT market, trip_week AS time_dimension, covered, count(*) AS trips,
  count(*) FILTER (WHERE trip_payment_type = 'Pass') AS pass_paid
FROM flags GROUP BY ALL"""


def rides_by_purchase(rides: DataFrame, purchases: DataFrame) -> DataFrame:
    """Pass rides per (pass type, start month) of the purchase that each belongs to; nulls where none covers it.

    Rides are first counted by rider and day, so a join on the rider alone meets at most one row per day
    of the calendar. Of several purchases that cover a day, the latest started one takes its rides, then
    the first pass type by name.
    """
    days = rides.where(F.col("trip_payment_type") == labels.PAYMENT_PASS).groupBy("user_id", "trip_date").agg(
        F.count(F.lit(1)).alias("rides"), sum0("price").alias("ride_value")
    )
    spans = purchases.select(F.col("user_id").alias("_buyer"), "start_date", "end_date", "pass_type", "start_month").distinct()
    covered = (F.col("user_id") == F.col("_buyer")) & F.col("trip_date").between(F.col("start_date"), F.col("end_date"))
    choice = F.struct(-F.unix_date("start_date"), "pass_type")
    owned = days.join(spans, covered, "left").groupBy("user_id", "trip_date", "rides", "ride_value").agg(
        F.min_by(F.struct("pass_type", "start_month"), choice).alias("_owner")
    )
    return owned.groupBy(F.col("_owner.pass_type").alias("pass_type"), F.col("_owner.start_month").alias("start_month")).agg(
        F.sum("rides").alias("rides"), F.sum("ride_value").alias("ride_value")
    )


def pass_ride_value(rides: DataFrame, purchases: DataFrame) -> DataFrame:
    """List price of the rides taken on passes against the money paid for them, by pass type and start month.

    ``rides`` and ``purchases`` hold each trip and purchase once. Rides that no purchase covers form a row
    without pass type and month, so rides over all rows are all pass rides.
    """
    sold = purchases.groupBy("pass_type", "start_month").agg(F.count(F.lit(1)).alias("purchases"), sum0("money").alias("money"))
    both = sold.unionByName(rides_by_purchase(rides, purchases), allowMissingColumns=True)
    whole = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    out = both.groupBy("pass_type", "start_month").agg(
        whole("purchases"), sum0("money").alias("money"), whole("rides"), sum0("ride_value").alias("ride_value")
    )
    return out.withColumn("value_ratio", ratio("ride_value", "money"))


PASS_RIDE_VALUE_SQL = "WITH " + CLEAN_TABLES_SQL + """,
p AS (SELECT DISTINCT * EXCLUDE (market) FROM passes),
r AS (SELECT row_number() OVER () AS ride, user_id, trip_date, coalesce(price, 0) AS price
  FROM trips_2018 WHERE trip_payment_type = 'Pass'),
owned AS (
  SELECT ride, r.price AS ride_price, pass_type, start_month,
    row_number() OVER (PARTITION BY ride ORDER BY start_date DESC, pass_type) AS choice
  FROM r LEFT JOIN p ON r.user_id = p.user_id AND trip_date BETWEEN start_date AND end_date
),
both_sides AS (
  SELECT pass_type, start_month, 1 AS purchases, money, 0 AS rides, 0 AS ride_value FROM p
  UNION ALL SELECT pass_type, start_month, 0, 0, 1, ride_price FROM owned WHERE choice = 1
)
SELECT pass_type, start_month, CAST(sum(purchases) AS BIGINT) AS purchases, sum(money) AS money,
  CAST(sum(rides) AS BIGINT) AS rides, sum(ride_value) AS ride_value, sum(ride_value) / nullif(sum(money), 0) AS value_ratio
FROM both_sides GROUP BY ALL"""
