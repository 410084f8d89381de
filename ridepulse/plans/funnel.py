"""Download-to-registration-to-ride conversion funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.aggregates import count_where, ratio
from ridepulse.functions.predicates import ANY, matches
from ridepulse.functions.time import in_year
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL
from ridepulse.plans.tables import USER_PERIOD, period


def conversion_funnel(
    users: DataFrame,
    grain: str = "week",
    market: str | None = ANY,
    by_market: bool = False,
    year: int = 2018,
    three_days: int = 3,
) -> DataFrame:
    """Users who downloaded in ``year``, per download period (and market).

    Counts: downloads, registrations, riders (``first_trip``) and repeat riders.
    Rates divide by downloads (overall) or registrations (the three ride rates), so
    they can exceed 1 when unregistered users ride; a zero divisor gives null.
    ``same_day_conversion`` counts a first trip on the join date and
    ``three_day_conversion`` one at most ``three_days`` days after it (no lower bound).
    """
    p = period(USER_PERIOD, grain)
    rows = users.where(in_year("download_date", year))
    if not by_market:
        rows = rows.where(matches("market", market))
    keys = (["market"] if by_market else []) + [F.col(p).alias("time_dimension")]
    gap = F.datediff("first_trip", "join_date")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("downloads"),
        F.sum("has_registered").cast("bigint").alias("registrations"),
        F.sum("has_trip").cast("bigint").alias("first_trip"),
        F.sum("has_multiple_trips").cast("bigint").alias("multiple_trips"),
        count_where(gap == 0).alias("_same_day"),
        count_where(gap <= three_days).alias("_three_day"),
    )
    return agg.select(
        *(["market"] if by_market else []),
        "time_dimension",
        "downloads",
        "registrations",
        "first_trip",
        "multiple_trips",
        ratio("registrations", "downloads").alias("overall_conversion"),
        ratio("first_trip", "registrations").alias("ride_conversion"),
        ratio("_same_day", "registrations").alias("same_day_conversion"),
        ratio("_three_day", "registrations").alias("three_day_conversion"),
    )


def _funnel_sql(by_market: bool) -> str:
    m = "market, " if by_market else ""
    where = "" if by_market else "AND market IS NOT NULL"
    return "WITH " + CLEAN_TABLES_SQL + f"""
SELECT {m}start_week AS time_dimension, count(*) AS downloads,
  CAST(sum(has_registered) AS BIGINT) AS registrations, CAST(sum(has_trip) AS BIGINT) AS first_trip,
  CAST(sum(has_multiple_trips) AS BIGINT) AS multiple_trips,
  sum(has_registered) / nullif(count(*), 0) AS overall_conversion,
  sum(has_trip) / nullif(sum(has_registered), 0) AS ride_conversion,
  count(*) FILTER (WHERE first_trip = join_date) / nullif(sum(has_registered), 0) AS same_day_conversion,
  count(*) FILTER (WHERE first_trip - join_date <= 3) / nullif(sum(has_registered), 0) AS three_day_conversion
FROM users
WHERE download_date >= TIMESTAMP '2018-01-01' AND download_date < TIMESTAMP '2019-01-01' {where}
GROUP BY ALL"""


CONVERSION_FUNNEL_SQL = _funnel_sql(False)
CONVERSION_FUNNEL_BY_MARKET_SQL = _funnel_sql(True)
