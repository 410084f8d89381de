"""Headline KPIs: downloads, trips and revenue for week to date, previous week to date
and the previous full week, plus their lookup, display labels, bounds and daily series.

Each table is anchored at its own latest non-null time. Every table is scanned once
for the anchor and once for all three windows (conditional aggregates), and the
one-row anchor is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.aggregates import count_where, money_collected, sum0
from ridepulse.functions.text import dollars, thousands
from ridepulse.operators.relational import null_safe_join
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL

TIME_FRAMES = ("WTD", "PWTD", "PW")
MEASURES = ("Downloads", "Trips", "Revenue")

# (weeks back from the anchor, whole week) per time frame.
_FRAME_SPECS = {"WTD": (0, False), "PWTD": (1, False), "PW": (1, True)}


def _bounds(anchor: Column, frame: str, on_dates: bool = False) -> tuple[Column, Column, bool]:
    """(start, end, end_included) of one time frame around ``anchor``."""
    weeks_back, full = _FRAME_SPECS[frame]
    if on_dates:
        a = F.date_sub(anchor, 7 * weeks_back)
        start = F.trunc(a, "week")
        return (start, F.date_add(start, 7), False) if full else (start, a, True)
    a = anchor - F.make_dt_interval(F.lit(7 * weeks_back))
    start = F.trunc(a.cast("date"), "week").cast("timestamp_ntz")
    if full:
        return start, start + F.make_dt_interval(F.lit(7)), False
    return start, a, True


def _in_frame(value: Column, anchor: Column, frame: str, on_dates: bool = False) -> Column:
    start, end, inclusive = _bounds(anchor, frame, on_dates)
    return (value >= start) & ((value <= end) if inclusive else (value < end))


def _anchor(df: DataFrame, col: str, as_of=None) -> DataFrame:
    if as_of is not None:
        return df.sparkSession.range(1).select(F.lit(as_of).alias("_anchor"))
    return df.agg(F.max(col).alias("_anchor"))


def _window_aggs(df: DataFrame, col: str, measures: dict[str, Column], on_dates: bool = False, as_of=None) -> DataFrame:
    """One row: for every time frame and measure, the aggregate over rows in the frame."""
    anchored = df.join(F.broadcast(_anchor(df, col, as_of)), how="cross")
    aggs = []
    for frame in TIME_FRAMES:
        inside = _in_frame(F.col(col), F.col("_anchor"), frame, on_dates)
        for name, fn in measures.items():
            aggs.append(fn(inside).alias(f"{frame}|{name}"))
    return anchored.agg(*aggs)


def topline(users: DataFrame, trips: DataFrame, passes: DataFrame) -> DataFrame:
    """Nine rows ``(time_frame, measure, value)``.

    Revenue adds money collected on trips in the trip window to pass money whose pay
    date is in the pass window; each table keeps its own anchor. PW is seven days,
    end excluded.
    """
    downloads = _window_aggs(users, "download_date", {"Downloads": lambda c: count_where(c).cast("double")})
    trip_vals = _window_aggs(
        trips,
        "trip_time",
        {
            "Trips": lambda c: count_where(c).cast("double"),
            "TripRevenue": lambda c: money_collected(
                F.when(c, F.col("balance")), F.when(c, F.col("credit_balance")), F.when(c, F.col("receipts"))
            ),
        },
    )
    pass_vals = _window_aggs(passes, "pay_date", {"PassRevenue": lambda c: sum0(F.when(c, F.col("money")))}, True)
    one = downloads.crossJoin(trip_vals).crossJoin(pass_vals)
    rows = []
    for frame in TIME_FRAMES:
        rows.append(F.struct(F.lit(frame).alias("time_frame"), F.lit("Downloads").alias("measure"),
                             F.col(f"`{frame}|Downloads`").alias("value")))
        rows.append(F.struct(F.lit(frame).alias("time_frame"), F.lit("Trips").alias("measure"),
                             F.col(f"`{frame}|Trips`").alias("value")))
        rows.append(F.struct(F.lit(frame).alias("time_frame"), F.lit("Revenue").alias("measure"),
                             (F.col(f"`{frame}|TripRevenue`") + F.col(f"`{frame}|PassRevenue`")).alias("value")))
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.time_frame", "_r.measure", "_r.value")


def topline_lookup(topline_df: DataFrame, measure: str = "Trips", time_frame: str = "WTD") -> DataFrame:
    """One row: the matching headline value, 0 when nothing matches."""
    return topline_df.where((F.col("measure") == measure) & (F.col("time_frame") == time_frame)).agg(
        sum0("value").alias("value")
    )


def topline_formatted(topline_df: DataFrame) -> DataFrame:
    """Adds display labels: '12,345' for counts, '$1,234.50' for revenue."""
    label = F.when(F.col("measure") == "Revenue", dollars("value")).otherwise(thousands("value"))
    return topline_df.select("time_frame", "measure", "value", label.alias("label"))


def last_updated(trips: DataFrame) -> DataFrame:
    """One row: the latest trip time, the dashboard's data freshness."""
    return trips.agg(F.max("trip_time").alias("last_trip_time"))


def kpi_week_windows(users: DataFrame, trips: DataFrame, passes: DataFrame) -> DataFrame:
    """The exact bounds of every time frame per source table, for display and audit."""
    parts = []
    for source, df, col, on_dates in (
        ("users", users, "download_date", False),
        ("trips", trips, "trip_time", False),
        ("passes", passes, "pay_date", True),
    ):
        anchor = _anchor(df, col)
        frames = []
        for frame in TIME_FRAMES:
            start, end, inclusive = _bounds(F.col("_anchor"), frame, on_dates)
            frames.append(
                F.struct(
                    F.lit(frame).alias("time_frame"),
                    start.cast("timestamp_ntz").alias("window_start"),
                    end.cast("timestamp_ntz").alias("window_end"),
                    F.lit(inclusive).alias("end_included"),
                )
            )
        parts.append(
            anchor.select(F.lit(source).alias("source"), F.explode(F.array(*frames)).alias("_f")).select(
                "source", "_f.time_frame", "_f.window_start", "_f.window_end", "_f.end_included"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def daily_kpi_series(users: DataFrame, trips: DataFrame, passes: DataFrame) -> DataFrame:
    """Downloads, trips and revenue (trip money plus pass money) for every date present in any source."""
    d = users.groupBy(F.col("join_date").alias("day")).agg(F.count(F.lit(1)).alias("downloads"))
    t = trips.groupBy(F.col("trip_date").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), money_collected().alias("_trip_money")
    )
    p = passes.groupBy(F.col("pay_date").alias("day")).agg(sum0("money").alias("_pass_money"))
    both = null_safe_join(null_safe_join(d, t, ["day"], "full"), p, ["day"], "full")
    return both.where(F.col("day").isNotNull()).select(
        "day",
        F.coalesce(F.col("downloads"), F.lit(0)).cast("bigint").alias("downloads"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        (F.coalesce(F.col("_trip_money"), F.lit(0.0)) + F.coalesce(F.col("_pass_money"), F.lit(0.0))).alias("revenue"),
    )


TOPLINE_KPIS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
ua AS (SELECT max(download_date) AS a FROM users),
ta AS (SELECT max(trip_time) AS a FROM trips),
pa AS (SELECT max(pay_date) AS a FROM passes),
frames AS (SELECT * FROM (VALUES ('WTD', 0, false), ('PWTD', 1, false), ('PW', 1, true)) f(time_frame, back, full_week)),
ub AS (SELECT f.*, date_trunc('week', a - to_days(7 * back)) AS lo, a - to_days(7 * back) AS hi FROM frames f, ua),
tb AS (SELECT f.*, date_trunc('week', a - to_days(7 * back)) AS lo, a - to_days(7 * back) AS hi FROM frames f, ta),
pb AS (SELECT f.*, CAST(date_trunc('week', a - to_days(7 * back)) AS DATE) AS lo, CAST(a - to_days(7 * back) AS DATE) AS hi
       FROM frames f, pa),
downloads AS (
  SELECT b.time_frame, CAST(count(u.user_id) AS DOUBLE) AS v FROM ub b LEFT JOIN users u
    ON u.download_date >= b.lo AND (CASE WHEN b.full_week THEN u.download_date < b.lo + INTERVAL 7 DAY
      ELSE u.download_date <= b.hi END)
  GROUP BY b.time_frame
),
trip_vals AS (
  SELECT b.time_frame, CAST(count(t.trip_time) AS DOUBLE) AS trips,
    coalesce(sum(t.balance), 0) + coalesce(sum(t.credit_balance), 0) + coalesce(sum(t.receipts), 0) AS money
  FROM tb b LEFT JOIN trips t
    ON t.trip_time >= b.lo AND (CASE WHEN b.full_week THEN t.trip_time < b.lo + INTERVAL 7 DAY ELSE t.trip_time <= b.hi END)
  GROUP BY b.time_frame
),
pass_vals AS (
  SELECT b.time_frame, coalesce(sum(p.money), 0) AS money FROM pb b LEFT JOIN passes p
    ON p.pay_date >= b.lo AND (CASE WHEN b.full_week THEN p.pay_date < b.lo + 7 ELSE p.pay_date <= b.hi END)
  GROUP BY b.time_frame
)
SELECT time_frame, 'Downloads' AS measure, v AS value FROM downloads
UNION ALL SELECT time_frame, 'Trips', trips FROM trip_vals
UNION ALL SELECT t.time_frame, 'Revenue', t.money + p.money FROM trip_vals t JOIN pass_vals p USING (time_frame)"""

LAST_UPDATED_SQL = "WITH " + CLEAN_TABLES_SQL + "SELECT max(trip_time) AS last_trip_time FROM trips"

TOPLINE_LOOKUP_SQL = (
    "WITH topline AS (" + TOPLINE_KPIS_SQL + ") "
    "SELECT coalesce(sum(value), 0) AS value FROM topline WHERE measure = 'Trips' AND time_frame = 'WTD'"
)

DAILY_KPI_SERIES_SQL = "WITH " + CLEAN_TABLES_SQL + """,
d AS (SELECT join_date AS day, count(*) AS downloads FROM users GROUP BY 1),
t AS (SELECT trip_date AS day, count(*) AS trips,
        coalesce(sum(balance), 0) + coalesce(sum(credit_balance), 0) + coalesce(sum(receipts), 0) AS money
      FROM trips GROUP BY 1),
p AS (SELECT pay_date AS day, coalesce(sum(money), 0) AS money FROM passes GROUP BY 1),
days AS (SELECT day FROM d UNION SELECT day FROM t UNION SELECT day FROM p)
SELECT k.day, coalesce(d.downloads, 0) AS downloads, coalesce(t.trips, 0) AS trips,
  coalesce(t.money, 0) + coalesce(p.money, 0) AS revenue
FROM days k LEFT JOIN d USING (day) LEFT JOIN t USING (day) LEFT JOIN p USING (day)
WHERE k.day IS NOT NULL"""

TOPLINE_FORMATTED_SQL = (
    "WITH topline AS (" + TOPLINE_KPIS_SQL + ") "
    "SELECT time_frame, measure, value, CASE WHEN measure = 'Revenue' THEN '$' || format('{:,.2f}', value) "
    "ELSE format('{:,.0f}', value) END AS label FROM topline"
)

KPI_WEEK_WINDOWS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
anchors AS (
  SELECT 'users' AS source, max(download_date) AS a FROM users
  UNION ALL SELECT 'trips', max(trip_time) FROM trips
  UNION ALL SELECT 'passes', CAST(max(pay_date) AS TIMESTAMP) FROM passes
),
frames AS (SELECT * FROM (VALUES ('WTD', 0, false), ('PWTD', 1, false), ('PW', 1, true)) f(time_frame, back, full_week))
SELECT source, time_frame, date_trunc('week', a - to_days(7 * back)) AS window_start,
  CASE WHEN full_week THEN date_trunc('week', a - to_days(7 * back)) + INTERVAL 7 DAY
    WHEN source = 'passes' THEN CAST(CAST(a - to_days(7 * back) AS DATE) AS TIMESTAMP)
    ELSE a - to_days(7 * back) END AS window_end,
  NOT full_week AS end_included
FROM anchors, frames"""
