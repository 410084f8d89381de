"""Data-quality checks run before a refresh publishes: rule violations, quarantined
rows, conflicting order versions, unmapped cities and sheet defects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import labels
from ridepulse.functions.aggregates import count_where
from ridepulse.functions.predicates import in_list
from ridepulse.functions.time import in_year, parse_local_time
from ridepulse.plans.cleaning import CLEAN_TABLES_SQL, MARKET_MAP_COLUMNS, MERGED_TRIP_COLUMNS
from ridepulse.sources.raw import RawExports
from ridepulse.sources.schemas import TRIP_EXTRACT_LAYOUTS


def _checks(df: DataFrame, table: str, checks: Mapping[str, Column]) -> DataFrame:
    """One pass over ``df``: a row per check with failing and total row counts."""
    one = df.agg(F.count(F.lit(1)).alias("_total"), *[count_where(c).alias(n) for n, c in checks.items()])
    rows = [F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failing_rows")) for n in checks]
    return one.select(F.lit(table).alias("table_name"), F.explode(F.array(*rows)).alias("_c"), "_total").select(
        "table_name", "_c.check_name", "_c.failing_rows", F.col("_total").alias("total_rows")
    )


def validate_raw_exports(raw: RawExports, extract_names=("ride_archive_q1", "ride_archive_q2", "ride_recent")) -> DataFrame:
    """Rule violations per raw table and check; checks with no failures are listed with 0."""
    parts = [
        _checks(raw.users, "rider_export", {
            "null_createtime": F.col("createtime").isNull(),
            "null_state": F.col("state").isNull(),
        })
    ]
    for name, extract in zip(extract_names, raw.trip_extracts):
        lat, lng, price = F.col("startlat"), F.col("startlng"), F.col("price")
        parts.append(_checks(extract, name, {
            "bad_time": parse_local_time("local_time").isNull(),
            "null_user": F.col("user_id").isNull(),
            "bad_coordinates": lat.isNull() | lng.isNull() | ((lat == 0) & (lng == 0)),
            "nonpositive_price": price.isNull() | (price <= 0),
        }))
    parts.append(_checks(raw.passes, "pass_purchases", {
        "negative_user": F.col("user_id") < 0,
        "unsellable_title": ~in_list(labels.pass_type("title", "content"), labels.SELLABLE_PASS_TYPES),
        "null_freeweek": F.col("freeweek").isNull(),
    }))
    grade = F.col("grade")
    parts.append(_checks(raw.feedback, "ride_feedback", {"bad_grade": grade.isNull() | (grade < 1) | (grade > 5)}))
    incomplete = None
    for c in MARKET_MAP_COLUMNS:
        incomplete = F.col(c).isNull() if incomplete is None else incomplete | F.col(c).isNull()
    parts.append(_checks(raw.market_sheet, "market_mappings", {"incomplete_line": incomplete}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_trip_rows(extracts: Mapping[str, DataFrame], year: int = 2018) -> DataFrame:
    """Every raw trip row the trips table leaves out, with the reason: an unparsable
    time, a time outside ``year``, or a repeat of a row kept from another copy.

    One copy of each group of equal rows is kept: the least (source, raw time text,
    file, row position). Copies are never gathered into one task, since one row may be
    repeated a great many times: the kept copy of each group comes from an aggregate
    (combined map-side), and the repeats are every other row, found with an anti-join
    on the row's file position, a key that is unique per row. The extracts must be
    file-backed DataFrames, whose ``_metadata`` gives that position.
    """
    tagged = None
    for name, df in extracts.items():
        part = df.select(
            F.lit(name).alias("source"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
            F.col("local_time").alias("local_time_text"),
            *[
                parse_local_time("local_time", TRIP_EXTRACT_LAYOUTS.get(name)).alias(c) if c == "trip_time" else F.col(c)
                for c in MERGED_TRIP_COLUMNS
            ],
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    position = ["source", "_file", "_row"]
    unparsable = tagged.where(F.col("trip_time").isNull()).withColumn("reason", F.lit("bad_time"))
    outside = tagged.where(F.col("trip_time").isNotNull() & ~in_year("trip_time", year)).withColumn(
        "reason", F.lit("outside_year")
    )
    valid = tagged.where(in_year("trip_time", year))
    kept = (
        valid.groupBy(*MERGED_TRIP_COLUMNS)
        .agg(F.min(F.struct("source", "local_time_text", "_file", "_row")).alias("_kept"))
        .select(*[F.col(f"_kept.{c}").alias(c) for c in position])
    )
    repeats = valid.join(kept, position, "left_anti").withColumn("reason", F.lit("repeat"))
    cols = ["source", "order_id", "user_id", "local_time_text", "reason"]
    return unparsable.select(*cols).unionByName(outside.select(*cols)).unionByName(repeats.select(*cols))


def quarantine_invalid_passes(raw_passes: DataFrame) -> DataFrame:
    """Pass rows dropped for a missing or unsellable pass type (repeats kept, raw sign kept)."""
    ptype = labels.pass_type("title", "content")
    rows = raw_passes.select("user_id", "title", "content", "create_time", ptype.alias("pass_type"))
    return rows.where(~in_list("pass_type", labels.SELLABLE_PASS_TYPES)).withColumn(
        "reason", F.when(F.col("pass_type").isNull(), F.lit("null_pass_type")).otherwise(F.lit("unsellable_pass_type"))
    )


def conflicting_trip_orders(merged: DataFrame) -> DataFrame:
    """Order ids carried in more than one version after exact repeats are removed."""
    return (
        merged.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("trip_time").alias("first_time"),
            F.max("trip_time").alias("last_time"),
        )
        .where(F.col("versions") > 1)
    )


def unmapped_cities(users: DataFrame, trips: DataFrame) -> DataFrame:
    """Cities (null included) whose user or trip rows get no market, with the rows affected."""
    u = users.where(F.col("market").isNull()).groupBy(F.col("user_city").alias("city")).agg(
        F.count(F.lit(1)).alias("affected_rows")
    ).withColumn("source", F.lit("users"))
    t = trips.where(F.col("market").isNull()).groupBy(F.col("start_city").alias("city")).agg(
        F.count(F.lit(1)).alias("affected_rows")
    ).withColumn("source", F.lit("trips"))
    return u.unionByName(t).select("source", "city", "affected_rows")


def market_map_audit(sheet: DataFrame) -> DataFrame:
    """Sheet lines with a defect, once per defect: incomplete, repeated (every copy),
    or a city listed under two or more markets on complete lines."""
    lines = sheet.select(*MARKET_MAP_COLUMNS)
    incomplete = None
    for c in MARKET_MAP_COLUMNS:
        incomplete = F.col(c).isNull() if incomplete is None else incomplete | F.col(c).isNull()
    copies = F.count(F.lit(1)).over(Window.partitionBy(*MARKET_MAP_COLUMNS))
    multi = (
        lines.dropna(how="any")
        .groupBy("City")
        .agg(F.count_distinct("Market").alias("_markets"))
        .where(F.col("_markets") > 1)
        .select(F.col("City").alias("_multi_city"))
    )
    flagged = lines.withColumn("_incomplete", incomplete).withColumn("_repeated", copies > 1)
    flagged = flagged.join(multi, flagged["City"] == multi["_multi_city"], "left")
    issues = F.array_compact(
        F.array(
            F.when(F.col("_incomplete"), F.lit("incomplete")),
            F.when(F.col("_repeated"), F.lit("repeated")),
            F.when(F.col("_multi_city").isNotNull(), F.lit("multi_market")),
        )
    )
    return flagged.select("City", "Market", F.explode(issues).alias("issue"))


VALIDATE_RAW_EXPORTS_SQL = r"""
SELECT 'rider_export' AS table_name, 'null_createtime' AS check_name, count(*) FILTER (WHERE createtime IS NULL) AS failing_rows, count(*) AS total_rows FROM rider_export
UNION ALL SELECT 'rider_export', 'null_state', count(*) FILTER (WHERE state IS NULL), count(*) FROM rider_export
""" + "".join(
    f"""UNION ALL SELECT '{t}', 'bad_time', count(*) FILTER (WHERE local_time IS NULL OR NOT regexp_full_match(local_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}') OR try_strptime(replace(local_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL), count(*) FROM {t}
UNION ALL SELECT '{t}', 'null_user', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM {t}
UNION ALL SELECT '{t}', 'bad_coordinates', count(*) FILTER (WHERE startlat IS NULL OR startlng IS NULL OR (startlat = 0 AND startlng = 0)), count(*) FROM {t}
UNION ALL SELECT '{t}', 'nonpositive_price', count(*) FILTER (WHERE price IS NULL OR price <= 0), count(*) FROM {t}
"""
    for t in ("ride_archive_q1", "ride_archive_q2", "ride_recent")
) + r"""UNION ALL SELECT 'pass_purchases', 'negative_user', count(*) FILTER (WHERE user_id < 0), count(*) FROM pass_purchases
UNION ALL SELECT 'pass_purchases', 'unsellable_title', count(*) FILTER (WHERE coalesce((CASE WHEN content = 'Campus Pass'
    THEN trim(title, E' \t\r\n') || ':Campus Pass' WHEN content IS NOT NULL THEN trim(title, E' \t\r\n') END)
    IN ('Monthly Pass', 'Monthly Pass:Campus Pass', '2-day Pass', 'Quarterly Pass', 'Semester Pass', 'Yearly Pass',
        'Group Pass'), false) = false), count(*) FROM pass_purchases
UNION ALL SELECT 'pass_purchases', 'null_freeweek', count(*) FILTER (WHERE freeweek IS NULL), count(*) FROM pass_purchases
UNION ALL SELECT 'ride_feedback', 'bad_grade', count(*) FILTER (WHERE grade IS NULL OR grade < 1 OR grade > 5), count(*) FROM ride_feedback
UNION ALL SELECT 'market_mappings', 'incomplete_line', count(*) FILTER (WHERE City IS NULL OR Market IS NULL
    OR Ops_Region IS NULL OR Launched IS NULL), count(*) FROM market_mappings
"""

QUARANTINE_TRIP_ROWS_SQL = r"""
WITH tagged AS (
  SELECT source, local_time AS local_time_text, order_id, user_id,
    CASE WHEN regexp_full_match(local_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
      THEN try_strptime(replace(local_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS trip_time,
    start_city, startlat, startlng, price, payment_method, balance, credit_balance, receipts, coupon_name,
    coupon_amount, coupon_id, coupon_type
  FROM (SELECT 'ride_archive_q1' AS source, * FROM ride_archive_q1
        UNION ALL SELECT 'ride_archive_q2', * FROM ride_archive_q2
        UNION ALL SELECT 'ride_recent', * FROM ride_recent)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, user_id, trip_time, start_city, startlat, startlng, price,
    payment_method, balance, credit_balance, receipts, coupon_name, coupon_amount, coupon_id, coupon_type
    ORDER BY source, local_time_text) AS rn
  FROM tagged
)
SELECT source, order_id, user_id, local_time_text,
  CASE WHEN trip_time IS NULL THEN 'bad_time'
    WHEN NOT (trip_time >= TIMESTAMP '2018-01-01' AND trip_time < TIMESTAMP '2019-01-01') THEN 'outside_year'
    WHEN rn > 1 THEN 'repeat' END AS reason
FROM ranked
WHERE trip_time IS NULL OR NOT (trip_time >= TIMESTAMP '2018-01-01' AND trip_time < TIMESTAMP '2019-01-01') OR rn > 1
"""

QUARANTINE_INVALID_PASSES_SQL = r"""
WITH typed AS (
  SELECT user_id, title, content, create_time,
    CASE WHEN content = 'Campus Pass' THEN trim(title, E' \t\r\n') || ':Campus Pass'
      WHEN content IS NOT NULL THEN trim(title, E' \t\r\n') END AS pass_type
  FROM pass_purchases
)
SELECT *, CASE WHEN pass_type IS NULL THEN 'null_pass_type' ELSE 'unsellable_pass_type' END AS reason
FROM typed
WHERE pass_type IS NULL OR pass_type NOT IN ('Monthly Pass', 'Monthly Pass:Campus Pass', '2-day Pass',
  'Quarterly Pass', 'Semester Pass', 'Yearly Pass', 'Group Pass')
"""

CONFLICTING_TRIP_ORDERS_SQL = "WITH " + CLEAN_TABLES_SQL + """
SELECT order_id, count(*) AS versions, min(trip_time) AS first_time, max(trip_time) AS last_time
FROM merged_trips WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

UNMAPPED_CITIES_SQL = "WITH " + CLEAN_TABLES_SQL + """
SELECT 'users' AS source, user_city AS city, count(*) AS affected_rows FROM users WHERE market IS NULL GROUP BY ALL
UNION ALL
SELECT 'trips', start_city, count(*) FROM trips WHERE market IS NULL GROUP BY ALL"""

MARKET_MAP_AUDIT_SQL = """
WITH lines AS (
  SELECT City, Market, Ops_Region, Launched,
    count(*) OVER (PARTITION BY City, Market, Ops_Region, Launched) AS copies
  FROM market_mappings
),
multi AS (
  SELECT City FROM market_mappings
  WHERE City IS NOT NULL AND Market IS NOT NULL AND Ops_Region IS NOT NULL AND Launched IS NOT NULL
  GROUP BY City HAVING count(DISTINCT Market) > 1
)
SELECT City, Market, 'incomplete' AS issue FROM lines
WHERE City IS NULL OR Market IS NULL OR Ops_Region IS NULL OR Launched IS NULL
UNION ALL SELECT City, Market, 'repeated' FROM lines WHERE copies > 1
UNION ALL SELECT City, Market, 'multi_market' FROM lines WHERE City IN (SELECT City FROM multi)
"""


def reconcile_user_trips(users_base: DataFrame, merged_trips: DataFrame) -> DataFrame:
    """Users whose trip count, first or last trip date differs between the users export and the trip extracts.

    Both sources are stacked and grouped once by user. A user missing on one side has 0 trips and no dates
    there; a null date equals a null date.
    """
    exported = users_base.select(
        "user_id", F.lit(True).alias("known"), F.col("total_trips").cast("bigint").alias("export_trips"),
        F.col("first_trip").alias("export_first"), F.col("last_trip").alias("export_last"),
    )
    # By order first: a trip exported in two versions is one trip, and no task gathers one user's trips.
    orders = merged_trips.where("user_id is not null").groupBy("user_id", "order_id").agg(F.min("trip_time").alias("_first"), F.max("trip_time").alias("_last"))
    extracted = orders.groupBy("user_id").agg(
        F.count("order_id").alias("extract_trips"),
        F.min("_first").cast("date").alias("extract_first"),
        F.max("_last").cast("date").alias("extract_last"),
    )
    count = lambda c: F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
    both = exported.unionByName(extracted, allowMissingColumns=True).groupBy("user_id").agg(
        F.coalesce(F.max("known"), F.lit(False)).alias("known"), count("export_trips"), count("extract_trips"),
        *(F.max(c).alias(c) for c in ("export_first", "extract_first", "export_last", "extract_last")),
    )
    equal = [F.col(f"export_{c}").eqNullSafe(F.col(f"extract_{c}")) for c in ("trips", "first", "last")]
    return both.where(~(equal[0] & equal[1] & equal[2]))


RECONCILE_USER_TRIPS_SQL = "WITH " + CLEAN_TABLES_SQL + """,
e AS (
  SELECT user_id, count(DISTINCT order_id) AS n, CAST(min(trip_time) AS DATE) AS first, CAST(max(trip_time) AS DATE) AS last
  FROM merged_trips WHERE user_id IS NOT NULL GROUP BY user_id
),
j AS (
  SELECT coalesce(u.user_id, e.user_id) AS user_id, u.user_id IS NOT NULL AS known,
    CAST(coalesce(u.total_trips, 0) AS BIGINT) AS export_trips, coalesce(e.n, 0) AS extract_trips,
    u.first_trip AS export_first, e.first AS extract_first, u.last_trip AS export_last, e.last AS extract_last
  FROM users_base u FULL JOIN e ON u.user_id = e.user_id
)
SELECT * FROM j WHERE export_trips <> extract_trips OR export_first IS DISTINCT FROM extract_first
  OR export_last IS DISTINCT FROM extract_last"""
