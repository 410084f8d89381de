"""Cleaning pipelines: raw exports to the users, trips, passes and feedback tables.

Each function returns a lazy plan. Users are cleaned first because trips, passes and
feedback take the rider's join date and home city from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import labels
from ridepulse.functions.predicates import in_list
from ridepulse.functions.time import (
    iso_weekday,
    month_start,
    parse_local_time,
    shift_hours,
    week_start,
    year_start,
    in_year,
)
from ridepulse.operators.relational import attach_market, newest_per_key

MARKET_MAP_COLUMNS = ("City", "Market", "Ops_Region", "Launched")

USER_COLUMNS = (
    "user_id", "user_city", "market", "download_date", "join_date", "start_week", "start_month",
    "start_year", "first_trip", "last_trip", "total_trips", "has_multiple_trips", "has_trip",
    "has_cc", "has_registered", "has_downloaded",
)

MERGED_TRIP_COLUMNS = (
    "order_id", "user_id", "trip_time", "start_city", "startlat", "startlng", "price",
    "payment_method", "balance", "credit_balance", "receipts", "coupon_name", "coupon_amount",
    "coupon_id", "coupon_type",
)

TRIP_COLUMNS = MERGED_TRIP_COLUMNS + (
    "start_hour", "start_day", "trip_iso_week", "trip_date", "trip_week", "trip_month", "trip_year",
    "trip_payment_type", "join_date", "user_city", "time_since_join", "time_since_last_trip", "market",
)

PASS_COLUMNS = (
    "user_id", "user_city", "start_date", "end_date", "create_time", "pay_date", "pay_week",
    "pay_month", "freeweek", "status", "pass_type", "auto_renew", "title", "content", "price",
    "discount_price", "money", "autorenew_status", "autorenew_policy", "start_week", "start_month",
    "start_year", "market",
)

FEEDBACK_COLUMNS = (
    "id", "user_id", "orderno", "grade", "options", "comment", "feedback_date", "feedback_time",
    "user_city", "market",
)

REGISTERED_STATES = (1, 2, 11)

# Columns of the users export that decide which record is a user's newest; their order breaks ties.
USER_RECORD_COLUMNS = (
    "userid", "createtime", "state", "is_bind_card", "user_city", "total_trips", "first_trip", "last_trip",
)

# Rows of one rider at the same time with the same order id are versions of one trip;
# these columns order them so that the result does not depend on file order.
TRIP_TIE_BREAK = (
    "payment_method", "balance", "credit_balance", "receipts", "price", "coupon_name", "coupon_amount",
    "start_city", "startlat", "startlng", "coupon_id", "coupon_type",
)


def load_market_map(sheet: DataFrame) -> DataFrame:
    """Usable lookup lines: complete lines of the city-to-market sheet, each once.

    A city listed under two markets keeps both lines; values are not normalised.
    """
    return sheet.select(*MARKET_MAP_COLUMNS).dropna(how="any").distinct()


def newest_user_records(raw_users: DataFrame, shift: int = 12, registered_states=REGISTERED_STATES) -> DataFrame:
    """One row per user (no market yet): the newest export record and its derived fields.

    ``download_date`` is the sign-up timestamp moved back ``shift`` hours; the join date
    and the week, month and year starts come from it. Funnel flags are 0/1 integers.
    """
    used = raw_users.select(*USER_RECORD_COLUMNS)
    # Only the columns the table keeps take part, so the scan reads nothing else; two
    # records that tie on the sign-up time and differ only elsewhere give equal rows.
    return user_fields(newest_per_key(used, "userid", "createtime"), shift, registered_states)


def user_fields(newest: DataFrame, shift: int = 12, registered_states=REGISTERED_STATES) -> DataFrame:
    """The fields of ``newest_user_records`` from records that are each user's only one."""
    total = F.coalesce(F.col("total_trips"), F.lit(0))
    out = newest.select(
        F.col("userid").alias("user_id"),
        "user_city",
        shift_hours("createtime", shift).alias("download_date"),
        F.col("first_trip").cast("date").alias("first_trip"),
        F.col("last_trip").cast("date").alias("last_trip"),
        total.cast("int").alias("total_trips"),
        F.when(total > 1, 1).otherwise(0).cast("int").alias("has_multiple_trips"),
        F.when(total > 0, 1).otherwise(0).cast("int").alias("has_trip"),
        F.col("is_bind_card").cast("int").alias("has_cc"),
        F.when(in_list("state", registered_states), 1).otherwise(0).cast("int").alias("has_registered"),
        F.lit(1).alias("has_downloaded"),
    )
    return out.withColumns(
        {
            "join_date": F.col("download_date").cast("date"),
            "start_week": week_start("download_date"),
            "start_month": month_start("download_date"),
            "start_year": year_start("download_date"),
        }
    )


def clean_users(users_base: DataFrame, market_map: DataFrame) -> DataFrame:
    """The users table: newest record per user plus the home market (one row per sheet line)."""
    return attach_market(users_base, market_map, "user_city").select(*USER_COLUMNS)


def user_lookup(users_base: DataFrame) -> DataFrame:
    """Join date and home city per known user; a known user without a city gets 'None'."""
    return users_base.select(
        "user_id", "join_date", F.coalesce(F.col("user_city"), F.lit("None")).alias("user_city")
    )


def parse_trip_extract(extract: DataFrame, layout: str | None = None) -> DataFrame:
    """One extract in the merged layout, with its text start time parsed to ``trip_time``
    (the extract's own ``layout`` first)."""
    cols = [
        parse_local_time("local_time", layout).alias("trip_time") if c == "trip_time" else F.col(c)
        for c in MERGED_TRIP_COLUMNS
    ]
    return extract.select(*cols)


def merge_trip_extracts(extracts: Sequence[DataFrame], layouts: Sequence[str | None] | None = None) -> DataFrame:
    """Reads each extract with its own time layout, stacks them by column name and
    keeps one copy of fully equal rows.

    Two rows sharing an order id but differing elsewhere both stay.
    """
    layouts = list(layouts) if layouts is not None else [None] * len(extracts)
    parsed = [parse_trip_extract(e, layout) for e, layout in zip(extracts, layouts)]
    merged = parsed[0]
    for p in parsed[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return merged.distinct()


def add_trip_calendar(trips: DataFrame) -> DataFrame:
    """Hour, ISO weekday and week, date, Monday week, month and year starts, payment type."""
    t = F.col("trip_time")
    return trips.withColumns(
        {
            "start_hour": F.hour(t),
            "start_day": iso_weekday(t),
            "trip_iso_week": F.weekofyear(t),
            "trip_date": t.cast("date"),
            "trip_week": week_start(t),
            "trip_month": month_start(t),
            "trip_year": year_start(t),
            "trip_payment_type": labels.payment_type("payment_method"),
        }
    )


def days_since_previous_trip(
    trips: DataFrame, out: str = "time_since_last_trip", riders: DataFrame | None = None
) -> DataFrame:
    """Calendar days since the same rider's previous trip (by time, then order id).

    A rider's trips are never gathered into one window partition, because one shared
    account can hold a large share of all trips. Rows are split into (rider, date, hour)
    chunks instead: inside a chunk every row but the first is 0 days after its
    predecessor, and the first row's predecessor is the last row of the rider's previous
    chunk, whose date a small window over the rider's chunks provides (at most one row
    per hour of the calendar). A null user id is one rider.

    The chunk key is spelled the same way (null flag, id or 0, date, hour) in the window
    and in the join back, so the join reuses the window's partitioning and only the
    small chunk table moves.

    ``riders`` (one row per ``user_id``) adds its columns to the trips. It is joined to the
    chunks, so trips never meet it on the user id alone; riders it lacks get nulls.
    """
    chunk = ["_rider_null", "_rider", "trip_date", "start_hour"]
    keyed = trips.withColumns(
        {"_rider_null": F.col("user_id").isNull(), "_rider": F.coalesce(F.col("user_id"), F.lit(0).cast("long"))}
    )
    order = [F.asc_nulls_first(c) for c in ("trip_time", "order_id") + TRIP_TIE_BREAK]
    ranked = keyed.withColumn(
        "_first_in_chunk", F.row_number().over(Window.partitionBy(*chunk).orderBy(*order)) == 1
    )
    by_rider = Window.partitionBy("_rider_null", "_rider").orderBy("trip_date", "start_hour")
    # Distinct chunks come from a projection of the input, which Spark reads with just
    # the rider and time columns and reduces map-side.
    chunks = (
        keyed.select(*chunk)
        .distinct()
        .withColumn("_gap", F.datediff(F.col("trip_date"), F.lag("trip_date").over(by_rider)))
    )
    if riders is not None:
        known = riders.withColumnRenamed("user_id", "_known")
        rider = F.when(~F.col("_rider_null"), F.col("_rider"))
        chunks = chunks.join(known, rider == F.col("_known"), "left").drop("_known")
    joined = ranked.join(chunks, chunk, "left")
    return joined.withColumn(
        out, F.when(F.col("_first_in_chunk"), F.col("_gap")).otherwise(F.lit(0)).cast("int")
    ).drop("_first_in_chunk", "_gap", "_rider_null", "_rider")


def clean_trips(merged: DataFrame, users_base: DataFrame, market_map: DataFrame, year: int | None = 2018) -> DataFrame:
    """The trips table: merged trips of one calendar year with calendar buckets,
    payment type, the rider's join date and city, rider history and start market."""
    return add_rider_history(_in_calendar(merged, year), users_base, market_map)


def _in_calendar(merged: DataFrame, year: int | None) -> DataFrame:
    return merged.where(in_year("trip_time", year)) if year is not None else merged.where(F.col("trip_time").isNotNull())


def dated_trips(merged: DataFrame, year: int | None = 2018) -> DataFrame:
    """The trips of the trips table, each once: merged trips of one calendar year with their calendar columns."""
    return add_trip_calendar(_in_calendar(merged, year))


def add_rider_history(merged: DataFrame, users_base: DataFrame, market_map: DataFrame) -> DataFrame:
    """Merged trips with a time, in the layout of the trips table."""
    t = days_since_previous_trip(add_trip_calendar(merged), riders=user_lookup(users_base))
    t = t.withColumn("time_since_join", F.datediff("trip_date", "join_date"))
    return attach_market(t, market_map, "start_city").select(*TRIP_COLUMNS)


def clean_passes(
    raw_passes: DataFrame,
    users_base: DataFrame,
    market_map: DataFrame,
    pass_types: Sequence[str] = labels.SELLABLE_PASS_TYPES,
) -> DataFrame:
    """The passes table: sellable pass purchases with type, renewal fields, buckets and market.

    Repeated purchase rows stay. The user id sign is an export defect and is dropped.
    """
    p = raw_passes.withColumnsRenamed(
        {"renewal_status": "autorenew_status", "renewal_policy_id": "autorenew_policy"}
    )
    auto = F.col("auto_type")
    p = p.select(
        F.abs("user_id").alias("user_id"),
        F.col("start_time").cast("date").alias("start_date"),
        F.col("end_time").cast("date").alias("end_date"),
        "create_time",
        F.col("payment_time").cast("date").alias("pay_date"),
        "freeweek",
        "status",
        labels.pass_type("title", "content").alias("pass_type"),
        F.when(auto == 1, F.lit("Yes")).when(auto.isNotNull(), F.lit("No")).alias("auto_renew"),
        "title",
        "content",
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("discount_price"), F.lit(0.0)).alias("discount_price"),
        F.coalesce(F.col("money"), F.lit(0.0)).alias("money"),
        F.coalesce(F.col("autorenew_status"), F.lit(0)).alias("autorenew_status"),
        "autorenew_policy",
    ).where(in_list("pass_type", pass_types))
    p = p.withColumns(
        {
            "pay_week": week_start("pay_date"),
            "pay_month": month_start("pay_date"),
            "start_week": week_start("start_date"),
            "start_month": month_start("start_date"),
            "start_year": year_start("start_date"),
        }
    )
    p = p.join(users_base.select("user_id", "user_city"), "user_id", "left")
    return attach_market(p, market_map, "user_city").select(*PASS_COLUMNS)


def clean_feedback(raw_feedback: DataFrame, users_base: DataFrame, market_map: DataFrame) -> DataFrame:
    """The feedback table: every rating (repeats stay) with its author's city and market."""
    f = raw_feedback.withColumnRenamed("userid", "user_id").withColumn(
        "feedback_date", F.col("feedback_time").cast("date")
    )
    f = f.join(users_base.select("user_id", "user_city"), "user_id", "left")
    return attach_market(f, market_map, "user_city").select(*FEEDBACK_COLUMNS)


# Independent SQL (DuckDB) of the cleaned tables, over the raw exports registered as views
# named after them. Report SQL elsewhere starts with ``WITH`` + this text.
CLEAN_TABLES_SQL = r"""
market_map AS (
  SELECT DISTINCT City, Market, Ops_Region, Launched FROM market_mappings
  WHERE City IS NOT NULL AND Market IS NOT NULL AND Ops_Region IS NOT NULL AND Launched IS NOT NULL
),
newest_users AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY createtime DESC NULLS LAST,
      state DESC NULLS LAST, is_bind_card DESC NULLS LAST, user_city DESC NULLS LAST,
      total_trips DESC NULLS LAST, first_trip DESC NULLS LAST, last_trip DESC NULLS LAST) AS rn
    FROM rider_export WHERE userid IS NOT NULL)
  WHERE rn = 1
),
users_base AS (
  SELECT userid AS user_id, user_city,
    createtime - INTERVAL 12 HOUR AS download_date,
    CAST(createtime - INTERVAL 12 HOUR AS DATE) AS join_date,
    CAST(date_trunc('week', createtime - INTERVAL 12 HOUR) AS DATE) AS start_week,
    CAST(date_trunc('month', createtime - INTERVAL 12 HOUR) AS DATE) AS start_month,
    CAST(date_trunc('year', createtime - INTERVAL 12 HOUR) AS DATE) AS start_year,
    CAST(first_trip AS DATE) AS first_trip, CAST(last_trip AS DATE) AS last_trip,
    CAST(coalesce(total_trips, 0) AS INTEGER) AS total_trips,
    CASE WHEN coalesce(total_trips, 0) > 1 THEN 1 ELSE 0 END AS has_multiple_trips,
    CASE WHEN coalesce(total_trips, 0) > 0 THEN 1 ELSE 0 END AS has_trip,
    is_bind_card AS has_cc,
    CASE WHEN state IN (1, 2, 11) THEN 1 ELSE 0 END AS has_registered,
    1 AS has_downloaded
  FROM newest_users
),
users AS (
  SELECT u.user_id, u.user_city, m.Market AS market, u.download_date, u.join_date, u.start_week,
    u.start_month, u.start_year, u.first_trip, u.last_trip, u.total_trips, u.has_multiple_trips,
    u.has_trip, u.has_cc, u.has_registered, u.has_downloaded
  FROM users_base u LEFT JOIN market_map m ON u.user_city = m.City
),
raw_trips AS (
  SELECT * FROM ride_archive_q1 UNION ALL BY NAME SELECT * FROM ride_archive_q2
  UNION ALL BY NAME SELECT * FROM ride_recent
),
merged_trips AS (
  SELECT DISTINCT order_id, user_id,
    CASE WHEN regexp_full_match(local_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
      THEN try_strptime(replace(local_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS trip_time,
    start_city, startlat, startlng, price, payment_method, balance, credit_balance, receipts,
    coupon_name, coupon_amount, coupon_id, coupon_type
  FROM raw_trips
),
trips_2018 AS (
  SELECT t.*, hour(trip_time) AS start_hour, isodow(trip_time) AS start_day,
    weekofyear(trip_time) AS trip_iso_week, CAST(trip_time AS DATE) AS trip_date,
    CAST(date_trunc('week', trip_time) AS DATE) AS trip_week,
    CAST(date_trunc('month', trip_time) AS DATE) AS trip_month,
    CAST(date_trunc('year', trip_time) AS DATE) AS trip_year,
    CASE WHEN payment_method IS NULL THEN 'not captured' WHEN payment_method = 0 THEN 'Free'
      WHEN payment_method = 4 THEN 'Pass' ELSE 'Pay' END AS trip_payment_type,
    u.join_date, coalesce(u.user_city, CASE WHEN u.user_id IS NOT NULL THEN 'None' END) AS user_city
  FROM merged_trips t LEFT JOIN users_base u ON t.user_id = u.user_id
  WHERE trip_time >= TIMESTAMP '2018-01-01 00:00:00' AND trip_time < TIMESTAMP '2019-01-01 00:00:00'
),
trips_hist AS (
  SELECT *, CAST(trip_date - join_date AS INTEGER) AS time_since_join,
    CAST(trip_date - lag(trip_date) OVER (PARTITION BY user_id ORDER BY trip_time NULLS FIRST,
      order_id NULLS FIRST, payment_method NULLS FIRST, balance NULLS FIRST, credit_balance NULLS FIRST,
      receipts NULLS FIRST, price NULLS FIRST, coupon_name NULLS FIRST, coupon_amount NULLS FIRST,
      start_city NULLS FIRST, startlat NULLS FIRST, startlng NULLS FIRST, coupon_id NULLS FIRST,
      coupon_type NULLS FIRST) AS INTEGER)
      AS time_since_last_trip
  FROM trips_2018
),
trips AS (
  SELECT t.*, m.Market AS market FROM trips_hist t LEFT JOIN market_map m ON t.start_city = m.City
),
passes_typed AS (
  SELECT abs(user_id) AS user_id, CAST(start_time AS DATE) AS start_date, CAST(end_time AS DATE) AS end_date,
    create_time, CAST(payment_time AS DATE) AS pay_date,
    CAST(date_trunc('week', payment_time) AS DATE) AS pay_week,
    CAST(date_trunc('month', payment_time) AS DATE) AS pay_month,
    freeweek, status,
    CASE WHEN content = 'Campus Pass' THEN trim(title, E' \t\r\n') || ':Campus Pass'
      WHEN content IS NOT NULL THEN trim(title, E' \t\r\n') END AS pass_type,
    CASE WHEN auto_type = 1 THEN 'Yes' WHEN auto_type IS NOT NULL THEN 'No' END AS auto_renew,
    title, content, coalesce(price, 0) AS price, coalesce(discount_price, 0) AS discount_price,
    coalesce(money, 0) AS money, coalesce(renewal_status, 0) AS autorenew_status,
    renewal_policy_id AS autorenew_policy,
    CAST(date_trunc('week', start_time) AS DATE) AS start_week,
    CAST(date_trunc('month', start_time) AS DATE) AS start_month,
    CAST(date_trunc('year', start_time) AS DATE) AS start_year
  FROM pass_purchases
),
passes AS (
  SELECT p.user_id, u.user_city, p.start_date, p.end_date, p.create_time, p.pay_date, p.pay_week,
    p.pay_month, p.freeweek, p.status, p.pass_type, p.auto_renew, p.title, p.content, p.price,
    p.discount_price, p.money, p.autorenew_status, p.autorenew_policy, p.start_week, p.start_month,
    p.start_year, m.Market AS market
  FROM passes_typed p LEFT JOIN users_base u ON p.user_id = u.user_id
  LEFT JOIN market_map m ON u.user_city = m.City
  WHERE p.pass_type IN ('Monthly Pass', 'Monthly Pass:Campus Pass', '2-day Pass', 'Quarterly Pass',
    'Semester Pass', 'Yearly Pass', 'Group Pass')
),
feedback AS (
  SELECT f.id, f.userid AS user_id, f.orderno, f.grade, f.options, f.comment,
    CAST(f.feedback_time AS DATE) AS feedback_date, f.feedback_time, u.user_city, m.Market AS market
  FROM ride_feedback f LEFT JOIN users_base u ON f.userid = u.user_id
  LEFT JOIN market_map m ON u.user_city = m.City
)
"""

LOAD_MARKET_MAP_SQL = "WITH " + CLEAN_TABLES_SQL + "SELECT * FROM market_map"
CLEAN_USERS_SQL = "WITH " + CLEAN_TABLES_SQL + "SELECT * FROM users"
MERGE_TRIP_EXTRACTS_SQL = "WITH " + CLEAN_TABLES_SQL + "SELECT * FROM merged_trips"
CLEAN_TRIPS_SQL = "WITH " + CLEAN_TABLES_SQL + """SELECT order_id, user_id, trip_time, start_city, startlat,
  startlng, price, payment_method, balance, credit_balance, receipts, coupon_name, coupon_amount, coupon_id,
  coupon_type, start_hour, start_day, trip_iso_week, trip_date, trip_week, trip_month, trip_year,
  trip_payment_type, join_date, user_city, time_since_join, time_since_last_trip, market FROM trips"""
CLEAN_PASSES_SQL = "WITH " + CLEAN_TABLES_SQL + "SELECT * FROM passes"
CLEAN_FEEDBACK_SQL = "WITH " + CLEAN_TABLES_SQL + "SELECT * FROM feedback"
