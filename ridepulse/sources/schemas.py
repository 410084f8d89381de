"""Declared schemas of the raw exports, so no reader ever infers a type."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RIDER_EXPORT = _schema(
    ("userid", LongType()),
    ("createtime", TimestampNTZType()),
    ("state", IntegerType()),
    ("is_bind_card", IntegerType()),
    ("user_city", StringType()),
    ("pushtoken", StringType()),
    ("bindtime", TimestampNTZType()),
    ("lasttime", TimestampNTZType()),
    ("last_usedtime", TimestampNTZType()),
    ("total_trips", IntegerType()),
    ("first_trip", TimestampNTZType()),
    ("last_trip", TimestampNTZType()),
)

# All three trip extracts share this layout; local_time stays text because the
# archives and the recent extract write it differently.
TRIP_EXTRACT = _schema(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("local_time", StringType()),
    ("start_city", StringType()),
    ("startlat", DoubleType()),
    ("startlng", DoubleType()),
    ("price", DoubleType()),
    ("payment_method", IntegerType()),
    ("balance", DoubleType()),
    ("credit_balance", DoubleType()),
    ("receipts", DoubleType()),
    ("coupon_name", StringType()),
    ("coupon_amount", DoubleType()),
    ("coupon_id", IntegerType()),
    ("coupon_type", IntegerType()),
)

PASS_PURCHASES = _schema(
    ("user_id", LongType()),
    ("title", StringType()),
    ("content", StringType()),
    ("auto_type", IntegerType()),
    ("freeweek", IntegerType()),
    ("status", IntegerType()),
    ("create_time", TimestampNTZType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("update_time", TimestampNTZType()),
    ("payment_time", TimestampNTZType()),
    ("price", DoubleType()),
    ("discount_price", DoubleType()),
    ("money", DoubleType()),
    ("renewal_status", IntegerType()),
    ("renewal_pass_id", IntegerType()),
    ("renewal_policy_id", IntegerType()),
    ("renewal_run_count", IntegerType()),
)

RIDE_FEEDBACK = _schema(
    ("id", LongType()),
    ("userid", LongType()),
    ("orderno", LongType()),
    ("feedback_time", TimestampNTZType()),
    ("grade", IntegerType()),
    ("options", StringType()),
    ("comment", StringType()),
)

MARKET_MAPPINGS = _schema(
    ("City", StringType()),
    ("Market", StringType()),
    ("Ops_Region", StringType()),
    ("Launched", DateType()),
)

# Table name -> declared schema, for every raw export a refresh reads.
RAW_SCHEMAS = {
    "rider_export": RIDER_EXPORT,
    "ride_archive_q1": TRIP_EXTRACT,
    "ride_archive_q2": TRIP_EXTRACT,
    "ride_recent": TRIP_EXTRACT,
    "pass_purchases": PASS_PURCHASES,
    "ride_feedback": RIDE_FEEDBACK,
    "market_mappings": MARKET_MAPPINGS,
}

TRIP_EXTRACTS = ("ride_archive_q1", "ride_archive_q2", "ride_recent")

# Time layout each trip extract writes (archives ISO with 'T', the recent extract a space).
TRIP_EXTRACT_LAYOUTS = {"ride_archive_q1": "iso", "ride_archive_q2": "iso", "ride_recent": "space"}
