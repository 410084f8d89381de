"""Small raw exports built row by row for hand-worked cases (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridepulse.sources.raw import RawExports
from ridepulse.sources.schemas import MARKET_MAPPINGS, PASS_PURCHASES, RIDE_FEEDBACK, RIDER_EXPORT, TRIP_EXTRACT


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def _rows(schema, records: list[dict]) -> list[tuple]:
    return [tuple(r.get(f.name) for f in schema.fields) for r in records]


def users(spark: SparkSession, records: list[dict]) -> DataFrame:
    fixed = [dict(r, createtime=ts(r.get("createtime")), first_trip=ts(r.get("first_trip"))) for r in records]
    return spark.createDataFrame(_rows(RIDER_EXPORT, fixed), RIDER_EXPORT)


def trips(spark: SparkSession, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(_rows(TRIP_EXTRACT, records), TRIP_EXTRACT)


def passes(spark: SparkSession, records: list[dict]) -> DataFrame:
    fixed = [
        {k: (ts(v) if k.endswith("_time") and isinstance(v, str) else v) for k, v in r.items()} for r in records
    ]
    return spark.createDataFrame(_rows(PASS_PURCHASES, fixed), PASS_PURCHASES)


def feedback(spark: SparkSession, records: list[dict]) -> DataFrame:
    fixed = [dict(r, feedback_time=ts(r.get("feedback_time"))) for r in records]
    return spark.createDataFrame(_rows(RIDE_FEEDBACK, fixed), RIDE_FEEDBACK)


def sheet(spark: SparkSession, lines: list[tuple]) -> DataFrame:
    return spark.createDataFrame(lines, MARKET_MAPPINGS)


def exports(spark, user_rows, trip_rows, sheet_lines, pass_rows=(), feedback_rows=()) -> RawExports:
    empty_trips = trips(spark, [])
    return RawExports(
        users=users(spark, user_rows),
        trip_extracts=(trips(spark, trip_rows), empty_trips, empty_trips),
        passes=passes(spark, list(pass_rows)),
        feedback=feedback(spark, list(feedback_rows)),
        market_sheet=sheet(spark, sheet_lines),
    )
