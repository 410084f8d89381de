"""Batch merges into published tables: rider-export upserts and adding a new trip
extract without rebuilding the trips table."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.time import in_year
from ridepulse.plans import cleaning
from ridepulse.sources import storage

UPSERT_USER_COLUMNS = ("user_id", "market", "download_date", "has_registered", "total_trips")

INCREMENTAL_TRIP_COLUMNS = (
    "order_id", "user_id", "trip_time", "trip_date", "market", "time_since_join", "time_since_last_trip",
)


class UserStore:
    """The users table kept as each user's newest raw export record, merged batch by batch.

    A merge only competes the batch's users against their stored records (the same
    newest-record rule as the full clean), then publishes a new version; applying a
    batch twice yields the same records. Cleaned columns and markets are derived on read.
    """

    def __init__(self, root: str, name: str = "user_records"):
        self.root, self.name = root, name

    def records(self, spark: SparkSession, schema) -> DataFrame:
        try:
            return storage.read_published(spark, self.root, self.name)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "no published version" in str(err):
                return spark.createDataFrame([], schema)
            raise

    def merged(self, batch: DataFrame) -> DataFrame:
        """The stored records with those of ``batch`` merged in; nothing is published."""
        spark = batch.sparkSession
        stored = self.records(spark, batch.schema)
        touched = batch.select("userid").where(F.col("userid").isNotNull()).distinct()
        competing = stored.join(touched, "userid", "left_semi").unionByName(batch)
        winners = cleaning.newest_per_key(competing, "userid", "createtime").select(*batch.columns)
        kept = stored.join(touched, "userid", "left_anti")
        return kept.unionByName(winners)

    def publish(self, records: DataFrame) -> int:
        return storage.publish_parquet(records, self.root, self.name, storage.new_run_id())

    def merge(self, batch: DataFrame) -> int:
        return self.publish(self.merged(batch))

    def users(self, spark: SparkSession, schema, market_map: DataFrame, shift: int = 12) -> DataFrame:
        base = cleaning.newest_user_records(self.records(spark, schema), shift)
        return cleaning.clean_users(base, market_map)


def export_batches(raw_users: DataFrame) -> list[tuple[str, DataFrame]]:
    """Splits a rider export into monthly deliveries by sign-up month, null times last."""
    month = F.date_format("createtime", "yyyy-MM")
    months = [r[0] for r in raw_users.select(month.alias("m")).where(F.col("m").isNotNull()).distinct().orderBy("m").collect()]
    batches = [(m, raw_users.where(month == m)) for m in months]
    batches.append(("none", raw_users.where(F.col("createtime").isNull())))
    return batches


class Merge(NamedTuple):
    """What a new extract does to a trips table: rows of other riders, and those of riders with new trips
    before and after."""

    untouched: DataFrame
    before: DataFrame
    after: DataFrame


def merge_new_extract(
    trips: DataFrame,
    extract: DataFrame,
    users_base: DataFrame,
    market_map: DataFrame,
    year: int = 2018,
    layout: str | None = None,
) -> DataFrame:
    """A trips table with the rows of a new trip extract added to it; see ``plan_merge``."""
    merge = plan_merge(trips, extract, users_base, market_map, year, layout)
    return merge.untouched.unionByName(merge.after)


def plan_merge(
    trips: DataFrame,
    extract: DataFrame,
    users_base: DataFrame,
    market_map: DataFrame,
    year: int = 2018,
    layout: str | None = None,
    changed_users: DataFrame | None = None,
) -> Merge:
    """What the rows of a new trip extract, and changed user records, change in an existing trips table.

    Only riders who gain new rows, those in ``changed_users``, and a few others are recomputed (their stored rows plus
    the new ones get fresh day gaps); every other row passes through unchanged. Rows already in the
    table add nothing, so merging the same extract twice changes nothing.
    """
    parsed = cleaning.parse_trip_extract(extract, layout)
    parsed = parsed.where(in_year("trip_time", year)) if year is not None else parsed
    new = storage.written_once(_rows_not_in(parsed, trips), "new-trips")
    riders = new.select("user_id")
    if changed_users is not None:
        riders = riders.unionByName(changed_users.select("user_id"))
    marked = _mark_riders(trips, riders)
    untouched, before = (marked.where(F.col("_listed") == x).select(*cleaning.TRIP_COLUMNS) for x in (False, True))
    history = before.select(*cleaning.MERGED_TRIP_COLUMNS).unionByName(new).distinct()
    return Merge(untouched, before, cleaning.add_rider_history(history, users_base, market_map))


def _rows_not_in(parsed: DataFrame, trips: DataFrame) -> DataFrame:
    """The distinct rows of ``parsed`` that ``trips`` lacks. Only trips of the same span of time can equal them."""
    columns, time = cleaning.MERGED_TRIP_COLUMNS, F.col("trip_time")
    first, last = parsed.agg(F.min("trip_time"), F.max("trip_time")).first()
    stored = trips.where(time.isNull() | time.between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
    both = stored.select(*columns, F.lit(True).alias("_stored")).unionByName(parsed.select(*columns, F.lit(False).alias("_stored")))
    return both.groupBy(*columns).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).select(*columns)


#: Bits that stand for riders; a rider's hash chooses one.
_RIDER_BITS = 1 << 24


def _mark_riders(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Adds ``_listed``, true for all trips of ``riders`` (a null id is one rider) and for those of few others.

    Riders are sent around as bits, 2 MB however many they are, so that trips are not shuffled. With more than some
    ten million riders most trips are marked, which costs time and changes no result.
    """
    place = F.pmod(F.xxhash64(F.col("user_id").cast("long")), F.lit(_RIDER_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    bits = riders.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = trips.join(F.broadcast(storage.written_once(bits, "rider-bits")), word == F.col("_word"), "left")
    return marked.withColumn("_listed", F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1).drop("_word", "_bits")


def _sums_by_part(trips: DataFrame, part: str) -> dict:
    """For each part its number of rows and sums of two row hashes, which are equal for equal rows in any order."""
    row = [*cleaning.TRIP_COLUMNS, *(F.col(c).isNull() for c in cleaning.TRIP_COLUMNS)]
    sums = (F.sum(F.xxhash64(*row, F.lit(seed)).cast("decimal(20,0)")) for seed in (1, 2))
    return {r[0]: tuple(r) for r in trips.groupBy(part).agg(F.count(F.lit(1)), *sums).collect()}  # as many as the calendar has


class TripStore:
    """The published trips table, kept by month, to which new extracts are merged one by one."""

    PART = "trip_month"

    def __init__(self, root: str, name: str = "trips"):
        self.root, self.name = root, name

    def publish(self, trips: DataFrame) -> dict[str, str]:
        """Publishes a whole table; returns the folder of each month."""
        return storage.publish_parts(trips, self.root, self.name, self.PART)

    def trips(self, spark: SparkSession) -> DataFrame:
        return storage.read_parts(spark, self.root, self.name)

    def merge(
        self,
        extract: DataFrame,
        users_base: DataFrame,
        market_map: DataFrame,
        year: int = 2018,
        layout: str | None = None,
        changed_users: DataFrame | None = None,
    ) -> list[dt.date]:
        """Merges an extract into the newest version; returns the months it changed, the only ones written.

        A month changes if it gains trips, if a rider's first trip after a new one lies in it, since that
        trip's day gap changes, or if it has trips of ``changed_users`` whose join date or city is another
        now. Without any such month no new version is published.
        """
        merge = plan_merge(self.trips(extract.sparkSession), extract, users_base, market_map, year, layout, changed_users)
        after = storage.written_once(merge.after, f"{self.name}-merge")
        was, now = (_sums_by_part(rows, self.PART) for rows in (merge.before, after))
        months = sorted(m for m in was.keys() | now.keys() if was.get(m) != now.get(m))
        if months:
            rows = merge.untouched.unionByName(after).where(F.col(self.PART).isin(months))
            storage.publish_parts(rows, self.root, self.name, self.PART, months)
        return months


# Independent SQL (DuckDB): after every merge, the tables equal a full rebuild.
UPSERT_USERS_SQL = "WITH " + cleaning.CLEAN_TABLES_SQL + """
SELECT user_id, market, download_date, has_registered, total_trips FROM users"""

INCREMENTAL_TRIP_MERGE_SQL = "WITH " + cleaning.CLEAN_TABLES_SQL + """
SELECT order_id, user_id, trip_time, trip_date, market, time_since_join, time_since_last_trip FROM trips"""
