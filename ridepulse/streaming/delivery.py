"""Merging whole deliveries of exports into the dashboard tables, without building them anew.

A delivery brings new trips, passes and ratings, and newer records of known users. Those change the join
date and city on rows that are long in the tables, so these rows are renewed as well. Trips, passes and
ratings are kept by month, and a merge writes only the months it changes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.time import month_start
from ridepulse.operators.relational import attach_market
from ridepulse.plans import cleaning, kpis
from ridepulse.plans.tables import RideTables
from ridepulse.sources import storage
from ridepulse.sources.raw import RawExports
from ridepulse.streaming.incremental import TripStore, UserStore

TABLES = ("users", "trips", "passes", "feedback")


class UserRowStore:
    """A table of rows that belong to users and may repeat, such as passes or ratings, kept by month.

    Rows are stored with their user's city; markets are joined on read. Of equal rows, the table has as many
    as the delivery with most of them, so that a delivery applied again adds nothing.
    """

    PART = "_month"

    def __init__(self, root: str, name: str, clean: Callable[..., DataFrame], time: str):
        self.root, self.name, self.clean, self.time = root, name, clean, time

    def _own_columns(self, raw: DataFrame, market_map: DataFrame) -> DataFrame:
        """Cleaned rows with what they say themselves: no city, no market."""
        spark = raw.sparkSession
        no_users = spark.createDataFrame([], "user_id bigint, user_city string")
        rows = self.clean(raw, no_users, spark.createDataFrame([], market_map.schema)).drop("user_city", "market")
        return rows.withColumn(self.PART, month_start(self.time))

    def _with_city(self, rows: DataFrame, users_base: DataFrame) -> DataFrame:
        return rows.join(users_base.select("user_id", "user_city"), "user_id", "left")

    def publish(self, raw: DataFrame, users_base: DataFrame, market_map: DataFrame) -> None:
        rows = self._with_city(self._own_columns(raw, market_map), users_base)
        storage.publish_parts(rows, self.root, self.name, self.PART)

    def merge(self, raw: DataFrame, users_base: DataFrame, market_map: DataFrame, changed_users: DataFrame) -> list:
        """Merges delivered rows and changed cities; returns the months written."""
        stored = storage.read_parts(raw.sparkSession, self.root, self.name)
        delivered = self._own_columns(raw, market_map)
        own = delivered.columns
        both = stored.select(*own, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
            delivered.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new"))
        )
        counted = storage.written_once(both.groupBy(*own).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")), f"{self.name}-merge")
        grown = counted.where("_new > _old").select(self.PART)
        moved = stored.join(changed_users, "user_id", "left_semi").select(self.PART)
        months = [r[0] for r in grown.unionByName(moved).distinct().collect()]  # as many as the calendar has
        if months:
            copies = F.explode(F.array_repeat(F.lit(1), F.greatest("_old", "_new").cast("int")))
            here = reduce(lambda a, b: a | b, (F.col(self.PART).eqNullSafe(F.lit(m)) for m in months))
            rows = counted.where(here).select(*own, copies.alias("_copy")).drop("_copy")
            storage.publish_parts(self._with_city(rows, users_base), self.root, self.name, self.PART, months)
        return months

    def rows(self, spark: SparkSession, market_map: DataFrame, columns: list[str]) -> DataFrame:
        return attach_market(storage.read_parts(spark, self.root, self.name), market_map, "user_city").select(*columns)


class DashboardStore:
    """The dashboard tables under ``root``, to which deliveries are merged one by one."""

    def __init__(self, root: str, year: int = 2018):
        self.root, self.year = root, year
        self.user_records = UserStore(root)
        self.trips = TripStore(root)
        self.passes = UserRowStore(root, "passes", cleaning.clean_passes, "create_time")
        self.feedback = UserRowStore(root, "feedback", cleaning.clean_feedback, "feedback_time")

    def publish(self, raw: RawExports) -> None:
        """Builds all tables from a first delivery."""
        tables = RideTables(raw, self.year)
        self.user_records.publish(cleaning.newest_per_key(_records(raw), "userid", "createtime"))
        users_base = self._users_base(raw.users.sparkSession)
        self.trips.publish(cleaning.clean_trips(tables.merged_trips, users_base, tables.market_map, self.year))
        self.passes.publish(raw.passes, users_base, tables.market_map)
        self.feedback.publish(raw.feedback, users_base, tables.market_map)
        self._renew_topline(tables.market_map)

    def merge(self, raw: RawExports) -> dict[str, list]:
        """Merges a delivery; returns the months written of each table.

        User records are published after the rows that depend on them. If a merge stops part way, the next
        attempt so finds the same users changed and finishes the work. A delivery applied again changes nothing.
        """
        spark = raw.users.sparkSession
        market_map = cleaning.load_market_map(raw.market_sheet)
        batch = _records(raw)
        records = storage.written_once(self.user_records.merged(batch), "user-records")
        users_base = cleaning.user_fields(records)
        seen = ["user_id", "join_date", "user_city"]
        changed = storage.written_once(users_base.select(*seen).subtract(self._users_base(spark).select(*seen)).select("user_id"), "changed-users")
        months: dict[str, list] = {"trips": []}
        layouts = raw.trip_layouts or (None,) * len(raw.trip_extracts)
        for extract, layout in zip(raw.trip_extracts, layouts):
            months["trips"] += self.trips.merge(extract, users_base, market_map, self.year, layout, changed)
        months["passes"] = self.passes.merge(raw.passes, users_base, market_map, changed)
        months["feedback"] = self.feedback.merge(raw.feedback, users_base, market_map, changed)
        self.user_records.publish(records)
        self._renew_topline(market_map)
        return months

    def tables(self, spark: SparkSession, market_map: DataFrame) -> dict[str, DataFrame]:
        """The tables as they are now, equal to those built from all deliveries at once."""
        return {
            "users": cleaning.clean_users(self._users_base(spark), market_map),
            "trips": self.trips.trips(spark),
            "passes": self.passes.rows(spark, market_map, cleaning.PASS_COLUMNS),
            "feedback": self.feedback.rows(spark, market_map, cleaning.FEEDBACK_COLUMNS),
        }

    def topline(self, spark: SparkSession) -> DataFrame:
        return storage.read_published(spark, self.root, "topline")

    def sizes(self, spark: SparkSession, market_map: DataFrame, suffix: str) -> DataFrame:
        """Rows of each table, and those of them with a home city."""
        counts = [
            table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias(f"rows_{suffix}"), F.count("user_city").alias(f"located_{suffix}"))
            for name, table in self.tables(spark, market_map).items()
        ]
        return reduce(DataFrame.unionByName, counts)

    def _users_base(self, spark: SparkSession) -> DataFrame:
        """Fields of all users; the stored records hold each user once."""
        return cleaning.user_fields(storage.read_published(spark, self.root, self.user_records.name))

    def _renew_topline(self, market_map: DataFrame) -> None:
        tables = self.tables(market_map.sparkSession, market_map)
        top = kpis.topline(tables["users"], tables["trips"], tables["passes"])
        storage.publish_parquet(top, self.root, "topline", storage.new_run_id())


def _records(raw: RawExports) -> DataFrame:
    return raw.users.select(*cleaning.USER_RECORD_COLUMNS)


def split_exports(raw: RawExports, archives: int, since: str) -> tuple[RawExports, RawExports]:
    """A full set of exports as the two deliveries it came in.

    The first has the first ``archives`` trip extracts and the other exports' rows from before ``since``;
    the second has the rest, rows without a time included.
    """
    moment = F.lit(since).cast("timestamp_ntz")

    def part(first: bool) -> RawExports:
        def rows(df: DataFrame, time: str) -> DataFrame:
            old = F.coalesce(F.col(time) < moment, F.lit(False))
            return df.where(old if first else ~old)

        cut = slice(None, archives) if first else slice(archives, None)
        return RawExports(
            rows(raw.users, "createtime"), raw.trip_extracts[cut], rows(raw.passes, "create_time"),
            rows(raw.feedback, "feedback_time"), raw.market_sheet, raw.trip_layouts[cut],
        )

    return part(True), part(False)


# Independent SQL (DuckDB): rows and located rows of each table before and after the second delivery, with
# every table built from scratch. The views of the first delivery hide the full exports of the same name.
_FIRST_DELIVERY_SQL = """
ride_recent AS (SELECT * FROM main.ride_recent WHERE false),
rider_export AS (SELECT * FROM main.rider_export WHERE createtime < TIMESTAMP '2018-07-01'),
pass_purchases AS (SELECT * FROM main.pass_purchases WHERE create_time < TIMESTAMP '2018-07-01'),
ride_feedback AS (SELECT * FROM main.ride_feedback WHERE feedback_time < TIMESTAMP '2018-07-01'),"""

_SIZES_SQL = "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS n, count(user_city) AS located FROM {name}" for name in TABLES)

APPLY_EXPORT_DELIVERY_SQL = f"""
WITH before AS (WITH {_FIRST_DELIVERY_SQL} {cleaning.CLEAN_TABLES_SQL} {_SIZES_SQL}),
now AS (WITH {cleaning.CLEAN_TABLES_SQL} {_SIZES_SQL})
SELECT table_name, b.n AS rows_before, a.n AS rows_after, b.located AS located_before, a.located AS located_after
FROM before b JOIN now a USING (table_name)"""
