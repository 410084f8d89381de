"""Lazy access to the cleaned tables of one refresh."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridepulse.plans import cleaning
from ridepulse.sources import storage
from ridepulse.sources.raw import RawExports, read_raw_exports

# Period column of each table for each time grain.
USER_PERIOD = {"day": "join_date", "week": "start_week", "month": "start_month", "year": "start_year"}
TRIP_PERIOD = {"day": "trip_date", "week": "trip_week", "month": "trip_month", "year": "trip_year"}
SUBSCRIPTION_PERIOD = {"day": "day_start", "week": "week_start", "month": "month_start", "year": "year_start"}
PAY_PERIOD = {"day": "pay_date", "week": "pay_week", "month": "pay_month"}


def period(mapping: dict[str, str], grain: str) -> str:
    if grain not in mapping:
        raise ValueError(f"grain must be one of {sorted(mapping)}, got {grain!r}")
    return mapping[grain]


class RideTables:
    """Builds each cleaned table once per instance, as a lazy plan.

    ``users_base`` has one row per user without a market; ``users``, ``trips``,
    ``passes`` and ``feedback`` are the published tables.
    """

    def __init__(self, raw: RawExports, year: int | None = 2018, shift_hours: int = 12):
        self.raw = raw
        self.year = year
        self.shift_hours = shift_hours

    @classmethod
    def from_directory(cls, spark: SparkSession, directory: str, **kwargs) -> "RideTables":
        return cls(read_raw_exports(spark, directory), **kwargs)

    def materialize(self, *names: str) -> "RideTables":
        """Writes the named tables as Parquet under the shared folder and reads them back, so several
        reports built from them reuse one computed copy and each reads only its columns."""
        for name in names:
            self.__dict__[name] = storage.written_once(getattr(self, name), name)
        return self

    @cached_property
    def market_map(self) -> DataFrame:
        return cleaning.load_market_map(self.raw.market_sheet)

    @cached_property
    def users_base(self) -> DataFrame:
        return cleaning.newest_user_records(self.raw.users, self.shift_hours)

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.clean_users(self.users_base, self.market_map)

    @cached_property
    def merged_trips(self) -> DataFrame:
        return cleaning.merge_trip_extracts(self.raw.trip_extracts, self.raw.trip_layouts)

    @cached_property
    def rides(self) -> DataFrame:
        """One row per trip, for reports that follow riders whatever the market: no market, no rider history."""
        return cleaning.dated_trips(self.merged_trips, self.year)

    @cached_property
    def purchases(self) -> DataFrame:
        """Distinct rows of the passes table without the buyer's market, so each purchase once."""
        return self.passes.drop("market").distinct()

    @cached_property
    def trips(self) -> DataFrame:
        return cleaning.clean_trips(self.merged_trips, self.users_base, self.market_map, self.year)

    @cached_property
    def passes(self) -> DataFrame:
        return cleaning.clean_passes(self.raw.passes, self.users_base, self.market_map)

    @cached_property
    def feedback(self) -> DataFrame:
        return cleaning.clean_feedback(self.raw.feedback, self.users_base, self.market_map)
