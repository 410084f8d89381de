"""Streaming ingest and merges: staged arrival, restarts, replays and re-applied batches."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from ridepulse.plans import cleaning
from ridepulse.plans.tables import RideTables
from ridepulse.sources.raw import RawExports, read_raw_exports
from ridepulse.streaming import incremental


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _trips_2018(tables: RideTables):
    return tables.merged_trips.where(
        (F.col("trip_time") >= F.lit("2018-01-01").cast("timestamp_ntz"))
        & (F.col("trip_time") < F.lit("2019-01-01").cast("timestamp_ntz"))
    )


def test_user_upserts_are_idempotent(spark, sf0001):
    tables = RideTables.from_directory(spark, sf0001)
    store = incremental.UserStore(tempfile.mkdtemp(prefix="users-"))
    batches = incremental.export_batches(tables.raw.users)
    for _, batch in batches:
        store.merge(batch)
    schema = tables.raw.users.schema
    once = _bag(store.users(spark, schema, tables.market_map))
    store.merge(batches[2][1])
    store.merge(batches[-1][1])
    assert _bag(store.users(spark, schema, tables.market_map)) == once == _bag(tables.users)


def test_merging_the_recent_extract(spark, sf0001):
    raw = read_raw_exports(spark, sf0001)
    archives = RideTables(
        RawExports(raw.users, raw.trip_extracts[:2], raw.passes, raw.feedback, raw.market_sheet, raw.trip_layouts[:2])
    )
    merged = incremental.merge_new_extract(archives.trips, raw.trip_extracts[2], archives.users_base, archives.market_map)
    full = RideTables(raw).trips
    assert _bag(merged.select(*cleaning.TRIP_COLUMNS)) == _bag(full)
    again = incremental.merge_new_extract(merged, raw.trip_extracts[2], archives.users_base, archives.market_map)
    assert _bag(again) == _bag(full)


def test_published_trips_take_an_extract_once(spark, sf0001):
    raw = read_raw_exports(spark, sf0001)
    archives = RideTables(
        RawExports(raw.users, raw.trip_extracts[:2], raw.passes, raw.feedback, raw.market_sheet, raw.trip_layouts[:2])
    )
    store = incremental.TripStore(tempfile.mkdtemp(prefix="ridepulse-trips-"))
    store.publish(archives.trips)
    for _ in range(2):
        store.merge(raw.trip_extracts[2], archives.users_base, archives.market_map, layout=raw.trip_layouts[2])
        assert _bag(store.trips(spark)) == _bag(RideTables(raw).trips)
