"""Invariants across reports and grains: shares sum to 1, segment totals agree, market
parts add up to the all-markets result, and every grain builds."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridepulse.plans import funnel, passes, retention, revenue, usage
from ridepulse.plans.tables import RideTables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    t = RideTables.from_directory(spark, sf001)
    return t.materialize("users", "trips", "passes")


def test_trip_mix_shares_and_recency_totals_agree(tables):
    mix = usage.trip_mix(tables.trips).collect()
    share = defaultdict(float)
    totals = {}
    for r in mix:
        share[r.time_dimension] += r.trip_share
        totals[r.time_dimension] = r.total_trips
    assert all(abs(v - 1) < 1e-9 for v in share.values())
    recency = defaultdict(int)
    for r in usage.recency_trips(tables.trips).collect():
        recency[r.time_dimension] += r.trips
    assert dict(recency) == totals


def test_market_parts_add_up(tables):
    whole = {r.time_dimension: r for r in funnel.conversion_funnel(tables.users).collect()}
    parts = defaultdict(lambda: [0, 0])
    for r in funnel.conversion_funnel(tables.users, by_market=True).where(F.col("market").isNotNull()).collect():
        parts[r.time_dimension][0] += r.downloads
        parts[r.time_dimension][1] += r.registrations
    assert {k: [v.downloads, v.registrations] for k, v in whole.items()} == dict(parts)
    wide = revenue.revenue_breakdown(tables.trips, by_market=True).where(F.col("market").isNotNull())
    summed = {r.time_dimension: r.collected for r in wide.groupBy("time_dimension").agg(F.sum("collected").alias("collected")).collect()}
    long = {r.time_dimension: r.revenue for r in revenue.revenue_breakdown(tables.trips).where(F.col("payment_type") == "collected").collect()}
    assert summed.keys() == long.keys()
    assert all(abs(summed[k] - long[k]) < 1e-6 for k in long)


def test_retention_rates_in_range(tables):
    rows = retention.cohort_retention(tables.users, tables.trips, by_market=True).collect()
    assert rows and all(0 < r.cohort_conversion <= 1 for r in rows)
    dist = retention.trip_distribution(tables.users, tables.trips, by_market=True).collect()
    share = defaultdict(float)
    for r in dist:
        share[(r.market, r.time_dimension)] += r.percent_riders
    assert all(abs(v - 1) < 1e-9 for v in share.values())


def test_results_do_not_depend_on_partitioning(spark, tables):
    before = sorted(tuple(r) for r in usage.trip_mix(tables.trips, by_market=True).fillna("-", ["market"]).collect())
    shuffled = tables.trips.repartition(13)
    after = sorted(tuple(r) for r in usage.trip_mix(shuffled, by_market=True).fillna("-", ["market"]).collect())
    assert before == after
