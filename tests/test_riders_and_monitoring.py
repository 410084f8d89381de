"""Reports on single riders, control groups and changed figures, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders
from ridepulse.operators.relational import in_sequence
from ridepulse.plans import campaigns, monitoring, riders
from ridepulse.plans.tables import RideTables

SHEET = [("Arden", "East", "North", dt.date(2017, 6, 1)), ("Arden", "West", "North", dt.date(2017, 6, 1))]
USERS = [
    dict(userid=1, createtime="2018-01-02 18:00:00", state=1, user_city="Arden"),
    dict(userid=2, createtime="2018-01-03 18:00:00", state=1),
]


def trip(order_id, user_id, time, lat=40.0, **more):
    return dict(order_id=order_id, user_id=user_id, local_time=time, start_city="Arden", startlat=lat, startlng=10.0, **more)


TRIPS = [
    trip(1, 1, "2018-01-03T10:00:00", receipts=1.0),
    trip(2, 1, "2018-01-03T10:30:00", lat=41.0, receipts=1.0),  # 111 km in half an hour
    trip(3, 1, "2018-01-05T10:00:00", lat=0.0, receipts=1.0),  # latitude 0 alone is a place
    trip(4, 2, "2018-01-04T10:00:00", receipts=20.0),
    trip(5, 2, "2018-01-04T10:00:00"),
    trip(6, 2, "2018-01-04T12:00:00", lat=40.9),  # 100 km in two hours
    trip(7, None, "2018-01-04T12:00:00"),
]
MONTHLY = dict(title="Monthly Pass", content="Standard", price=9.75)


@pytest.fixture(scope="module")
def tables(spark):
    bought = dict(MONTHLY, user_id=-1, create_time="2018-01-04 08:00:00", start_time="2018-01-04 00:00:00", end_time="2018-02-03 00:00:00", money=30.0)
    rating = dict(id=9, userid=1, feedback_time="2018-01-03 10:00:00")
    return RideTables(builders.exports(spark, USERS, TRIPS, SHEET, [bought, bought], [rating, rating]))


def test_rows_are_numbered_across_chunks(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("at"))
    found = in_sequence(rows, ["k"], {"_c": F.floor(F.col("at") / 50)}, ["at"], "number", {"last": "at"}).collect()
    assert len(found) == 1000
    assert all(r.number == r.at // 3 + 1 and r.last == (r.at - 3 if r.at >= 3 else None) for r in found)


def test_events_stand_in_order_and_once(tables):
    log = riders.rider_event_log(tables.raw.users, tables.merged_trips, tables.passes, tables.raw.feedback)
    mine = sorted((r.event_number, r.event, r.source_id, r.previous_event) for r in log.where("user_id = 1").collect())
    assert mine == [
        (1, "download", None, None), (2, "trip", 1, "download"), (3, "rating", 9, "trip"), (4, "trip", 2, "rating"),
        (5, "pass", None, "trip"), (6, "trip", 3, "pass"),
    ]


def test_scores_compare_riders(tables):
    rows = {r.user_id: tuple(r)[1:] for r in riders.rider_value_scores(tables.rides, tables.purchases).collect()}
    assert rows == {1: (0, 3, 33.0, 3, 1, 3), 2: (1, 3, 20.0, 1, 1, 1)}  # equal trips, equal scores


def test_impossible_hops(tables):
    assert [tuple(r) for r in riders.shared_account_suspects(tables.rides).collect()] == [(1, 3, 1, 0.5)]


def test_offers_leave_out_pass_holders(tables):
    offers = campaigns.pass_offer_audience(tables.users_base, tables.rides, tables.purchases)
    assert [tuple(r) for r in offers.collect()] == [(2, 3, 20.0, 9.75, 10.25)]
    assert campaigns.pass_offer_audience(tables.users_base, tables.rides, tables.purchases.where("false")).count() == 0


def test_control_group_is_exact_and_depends_on_the_seed_alone(spark):
    audience = spark.range(1005).select(F.col("id").alias("user_id"), F.when(F.col("id") < 996, "East").otherwise("West").alias("market"), F.lit("New User").alias("segment"))
    audience = audience.union(audience.where("user_id = 3").withColumn("market", F.lit("Zed")))
    controls = lambda df, **more: {(r.market, r.user_id) for r in campaigns.campaign_holdout(df, **more).where("campaign_group = 'control'").collect()}
    first = controls(audience)
    assert len(first) == 99 and {market for market, _ in first} == {"East"}  # nine users in the West give no control
    assert first == controls(audience.orderBy(F.desc("user_id")))
    assert first != controls(audience, seed=2)


def test_an_unusual_day_stands_out(spark):
    start = dt.date(2018, 1, 1)
    days = [(None, "trips", start + dt.timedelta(d), 100.0 if d != 80 else 200.0) for d in range(81)]
    found = monitoring.market_kpi_anomalies(spark.createDataFrame(days, "market string, measure string, day date, value double")).collect()
    assert [tuple(r) for r in found] == [(None, "trips", start + dt.timedelta(80), 200.0, 100.0, 5.0)]


def test_late_trips_restate_reported_weeks_only(spark, tables):
    reported = builders.trips(spark, [trip(1, 1, "2018-01-03T10:00:00", receipts=1.0)])
    late = builders.trips(spark, [
        trip(1, 1, "2018-01-03 10:00:00", receipts=1.0), trip(2, 1, "2018-01-04 10:00:00", receipts=2.0), trip(3, 2, "2018-01-09 10:00:00"),
    ])
    found = monitoring.restated_weekly_figures([reported], [late], tables.market_map).collect()
    week = dt.date(2018, 1, 1)
    assert sorted(map(tuple, found)) == [(m, week, 1, 2, 1, 1, 1.0, 3.0) for m in ("East", "West")]
    assert monitoring.restated_weekly_figures([reported], [reported], tables.market_map).count() == 0
