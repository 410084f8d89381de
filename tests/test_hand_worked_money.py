"""Reports on money, passes, coupons and regions, worked out by hand on a few made-up users and trips."""

from __future__ import annotations

import datetime as dt

import pytest

import builders
from ridepulse.plans import campaigns, catalog, feedback, passes, quality, regions, retention
from ridepulse.plans.tables import RideTables

D = dt.date
#: Arden is listed under two markets of one region; Brook under one of another.
SHEET = [
    ("Arden", "East", "North", D(2017, 6, 1)), ("Arden", "West", "North", D(2017, 6, 1)),
    ("Brook", "Brook", "South", D(2017, 6, 1)),
]
USERS = [
    dict(userid=1, createtime="2018-01-02 18:00:00", state=1, user_city="Arden", total_trips=4, first_trip="2018-01-03 10:00:00", pushtoken="a1"),
    dict(userid=2, createtime="2018-01-03 18:00:00", state=1, user_city="Brook", total_trips=1, pushtoken=" \t"),
    dict(userid=3, createtime="2018-01-04 18:00:00", state=1, user_city="Elsewhere", pushtoken="c3"),
]


def trip(order_id, user_id, time, city, **more):
    return dict(order_id=order_id, user_id=user_id, local_time=time, start_city=city, price=2.0, **more)


TRIPS = [
    trip(1, 1, "2018-01-03T10:00:00", "Arden", payment_method=4),
    trip(2, 1, "2018-01-03T12:00:00", "Brook", payment_method=1, balance=3.0, coupon_name="Hi"),
    trip(3, 1, "2018-01-04T12:00:00", "Arden", payment_method=4),
    trip(4, 1, "2018-01-31T12:00:00", "Arden", payment_method=4),
    trip(5, 2, "2018-01-05T12:00:00", "Brook", payment_method=2, receipts=1.0),
    trip(6, None, "2018-01-05T12:00:00", None, payment_method=4),
]


def bought(user_id, title, start, end, money, create):
    return dict(
        user_id=user_id, title=title, content="Standard", start_time=f"{start} 00:00:00", end_time=f"{end} 00:00:00",
        create_time=f"{create} 08:00:00", payment_time=f"{create} 08:00:00", money=money,
    )


PASSES = [
    bought(-1, "Monthly Pass", "2018-01-01", "2018-01-31", 10.0, "2018-01-03"),
    bought(1, "Yearly Pass", "2018-01-04", "2018-12-31", 50.0, "2018-01-10"),
    bought(1, "Group Pass", "2018-01-04", "2018-01-04", 0.0, "2018-01-11"),
]
FEEDBACK = [
    dict(id=1, userid=1, grade=1, feedback_time="2018-01-03 11:00:00"),
    dict(id=1, userid=1, grade=1, feedback_time="2018-01-03 11:00:00"),  # exported twice
    dict(id=2, userid=1, grade=5, feedback_time="2018-01-31 12:00:00"),  # at the time of the last trip
    dict(id=3, userid=1, grade=5, feedback_time="2018-01-04 23:00:00"),  # next trip 27 days later
    dict(id=4, userid=2, grade=1, feedback_time="2018-01-05 11:59:59"),
    dict(id=5, userid=None, grade=1, feedback_time="2018-01-05 11:59:59"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return RideTables(builders.exports(spark, USERS, TRIPS, SHEET, PASSES, FEEDBACK))


def test_subtotals_count_trips_and_riders_once(tables):
    rows = {(r.level, r.time_dimension, r.ops_region, r.market, r.city): (r.trips, r.riders, r.collected) for r in regions.ops_region_rollup(tables.rides, tables.market_map).collect()}
    first = D(2018, 1, 1)
    assert rows["city", first, "North", "East", "Arden"] == rows["city", first, "North", "West", "Arden"] == (2, 1, 0.0)
    assert rows["region", first, "North", None, None] == (2, 1, 0.0)  # less than the two markets together
    assert rows["region", first, "South", None, None] == (2, 2, 4.0)
    assert rows["total", first, None, None, None] == (5, 2, 4.0)  # one trip has no city, and rider 1 rode in both regions
    assert rows["total", D(2018, 1, 29), None, None, None] == (1, 1, 0.0)


def test_rides_belong_to_the_latest_started_pass(tables):
    rows = {(r.pass_type, r.start_month): (r.purchases, r.money, r.rides, r.ride_value, r.value_ratio) for r in passes.pass_ride_value(tables.rides, tables.purchases).collect()}
    january = D(2018, 1, 1)
    assert rows == {
        ("Monthly Pass", january): (1, 10.0, 1, 2.0, 0.2),
        ("Group Pass", january): (1, 0.0, 1, 2.0, None),  # both passes of 4 January cover it; the first by name has it
        ("Yearly Pass", january): (1, 50.0, 1, 2.0, 0.04),
        (None, None): (0, 0.0, 1, 2.0, None),
    }


def test_riders_who_return_after_a_rating(tables):
    rows = {(r.market, r.grade): (r.ratings, r.returned) for r in feedback.return_after_rating(tables.feedback, tables.rides).collect()}
    assert rows == {("East", 1): (1, 1), ("West", 1): (1, 1), ("East", 5): (2, 1), ("West", 5): (2, 1), ("Brook", 1): (1, 1)}


def test_cohort_value_adds_up(tables):
    rows = sorted((r.market or "", r.period_offset, r.users, r.trip_money, r.pass_money, r.value_per_user) for r in retention.cohort_lifetime_value(tables.users, tables.rides, tables.purchases).collect())
    east = [(m, *r) for m in ("East", "West") for r in ((0, 1, 3.0, 10.0, 13.0), (1, 1, 0.0, 50.0, 63.0), (4, 1, 0.0, 0.0, 63.0))]
    assert rows == [("Brook", 0, 1, 1.0, 0.0, 1.0), *east]


def test_buyer_on_two_sheet_lines_pays_once(tables):
    rows = {r.user_id: r for r in catalog.user_lifetime_summary(tables.users, tables.rides, tables.purchases, tables.feedback).collect()}
    assert (rows[1].trips, rows[1].spent, rows[1].pass_purchases, rows[1].pass_money, rows[1].ratings) == (4, 3.0, 3, 60.0, 3)
    assert rows[1].avg_grade == pytest.approx(11 / 3) and rows[3].trips == 0


def test_audience_has_tokens_segments_and_unknown_markets(tables):
    rows = {(r.user_id, r.market): (r.pushtoken, r.last_trip_date, r.segment) for r in campaigns.campaign_audience(tables.raw.users, tables.users_base, tables.rides, tables.market_map).collect()}
    rider = ("a1", D(2018, 1, 31), "Returning User")
    assert rows == {(1, "East"): rider, (1, "West"): rider, (3, "Unknown"): ("c3", None, "First Time User")}


def test_users_whose_sources_disagree(tables):
    rows = {r.user_id: tuple(r)[1:] for r in quality.reconcile_user_trips(tables.users_base, tables.merged_trips).collect()}
    assert rows == {
        1: (True, 4, 4, D(2018, 1, 3), D(2018, 1, 3), None, D(2018, 1, 31)),
        2: (True, 1, 1, None, D(2018, 1, 5), None, D(2018, 1, 5)),
    }
