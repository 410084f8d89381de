"""A worked example small enough to check by hand: six users and six trips in one market."""

from __future__ import annotations

import datetime as dt

import pytest

import builders
from ridepulse.plans import funnel, kpis, retention, usage
from ridepulse.plans.tables import RideTables

D = dt.date
SHEET = [("Miami", "Miami", "South", D(2017, 6, 1))]

USERS = [
    dict(userid=1, createtime="2018-01-01 18:00:00", state=1, user_city="Miami", total_trips=3, first_trip="2018-01-01 19:00:00"),
    dict(userid=1, createtime="2017-12-20 09:00:00", state=0, user_city="Miami"),  # stale copy
    dict(userid=2, createtime="2018-01-08 06:00:00", state=11, user_city="Miami", total_trips=1, first_trip="2018-01-10 08:00:00"),
    dict(userid=3, createtime="2018-01-03 15:00:00", state=2, user_city="Miami"),
    dict(userid=4, createtime="2018-01-09 20:00:00", state=0, user_city="Miami"),
    dict(userid=5, createtime="2018-01-02 13:00:00", state=1),
    dict(userid=6, createtime="2018-01-01 08:00:00", state=1, user_city="Miami"),
]

TRIPS = [
    dict(order_id=101, user_id=1, local_time="2018-01-01T19:00:00", start_city="Miami", price=1.0, payment_method=1, balance=1.0),
    dict(order_id=102, user_id=1, local_time="2018-01-29T09:00:00", start_city="Miami", price=1.0, payment_method=0),
    dict(order_id=103, user_id=1, local_time="2018-02-27 09:00:00", start_city="Miami", price=1.0, payment_method=4),
    dict(order_id=104, user_id=2, local_time="2018-01-10T08:00:00", start_city="Miami", price=1.0),
    dict(order_id=105, user_id=9, local_time="2018-02-20T10:00:00", start_city="Miami", price=1.0, payment_method=2),
    dict(order_id=106, user_id=9, local_time="2018-02-25 23:00:00", start_city="Miami", price=1.0, payment_method=2),
]


@pytest.fixture(scope="module")
def tables(spark):
    return RideTables(builders.exports(spark, USERS, TRIPS, SHEET))


def test_stale_record_dropped_and_download_shifted(tables):
    rows = {r.user_id: r for r in tables.users.collect()}
    assert len(rows) == 6
    assert rows[1].has_registered == 1 and rows[1].total_trips == 3
    assert rows[2].join_date == D(2018, 1, 7) and rows[2].start_week == D(2018, 1, 1)
    assert rows[6].start_year == D(2017, 1, 1)
    assert rows[5].market is None


def test_funnel(tables):
    out = {r.time_dimension: r for r in funnel.conversion_funnel(tables.users).collect()}
    assert set(out) == {D(2018, 1, 1), D(2018, 1, 8)}
    w1 = out[D(2018, 1, 1)]
    assert (w1.downloads, w1.registrations, w1.first_trip, w1.multiple_trips) == (3, 3, 2, 1)
    assert w1.overall_conversion == 1.0
    assert w1.ride_conversion == pytest.approx(2 / 3)
    assert w1.same_day_conversion == pytest.approx(1 / 3)
    assert w1.three_day_conversion == pytest.approx(2 / 3)
    w2 = out[D(2018, 1, 8)]
    assert (w2.downloads, w2.overall_conversion, w2.ride_conversion, w2.same_day_conversion) == (1, 0.0, None, None)


def test_recency_labels(tables):
    labels = {r.order_id: r.trip_type for r in usage.recency_segment(tables.trips).collect()}
    assert labels == {
        101: "New User",
        102: "Returning User",
        103: "Lapsed User",
        104: "New User",
        105: "Other",
        106: "Returning User",
    }


def test_retention(tables):
    out = sorted((r.time_dimension, r.period_offset, r.riders, r.users) for r in retention.cohort_retention(tables.users, tables.trips).collect())
    assert out == [(D(2018, 1, 1), k, 1, 3) for k in (0, 1, 4, 8)]


def test_trip_distribution(tables):
    out = sorted((r.total_trips, r.riders) for r in retention.trip_distribution(tables.users, tables.trips).collect())
    assert out == [(0, 1), (1, 1), (3, 1)]
    legacy = retention.trip_distribution(tables.users, tables.trips, null_is_trip=True).collect()
    assert sorted((r.total_trips, r.riders) for r in legacy) == [(1, 2), (3, 1)]


def test_recency_trips_week_takes_first_label(tables):
    out = {(r.time_dimension, r.trip_type): r.trips for r in usage.recency_trips(tables.trips).collect()}
    assert out[(D(2018, 2, 19), "Other")] == 2
    assert (D(2018, 2, 19), "Returning User") not in out


def test_topline_trips(tables):
    out = {(r.time_frame, r.measure): r.value for r in kpis.topline(tables.users, tables.trips, tables.passes).collect()}
    assert (out[("WTD", "Trips")], out[("PWTD", "Trips")], out[("PW", "Trips")]) == (1, 0, 2)
    windows = {(r.source, r.time_frame): r for r in kpis.kpi_week_windows(tables.users, tables.trips, tables.passes).collect()}
    pw = windows[("trips", "PW")]
    assert (pw.window_start, pw.window_end, pw.end_included) == (
        dt.datetime(2018, 2, 19), dt.datetime(2018, 2, 26), False
    )
