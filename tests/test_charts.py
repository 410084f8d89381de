"""Chart data against each report run for one market choice at a time, and display order and labels by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridepulse.functions import labels
from ridepulse.functions.predicates import ANY
from ridepulse.functions.text import percent
from ridepulse.operators.relational import display_position
from ridepulse.plans import catalog, charts, passes, revenue
from ridepulse.plans.tables import RideTables


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return RideTables.from_directory(spark, sf0001).materialize("users", "trips", "passes")


@pytest.fixture(scope="module")
def published(spark, tables, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("charts"))
    charts.refresh_chart_data(spark, tables, root)
    again = charts.refresh_chart_data(spark, tables, root)  # a rerun replaces the table
    return again.toPandas().astype(object).where(lambda d: d.notna(), None)


def test_every_choice_of_the_pickers_is_served(tables, published):
    offered = catalog.filter_options(tables.users, tables.trips).where("kind in ('user_market', 'trip_market')")
    assert set(published.market) == {r.value for r in offered.collect()} | {ANY}


def test_positions_and_labels(published):
    mix = published[(published.report == "trip_mix") & (published.market == ANY)]
    assert dict(zip(mix.series, mix.position)) == {"not captured": 1, "Free": 2, "Pass": 3, "Pay": 4}
    totals = published[(published.report == "coupon_usage") & (published.market == ANY) & (published.measure == "total_coupons")]
    order = sorted(set(zip(totals.value, totals.x)))
    assert dict(zip(totals.x, totals.position)) == {x: i for i, (_, x) in enumerate(order, 1)}
    money = published[published.measure == "revenue"]
    assert all(x.startswith(("$", "-$")) for x in money.label)
    assert all(x.endswith("%") for x in published[published.measure == "trip_share"].label)


def test_display_order_by_hand(spark):
    rows = spark.createDataFrame([("a", "x", 5), ("a", "y", 2), ("a", "y", 2), ("a", "É", 5), ("b", "x", 1)], "g string, c string, total int")
    found = {(r.g, r.c): r.p for r in rows.withColumn("p", display_position(["g"], "total", "c")).collect()}
    assert found == {("a", "y"): 1, ("a", "x"): 2, ("a", "É"): 3, ("b", "x"): 1}
    fixed = spark.createDataFrame([("Pay",), ("other",), (None,)], "c string").select(labels.fixed_position("c", labels.PAYMENT_TYPE_ORDER))
    assert [r[0] for r in fixed.collect()] == [4, None, None]


def test_percent_labels(spark):
    values = spark.createDataFrame([(0.125,), (1.5,), (0.0,), (12.3456,), (None,)], "v double").select(percent("v"))
    assert [r[0] for r in values.collect()] == ["12.5%", "150.0%", "0.0%", "1,234.6%", None]
