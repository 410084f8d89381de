"""Building blocks checked on small hand-made rows, including the odd ones."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import builders
from ridepulse.functions import labels
from ridepulse.functions.predicates import exactly, matches
from ridepulse.functions.time import parse_local_time
from ridepulse.operators.relational import attach_market, newest_per_key, top_n_with_ties
from ridepulse.plans import cleaning
from ridepulse.sources.raw import strip_prefixes

D = dt.date


def test_trip_time_layouts(spark):
    texts = ["2018-04-03T10:00:00", "2018-04-03 10:00:00", "NA", "", None, "2018-13-01 00:00:00", "2018-04-03", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_local_time("s").alias("t"))
    got = [r.t for r in df.collect()]
    assert got[:2] == [dt.datetime(2018, 4, 3, 10)] * 2
    assert got[2:] == [None] * 6
    for layout in ("iso", "space"):
        own = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_local_time("s", layout).alias("t"))
        assert [r.t for r in own.collect()] == got


def test_day_gaps_match_a_plain_lag(spark):
    """Chunked gaps equal a per-rider lag, with a heavy rider, a null rider and exact ties."""
    rnd = random.Random(7)
    rows = []
    for order in range(1, 1500):
        user = rnd.choice([None, 1, 1, 1, 1, 2, 3, 4])
        t = dt.datetime(2018, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 90, 17))
        rows.append((order, user, t, rnd.choice([0, 1, 2, None])))
    rows.append((1, 1, rows[0][2], 4))  # a second version of order 1 at the same time
    df = spark.createDataFrame(rows, "order_id long, user_id long, trip_time timestamp_ntz, payment_method int")
    df = df.withColumns({
        "trip_date": F.col("trip_time").cast("date"), "start_hour": F.hour("trip_time"),
        "balance": F.lit(None).cast("double"), "credit_balance": F.lit(None).cast("double"),
        "receipts": F.lit(None).cast("double"), "price": F.lit(1.0), "coupon_name": F.lit(None).cast("string"),
        "coupon_amount": F.lit(None).cast("double"), "start_city": F.lit("X"), "startlat": F.lit(0.0),
        "startlng": F.lit(0.0), "coupon_id": F.lit(None).cast("int"), "coupon_type": F.lit(None).cast("int"),
    })
    chunked = cleaning.days_since_previous_trip(df).select("order_id", "payment_method", "time_since_last_trip")
    order = [F.asc_nulls_first(c) for c in ("trip_time", "order_id") + cleaning.TRIP_TIE_BREAK]
    plain = df.select(
        "order_id", "payment_method",
        F.datediff("trip_date", F.lag("trip_date").over(Window.partitionBy("user_id").orderBy(*order))).alias("gap"),
    )
    assert Counter(tuple(r) for r in chunked.collect()) == Counter(tuple(r) for r in plain.collect())


def test_newest_record_nulls_last_and_copies(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, dt.datetime(2018, 1, 1), "b"), (2, None, "c"), (2, None, "c"), (None, dt.datetime(2018, 2, 1), "d")],
        "k long, t timestamp_ntz, v string",
    )
    got = sorted(tuple(r) for r in newest_per_key(df, "k", "t").collect())
    assert got == [(1, dt.datetime(2018, 1, 1), "b"), (2, None, "c")]


def test_top_n_keeps_ties_and_drops_nulls(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 4, 4, 4, 3, None, 1])], "id int, v int")
    assert sorted(r.id for r in top_n_with_ties(df, 2, "v").collect()) == [0, 1, 2, 3]
    assert sorted(r.id for r in top_n_with_ties(df, 100, "v").collect()) == [0, 1, 2, 3, 4, 6]
    coarse = F.floor(F.col("v") / 2)
    for n in (1, 2, 4, 5, 6, 100):
        plain = sorted(r.id for r in top_n_with_ties(df, n, "v").collect())
        assert sorted(r.id for r in top_n_with_ties(df, n, "v", bucket=coarse).collect()) == plain


def test_market_patterns(spark):
    df = spark.createDataFrame([("Miami",), ("Miami Beach",), ("St. Ivel",), ("StX Ivel",), (None,)], "m string")

    def pick(p, exact=False):
        return sorted(r.m for r in df.where(matches("m", p, exact)).collect())

    assert pick("Miami") == ["Miami", "Miami Beach"]
    assert pick("Miami", exact=True) == ["Miami"]
    assert pick("St. Ivel") == ["St. Ivel", "StX Ivel"]
    assert pick("St. Ivel", exact=True) == ["St. Ivel"]
    assert pick("*") == ["Miami", "Miami Beach", "St. Ivel", "StX Ivel"]
    assert df.where(matches("m", None)).count() == 5


def test_market_lookup_repeats_and_two_markets(spark):
    sheet = builders.sheet(spark, [
        ("A", "North", "R", D(2017, 1, 1)), ("A", "North", "R", D(2017, 1, 1)),
        ("B", "North", "R", D(2017, 1, 1)), ("B", "South", "R", D(2017, 1, 1)),
        ("C", None, "R", D(2017, 1, 1)), ("a ", "North", "R", D(2017, 1, 1)),
    ])
    lookup = cleaning.load_market_map(sheet)
    rows = spark.createDataFrame([("A",), ("B",), ("C",), ("a",), (None,)], "city string")
    got = sorted((r.city, r.market) for r in attach_market(rows, lookup, "city").collect() if r.city)
    assert got == [("A", "North"), ("B", "North"), ("B", "South"), ("C", None), ("a", None)]


def test_prefix_removal(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`ord.local_time` int, country int, `ord_pay.balance` int")
    assert strip_prefixes(df, ["ord", "ord_pay"]).columns == ["local_time", "country", "balance"]
    clash = spark.createDataFrame([(1, 2)], "`tr.total_trips` int, total_trips int")
    with pytest.raises(ValueError):
        strip_prefixes(clash, ["tr"])


def test_pass_types(spark):
    df = spark.createDataFrame(
        [(" Monthly Pass\n", "Campus Pass"), ("\tQuarterly Pass ", "Campus Pass"), ("Monthly Pass", None),
         ("monthly pass", "Standard"), ("Group Pass", "Standard")],
        "title string, content string",
    )
    got = [r.p for r in df.select(labels.pass_type("title", "content").alias("p")).collect()]
    assert got == ["Monthly Pass:Campus Pass", "Quarterly Pass:Campus Pass", None, "monthly pass", "Group Pass"]


def test_clean_passes_rules(spark):
    raw = builders.passes(spark, [
        dict(user_id=-7, title=" Monthly Pass ", content="Standard", auto_type=None, freeweek=1,
             create_time="2018-03-05 10:00:00", start_time="2018-03-05 10:00:00", payment_time="2018-03-05 10:00:00"),
        dict(user_id=8, title="Quarterly Pass", content="Campus Pass", auto_type=1, create_time="2018-03-05 10:00:00"),
        dict(user_id=9, title="Monthly Pass", content=None, auto_type=1, create_time="2018-03-05 10:00:00"),
    ])
    users = builders.users(spark, [dict(userid=7, createtime="2018-01-01 00:00:00", user_city="A")])
    base = cleaning.newest_user_records(users)
    sheet = cleaning.load_market_map(builders.sheet(spark, [("A", "North", "R", D(2017, 1, 1))]))
    rows = cleaning.clean_passes(raw, base, sheet).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.user_id, r.pass_type, r.auto_renew, r.money, r.price, r.market) == (7, "Monthly Pass", None, 0.0, 0.0, "North")
    assert (r.pay_week, r.start_month) == (D(2018, 3, 5), D(2018, 3, 1))


def test_exact_pattern_matches_one_value(spark):
    names = ["Lumen Bay", "Lumen Bay North", "St. Ivel", "St, Ivel", "a\\Eb", "Lumen Bay\n", None]
    df = spark.createDataFrame([(n,) for n in names], "market string")
    for name in names[:-1]:
        assert [r.market for r in df.where(matches("market", exactly(name))).collect()] == [name]
