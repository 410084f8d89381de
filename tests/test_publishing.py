"""Round trips through storage: CSV exports in, versioned tables and CSV reports out."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import builders
from ridepulse.plans import cleaning, funnel, refresh
from ridepulse.plans.tables import RideTables
from ridepulse.sources import storage
from ridepulse.sources.raw import read_csv_export, read_raw_exports
from ridepulse.sources.schemas import RIDE_FEEDBACK, RIDER_EXPORT
from ridepulse.streaming import incremental


def _bag(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_csv_export_typed_by_name(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/rider_export.parquet")
    # Source-style headers with table prefixes, columns in another order, NA for null.
    prefixed = raw.select(
        F.col("total_trips").alias("tr.total_trips"), F.col("userid"), F.col("createtime"), F.col("state"),
        F.col("is_bind_card"), F.col("user_city"), F.col("pushtoken"), F.col("bindtime").alias("gu.bindtime"),
        F.col("lasttime").alias("gu.lasttime"), F.col("last_usedtime").alias("gu.last_usedtime"),
        F.col("first_trip").alias("tr.first_trip"), F.col("last_trip").alias("tr.last_trip"),
    )
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "users")
    prefixed.write.option("header", True).option("nullValue", "NA").option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_csv_export(spark, path, RIDER_EXPORT, prefixes=["gu", "tr"])
    assert back.schema == RIDER_EXPORT
    want = raw.withColumn("user_city", F.when(F.col("user_city") != "", F.col("user_city")))
    assert _bag(back) == _bag(want.select(*RIDER_EXPORT.fieldNames()))


def test_multiline_comments_survive_csv(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/ride_feedback.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "feedback")
    raw.write.option("header", True).option("nullValue", "NA").option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_csv_export(spark, path, RIDE_FEEDBACK, multi_line=True)
    assert back.count() == raw.count()
    assert _bag(back.select("id", "comment")) == _bag(raw.select("id", F.when(F.col("comment") != "", F.col("comment"))))


def test_snapshot_versions_and_rerun(spark, sf0001):
    root = tempfile.mkdtemp(prefix="snapshot-")
    raw = read_raw_exports(spark, sf0001)
    first = {r.table_name: r.row_count for r in refresh.refresh_dashboard_snapshot(spark, raw, root).collect()}
    tables = RideTables(raw)
    assert first == {
        "users": tables.users.count(), "trips": tables.trips.count(), "passes": tables.passes.count(),
        "feedback": tables.feedback.count(), "topline": 9,
    }
    snap = refresh.read_snapshot(spark, root)
    trips_back = snap["trips"].select(*cleaning.TRIP_COLUMNS)
    assert _bag(trips_back) == _bag(tables.trips)
    second = {r.table_name: r.row_count for r in refresh.refresh_dashboard_snapshot(spark, raw, root).collect()}
    assert second == first
    # A version written without its commit marker (a stopped run) stays invisible.
    half = storage.version_path(root, "users", "99999999T999999-stopped")
    spark.range(3).write.parquet(half)
    assert refresh.read_snapshot(spark, root)["users"].count() == first["users"]


def test_csv_report_round_trip(spark, sf0001):
    root = tempfile.mkdtemp(prefix="exports-")
    report = funnel.conversion_funnel(RideTables.from_directory(spark, sf0001).users, by_market=True)
    n = refresh.export_report_csv(report, root, "conversion_funnel_by_market")
    back = refresh.published_report(spark, root, "conversion_funnel_by_market")
    assert n == report.count() == back.count()
    assert back.columns == report.columns
    typed = back.select(*[F.col(f.name).cast(f.dataType) for f in report.schema.fields])
    assert _bag(typed) == _bag(report)
    raw_lines = spark.read.text(storage.latest_version(spark, root, "conversion_funnel_by_market"))
    assert raw_lines.where(F.col("value").contains("NA")).count() > 0


@pytest.mark.parametrize("grain", ["week", "month"])
def test_report_exports(spark, sf0001, grain):
    root = tempfile.mkdtemp(prefix="exports-")
    counts = {r.report_name: r.row_count for r in refresh.refresh_report_exports(spark, read_raw_exports(spark, sf0001), root, grain).collect()}
    tables = RideTables.from_directory(spark, sf0001)
    expected = {name: build().count() for name, build in refresh.by_market_reports(tables, grain).items()}
    assert counts == expected


def _source_headers(name: str, df):
    """Renames columns to source-system headers (prefixed), as exported by the operator."""
    heads = {
        "rider_export": {"bindtime": "gu.bindtime", "lasttime": "gu.lasttime", "total_trips": "tr.total_trips"},
        "ride_archive_q1": {"local_time": "ord.local_time", "balance": "ord_pay.balance", "coupon_type": "coup_act.coupon_type"},
        "ride_archive_q2": {"local_time": "ord.local_time", "payment_method": "ord_pay.payment_method"},
        "ride_recent": {"local_time": "ord.local_time", "coupon_amount": "ord_pay.coupon_amount"},
        "pass_purchases": {"renewal_status": "arw.status", "renewal_policy_id": "arw.policy_id", "create_time": "pr.create_time", "money": "dp.money"},
        "ride_feedback": {"feedback_time": "stg_global_t_feedback.time", "comment": "stg_global_t_feedback.comment"},
    }.get(name, {})
    return df.toDF(*[heads.get(c, c) for c in df.columns])


def test_csv_exports_clean_like_parquet(spark, sf0001):
    from ridepulse.sources.raw import read_csv_exports
    from ridepulse.sources.schemas import RAW_SCHEMAS

    folder = tempfile.mkdtemp(prefix="csv-exports-")
    for name in RAW_SCHEMAS:
        df = _source_headers(name, spark.read.parquet(f"{sf0001}/{name}.parquet"))
        (df.write.option("header", True).option("nullValue", "NA").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(folder, f"{name}.csv")))
    from_csv = RideTables(read_csv_exports(spark, folder))
    from_parquet = RideTables(read_raw_exports(spark, sf0001))
    assert _bag(from_csv.users) == _bag(from_parquet.users)
    assert _bag(from_csv.trips) == _bag(from_parquet.trips)
    assert _bag(from_csv.passes) == _bag(from_parquet.passes)
    assert from_csv.feedback.count() == from_parquet.feedback.count()


def test_merges_write_only_the_months_they_change(spark, tmp_path):
    """Made-up trips of two riders in four months; a week of new ones arrives."""
    def trip(order_id, user_id, time):
        return dict(order_id=order_id, user_id=user_id, local_time=time, start_city="Arden", price=1.0)

    old = [trip(1, 1, "2018-01-10T08:00:00"), trip(2, 1, "2018-02-10T08:00:00"), trip(3, 1, "2018-03-10T08:00:00"), trip(4, 2, "2018-04-10T08:00:00")]
    new = [trip(2, 1, "2018-02-10 08:00:00"), trip(5, 1, "2018-02-12 08:00:00"), trip(6, None, "2018-05-01 08:00:00")]
    users = [dict(userid=1, createtime="2018-01-02 18:00:00", state=1, user_city="Arden")]
    tables = RideTables(builders.exports(spark, users, old, [("Arden", "Arden", "North", dt.date(2017, 6, 1))]))
    store = incremental.TripStore(str(tmp_path))
    before = store.publish(tables.trips)
    reader = store.trips(spark)
    extract = builders.trips(spark, new)

    # March holds the first trip after a new one; its day gap changes.
    assert store.merge(extract, tables.users_base, tables.market_map) == [dt.date(2018, m, 1) for m in (2, 3, 5)]
    _, after = storage._manifest(spark, str(tmp_path), "trips")
    assert {m for m in before if after[m] == before[m]} == {"2018-01-01", "2018-04-01"}
    assert {r.order_id: r.time_since_last_trip for r in store.trips(spark).collect()} == {1: None, 2: 31, 5: 2, 3: 26, 4: None, 6: None}
    assert {r.order_id for r in reader.collect()} == {1, 2, 3, 4}  # who read the old version still can

    assert store.merge(extract, tables.users_base, tables.market_map) == []
    assert storage._manifest(spark, str(tmp_path), "trips")[1] == after


def test_merges_do_not_shuffle_trips_of_other_riders(spark, tmp_path):
    """Made-up trips of two riders and one without a rider; one of the riders gains a trip."""
    def trip(order_id, user_id, time):
        return dict(order_id=order_id, user_id=user_id, local_time=time, start_city="Arden", price=1.0)

    users = [dict(userid=1, createtime="2018-01-02 18:00:00", state=1, user_city="Arden")]
    old = [trip(1, 1, "2018-01-10T08:00:00"), trip(2, 2, "2018-01-11T08:00:00"), trip(3, None, "2018-01-12T08:00:00")]
    tables = RideTables(builders.exports(spark, users, old, [("Arden", "Arden", "North", dt.date(2017, 6, 1))]))
    store = incremental.TripStore(str(tmp_path))
    store.publish(tables.trips)
    extract = builders.trips(spark, [trip(4, 1, "2018-02-12 08:00:00")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for riders too many to send around
    try:
        merge = incremental.plan_merge(store.trips(spark), extract, tables.users_base, tables.market_map)
        assert "Exchange hashpartitioning" not in merge.untouched._jdf.queryExecution().executedPlan().toString()
        assert {r.order_id for r in merge.untouched.collect()} == {2, 3}
        assert {r.order_id for r in merge.after.collect()} == {1, 4}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_parts_without_rows_are_left_out(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "n int, p string")
    storage.publish_parts(rows, str(tmp_path), "t", "p")
    storage.publish_parts(rows.where("p = 'c'"), str(tmp_path), "t", "p", ["a", None])
    assert [tuple(r) for r in storage.read_parts(spark, str(tmp_path), "t").collect()] == [(3, "b")]
    storage.publish_parts(rows.limit(0), str(tmp_path), "t", "p", ["b"])
    assert storage.read_parts(spark, str(tmp_path), "t").count() == 0
