"""Physical-plan checks: built-in expressions only, pruned scans, broadcast lookups,
and no single-partition step over trip rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ridepulse import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

REPORTS = [
    "clean_users", "clean_trips", "clean_passes", "clean_feedback", "conversion_funnel", "cohort_retention",
    "cohort_retention_by_market", "trip_distribution", "active_users", "active_users_by_market", "trip_mix",
    "recency_trips", "revenue_breakdown", "coupon_usage", "coupon_first_trip_return", "pass_sales",
    "pass_holder_trips", "topline_kpis", "recent_trips_map", "trip_density", "top_start_cells", "start_point_clusters",
    "riding_streaks", "user_lifetime_summary", "quarantine_trip_rows", "approx_weekly_active_riders",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_user_scan_reads_only_used_columns(spark, sf0001):
    text = plan_text(jobs.conversion_funnel(spark, sf0001))
    schema = re.search(r"ReadSchema: (struct<userid.*?>)", text).group(1)
    assert "pushtoken" not in schema and "lasttime" not in schema


def test_trip_history_has_no_single_partition_step(spark, sf0001):
    text = plan_text(jobs.clean_trips(spark, sf0001))
    assert "SinglePartition" not in text
    assert "BroadcastHashJoin" in text


def test_map_cutoff_is_a_bounded_top_n(spark, sf0001):
    text = plan_text(jobs.recent_trips_map(spark, sf0001))
    assert "TakeOrderedAndProject" in text
    assert "rank(" not in text and "row_number(" not in text


def test_trips_never_meet_users_on_the_user_id_alone(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.clean_trips(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joined = re.findall(r"Left keys \[\d+\]: \[(.*)\]", text)
    assert joined
    # Trips carry an order id; the only join on a rider alone is that of the rider's hours.
    for node in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?), \d+\)", text):
        if "order_id" in node[0]:
            assert "start_hour" in node[1] or "order_id" in node[1] or "start_city" in node[1] or "City" in node[1]


def test_picker_values_read_each_trip_extract_once(spark, sf0001):
    text = plan_text(jobs.filter_options(spark, sf0001))
    assert len(re.findall(r"Location: .*ride_recent", text)) == 1
