"""Sketches against exact counts, models against held-out quality, clusters and forecasts for shape."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridepulse.plans import approx, geo, models, passes
from ridepulse.plans.tables import RideTables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return RideTables.from_directory(spark, sf001)


def test_distinct_rider_estimates_within_five_percent(tables):
    est = approx.approx_weekly_active_riders(tables.trips)
    exact = tables.trips.groupBy("market", F.col("trip_week").alias("time_dimension")).agg(
        F.count_distinct("user_id").alias("exact"), F.count("*").alias("n")
    )
    rows = est.join(exact, est["market"].eqNullSafe(exact["market"]) & (est["time_dimension"] == exact["time_dimension"])).collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        assert r.trips == r.n
        assert abs(r.riders_estimate - r.exact) <= 0.05 * r.exact


def test_gap_quantiles_within_rank_tolerance(tables):
    got = {r.market: r for r in approx.approx_trip_gap_quantiles(tables.trips).collect()}
    gaps = tables.trips.where(F.col("time_since_last_trip").isNotNull()).select("market", "time_since_last_trip").collect()
    by_market = {}
    for r in gaps:
        by_market.setdefault(r.market, []).append(r.time_since_last_trip)
    assert set(got) == set(by_market)
    for m, values in by_market.items():
        values.sort()
        n = len(values)
        assert got[m].gaps == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90)):
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def _auc(df, score, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label)
    return ev.evaluate(df.withColumn(label, F.col(label).cast("double")))


def test_lapse_model_ranks_lapsed_riders(tables):
    scored = models.lapse_risk_model(tables.users, tables.trips).cache()
    counts = {r.label: r["count"] for r in scored.groupBy("label").count().collect()}
    assert min(counts.values()) >= 50
    assert scored.where((F.col("lapse_probability") < 0) | (F.col("lapse_probability") > 1)).count() == 0
    assert _auc(scored, "lapse_probability", "label") >= 0.70


def test_models_fit_and_score_rows_written_once(tables):
    for scored in (models.lapse_risk_model(tables.users, tables.trips), models.pass_conversion_model(passes.pass_subscriptions(tables.passes), tables.users)):
        assert scored.inputFiles() and all("/model-rows-" in f for f in scored.inputFiles())


def test_pass_conversion_model_on_the_larger_sample(spark):
    t = RideTables.from_directory(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    scored = models.pass_conversion_model(passes.pass_subscriptions(t.passes), t.users).cache()
    counts = {r.converted: r["count"] for r in scored.groupBy("converted").count().collect()}
    assert min(counts.values()) >= 50
    assert _auc(scored, "conversion_probability", "converted") >= 0.65


def test_clusters_cover_every_located_trip(tables):
    clusters = geo.start_point_clusters(tables.trips).collect()
    located = tables.trips.where(
        F.col("startlat").isNotNull() & F.col("startlng").isNotNull()
        & ~((F.col("startlat") == 0) & (F.col("startlng") == 0))
    )
    assert sum(c.trips for c in clusters) == located.count()
    assert max(c.radius_m for c in clusters) < 500
    numbers = {}
    for c in sorted(clusters, key=lambda c: c.cluster_id):
        numbers.setdefault(c.market, []).append((c.cluster_id, c.trips))
    for spots in numbers.values():
        assert [i for i, _ in spots] == list(range(1, len(spots) + 1))
        assert [n for _, n in spots] == sorted((n for _, n in spots), reverse=True)


def test_cells_join_the_nearest_busier_place(spark):
    def at(metres_north, n):
        return [("A", (metres_north + 50) / geo.METRES_PER_DEGREE + 10, 20.0)] * n

    # Two busy places 1 km apart, a quiet cell 200 m from the first one, and a trip far from both.
    start = 300.0
    rows = at(start, 5) + at(start + 1000, 4) + at(start + 200, 1) + at(start + 5000, 1)
    spots = geo.start_point_clusters(spark.createDataFrame(rows, "market string, startlat double, startlng double")).collect()
    assert [(s.cluster_id, s.trips, s.cells) for s in spots] == [(1, 6, 2), (2, 4, 1), (3, 1, 1)]
    assert spots[0].radius_m == pytest.approx((200**2 * 5 / 36) ** 0.5, abs=0.1)


def test_forecast_covers_the_next_week(tables):
    fc = models.trip_demand_forecast(tables.trips).collect()
    markets = tables.trips.select("market").distinct().count()
    assert len(fc) == 7 * markets
    last = tables.trips.agg(F.max("trip_date")).first()[0]
    assert min(r.forecast_date for r in fc) > last
    assert all(r.forecast_trips >= 0 for r in fc)


def test_forecast_beats_repeating_the_week_before(spark):
    t = RideTables.from_directory(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    trips = t.trips.select("market", "trip_date", "trip_time").cache()
    last = trips.agg(F.max("trip_date")).first()[0]  # ends at noon, so it is not a full day
    before = trips.where(F.col("trip_date") < F.date_sub(F.lit(last), 7))
    taken = {(r.market, r.trip_date): r["count"] for r in trips.groupBy("market", "trip_date").count().collect()}
    forecast = models.trip_demand_forecast(before).collect()
    assert max(r.forecast_date for r in forecast) < last
    error = sum(abs(r.forecast_trips - taken.get((r.market, r.forecast_date), 0)) for r in forecast)
    repeated = sum(abs(r.same_weekday_last_week - taken.get((r.market, r.forecast_date), 0)) for r in forecast)
    assert error <= repeated
