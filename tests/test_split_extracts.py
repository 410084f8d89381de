"""Exports stored as folders of part files, resumed jobs, and versions published in quick succession."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from ridepulse import jobs
from ridepulse.sources import storage


@pytest.fixture(scope="module")
def split_exports(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="split-")
    for name in os.listdir(sf0001):
        if name.startswith(("ride", "pass", "market")):
            spark.read.parquet(os.path.join(sf0001, name)).repartition(3).write.parquet(os.path.join(folder, name))
    return folder


@pytest.mark.parametrize(
    "job",
    [jobs.stream_trip_ingest, jobs.stream_trips_per_hour, jobs.stream_daily_active_riders, jobs.stream_low_rating_alerts],
    ids=lambda job: job.__name__,
)
def test_streams_read_part_files_and_resume(spark, sf0001, split_exports, job):
    bag = lambda folder: Counter(tuple(r) for r in job(spark, folder).collect())
    whole, split = bag(sf0001), bag(split_exports)
    assert split == whole == bag(split_exports)
    assert whole or job is jobs.stream_low_rating_alerts


def test_versions_published_within_a_second_stay_in_order(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    ids = [storage.new_run_id() for _ in range(200)]
    assert ids == sorted(ids) and len({i[:15] for i in ids}) <= 2
    for n, run_id in enumerate(ids[:3]):
        storage.publish_parquet(spark.range(n), root, "numbers", run_id)
    assert storage.read_published(spark, root, "numbers").count() == 2


@pytest.mark.parametrize("job", [jobs.market_scorecard, jobs.revenue_per_rider_monthly], ids=lambda job: job.__name__)
def test_market_reports_have_no_row_without_a_period(spark, sf001, job):
    assert job(spark, sf001).where("time_dimension IS NULL").count() == 0
