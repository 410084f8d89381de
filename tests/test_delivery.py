"""Deliveries merged into the dashboard tables, against tables built from all exports at once."""

from __future__ import annotations

import os

import pytest

import builders
from ridepulse.plans import cleaning, kpis
from ridepulse.plans.tables import RideTables
from ridepulse.sources import storage
from ridepulse.sources.raw import read_raw_exports
from ridepulse.streaming.delivery import DashboardStore, split_exports
from support import as_bag


def assert_same(found, expected):
    assert found.columns == expected.columns
    assert as_bag(map(tuple, found.collect())) == as_bag(map(tuple, expected.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_tables_equal_a_full_build(spark, folder):
    raw = read_raw_exports(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    whole = RideTables(raw)
    first, second = split_exports(raw, 2, "2018-07-01 00:00:00")
    store = DashboardStore(f"{storage.shared_root(spark)}/delivery-test/{storage.new_run_id()}")
    store.publish(first)
    months = store.merge(second)
    assert months["trips"] and months["passes"] and months["feedback"]

    def check():
        tables = store.tables(spark, whole.market_map)
        for name, table in tables.items():
            assert_same(table, getattr(whole, name))
        assert_same(store.topline(spark), kpis.topline(whole.users, whole.trips, whole.passes))

    check()
    assert store.merge(second) == {"trips": [], "passes": [], "feedback": []}
    check()


def test_stored_users_are_read_without_choosing_again(spark, tmp_path):
    users = [dict(userid=i, createtime=f"2018-01-0{day} 18:00:00", state=1, user_city=f"City {day}") for i in (1, 2) for day in (i, 3)]
    store = DashboardStore(str(tmp_path))
    records = builders.exports(spark, users, [], []).users.select(*cleaning.USER_RECORD_COLUMNS)
    store.user_records.merge(records)
    found = store._users_base(spark)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert_same(found, cleaning.newest_user_records(records).select(*found.columns))
