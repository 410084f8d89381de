"""Entry points of the daily refresh and the nightly report export."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ridepulse.plans import cleaning, coupons, funnel, kpis, passes, retention, revenue, usage
from ridepulse.plans.tables import RideTables
from ridepulse.sources import storage
from ridepulse.sources.raw import RawExports

SNAPSHOT_TABLES = ("users", "trips", "passes", "feedback", "topline")


def _counts(spark: SparkSession, counts: Mapping[str, int], name_col: str) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{name_col} string, row_count bigint")


def refresh_dashboard_snapshot(
    spark: SparkSession, raw: RawExports, root: str, run_id: str | None = None
) -> DataFrame:
    """Full reload: clean every export and publish users, trips, passes, feedback and topline.

    Users are published first and read back, so trips, passes and feedback join the
    finished users table; topline reads the finished trips, passes and users. Each table
    is a new version that becomes visible only when complete. Trips are partitioned by
    trip month so month filters prune files. Returns the rows written per table.
    """
    run_id = run_id or storage.new_run_id()
    counts: dict[str, int] = {}
    tables = RideTables(raw)
    counts["users"] = storage.publish_parquet(tables.users, root, "users", run_id)
    users = spark.read.parquet(storage.version_path(root, "users", run_id))
    users_base = users.select("user_id", "user_city", "join_date").distinct()
    market_map = tables.market_map
    # Trips, passes and feedback only share the finished users table, so their writes
    # run as concurrent Spark jobs.
    dependents = {
        "trips": (cleaning.clean_trips(tables.merged_trips, users_base, market_map), ["trip_month"]),
        "passes": (cleaning.clean_passes(raw.passes, users_base, market_map), None),
        "feedback": (cleaning.clean_feedback(raw.feedback, users_base, market_map), None),
    }
    with ThreadPoolExecutor(max_workers=len(dependents)) as pool:
        futures = {
            name: pool.submit(storage.publish_parquet, df, root, name, run_id, parts)
            for name, (df, parts) in dependents.items()
        }
        counts.update({name: f.result() for name, f in futures.items()})
    top = kpis.topline(
        users,
        spark.read.parquet(storage.version_path(root, "trips", run_id)),
        spark.read.parquet(storage.version_path(root, "passes", run_id)),
    )
    counts["topline"] = storage.publish_parquet(top, root, "topline", run_id)
    return _counts(spark, {t: counts[t] for t in SNAPSHOT_TABLES}, "table_name")


def read_snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The newest published version of each dashboard table."""
    return {name: storage.read_published(spark, root, name) for name in SNAPSHOT_TABLES}


def export_report_csv(report: DataFrame, root: str, name: str, run_id: str | None = None) -> int:
    """Writes one report to its own CSV folder (header row, NA for null); returns its rows."""
    return storage.publish_csv(report, root, name, run_id or storage.new_run_id())


def by_market_reports(tables: RideTables, grain: str = "week") -> dict[str, Callable[[], DataFrame]]:
    """Every by-market export of the dashboard at one grain, as lazy builders."""
    users, trips = tables.users, tables.trips
    return {
        "conversion_funnel_by_market": lambda: funnel.conversion_funnel(users, grain, by_market=True),
        "cohort_retention_by_market": lambda: retention.cohort_retention(users, trips, grain, by_market=True),
        "trip_distribution_by_market": lambda: retention.trip_distribution(users, trips, grain, by_market=True),
        "active_users_by_market": lambda: retention.active_users(users, trips, grain, by_market=True),
        "trip_mix_by_market": lambda: usage.trip_mix(trips, grain, by_market=True),
        "recency_trips_by_market": lambda: usage.recency_trips(trips, grain, by_market=True),
        "revenue_breakdown_by_market": lambda: revenue.revenue_breakdown(trips, grain, by_market=True),
        "coupon_usage_by_market": lambda: coupons.coupon_usage(trips, grain, by_market=True),
        "pass_sales_by_market": lambda: passes.pass_sales(
            passes.pass_subscriptions(tables.passes, by_market=True), grain, by_market=True
        ),
    }


def refresh_report_exports(
    spark: SparkSession, raw: RawExports, root: str, grain: str = "week", run_id: str | None = None
) -> DataFrame:
    """Computes every by-market report at ``grain`` and writes each to its own CSV folder.

    The cleaned users and trips feed nine reports, so they are materialised once
    (checkpointed to the shared folder) instead of being rebuilt per report.
    Returns one row per report with the rows written.
    """
    run_id = run_id or storage.new_run_id()
    tables = RideTables(raw).materialize("users", "trips", "passes")
    counts = {
        name: export_report_csv(build(), root, name, run_id)
        for name, build in by_market_reports(tables, grain).items()
    }
    return _counts(spark, counts, "report_name")


def published_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads back an exported CSV report as text columns (NA as null)."""
    path = storage.latest_version(spark, root, name)
    return spark.read.option("header", True).option("nullValue", "NA").option("multiLine", True).csv(path)



# Independent SQL (DuckDB) of the rows each run publishes.
REFRESH_DASHBOARD_SNAPSHOT_SQL = "WITH " + cleaning.CLEAN_TABLES_SQL + """
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'trips', count(*) FROM trips
UNION ALL SELECT 'passes', count(*) FROM passes
UNION ALL SELECT 'feedback', count(*) FROM feedback
UNION ALL SELECT 'topline', 9"""
