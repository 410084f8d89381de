"""Runnable jobs: each takes a SparkSession and the folder holding the raw exports.

Every job reads the raw Parquet exports under ``data_dir``, builds the cleaned tables
it needs as one lazy plan, and returns the report as a DataFrame (nothing is
collected). Jobs that publish tables or files write under the session's checkpoint
folder (see ``ridepulse.sources.storage``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ridepulse.plans import (
    approx,
    campaigns,
    catalog,
    charts,
    comments,
    coupons,
    feedback,
    funnel,
    geo,
    kpis,
    models,
    monitoring,
    passes,
    quality,
    refresh,
    regions,
    retention,
    revenue,
    riders,
    usage,
)
from ridepulse.plans.tables import RideTables
from ridepulse.sources import storage
from ridepulse.sources.raw import RawExports, read_raw_exports, read_raw_table
from ridepulse.sources.schemas import TRIP_EXTRACTS
from ridepulse.streaming import delivery, incremental, ingest


def _tables(spark: SparkSession, data_dir: str) -> RideTables:
    return RideTables.from_directory(spark, data_dir)


def _published(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Publishes ``table`` in the shared folder and reads back the version written."""
    root, run_id = f"{storage.shared_root(table.sparkSession)}/{folder}", storage.new_run_id()
    storage.publish_parquet(table, root, name, run_id)
    return table.sparkSession.read.parquet(storage.version_path(root, name, run_id))


# Cleaning ---------------------------------------------------------------------------------

def load_market_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).market_map


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).users


def merge_trip_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).merged_trips


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).trips


def clean_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).passes


def clean_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).feedback


# Conversion -------------------------------------------------------------------------------

def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.conversion_funnel(_tables(spark, data_dir).users)


def conversion_funnel_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.conversion_funnel(_tables(spark, data_dir).users, by_market=True)


# Retention and activity ------------------------------------------------------------------

def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_retention(t.users, t.trips)


def cohort_retention_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_retention(t.users, t.trips, by_market=True)


def cohort_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_retention(t.users, t.trips, grain="month")


def cohort_retention_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_retention(t.users, t.trips, max_offset=13)


def trip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.trip_distribution(t.users, t.trips)


def trip_distribution_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.trip_distribution(t.users, t.trips, by_market=True)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.active_users(t.users, t.trips)


def active_users_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.active_users(t.users, t.trips, by_market=True)


def days_to_first_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.days_to_first_trip(t.users, t.trips)


# Usage -----------------------------------------------------------------------------------

def trip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.trip_mix(_tables(spark, data_dir).trips)


def trip_mix_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.trip_mix(_tables(spark, data_dir).trips, by_market=True)


def recency_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.recency_segment(_tables(spark, data_dir).trips)


def recency_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.recency_trips(_tables(spark, data_dir).trips)


def recency_trips_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.recency_trips(_tables(spark, data_dir).trips, by_market=True)


def rider_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.rider_reactivation(_tables(spark, data_dir).trips)


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.hourly_weekday_profile(_tables(spark, data_dir).trips)


def week_over_week_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.week_over_week_trips(_tables(spark, data_dir).trips)


def cross_market_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return usage.cross_market_trips(t.users, t.trips)


def riding_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.riding_streaks(_tables(spark, data_dir).trips)


def user_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return catalog.user_lifetime_summary(t.users, t.rides, t.purchases, t.feedback)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return catalog.filter_options(t.users, t.trips)


# Revenue and coupons ---------------------------------------------------------------------

def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_breakdown(_tables(spark, data_dir).trips)


def revenue_breakdown_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_breakdown(_tables(spark, data_dir).trips, by_market=True)


def revenue_per_rider_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.revenue_per_rider_monthly(t.trips, t.passes)


def market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.market_scorecard(t.users, t.trips, t.passes)


def coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.coupon_usage(_tables(spark, data_dir).trips)


def coupon_usage_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.coupon_usage(_tables(spark, data_dir).trips, by_market=True)


def coupon_redemptions_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.coupon_redemptions_weekly(_tables(spark, data_dir).trips)


def coupon_first_trip_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.coupon_first_trip_return(_tables(spark, data_dir).trips)


def approx_coupon_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.coupon_heavy_hitters(_tables(spark, data_dir).trips)


def approx_weekly_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_weekly_active_riders(_tables(spark, data_dir).trips)


def approx_trip_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_trip_gap_quantiles(_tables(spark, data_dir).trips)


# Headline KPIs ---------------------------------------------------------------------------

def topline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return kpis.topline(t.users, t.trips, t.passes)


def topline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.topline_lookup(topline_kpis(spark, data_dir))


def topline_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.topline_formatted(topline_kpis(spark, data_dir))


def last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.last_updated(_tables(spark, data_dir).trips)


def kpi_week_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return kpis.kpi_week_windows(t.users, t.trips, t.passes)


def daily_kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return kpis.daily_kpi_series(t.users, t.trips, t.passes)


# Passes ----------------------------------------------------------------------------------

def pass_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return passes.pass_subscriptions(_tables(spark, data_dir).passes)


def pass_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return passes.pass_sales(passes.pass_subscriptions(_tables(spark, data_dir).passes))


def pass_sales_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = passes.pass_subscriptions(_tables(spark, data_dir).passes, by_market=True)
    return passes.pass_sales(subs, by_market=True)


def pass_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return passes.pass_conversion(passes.pass_subscriptions(_tables(spark, data_dir).passes))


def pass_churn_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return passes.pass_churn_by_status(_tables(spark, data_dir).passes)


def pass_revenue_by_pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return passes.pass_revenue_by_pay_period(_tables(spark, data_dir).passes)


def pass_renewal_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return passes.pass_renewal_spells(_tables(spark, data_dir).passes)


def pass_holder_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return passes.pass_holder_trips(t.trips, t.passes)


# Map -------------------------------------------------------------------------------------

def recent_trips_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.recent_trips_map(_tables(spark, data_dir).trips)


def trip_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.trip_density(_tables(spark, data_dir).trips)


def top_start_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.top_start_cells(_tables(spark, data_dir).trips)


def start_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.start_point_clusters(_tables(spark, data_dir).trips)


# Ratings ---------------------------------------------------------------------------------

def feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.feedback_summary(_tables(spark, data_dir).feedback)


def feedback_by_trip_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return feedback.feedback_by_trip_segment(t.feedback, t.trips)


def feedback_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.feedback_tag_counts(_tables(spark, data_dir).feedback)


# Data quality ----------------------------------------------------------------------------

def validate_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts rule violations and publishes them as the validation table."""
    root = storage.shared_root(spark)
    checks = quality.validate_raw_exports(read_raw_exports(spark, data_dir))
    run_id = storage.new_run_id()
    storage.publish_parquet(checks, root, "raw_validation", run_id)
    return spark.read.parquet(storage.version_path(root, "raw_validation", run_id))


def quarantine_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    root = storage.shared_root(spark)
    extracts = {n: read_raw_table(spark, data_dir, n) for n in TRIP_EXTRACTS}
    run_id = storage.new_run_id()
    storage.publish_parquet(quality.quarantine_trip_rows(extracts), root, "trip_quarantine", run_id)
    return spark.read.parquet(storage.version_path(root, "trip_quarantine", run_id))


def quarantine_invalid_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = storage.shared_root(spark)
    rows = quality.quarantine_invalid_passes(read_raw_table(spark, data_dir, "pass_purchases"))
    run_id = storage.new_run_id()
    storage.publish_parquet(rows, root, "pass_quarantine", run_id)
    return spark.read.parquet(storage.version_path(root, "pass_quarantine", run_id))


def conflicting_trip_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_trip_orders(_tables(spark, data_dir).merged_trips)


def unmapped_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.unmapped_cities(t.users, t.trips)


def market_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.market_map_audit(read_raw_table(spark, data_dir, "market_mappings"))


# Models ----------------------------------------------------------------------------------

def lapse_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return models.lapse_risk_model(t.users, t.trips)


def pass_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return models.pass_conversion_model(passes.pass_subscriptions(t.passes), t.users)


def trip_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.trip_demand_forecast(_tables(spark, data_dir).trips)


# Operations, campaigns and money by cohort -----------------------------------------------

def ops_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return regions.ops_region_rollup(t.rides, t.market_map)


def pass_ride_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return passes.pass_ride_value(t.rides, t.purchases)


def return_after_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return feedback.return_after_rating(t.feedback, t.rides)


def comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.comment_themes(_tables(spark, data_dir).feedback)


def coupon_incremental_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return coupons.coupon_incremental_trips(t.users, t.rides)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return retention.cohort_lifetime_value(t.users, t.rides, t.purchases)


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return campaigns.campaign_audience(t.raw.users, t.users_base, t.rides, t.market_map)


def reconcile_user_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.reconcile_user_trips(t.users_base, t.merged_trips)


def campaign_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the split of the push audience and returns the written table."""
    split = campaigns.campaign_holdout(campaign_audience(spark, data_dir))
    return _published(split, "campaigns", "campaign_holdout")


def pass_offer_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return campaigns.pass_offer_audience(t.users_base, t.rides, t.purchases)


# Single riders and changed figures -------------------------------------------------------

def rider_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the event log and returns the written table."""
    t = _tables(spark, data_dir)
    log = riders.rider_event_log(t.raw.users, t.merged_trips, t.passes, t.raw.feedback)
    return _published(log, "riders", "rider_event_log")


def rider_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return riders.rider_value_scores(t.rides, t.purchases)


def shared_account_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return riders.shared_account_suspects(_tables(spark, data_dir).rides)


def market_kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return monitoring.market_kpi_anomalies(monitoring.daily_market_measures(t.users_base, t.rides, t.market_map))


def restated_weekly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market weeks of the archives that the recent extract changes."""
    t = _tables(spark, data_dir)
    extracts = t.raw.trip_extracts
    return monitoring.restated_weekly_figures(extracts[:2], extracts[2:], t.market_map, t.raw.trip_layouts)


# Publishing ------------------------------------------------------------------------------

def refresh_dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    root = storage.shared_root(spark)
    return refresh.refresh_dashboard_snapshot(spark, read_raw_exports(spark, data_dir), f"{root}/dashboard")


def refresh_report_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    root = storage.shared_root(spark)
    return refresh.refresh_report_exports(spark, read_raw_exports(spark, data_dir), f"{root}/exports")


def refresh_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.refresh_chart_data(spark, _tables(spark, data_dir), f"{storage.shared_root(spark)}/charts")


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the by-market conversion funnel as CSV and returns the report itself."""
    root = storage.shared_root(spark)
    report = funnel.conversion_funnel(_tables(spark, data_dir).users, by_market=True)
    refresh.export_report_csv(report, f"{root}/exports", "conversion_funnel_by_market")
    return report


# Streaming and incremental merges --------------------------------------------------------

def _stream_root(spark: SparkSession, data_dir: str) -> str:
    """One folder for each input folder, so that a job run again resumes from its checkpoint."""
    return f"{storage.shared_root(spark)}/streams/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _ingested(spark: SparkSession, data_dir: str) -> ingest.TripIngest:
    t = _tables(spark, data_dir)
    job = ingest.TripIngest(_stream_root(spark, data_dir), t.market_map)
    job.run(ingest.trip_stream(spark, data_dir))
    return job


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingested(spark, data_dir).landed_trips(spark)


def stream_trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingested(spark, data_dir).trips_per_hour(spark)


def stream_daily_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingested(spark, data_dir).daily_active_riders(spark)


def stream_low_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    job = ingest.RatingAlerts(_stream_root(spark, data_dir), t.users_base, t.market_map)
    job.run(ingest.feedback_stream(spark, data_dir))
    return job.alerts(spark)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the rider export month by month to an empty users table."""
    root = storage.shared_root(spark)
    t = _tables(spark, data_dir)
    store = incremental.UserStore(f"{root}/upserts/{storage.new_run_id()}")
    for _, batch in incremental.export_batches(t.raw.users):
        store.merge(batch)
    users = store.users(spark, t.raw.users.schema, t.market_map)
    return users.select(*incremental.UPSERT_USER_COLUMNS)


def incremental_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the archives' trips, then merges the recent extract into the published table."""
    raw = read_raw_exports(spark, data_dir)
    archives = RideTables(
        RawExports(raw.users, raw.trip_extracts[:2], raw.passes, raw.feedback, raw.market_sheet, raw.trip_layouts[:2])
    )
    store = incremental.TripStore(f"{storage.shared_root(spark)}/merges/{storage.new_run_id()}")
    store.publish(archives.trips)
    store.merge(raw.trip_extracts[2], archives.users_base, archives.market_map, layout=raw.trip_layouts[2])
    return store.trips(spark).select(*incremental.INCREMENTAL_TRIP_COLUMNS)


def apply_export_delivery(spark: SparkSession, data_dir: str, since: str = "2018-07-01 00:00:00") -> DataFrame:
    """Publishes the exports up to ``since``, merges the later ones, and returns each table's size before and after."""
    first, second = delivery.split_exports(read_raw_exports(spark, data_dir), 2, since)
    market_map = _tables(spark, data_dir).market_map
    store = delivery.DashboardStore(f"{storage.shared_root(spark)}/deliveries/{storage.new_run_id()}")
    store.publish(first)
    before = storage.written_once(store.sizes(spark, market_map, "before"), "sizes")
    store.merge(second)
    sizes = before.join(store.sizes(spark, market_map, "after"), "table_name")
    return sizes.select("table_name", "rows_before", "rows_after", "located_before", "located_after")
