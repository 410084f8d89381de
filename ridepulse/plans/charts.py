"""Points of all dashboard charts for every market choice, ready to draw.

A viewer picks one market or ``*``, all of them together. Instead of running each report once per choice,
every row with a market counts twice: for its own market and for ``*``. The reports then group by choice,
so the cleaned tables are read the same number of times however many markets there are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.labels import ACTIVITY_ORDER, PAYMENT_TYPE_ORDER, fixed_position
from ridepulse.functions.predicates import ANY
from ridepulse.functions.text import dollars, percent, thousands
from ridepulse.operators.relational import display_position
from ridepulse.plans import coupons, funnel, passes, retention, revenue, usage
from ridepulse.plans.tables import RideTables
from ridepulse.sources import storage

TABLE = "chart_data"
#: Last period after joining, and most trips per rider, that the charts show.
MAX_OFFSET, MAX_TRIPS = 13, 20

SHARES = (
    "overall_conversion", "ride_conversion", "same_day_conversion", "three_day_conversion", "cohort_conversion",
    "percent_riders", "trip_share", "conversion_rate",
)
MONEY = ("revenue", "full_price", "discounted_price")

POINT_COLUMNS = ("report", "market", "time_dimension", "x", "series", "measure", "value", "position", "label")


class Chart(NamedTuple):
    """A report by choice, and which of its columns run along the axis and tell its lines or bars apart."""

    rows: DataFrame
    x: str | None = None
    series: str | None = None
    position: Column | None = None


def for_every_choice(df: DataFrame) -> DataFrame:
    """Rows with a market, once for that market and once for ``*``."""
    return df.where(F.col("market").isNotNull()).withColumn("market", F.explode(F.array(F.lit(ANY), "market")))


def charts(tables: RideTables, grain: str = "week") -> dict[str, Chart]:
    """All charts by name. Riders are followed over trips in any market; all else is by choice."""
    users, trips = for_every_choice(tables.users), for_every_choice(tables.trips)
    subscriptions = passes.pass_subscriptions(for_every_choice(tables.passes), by_market=True)
    used = coupons.coupon_usage(trips, grain, by_market=True, latest_per_market=True)
    money = revenue.revenue_breakdown(trips, grain, by_market=True)
    money = money.unpivot(["market", "time_dimension"], list(revenue.REVENUE_PARTS), "payment_type", "revenue")
    return {
        "conversion_funnel": Chart(funnel.conversion_funnel(users, grain, by_market=True)),
        "cohort_retention": Chart(
            retention.cohort_retention(users, tables.trips, grain, by_market=True, max_offset=MAX_OFFSET), "period_offset"
        ),
        "trip_distribution": Chart(
            retention.trip_distribution(users, tables.trips, grain, by_market=True, max_trips=MAX_TRIPS), "total_trips"
        ),
        "active_users": Chart(
            retention.active_users(users, trips, grain, by_market=True), None, "segment", fixed_position("segment", ACTIVITY_ORDER)
        ),
        "trip_mix": Chart(
            usage.trip_mix(trips, grain, by_market=True), None, "trip_payment_type",
            fixed_position("trip_payment_type", PAYMENT_TYPE_ORDER),
        ),
        "recency_trips": Chart(usage.recency_trips(trips, grain, by_market=True), None, "trip_type"),
        "revenue_breakdown": Chart(money, None, "payment_type"),
        "coupon_usage": Chart(used, "coupon_name", "trip_type", display_position(["market"], "total_coupons", "coupon_name")),
        "pass_sales": Chart(passes.pass_sales(subscriptions, grain, by_market=True), None, "pass_type"),
        "pass_conversion": Chart(passes.pass_conversion(subscriptions, grain, by_market=True)),
    }


def points(name: str, chart: Chart) -> DataFrame:
    """One row per report row and measure, with its display position and label."""
    keys = {"market", "time_dimension", chart.x, chart.series}
    measures = [c for c in chart.rows.columns if c not in keys]
    text = lambda c: F.lit(None).cast("string") if c is None else F.col(c).cast("string")
    placed = chart.rows.select(
        "market", "time_dimension", text(chart.x).alias("x"), text(chart.series).alias("series"),
        (F.lit(None).cast("int") if chart.position is None else chart.position).alias("position"),
        *(F.col(c).cast("double").alias(c) for c in measures),
    )
    long = placed.unpivot(["market", "time_dimension", "x", "series", "position"], measures, "measure", "value")
    label = (
        F.when(F.col("measure").isin(*SHARES), percent("value"))
        .when(F.col("measure").isin(*MONEY), dollars("value"))
        .otherwise(thousands("value"))
    )
    return long.withColumns({"report": F.lit(name), "label": label}).select(*POINT_COLUMNS)


def chart_data(tables: RideTables, grain: str = "week") -> DataFrame:
    """The points of all charts in one table."""
    parts = [points(name, chart) for name, chart in charts(tables, grain).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refresh_chart_data(spark: SparkSession, tables: RideTables, root: str, grain: str = "week") -> DataFrame:
    """Publishes the points of all charts as a new version of the chart table, which replaces the last one whole."""
    tables = tables.materialize("users", "trips", "passes")
    storage.publish_parquet(chart_data(tables, grain), root, TABLE, storage.new_run_id())
    return storage.read_published(spark, root, TABLE)
