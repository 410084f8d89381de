"""Approximate aggregates for very large trip tables: sketch-based distinct riders and
trip-gap quantiles, with exact row counts alongside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_weekly_active_riders(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct riders per market and week (HyperLogLog++, relative standard
    deviation ``rsd``), merged map-side instead of shuffling every rider id."""
    return trips.groupBy("market", F.col("trip_week").alias("time_dimension")).agg(
        F.approx_count_distinct("user_id", rsd).alias("riders_estimate"), F.count(F.lit(1)).alias("trips")
    )


def approx_trip_gap_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days between a rider's trips, per
    market; rank error is at most 1/``accuracy`` of the gaps."""
    gaps = trips.where(F.col("time_since_last_trip").isNotNull())
    q = F.percentile_approx("time_since_last_trip", [0.5, 0.9], accuracy)
    return gaps.groupBy("market").agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q")).select(
        "market", "gaps", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )
