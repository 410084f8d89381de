"""ridepulse: shared-mobility analytics on Spark DataFrames.

The library cleans raw bike-share exports (users, trips, passes, ratings and a
city-to-market sheet) and builds dashboard reports from them: weekly KPIs,
conversion funnels, cohort retention, activity, recency segments, revenue,
coupons, pass subscriptions, trip density, data-quality checks, streaming
ingest and a few predictive scores.

Every public function takes and returns ``DataFrame`` objects and stays lazy;
only the readers and writers in ``ridepulse.sources`` touch storage.
"""

__version__ = "0.1.0"
