"""Predictive scores trained with Spark ML: rider lapse risk, free-week pass
conversion, and a seasonal daily-demand forecast.

Features are per-rider or per-subscription aggregates computed with grouped
DataFrame operations; the models are Spark ML pipelines, so training and scoring run
on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.time import iso_weekday
from ridepulse.operators.relational import null_safe_join
from ridepulse.sources import storage


def _logistic_scores(df: DataFrame, numeric: list[str], categorical: list[str], label: str, out: str) -> DataFrame:
    """Fits a standardised logistic regression and adds the probability of label 1.

    Fitting and scoring read ``df`` several times, so it is written first.
    """
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep"))
        encoded.append(f"_{c}_vec")
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"_{c}_idx" for c in categorical], outputCols=encoded, handleInvalid="keep"))
    stages += [
        VectorAssembler(inputCols=numeric + encoded, outputCol="_raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol=label, regParam=0.01, maxIter=100),
    ]
    train = storage.written_once(df.withColumn(label, F.col(label).cast("double")), "model-rows")
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(train)
    return scored.withColumn(out, vector_to_array("probability")[1]).withColumn(label, F.col(label).cast("int"))


def lapse_risk_model(users: DataFrame, trips: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Risk that a rider takes no trip in the last ``horizon_days`` of the data.

    With M the latest trip time and C = M - horizon, riders are users with a trip before
    C; the label is 1 when they have none in [C, M]. Features use only trips before C
    (recency, frequency, active days and weeks, tenure, recent activity, share of coupon
    and pass rides) and the rider's user record.
    """
    used = ("user_id", "trip_time", "trip_date", "trip_week", "trip_payment_type", "coupon_amount")
    trips = storage.written_once(trips.select(*used), "model-trips")  # read three times
    cutoff = trips.agg((F.max("trip_time") - F.make_dt_interval(F.lit(horizon_days))).alias("_cut"))
    t = trips.where(F.col("user_id").isNotNull()).crossJoin(F.broadcast(cutoff))
    before = t.where(F.col("trip_time") < F.col("_cut"))
    cut_date = F.col("_cut").cast("date")
    feats = before.groupBy("user_id", "_cut").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("trip_date").alias("active_days"),
        F.count_distinct("trip_week").alias("active_weeks"),
        F.max("trip_date").alias("_last"),
        F.min("trip_date").alias("_first"),
        F.count_if(F.datediff(cut_date, F.col("trip_date")) <= 7).alias("trips_7d"),
        F.count_if(F.datediff(cut_date, F.col("trip_date")) <= 28).alias("trips_28d"),
        F.avg(F.when(F.col("trip_payment_type") == "Pass", 1.0).otherwise(0.0)).alias("pass_share"),
        F.avg(F.when(F.col("coupon_amount") > 0, 1.0).otherwise(0.0)).alias("coupon_share"),
    )
    after = t.where(F.col("trip_time") >= F.col("_cut")).select("user_id").distinct().withColumn("_active", F.lit(1))
    profile = users.select("user_id", "join_date", "has_registered", "has_cc").distinct().dropDuplicates(["user_id"])
    rows = (
        feats.join(after, "user_id", "left")
        .join(profile, "user_id", "left")
        .select(
            "user_id",
            F.when(F.col("_active").isNull(), 1).otherwise(0).alias("label"),
            F.log1p("trips").alias("log_trips"),
            F.log1p("active_days").alias("log_active_days"),
            F.log1p("active_weeks").alias("log_active_weeks"),
            F.log1p(F.datediff(F.col("_cut").cast("date"), F.col("_last"))).alias("log_recency"),
            F.log1p(F.datediff(F.col("_last"), F.col("_first"))).alias("log_span"),
            F.log1p("trips_7d").alias("log_trips_7d"),
            F.log1p("trips_28d").alias("log_trips_28d"),
            "pass_share",
            "coupon_share",
            F.coalesce(F.col("has_registered"), F.lit(0)).cast("double").alias("registered"),
            F.coalesce(F.col("has_cc"), F.lit(0)).cast("double").alias("card"),
            F.coalesce(F.log1p(F.greatest(F.datediff(F.col("_cut").cast("date"), F.col("join_date")), F.lit(0))), F.lit(0.0)).alias("log_tenure"),
        )
    )
    numeric = [c for c in rows.columns if c not in ("user_id", "label")]
    scored = _logistic_scores(rows, numeric, [], "label", "lapse_probability")
    return scored.select("user_id", "lapse_probability", "label")


def pass_conversion_model(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Probability that an auto-renewing free-week subscription converts to paid.

    Uses only what is known at the start: pass type, city, start day and the buyer's
    user record (registration, card, trips, tenure) — never paid periods, revenue,
    pass count or status.
    """
    subs = subscriptions.where((F.col("auto_renew") == "Yes") & (F.col("free_week") == "Yes")).select(
        "user_id", "user_city", "pass_type", "day_start", F.when(F.col("paid_passes") > 0, 1).otherwise(0).alias("converted")
    )
    profile = users.select("user_id", "join_date", "has_registered", "has_cc", "total_trips", "has_trip").dropDuplicates(
        ["user_id"]
    )
    rows = subs.join(profile, "user_id", "left").select(
        "user_id",
        "user_city",
        "pass_type",
        "converted",
        F.coalesce(F.col("user_city"), F.lit("unknown")).alias("city_value"),
        F.coalesce(iso_weekday("day_start"), F.lit(0)).cast("double").alias("start_weekday"),
        F.coalesce(F.month("day_start"), F.lit(0)).cast("double").alias("start_month"),
        F.coalesce(F.col("has_registered"), F.lit(0)).cast("double").alias("registered"),
        F.coalesce(F.col("has_cc"), F.lit(0)).cast("double").alias("card"),
        F.log1p(F.coalesce(F.col("total_trips"), F.lit(0))).alias("log_total_trips"),
        F.coalesce(F.col("has_trip"), F.lit(0)).cast("double").alias("rider"),
        F.coalesce(F.log1p(F.greatest(F.datediff("day_start", "join_date"), F.lit(0))), F.lit(0.0)).alias("log_tenure"),
    )
    numeric = ["start_weekday", "start_month", "registered", "card", "log_total_trips", "rider", "log_tenure"]
    scored = _logistic_scores(rows, numeric, ["pass_type", "city_value"], "converted", "conversion_probability")
    return scored.select("user_id", "user_city", "pass_type", "conversion_probability", "converted")


def trip_demand_forecast(trips: DataFrame, horizon_days: int = 7, history_weeks: int = 4) -> DataFrame:
    """Daily trips per market for the ``horizon_days`` after the data ends.

    A market's trips of the last seven full days are its level. They are dealt out by the share
    each weekday had over the last ``history_weeks`` weeks, then raised or lowered by the weekly
    growth of all markets in that time. A last day whose data ends before its last hour is left
    out. ``same_weekday_last_week`` is the count of the latest full day of the same weekday.
    """
    daily = trips.where(F.col("trip_time").isNotNull()).groupBy("market", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"), F.max("trip_time").alias("_time")
    )
    last = daily.agg(F.max("_time").alias("_time")).select(
        F.col("_time").cast("date").alias("_last"),
        F.date_sub(F.col("_time").cast("date"), F.when(F.hour("_time") < 23, 1).otherwise(0)).alias("_full"),
    )
    age = F.floor(F.datediff("_full", "trip_date") / 7)
    recent = (
        daily.join(F.broadcast(last))
        .select("market", "trips", iso_weekday("trip_date").alias("weekday"), age.alias("age"))
        .where((F.col("age") >= 0) & (F.col("age") < history_weeks))
    )
    newest = F.when(F.col("age") == 0, F.col("trips")).otherwise(0)
    by_weekday = recent.groupBy("market", "weekday").agg(F.sum("trips").alias("trips"), F.sum(newest).alias("newest"))
    level = by_weekday.groupBy("market").agg((F.sum("newest") / F.sum("trips")).alias("_level"))
    half = history_weeks // 2
    later, earlier = (F.sum(F.when(c, F.col("trips"))) for c in (F.col("age") < half, F.col("age").between(half, 2 * half - 1)))
    growth = recent.agg(F.coalesce(F.pow(later / earlier, F.lit(1 / max(half, 1))), F.lit(1.0)).alias("_growth"))
    days = last.select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("forecast_date"))
    days = days.withColumn("weekday", iso_weekday("forecast_date"))
    grid = daily.select("market").distinct().join(F.broadcast(days))
    out = null_safe_join(null_safe_join(grid, by_weekday, ["market", "weekday"], "left"), level, ["market"], "left")
    return out.join(F.broadcast(growth)).select(
        "market",
        "forecast_date",
        "weekday",
        F.coalesce(F.col("trips") * F.col("_level") * F.col("_growth"), F.lit(0.0)).alias("forecast_trips"),
        F.coalesce(F.col("newest"), F.lit(0)).cast("bigint").alias("same_weekday_last_week"),
    )
