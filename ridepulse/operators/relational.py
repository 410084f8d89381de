"""Reusable relational steps: lookups, newest record, top-n with ties, period filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_market(
    df: DataFrame, market_map: DataFrame, city_col: str, out_col: str = "market", unknown: str | None = None
) -> DataFrame:
    """Left-join the market of each sheet line whose City equals ``city_col`` exactly.

    A city on two lines yields one row per line; no match or a null city gives ``unknown``.
    The sheet is a fixed-size lookup (it does not grow with the data), so the planner
    broadcasts it from its file-size estimate; nothing forces a broadcast here.
    """
    lookup = market_map.select(F.col("City").alias("_lookup_city"), F.col("Market").alias(out_col))
    joined = df.join(lookup, df[city_col] == lookup["_lookup_city"], "left").drop("_lookup_city")
    return joined if unknown is None else joined.withColumn(out_col, F.coalesce(out_col, F.lit(unknown)))


def newest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order`` (nulls rank last).

    Written as an aggregate (``max_by`` over a struct) rather than a sorted window, so
    Spark combines map-side before the shuffle. Remaining columns break ties, which makes
    the choice deterministic; rows equal in every column are one record.
    """
    others = [c for c in df.columns if c != key]
    rank_key = F.struct(F.col(order).isNotNull(), F.col(order), *[F.col(c) for c in others if c != order])
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), rank_key).alias("_newest"))
    )
    return picked.select(key, *[F.col("_newest")[c].alias(c) for c in others])


def top_n_with_ties(df: DataFrame, n: int | None, order_col: str, bucket: Column | None = None) -> DataFrame:
    """Rows whose ``order_col`` is at least the n-th greatest value (ties kept, nulls dropped).

    The cutoff comes from ``orderBy(desc).limit(n)`` (a bounded top-n, not a global
    sort), reduced to one row and broadcast; fewer than n rows keeps every non-null row.
    With ``bucket`` (a coarse, order-preserving key such as the hour), counts per bucket
    first locate the bucket holding the n-th value. This one value is fetched when the
    function is called, so that it filters the rows as a literal: the filter reaches below
    joins and de-duplication, and only rows from that bucket up take part in the rest. The
    window over bucket counts is as long as the calendar, not the data.
    """
    present = df.where(F.col(order_col).isNotNull())
    if n is None:
        return present
    if bucket is not None:
        counts = present.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
        from_top = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        floor = (
            counts.withColumn("_above", F.sum("_n").over(from_top))
            .where(F.col("_above") >= n)
            .agg(F.max("_bucket").alias("_floor"))
        )
        lowest = floor.select(F.col("_floor").cast("string")).first()[0]
        if lowest is not None:
            present = present.where(bucket >= F.lit(lowest).cast(floor.schema["_floor"].dataType))
    cutoff = (
        present.select(order_col)
        .orderBy(F.col(order_col).desc())
        .limit(n)
        .agg(F.min(order_col).alias("_cutoff"))
    )
    return present.join(F.broadcast(cutoff), F.col(order_col) >= F.col("_cutoff")).drop("_cutoff")


def keep_latest_period(df: DataFrame, period_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows whose period equals the greatest period of their group, or of the whole table without ``keys``.

    Meant for aggregated rows (periods times a fixed catalogue): one window over them
    finds the maximum, so the input that produced them is not read a second time.
    """
    latest = F.max(period_col).over(Window.partitionBy(*keys))
    return df.withColumn("_latest", latest).where(F.col(period_col) == F.col("_latest")).drop("_latest")


def with_group_total(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds the sum of ``value`` over each group of ``keys``.

    Meant for already-aggregated rows (a handful per group); with no keys it is a
    table-wide total.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return df.withColumn(out, F.sum(value).over(w))


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` within each group of ``keys`` (aggregated rows)."""
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.asc_nulls_last(order))
    return df.withColumn(out, F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def in_sequence(
    df: DataFrame, keys: Sequence[str], chunks: dict[str, Column], order: Sequence[str], number: str, previous: dict[str, str] | None = None
) -> DataFrame:
    """Numbers the rows of each group of ``keys`` from 1 in ``order``, and adds columns of the row before.

    ``previous`` maps new columns to the columns they take from the preceding row, null on the first.
    One group can hold a large share of all rows, so no task gets a whole group: ``chunks`` names
    coarse columns that rise with ``order``, such as date and hour. Rows are sorted within a chunk, and
    a window over the group's chunks adds what came before. Keys must not be null.
    """
    previous = previous or {}
    chunk = [*keys, *chunks]
    carried = F.struct(F.lit(True).alias("_any"), *(F.col(source).alias(new) for new, source in previous.items()))
    cut = df.withColumns(chunks)
    inside = Window.partitionBy(*chunk).orderBy(*order)
    before = Window.partitionBy(*keys).orderBy(*chunks)
    totals = cut.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_rows"), F.max_by(carried, F.struct(*order)).alias("_last"))
    starts = totals.select(
        *chunk,
        F.coalesce(F.sum("_rows").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.lag("_last").over(before).alias("_last_earlier"),
    )
    rows = cut.withColumns({"_place": F.row_number().over(inside), "_before": F.lag(carried).over(inside)})
    found = rows.join(starts, chunk).withColumn("_before", F.coalesce("_before", "_last_earlier"))
    return found.select(*df.columns, (F.col("_earlier") + F.col("_place")).alias(number), *(F.col("_before")[c].alias(c) for c in previous))


def display_position(keys: Sequence[str], sort: str, category: str) -> Column:
    """Place, from 1, at which a category first appears in each group when its rows are sorted by ``sort``.

    ``sort`` holds one value per category, as a total does; equal ones go by the category's name. Meant for
    aggregated rows.
    """
    return F.dense_rank().over(Window.partitionBy(*keys).orderBy(sort, category)).cast("int")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; keeps one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("full", "outer", "fullouter", "full_outer", "right", "rightouter", "right_outer"):
        out = out.withColumns({k: F.coalesce(left[k], r[f"_r_{k}"]) for k in keys})
    return out.drop(*[f"_r_{k}" for k in keys])

