"""Reading the raw exports with declared column types.

Parquet exports are read with their declared schema (no inference, columns bound by
name). CSV exports are read as text, renamed by header, stripped of source-table
prefixes and cast by name with ``try_cast``, so a malformed cell becomes null instead
of failing the refresh.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridepulse.sources.schemas import RAW_SCHEMAS, TRIP_EXTRACT_LAYOUTS, TRIP_EXTRACTS


@dataclass(frozen=True)
class RawExports:
    """The seven inputs of one refresh."""

    users: DataFrame
    trip_extracts: tuple[DataFrame, ...]
    passes: DataFrame
    feedback: DataFrame
    market_sheet: DataFrame
    # Time layout of each trip extract, in order (see functions.time.TRIP_TIME_LAYOUTS).
    trip_layouts: tuple[str | None, ...] | None = None


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """One raw export stored as Parquet under ``directory``, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(directory, name))


def read_raw_exports(spark: SparkSession, directory: str, extracts: Iterable[str] = TRIP_EXTRACTS) -> RawExports:
    extracts = tuple(extracts)
    return RawExports(
        users=read_raw_table(spark, directory, "rider_export"),
        trip_extracts=tuple(read_raw_table(spark, directory, n) for n in extracts),
        passes=read_raw_table(spark, directory, "pass_purchases"),
        feedback=read_raw_table(spark, directory, "ride_feedback"),
        market_sheet=read_raw_table(spark, directory, "market_mappings"),
        trip_layouts=tuple(TRIP_EXTRACT_LAYOUTS.get(n) for n in extracts),
    )


def strip_prefixes(df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Removes a literal leading source-table prefix (``'ord_pay.'``) from column names.

    Raises if two columns would end up with the same name.
    """
    pats = [re.compile("^" + re.escape(p.rstrip(".") + ".")) for p in prefixes]
    names = []
    for c in df.columns:
        new = c
        for p in pats:
            if p.match(c):
                new = p.sub("", c, count=1)
                break
        names.append(new)
    if len(set(names)) != len(names):
        raise ValueError(f"removing prefixes makes column names clash: {names}")
    return df.toDF(*names)


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    prefixes: Iterable[str] = (),
    renames: dict[str, str] | None = None,
    null_values: Iterable[str] = ("", "NA"),
    multi_line: bool = False,
) -> DataFrame:
    """A headed CSV export, typed by column name.

    Every field is read as text (a schema given to the CSV reader binds by position),
    renamed (``renames`` applies to raw names, before prefixes are removed), trimmed,
    and cast to the declared type; empty, ``NA`` and unparsable cells become null.
    Declared columns missing from the file come back as nulls.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    raw = raw.toDF(*[renames.get(c, c) for c in raw.columns]) if renames else raw
    raw = strip_prefixes(raw, prefixes)
    nulls = list(null_values)
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            text = F.col(f"`{field.name}`")
            if field.dataType.typeName() != "string":
                text = F.trim(text)
            cleaned = F.when(~text.isin(nulls), text)
            value = cleaned if field.dataType.typeName() == "string" else cleaned.try_cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


# Source-system header conventions of the CSV exports: table prefixes stripped from
# column names, and raw names renamed (before stripping) where they would clash or
# read poorly.
CSV_LAYOUTS = {
    "rider_export": dict(prefixes=("gu", "tr"), renames={}),
    "ride_archive_q1": dict(prefixes=("ord", "ord_pay", "coup", "coup_act"), renames={}),
    "ride_archive_q2": dict(prefixes=("ord", "ord_pay", "coup", "coup_act"), renames={}),
    "ride_recent": dict(prefixes=("ord", "ord_pay", "coup", "coup_act"), renames={}),
    "pass_purchases": dict(
        prefixes=("pr", "pp", "dp"),
        renames={
            "arw.status": "renewal_status",
            "arw.pass_id": "renewal_pass_id",
            "arw.policy_id": "renewal_policy_id",
            "arw.run_count": "renewal_run_count",
        },
    ),
    "ride_feedback": dict(prefixes=("stg_global_t_feedback",), renames={"stg_global_t_feedback.time": "feedback_time"}),
    "market_mappings": dict(prefixes=(), renames={}),
}


# Exports whose text fields can hold line breaks (pass titles, rating comments). Only
# these are parsed as multi-line CSV, which reads each file in one task.
MULTI_LINE_EXPORTS = ("pass_purchases", "ride_feedback")


def read_csv_exports(spark: SparkSession, directory: str, extracts: Iterable[str] = TRIP_EXTRACTS) -> RawExports:
    """The seven inputs of one refresh as headed CSV exports named ``<table>.csv`` under
    ``directory``, typed by column name with the declared schemas."""

    def one(name: str) -> DataFrame:
        layout = CSV_LAYOUTS[name]
        return read_csv_export(
            spark,
            f"{directory.rstrip('/')}/{name}.csv",
            RAW_SCHEMAS[name],
            prefixes=layout["prefixes"],
            renames=layout["renames"],
            multi_line=name in MULTI_LINE_EXPORTS,
        )

    extracts = tuple(extracts)
    return RawExports(
        users=one("rider_export"),
        trip_extracts=tuple(one(n) for n in extracts),
        passes=one("pass_purchases"),
        feedback=one("ride_feedback"),
        market_sheet=one("market_mappings"),
        trip_layouts=tuple(TRIP_EXTRACT_LAYOUTS.get(n) for n in extracts),
    )
