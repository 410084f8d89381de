"""Calendar helpers: parsing trip times, Monday weeks, month and year starts, grains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip extracts write local wall-clock times either ISO style ('2018-04-03T10:00:00',
# the quarterly archives) or with a space ('2018-04-03 10:00:00', the recent extract).
# Anything else is unparsable.
TRIP_TIME_LAYOUTS = {
    "iso": r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$",
    "space": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
}
TRIP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_time(text: Column | str, layout: str | None = None) -> Column:
    """Strictly parse a trip time to TIMESTAMP_NTZ; anything else is null.

    ``layout`` names the extract's own layout, tried first; the other layout is still
    accepted, so a row written the other way is not lost. Both read as the same
    wall-clock time.
    """
    t = col(text)
    if layout is None:
        return F.when(t.rlike(TRIP_TIME_PATTERN), t.try_cast("timestamp_ntz"))
    first = TRIP_TIME_LAYOUTS[layout]
    others = [p for name, p in TRIP_TIME_LAYOUTS.items() if name != layout]
    parsed = F.when(t.rlike(first), t.try_cast("timestamp_ntz"))
    for p in others:
        parsed = parsed.when(t.rlike(p), t.try_cast("timestamp_ntz"))
    return parsed


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week that contains a date or timestamp, as a DATE."""
    return F.trunc(col(d).cast("date"), "week")


def month_start(d: Column | str) -> Column:
    return F.trunc(col(d).cast("date"), "month")


def year_start(d: Column | str) -> Column:
    return F.trunc(col(d).cast("date"), "year")


def iso_weekday(d: Column | str) -> Column:
    """Monday is 1, Sunday is 7."""
    return F.weekday(col(d)) + F.lit(1)


def shift_hours(ts: Column | str, hours: int) -> Column:
    """Move a timestamp back by a whole number of hours."""
    return col(ts) - F.make_dt_interval(F.lit(0), F.lit(hours))


def in_year(ts: Column | str, year: int) -> Column:
    """Half-open range on the raw column, so Parquet min/max pruning can use it."""
    c = col(ts)
    return (c >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")) & (
        c < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    )
