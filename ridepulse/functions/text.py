"""Display formatting for headline values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridepulse.functions.time import col


def thousands(value: Column | str) -> Column:
    """Whole number with a comma every three digits ('12,345'); halves round away from zero."""
    return F.format_number(F.round(col(value), 0), 0)


def percent(value: Column | str) -> Column:
    """Share as a percentage with one decimal ('12.5%'); shares over 1 go beyond 100%, null stays null."""
    return F.concat(F.format_number(F.round(col(value) * 100, 1), 1), F.lit("%"))


def dollars(value: Column | str) -> Column:
    """'$' plus comma-separated value with exactly two decimals ('$1,234.50')."""
    v = F.round(col(value), 2)
    return F.when(v < 0, F.concat(F.lit("-$"), F.format_number(-v, 2))).otherwise(
        F.concat(F.lit("$"), F.format_number(v, 2))
    )
