"""Row filters shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridepulse.functions.time import col

ANY = "*"


def matches(c: Column | str, pattern: str | None = ANY, exact: bool = False) -> Column:
    """Dashboard picker semantics.

    ``'*'`` keeps any non-null value, ``None`` keeps every row, otherwise the
    pattern is an unanchored, case-sensitive regular expression (or an exact
    value with ``exact=True``). A null value never matches a pattern.
    """
    c = col(c)
    if pattern is None:
        return F.lit(True)
    if pattern == ANY:
        return c.isNotNull()
    if exact:
        return c == F.lit(pattern)
    return c.rlike(pattern)


def exactly(value: str) -> str:
    """The pattern of one value and no other, for reports that take a market, coupon or type pattern."""
    return r"\A\Q" + value.replace(r"\E", r"\E\\E\Q") + r"\E\z"


def in_list(c: Column | str, values) -> Column:
    """Set membership that is false, not null, for a null input."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))
