"""Aggregate expressions with the dashboard's null rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridepulse.functions.time import col


def sum0(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)).cast("double"), F.lit(0.0))


def money_collected(balance="balance", credit="credit_balance", receipts="receipts") -> Column:
    """Trip money collected: each column summed separately, so a null in one keeps the others."""
    return sum0(balance) + sum0(credit) + sum0(receipts)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as DOUBLE, null when the divisor is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def count_distinct_with_null(c: Column | str) -> Column:
    """Distinct count where a null counts as one more value."""
    return F.count_distinct(F.struct(col(c)))


def count_where(cond: Column) -> Column:
    """Rows whose condition is true (null counts as false), as BIGINT."""
    return F.count_if(cond)
