"""Category labels used across the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridepulse.functions.time import col

# Payment method codes of the trip export: 0 free ride, 4 paid by a pass,
# null not captured; every other code is a paid ride.
PAYMENT_FREE = "Free"
PAYMENT_PASS = "Pass"
PAYMENT_PAY = "Pay"
PAYMENT_NOT_CAPTURED = "not captured"

# Display order of payment types in the trip-mix chart.
PAYMENT_TYPE_ORDER = (PAYMENT_NOT_CAPTURED, PAYMENT_FREE, PAYMENT_PASS, PAYMENT_PAY)

# Display order of the two segments of the active-users chart.
ACTIVITY_ORDER = ("inactive_users", "active_users")

# Rider recency segments, in the order their rules are tried.
NEW_USER = "New User"
RETURNING_USER = "Returning User"
LAPSED_USER = "Lapsed User"
FIRST_TIME_USER = "First Time User"
OTHER_USER = "Other"

# Renewal status codes of a pass subscription and their labels.
PASS_STATUS_LABELS = {0: "Undefined", 1: "Current", 3: "Payment Failed", 4: "Cancelled"}

# Pass types the dashboard sells; a campus monthly pass gets its own type.
SELLABLE_PASS_TYPES = (
    "Monthly Pass",
    "Monthly Pass:Campus Pass",
    "2-day Pass",
    "Quarterly Pass",
    "Semester Pass",
    "Yearly Pass",
    "Group Pass",
)
CAMPUS_CONTENT = "Campus Pass"

# The coupon export writes the text NULL on most trips without a coupon.
COUPON_SENTINEL = "NULL"

# Characters stripped from pass titles: spaces, tabs and line breaks.
TITLE_WHITESPACE = " \t\r\n"


def fixed_position(category: Column | str, order: tuple[str, ...]) -> Column:
    """Place of a category in a fixed display order, from 1; null for any other value."""
    place = F.array_position(F.array(*map(F.lit, order)), col(category))
    return F.nullif(place, F.lit(0)).cast("int")


def payment_type(method: Column | str = "payment_method") -> Column:
    m = col(method)
    return (
        F.when(m.isNull(), F.lit(PAYMENT_NOT_CAPTURED))
        .when(m == 0, F.lit(PAYMENT_FREE))
        .when(m == 4, F.lit(PAYMENT_PASS))
        .otherwise(F.lit(PAYMENT_PAY))
    )


def recency_segment(
    since_join: Column | str = "time_since_join",
    since_last: Column | str = "time_since_last_trip",
    new_days: int = 7,
    lapse_days: int = 28,
) -> Column:
    """First rule that holds; a comparison with null does not hold."""
    j, g = col(since_join), col(since_last)
    return (
        F.when(j <= new_days, F.lit(NEW_USER))
        .when(g <= lapse_days, F.lit(RETURNING_USER))
        .when(g > lapse_days, F.lit(LAPSED_USER))
        .when(j > new_days, F.lit(FIRST_TIME_USER))
        .otherwise(F.lit(OTHER_USER))
    )


def pass_status_label(status: Column | str) -> Column:
    s = col(status)
    expr = None
    for code, label in PASS_STATUS_LABELS.items():
        expr = F.when(s == code, F.lit(label)) if expr is None else expr.when(s == code, F.lit(label))
    return expr


def trim_title(title: Column | str) -> Column:
    return F.btrim(col(title), F.lit(TITLE_WHITESPACE))


def pass_type(title: Column | str = "title", content: Column | str = "content") -> Column:
    """Trimmed title, with ':Campus Pass' appended for campus content; null content gives null."""
    c = col(content)
    t = trim_title(title)
    return F.when(c == CAMPUS_CONTENT, F.concat(t, F.lit(":" + CAMPUS_CONTENT))).when(c.isNotNull(), t)


def has_coupon(name: Column | str = "coupon_name", sentinel: str = COUPON_SENTINEL) -> Column:
    """True for a real coupon: neither null nor the sentinel text."""
    n = col(name)
    return n.isNotNull() & (n != F.lit(sentinel))
