"""Shared column expressions: money, months, the delay definitions and exact rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the coded text columns, as the extracts define them.
CANONICAL_ORDER_STATUSES = ("Delivered", "Cancelled", "Shipped", "Returned")
CANONICAL_DELIVERY_STATUSES = ("OnTime", "Late_1_2d", "Late_3_5d", "Late_5p", "InTransit", "Lost")
CANONICAL_CARRIERS = ("InHouse", "Parcelwing", "Routelane", "Boxhop")
CANONICAL_CATEGORIES = ("Electronics", "Home & Kitchen", "Fashion", "Grocery", "Books", "Beauty", "Toys")

# Delivery statuses that close a parcel with an outcome, mildest first.
OUTCOME_STATUSES = ("OnTime", "Late_1_2d", "Late_3_5d", "Late_5p")
# The three late buckets, mildest first.
LATE_BUCKETS = ("Late_1_2d", "Late_3_5d", "Late_5p")


def line_gmv() -> Column:
    """Gross merchandise value of an order line, before the platform fee (exact decimal)."""
    return F.col("quantity") * F.col("unit_price")


def line_fee() -> Column:
    """Platform fee of an order line; the fee column is a fraction of the line value."""
    return F.col("quantity") * F.col("unit_price") * F.col("platform_fee_pct")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a DATE."""
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")


def month_label(ts: Column | str) -> Column:
    """First day of the timestamp's month, as the string 'YYYY-MM-01'."""
    return F.date_format(month_start(ts), "yyyy-MM-dd")


def promise_days() -> Column:
    """Calendar days from the order date to the promised delivery date (NULL without a promise)."""
    return F.datediff(F.col("promised_delivery_date"), F.to_date(F.col("created_at")))


def is_completed() -> Column:
    """A shipment is completed when it carries a delivery time."""
    return F.col("delivered_at").isNotNull()


def is_bucket_late(status: Column | str = "delivery_status") -> Column:
    """Late by status bucket: the status starts with 'Late' (case-sensitive)."""
    return (F.col(status) if isinstance(status, str) else status).startswith("Late")


def is_late_by_date() -> Column:
    """Late by date: delivered on a calendar day after the promised day; no promise is not late."""
    return F.coalesce(F.to_date(F.col("delivered_at")) > F.col("promised_delivery_date"), F.lit(False))


def flag(condition: Column) -> Column:
    """0/1 integer of a predicate, 0 where the predicate is NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def count_where(condition: Column) -> Column:
    """Number of rows where the predicate holds (0 on empty input)."""
    return F.count(F.when(condition, F.lit(1)))


def rounded_ratio(num: Column, den: Column, digits: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half-up to ``digits`` decimals, as DOUBLE.

    For non-negative integer counts. The rounding is done in exact integer
    arithmetic, floor((2 * factor * num * 10^d + den) / (2 * den)) / 10^d, on
    38-digit decimals, so ties such as 57 / 800 = 0.07125 round up and counts of
    any size stay exact. NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** digits
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    two_den = F.when(den > 0, den * F.lit(2))
    x = num * F.lit(2 * factor * scale) + den
    quotient = ((x - F.pmod(x, two_den)) / two_den).cast("decimal(38,0)")
    return (quotient / F.lit(float(scale))).cast("double")


def rounded_decimal_ratio(num: Column, den: Column, digits: int, factor: int = 1, scale: int = 6) -> Column:
    """``factor * num / den`` of exact decimals, rounded half away from zero to ``digits`` decimals, as DOUBLE.

    Both operands are first scaled to integers (``scale`` covers their fraction
    digits: 2 for money, 6 for fees), then rounded with the exact integer rule of
    :func:`rounded_ratio`, so no intermediate quotient is rounded twice. NULL when
    ``den`` is 0 or NULL.
    """
    unit = F.lit(10 ** scale).cast("decimal(20,0)")
    n = (num * unit).cast("decimal(38,0)")
    d = (den * unit).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    n_abs, d_abs = F.abs(n), F.abs(d)
    two_den = F.when(d_abs > 0, d_abs * F.lit(2))
    x = n_abs * F.lit(2 * factor * 10 ** digits) + d_abs
    quotient = ((x - F.pmod(x, two_den)) / two_den).cast("decimal(38,0)")
    magnitude = (quotient / F.lit(float(10 ** digits))).cast("double")
    return F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)


def rounded_signed_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` for an integer ``num`` of either sign, rounded half away from zero; NULL when den is 0."""
    magnitude = rounded_ratio(F.abs(num), den, digits)
    return F.when(num < 0, -magnitude).otherwise(magnitude)

