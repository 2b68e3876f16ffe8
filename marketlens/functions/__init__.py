from marketlens.functions.measures import (
    CANONICAL_CARRIERS,
    CANONICAL_CATEGORIES,
    CANONICAL_DELIVERY_STATUSES,
    CANONICAL_ORDER_STATUSES,
    LATE_BUCKETS,
    OUTCOME_STATUSES,
    count_where,
    flag,
    is_bucket_late,
    is_completed,
    is_late_by_date,
    line_fee,
    line_gmv,
    month_label,
    month_start,
    promise_days,
    rounded_decimal_ratio,
    rounded_ratio,
    rounded_signed_ratio,
)

__all__ = [
    "CANONICAL_CARRIERS",
    "CANONICAL_CATEGORIES",
    "CANONICAL_DELIVERY_STATUSES",
    "CANONICAL_ORDER_STATUSES",
    "LATE_BUCKETS",
    "OUTCOME_STATUSES",
    "count_where",
    "flag",
    "is_bucket_late",
    "is_completed",
    "is_late_by_date",
    "line_fee",
    "line_gmv",
    "month_label",
    "month_start",
    "promise_days",
    "rounded_decimal_ratio",
    "rounded_ratio",
    "rounded_signed_ratio",
]
