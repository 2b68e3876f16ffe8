"""A hand-made eight-order marketplace whose report values are worked out by hand.

All rows are made up for the tests. Order 1 arrives on its promised day; order
2 is cancelled exactly 90 days after order 1; order 4 falls one second outside
the 90-day window; orders 5 and 6 share a timestamp; order 8 has no lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from marketlens.sources.schemas import ORDER_LINES, PRODUCTS, SHIPMENT_UPDATES, SHIPMENTS, SHOP_ORDERS, SHOPPERS
from marketlens.sources.tables import Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


SHOPPER_ROWS = [(1, "Jaipur"), (2, "Mumbai"), (3, "Mumbai"), (4, "Kolkata")]
PRODUCT_ROWS = [(1, "Electronics", "Phone"), (2, "Books", "Novel")]
ORDER_ROWS = [
    (1, 1, ts("2025-01-01 10:00:00"), "Delivered", d("2025-01-03"), 1),
    (2, 1, ts("2025-04-01 10:00:00"), "Cancelled", d("2025-04-04"), 0),
    (3, 2, ts("2025-01-01 10:00:00"), "Delivered", d("2025-01-04"), 0),
    (4, 2, ts("2025-04-01 10:00:01"), "Delivered", d("2025-04-05"), 0),
    (5, 3, ts("2025-01-31 23:59:59"), "Delivered", d("2025-02-02"), 1),
    (6, 3, ts("2025-01-31 23:59:59"), "Delivered", d("2025-02-05"), 0),
    (7, 4, ts("2025-02-01 00:00:00"), "Shipped", d("2025-02-04"), 0),
    (8, 4, ts("2025-02-10 09:00:00"), "Returned", d("2025-02-13"), 0),
]
LINE_ROWS = [
    (1, 1, 10, 1, Decimal("1000.00"), Decimal("0.1000")),
    (1, 2, 10, 2, Decimal("50.25"), Decimal("0.0500")),
    (1, 2, 11, 1, Decimal("100.00"), Decimal("0.0500")),
    (2, 2, 11, 1, Decimal("200.00"), Decimal("0.0500")),
    (3, 1, 10, 1, Decimal("500.00"), Decimal("0.1000")),
    (3, 2, 11, 5, Decimal("100.00"), Decimal("0.0500")),
    (4, 1, 10, 2, Decimal("400.00"), Decimal("0.1000")),
    (5, 2, 11, 1, Decimal("150.00"), Decimal("0.0500")),
    (6, 1, 10, 1, Decimal("300.00"), Decimal("0.1000")),
    (7, 1, 10, 1, Decimal("700.00"), Decimal("0.1000")),
]
SHIPMENT_ROWS = [
    (1, "Parcelwing", "Jaipur", ts("2025-01-03 15:00:00"), "Late_1_2d"),
    (3, "InHouse", "Mumbai", ts("2025-01-03 12:00:00"), "OnTime"),
    (4, "InHouse", "Delhi", ts("2025-04-04 12:00:00"), "OnTime"),
    (5, "Boxhop", "Mumbai", ts("2025-02-01 12:00:00"), "OnTime"),
    (6, "Boxhop", "Mumbai", ts("2025-02-09 12:00:00"), "Late_3_5d"),
    (7, "Routelane", "Kolkata", None, "InTransit"),
    (8, "Routelane", "Kolkata", ts("2025-02-20 12:00:00"), "Late_5p"),
]
UPDATE_ROWS = [
    (100, 7, "Routelane", "Kolkata", "InTransit", None, ts("2025-02-05 08:00:00")),
    (101, 7, "Routelane", "Kolkata", "Late_1_2d", ts("2025-02-05 12:00:00"), ts("2025-02-05 13:00:00")),
    (101, 7, "Routelane", "Kolkata", "Late_1_2d", ts("2025-02-05 12:00:00"), ts("2025-02-05 13:00:00")),
    (99, 9, "Boxhop", "Mumbai", "InTransit", None, ts("2025-02-06 08:00:00")),
]


def fixture_tables(spark: SparkSession) -> Tables:
    return Tables(
        shoppers=spark.createDataFrame(SHOPPER_ROWS, SHOPPERS),
        products=spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
        shop_orders=spark.createDataFrame(ORDER_ROWS, SHOP_ORDERS),
        order_lines=spark.createDataFrame(LINE_ROWS, ORDER_LINES),
        shipments=spark.createDataFrame(SHIPMENT_ROWS, SHIPMENTS),
        shipment_updates=spark.createDataFrame(UPDATE_ROWS, SHIPMENT_UPDATES),
    )
