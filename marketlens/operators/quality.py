"""Data-quality profile of the marketplace tables, run before any analysis.

Each operator is a lazy DataFrame function. Aggregates run with map-side partial
aggregation, so a status or carrier holding a third of all rows costs no more
than any other; the only unpartitioned windows run over already-grouped results
whose size is bounded by the number of distinct codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import (
    count_where,
    is_bucket_late,
    is_completed,
    line_fee,
    line_gmv,
    month_label,
    promise_days,
    rounded_decimal_ratio,
    rounded_ratio,
)


def order_status_mix(shop_orders: DataFrame) -> DataFrame:
    """Orders per stored status value and their percent of all order rows, largest first."""
    counts = shop_orders.groupBy(F.col("status").alias("order_status")).agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "order_status", "orders", rounded_ratio(F.col("orders"), total, 1, factor=100).alias("pct")
    ).orderBy(F.desc("orders"), F.asc_nulls_last("order_status"))


ORDER_STATUS_MIX_SQL = """
SELECT status AS order_status, count(*) AS orders,
       ((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()))::DOUBLE / 10 AS pct
FROM shop_orders
GROUP BY status
"""


def _billions_label(total: F.Column) -> F.Column:
    """Exact half-up rounding to units of 10^7, printed in billions with two decimals and ' E9'."""
    billions = (F.round(total, -7) / F.lit(10 ** 9)).cast("decimal(20,2)")
    return F.concat(F.coalesce(billions, F.lit(0).cast("decimal(20,2)")).cast("string"), F.lit(" E9"))


def gmv_fee_totals(order_lines: DataFrame) -> DataFrame:
    """Headline GMV and platform fee over every order line, printed in billions."""
    totals = order_lines.agg(F.sum(line_gmv()).alias("gmv"), F.sum(line_fee()).alias("fee"))
    return totals.select(_billions_label(F.col("gmv")).alias("gmv"), _billions_label(F.col("fee")).alias("platform_fee"))


GMV_FEE_TOTALS_SQL = """
SELECT CAST(CAST(round(coalesce(sum(quantity * unit_price), 0), -7) / 1000000000 AS DECIMAL(20,2)) AS VARCHAR) || ' E9' AS gmv,
       CAST(CAST(round(coalesce(sum(quantity * unit_price * platform_fee_pct), 0), -7) / 1000000000 AS DECIMAL(20,2)) AS VARCHAR) || ' E9' AS platform_fee
FROM order_lines
"""


def shipments_per_order(shipments: DataFrame) -> DataFrame:
    """Histogram of shipment rows per order; orders without a shipment do not appear."""
    per_order = shipments.groupBy("order_id").agg(F.count(F.lit(1)).alias("shipments_per_order"))
    return per_order.groupBy("shipments_per_order").agg(F.count(F.lit(1)).alias("num_orders")).orderBy("shipments_per_order")


SHIPMENTS_PER_ORDER_SQL = """
SELECT n AS shipments_per_order, count(*) AS num_orders
FROM (SELECT order_id, count(*) AS n FROM shipments GROUP BY order_id)
GROUP BY n
"""


def unshipped_orders_by_status(shop_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Order rows whose order_id appears in no shipment row, counted by stored status."""
    unshipped = shop_orders.join(shipments.select("order_id").distinct(), "order_id", "left_anti")
    return unshipped.groupBy("status").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"))


UNSHIPPED_ORDERS_BY_STATUS_SQL = """
SELECT status, count(*) AS n
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id)
GROUP BY status
"""


def delivery_status_profile(shipments: DataFrame) -> DataFrame:
    """Shipment rows per stored delivery status and how many lack a delivery time."""
    return (
        shipments.groupBy("delivery_status")
        .agg(F.count(F.lit(1)).alias("n"), count_where(F.col("delivered_at").isNull()).alias("missing_delivered_date"))
        .orderBy(F.desc("n"))
    )


DELIVERY_STATUS_PROFILE_SQL = """
SELECT delivery_status, count(*) AS n, count(*) FILTER (WHERE delivered_at IS NULL) AS missing_delivered_date
FROM shipments
GROUP BY delivery_status
"""


def completed_order_pairs(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Completed shipment rows paired with the order rows of the same order_id, as weighted pairs.

    Both sides are folded to distinct values with their row counts first; the
    ``_pairs`` column is the number of (shipment row, order row) combinations a
    row stands for, so repeated rows multiply without the join emitting every pair.
    """
    completed = (
        shipments.where(is_completed())
        .groupBy("order_id", "delivery_status", F.to_date("delivered_at").alias("_delivered_day"))
        .agg(F.count(F.lit(1)).alias("_shipment_rows"))
    )
    promises = shop_orders.groupBy("order_id", "promised_delivery_date").agg(F.count(F.lit(1)).alias("_order_rows"))
    return completed.join(promises, "order_id").withColumn("_pairs", F.col("_shipment_rows") * F.col("_order_rows"))


def delay_definition_comparison(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Late share of completed shipments by status bucket against late share by promised date."""
    pairs = completed_order_pairs(shipments, shop_orders)
    late_by_date = F.coalesce(F.col("_delivered_day") > F.col("promised_delivery_date"), F.lit(False))
    counts = pairs.agg(
        F.coalesce(F.sum("_pairs"), F.lit(0)).alias("delivered_orders"),
        F.coalesce(F.sum(F.when(F.col("delivery_status") != "OnTime", F.col("_pairs"))), F.lit(0)).alias("by_bucket"),
        F.coalesce(F.sum(F.when(late_by_date, F.col("_pairs"))), F.lit(0)).alias("by_formula"),
    )
    return counts.select(
        "delivered_orders",
        rounded_ratio(F.col("by_bucket"), F.col("delivered_orders"), 1, factor=100).alias("pct_delayed_by_bucket"),
        rounded_ratio(F.col("by_formula"), F.col("delivered_orders"), 1, factor=100).alias("pct_delayed_by_formula"),
    )


DELAY_DEFINITION_COMPARISON_SQL = """
WITH pairs AS (
  SELECT s.delivery_status, s.delivered_at, o.promised_delivery_date
  FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id
  WHERE s.delivered_at IS NOT NULL
), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE delivery_status <> 'OnTime') AS by_bucket,
         count(*) FILTER (WHERE CAST(delivered_at AS DATE) > promised_delivery_date) AS by_formula
  FROM pairs
)
SELECT n AS delivered_orders,
       CASE WHEN n > 0 THEN ((2000 * by_bucket + n) // (2 * n))::DOUBLE / 10 END AS pct_delayed_by_bucket,
       CASE WHEN n > 0 THEN ((2000 * by_formula + n) // (2 * n))::DOUBLE / 10 END AS pct_delayed_by_formula
FROM c
"""


def promise_tiers(shop_orders: DataFrame) -> DataFrame:
    """Order rows by calendar days promised and fast-delivery flag."""
    return (
        shop_orders.groupBy(promise_days().alias("promise_days"), F.col("is_fast_delivery_eligible").alias("fast"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.asc_nulls_last("promise_days"), "fast")
    )


PROMISE_TIERS_SQL = """
SELECT CAST(promised_delivery_date - CAST(created_at AS DATE) AS INTEGER) AS promise_days,
       is_fast_delivery_eligible AS fast, count(*) AS n
FROM shop_orders
GROUP BY ALL
"""


def promise_timing_split(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Completed shipment-order pairs arriving before, on or after the promised day."""
    pairs = completed_order_pairs(shipments, shop_orders)
    delivered_day = F.col("_delivered_day")
    promise = F.col("promised_delivery_date")
    timing = (
        F.when(delivered_day < promise, "before").when(delivered_day == promise, "on").when(delivered_day > promise, "after")
    )
    return (
        pairs.groupBy(timing.alias("timing"))
        .agg(
            F.sum("_pairs").alias("n"),
            F.coalesce(F.sum(F.when(is_bucket_late(), F.col("_pairs"))), F.lit(0)).alias("bucket_late"),
        )
        .orderBy("timing")
    )


PROMISE_TIMING_SPLIT_SQL = """
SELECT CASE WHEN CAST(s.delivered_at AS DATE) < o.promised_delivery_date THEN 'before'
            WHEN CAST(s.delivered_at AS DATE) = o.promised_delivery_date THEN 'on'
            WHEN CAST(s.delivered_at AS DATE) > o.promised_delivery_date THEN 'after' END AS timing,
       count(*) AS n,
       count(*) FILTER (WHERE starts_with(s.delivery_status, 'Late')) AS bucket_late
FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id
WHERE s.delivered_at IS NOT NULL
GROUP BY 1
"""


def dataset_summary(shop_orders: DataFrame, order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """One-row headline: time span, orders, cities, carriers, GMV and blended take rate.

    Each measure is a one-row aggregate; they are stacked with a union and folded
    into one row by a global aggregate, so no cross join is planned.
    """
    months = shop_orders.groupBy(month_label("created_at").alias("m")).agg(F.lit(1).alias("_one")).agg(
        F.min("m").alias("first_month"), F.max("m").alias("last_month"), F.count(F.lit(1)).alias("months")
    )
    orders = shop_orders.select("order_id").distinct().agg(F.count(F.lit(1)).alias("orders"))
    cities = shipments.where(F.col("ship_to_city").isNotNull()).select("ship_to_city").distinct().agg(
        F.count(F.lit(1)).alias("cities")
    )
    carriers = shipments.select("carrier").distinct().agg(F.count(F.lit(1)).alias("carriers"))
    money = order_lines.agg(F.sum(line_gmv()).alias("gmv"), F.sum(line_fee()).alias("fee"))
    stacked = months
    for part in (orders, cities, carriers, money):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    row = stacked.agg(
        F.max("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.max("months").alias("months"),
        F.max("orders").alias("orders"),
        F.max("cities").alias("cities"),
        F.max("carriers").alias("carriers"),
        F.max("gmv").alias("gmv"),
        F.max("fee").alias("fee"),
    )
    gmv = F.coalesce(F.col("gmv"), F.lit(0))
    return row.select(
        "first_month",
        "last_month",
        F.coalesce("months", F.lit(0)).cast("long").alias("months"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("cities", F.lit(0)).cast("long").alias("cities"),
        F.coalesce("carriers", F.lit(0)).cast("long").alias("carriers"),
        gmv.cast("decimal(38,2)").alias("gmv"),
        rounded_decimal_ratio(F.coalesce(F.col("fee"), F.lit(0)), gmv, 1, factor=100).alias("take_rate_pct"),
    )


DATASET_SUMMARY_SQL = """
WITH o AS (
  SELECT strftime(min(created_at), '%Y-%m-01') AS first_month,
         strftime(max(created_at), '%Y-%m-01') AS last_month,
         count(DISTINCT strftime(created_at, '%Y-%m-01')) AS months,
         count(DISTINCT order_id) AS orders
  FROM shop_orders
), s AS (
  SELECT count(DISTINCT ship_to_city) AS cities, count(DISTINCT carrier) AS carriers FROM shipments
), l AS (
  SELECT coalesce(sum(quantity * unit_price), 0) AS gmv,
         coalesce(sum(quantity * unit_price * platform_fee_pct), 0) AS fee
  FROM order_lines
)
SELECT first_month, last_month, months, orders, cities, carriers, CAST(gmv AS DECIMAL(38,2)) AS gmv,
       CASE WHEN gmv <> 0 THEN sign(fee) * sign(gmv) * ((2 * 1000 * abs(CAST(fee * 1000000 AS HUGEINT))
                                + abs(CAST(gmv * 1000000 AS HUGEINT))) // (2 * abs(CAST(gmv * 1000000 AS HUGEINT))))::DOUBLE / 10
       END AS take_rate_pct
FROM o, s, l
"""
