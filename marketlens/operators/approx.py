"""Approximate reports for very large tables: distinct counts, quantiles and heavy sellers.

All of them are single-pass aggregates whose partial state has a fixed size
(HyperLogLog++ registers, Greenwald-Khanna quantile summaries, one counter per
seller), merged map-side, so a month, carrier or seller holding a third of the
rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import line_gmv, month_label
from marketlens.operators.delivery import days_past_promise

QUANTILES = (0.5, 0.9, 0.99)
# Quantile summaries with this accuracy keep rank error below 1 / 10000 of n.
QUANTILE_ACCURACY = 10000


def approx_monthly_active_customers(shop_orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL customers per order month (HyperLogLog++, ~1% standard error)."""
    return shop_orders.groupBy(month_label("created_at").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd=relative_sd).cast("double").alias("active_customers_est")
    )


def approx_delay_days_quantiles(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days past the promise, per carrier."""
    days = days_past_promise(shipments, shop_orders).where(F.col("days_past_promise").isNotNull())
    return (
        days.groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("days_past_promise", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"))
        .select("carrier", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_order_value_quantiles(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order GMV per order month."""
    order_values = order_lines.groupBy("order_id").agg(F.sum(line_gmv()).cast("decimal(38,2)").alias("gmv"))
    months = shop_orders.select("order_id", month_label("created_at").alias("month")).distinct()
    values = months.join(order_values.where(F.col("gmv").isNotNull()), "order_id")
    return (
        values.groupBy("month")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("gmv", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"))
        .select("month", "n", *[F.col("_q")[i].cast("decimal(38,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_heavy_sellers(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all order lines, with their line counts.

    One scan: per-seller counters are combined map-side, so only one row per
    seller and map task is shuffled; the table total is an uncorrelated scalar
    subquery evaluated once. The counts are exact, which is within any error
    bound an approximate pass would allow.
    """
    counts = order_lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_lines"))
    total = order_lines.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_lines") >= F.lit(min_share) * total).select(
        "seller_id", F.col("_lines").cast("double").alias("lines_est")
    )


def lane_lead_days(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Completed shipment rows of existing orders with calendar days from order to delivery, per lane."""
    orders = shop_orders.select("order_id", "created_at").distinct()
    return (
        shipments.where(F.col("delivered_at").isNotNull())
        .select("order_id", "carrier", "ship_to_city", "delivered_at")
        .join(orders, "order_id")
        .select("carrier", "ship_to_city", F.datediff(F.to_date("delivered_at"), F.to_date("created_at")).alias("lead_days"))
    )


def delivery_lead_time_quantiles(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of order-to-delivery days per carrier-destination lane.

    The spread behind the lane means: two lanes with the same mean can differ in
    how long their slowest tenth of parcels takes. n is exact.
    """
    days = lane_lead_days(shipments, shop_orders)
    return (
        days.groupBy("carrier", "ship_to_city")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("lead_days", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
        .select("carrier", "ship_to_city", "n", F.col("_q")[0].alias("p50_lead_days"), F.col("_q")[1].alias("p90_lead_days"))
    )
