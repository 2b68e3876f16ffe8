"""Revenue reports: GMV by month, city and category, category shares, order totals and seller statements.

GMV is quantity times unit price before the fee, summed as exact decimals. Order
lines are aggregated to the order (or order and category) before any join that
would move them, so the large table is shuffled once, already combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import count_where, line_fee, line_gmv, month_label, rounded_decimal_ratio, rounded_ratio


def order_gmv(order_lines: DataFrame) -> DataFrame:
    """Per-order GMV, platform revenue and line count, unrounded (the reusable per-order view)."""
    return order_lines.groupBy("order_id").agg(
        F.sum(line_gmv()).cast("decimal(38,2)").alias("gmv"),
        F.sum(line_fee()).cast("decimal(38,6)").alias("platform_revenue"),
        F.count(F.lit(1)).alias("line_items"),
    )


ORDER_GMV_SQL = """
SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS gmv,
       CAST(sum(quantity * unit_price * platform_fee_pct) AS DECIMAL(38,6)) AS platform_revenue,
       count(*) AS line_items
FROM order_lines GROUP BY order_id
"""


def monthly_gmv_city_category(
    order_lines: DataFrame, shop_orders: DataFrame, shoppers: DataFrame, products: DataFrame
) -> DataFrame:
    """GMV by order month, buyer home city and line category; every inner-join match counts.

    Lines are reduced to (order, category) and then to (customer, month, category)
    before the customer join, so a bulk buyer with a third of all orders reaches
    that join as a few dozen rows. Repeated order and shopper rows are folded to
    one row with their number of copies, and GMV is multiplied by it: the result
    equals summing over every matching combination, while join output stays
    linear in the inputs however many copies a row has.
    """
    by_customer = customer_month_gmv(order_lines, shop_orders, products)
    return city_category_gmv(by_customer, shoppers).orderBy("month", "city", "category")


def customer_month_gmv(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Line GMV per (customer, order month, category) over every line-order-product match."""
    by_order_category = (
        order_lines.select("order_id", "product_id", line_gmv().alias("_gmv"))
        .join(products.select("product_id", "category"), "product_id")
        .repartition("order_id")  # serves both the sums per category and the join with orders
        .groupBy("order_id", "category")
        .agg(F.sum("_gmv").alias("_gmv"))
    )
    orders = shop_orders.groupBy("order_id", "customer_id", month_label("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        by_order_category.join(orders, "order_id")
        .groupBy("customer_id", "month", "category")
        .agg(F.sum(F.col("_gmv") * F.col("_copies")).cast("decimal(38,2)").alias("_gmv"))
    )


def city_category_gmv(by_customer: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Fold (customer, month, category) GMV to (month, home city, category), rounded to whole rupees."""
    homes = shoppers.groupBy("customer_id", "city").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        by_customer.join(homes, "customer_id")
        .groupBy("month", "city", "category")
        .agg(F.round(F.sum(F.col("_gmv") * F.col("_copies")), 0).cast("long").alias("gmv"))
    )


MONTHLY_GMV_CITY_CATEGORY_SQL = """
SELECT strftime(o.created_at, '%Y-%m-01') AS month, c.city, p.category,
       CAST(round(sum(l.quantity * l.unit_price), 0) AS BIGINT) AS gmv
FROM order_lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN shoppers c ON o.customer_id = c.customer_id
JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2, 3
"""


def category_gmv_share(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """GMV per product category and its share of the GMV of all lines, unknown products included.

    Lines are summed per product before the join, so that it moves products and
    not lines. One left join keeps unmatched lines for the denominator; the total is
    a window over the grouped result, whose size is the number of categories.
    """
    joined = order_lines.groupBy("product_id").agg(F.sum(line_gmv()).alias("_gmv")).join(
        products.select("product_id", "category", F.lit(True).alias("_matched")), "product_id", "left"
    )
    grouped = joined.groupBy("category", "_matched").agg(F.sum("_gmv").alias("_gmv"))
    total = F.sum("_gmv").over(Window.partitionBy())
    return (
        grouped.withColumn("_total", total)
        .where(F.col("_matched"))
        .select(
            "category",
            F.round("_gmv", 0).cast("long").alias("gmv"),
            rounded_decimal_ratio(F.col("_gmv"), F.col("_total"), 1, factor=100).alias("pct_of_gmv"),
        )
        .orderBy(F.desc("gmv"))
    )


CATEGORY_GMV_SHARE_SQL = """
WITH t AS (SELECT CAST(sum(quantity * unit_price) * 100 AS HUGEINT) AS total_cents FROM order_lines)
SELECT p.category, CAST(round(sum(l.quantity * l.unit_price), 0) AS BIGINT) AS gmv,
       ((2000 * CAST(sum(l.quantity * l.unit_price) * 100 AS HUGEINT) + any_value(t.total_cents))
         // (2 * any_value(t.total_cents)))::DOUBLE / 10 AS pct_of_gmv
FROM order_lines l JOIN products p ON l.product_id = p.product_id, t
GROUP BY p.category
"""


def monthly_activity(shop_orders: DataFrame) -> DataFrame:
    """Order rows and distinct active customers per order month."""
    return (
        shop_orders.groupBy(month_label("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("number_of_orders"), F.countDistinct("customer_id").alias("unique_active_customers"))
        .orderBy("month")
    )


MONTHLY_ACTIVITY_SQL = """
SELECT strftime(created_at, '%Y-%m-01') AS month, count(*) AS number_of_orders,
       count(DISTINCT customer_id) AS unique_active_customers
FROM shop_orders GROUP BY 1
"""


def seller_monthly_gmv(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per seller and order month: distinct orders, GMV and fee of lines whose order exists."""
    months = shop_orders.select("order_id", month_label("created_at").alias("month")).distinct()
    per_seller_order = order_lines.groupBy("seller_id", "order_id").agg(
        F.sum(line_gmv()).alias("_gmv"), F.sum(line_fee()).alias("_fee")
    )
    return (
        per_seller_order.join(months, "order_id")
        .groupBy("seller_id", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_gmv").cast("decimal(38,2)").alias("gmv"),
            F.sum("_fee").cast("decimal(38,6)").alias("platform_fee"),
        )
    )


SELLER_MONTHLY_GMV_SQL = """
WITH o AS (SELECT DISTINCT order_id, strftime(created_at, '%Y-%m-01') AS month FROM shop_orders)
SELECT l.seller_id, o.month, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS gmv,
       CAST(sum(l.quantity * l.unit_price * l.platform_fee_pct) AS DECIMAL(38,6)) AS platform_fee
FROM order_lines l JOIN o ON l.order_id = o.order_id
GROUP BY 1, 2
"""


def take_rate_by_category(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Platform fee as a percent of GMV per category; unknown products fall in the NULL category."""
    joined = order_lines.select("product_id", line_gmv().alias("_gmv"), line_fee().alias("_fee")).join(
        products.select("product_id", "category"), "product_id", "left"
    )
    grouped = joined.groupBy("category").agg(F.sum("_gmv").alias("gmv"), F.sum("_fee").alias("platform_fee"))
    return grouped.select(
        "category",
        F.col("gmv").cast("decimal(38,2)").alias("gmv"),
        F.col("platform_fee").cast("decimal(38,6)").alias("platform_fee"),
        rounded_decimal_ratio(F.col("platform_fee"), F.col("gmv"), 2, factor=100).alias("take_rate_pct"),
    )


TAKE_RATE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS gmv,
       CAST(sum(l.quantity * l.unit_price * l.platform_fee_pct) AS DECIMAL(38,6)) AS platform_fee,
       CASE WHEN sum(l.quantity * l.unit_price) <> 0
            THEN sign(sum(l.quantity * l.unit_price * l.platform_fee_pct)) * sign(sum(l.quantity * l.unit_price))
                 * ((2 * 10000 * abs(CAST(sum(l.quantity * l.unit_price * l.platform_fee_pct) * 1000000 AS HUGEINT))
                     + abs(CAST(sum(l.quantity * l.unit_price) * 1000000 AS HUGEINT)))
                    // (2 * abs(CAST(sum(l.quantity * l.unit_price) * 1000000 AS HUGEINT))))::DOUBLE / 100
       END AS take_rate_pct
FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY p.category
"""


def cancellation_rate_by_city_month(shop_orders: DataFrame, shoppers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per order month and buyer city: orders, cancellations, cancellation rate and the GMV they carry.

    Cancelled orders still count in GMV, so the share of GMV that was cancelled
    tells how far headline GMV overstates goods that reached buyers. Orders are
    distinct order rows; a buyer without a shopper row or city is 'Unknown'.
    """
    orders = shop_orders.select("order_id", "customer_id", "created_at", "status").distinct()
    homes = shoppers.select("customer_id", "city").distinct()
    totals = order_lines.groupBy("order_id").agg(F.sum(line_gmv()).alias("_gmv"))
    rows = orders.join(totals, "order_id", "left").join(homes, "customer_id", "left")
    cancelled = F.col("status") == "Cancelled"
    grouped = rows.groupBy(month_label("created_at").alias("month"), F.coalesce("city", F.lit("Unknown")).alias("city")).agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(cancelled).alias("cancelled_orders"),
        F.coalesce(F.sum("_gmv"), F.lit(0)).alias("_gmv"),
        F.coalesce(F.sum(F.when(cancelled, F.col("_gmv"))), F.lit(0)).alias("_cancelled_gmv"),
    )
    return grouped.select(
        "month",
        "city",
        "orders",
        "cancelled_orders",
        rounded_ratio(F.col("cancelled_orders"), F.col("orders"), 4).alias("cancellation_rate"),
        F.col("_gmv").cast("decimal(38,2)").alias("gmv"),
        F.col("_cancelled_gmv").cast("decimal(38,2)").alias("cancelled_gmv"),
    ).orderBy("month", "city")


CANCELLATION_RATE_BY_CITY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, created_at, status FROM shop_orders),
h AS (SELECT DISTINCT customer_id, city FROM shoppers),
g AS (SELECT order_id, sum(quantity * unit_price) AS gmv FROM order_lines GROUP BY 1),
r AS (
  SELECT strftime(o.created_at, '%Y-%m-01') AS month, coalesce(h.city, 'Unknown') AS city, o.status, g.gmv
  FROM o LEFT JOIN g ON o.order_id = g.order_id LEFT JOIN h ON o.customer_id = h.customer_id
)
SELECT month, city, count(*) AS orders, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_orders,
       ((20000 * count(*) FILTER (WHERE status = 'Cancelled') + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS cancellation_rate,
       CAST(coalesce(sum(gmv), 0) AS DECIMAL(38,2)) AS gmv,
       CAST(coalesce(sum(gmv) FILTER (WHERE status = 'Cancelled'), 0) AS DECIMAL(38,2)) AS cancelled_gmv
FROM r GROUP BY 1, 2
"""


def seller_category_mix(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """GMV of each category within each seller, with its share of the seller's GMV and its rank.

    Shows whether a seller's late lanes concentrate on particular goods.
    Unknown products and NULL categories fall in the NULL category. The share
    window is partitioned by seller over at most one row per category, so even
    the seller holding a tenth of all lines puts only a handful of rows in it.
    """
    joined = order_lines.select("seller_id", "product_id", line_gmv().alias("_gmv")).join(
        products.select("product_id", "category"), "product_id", "left"
    )
    grouped = joined.groupBy("seller_id", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_gmv").cast("decimal(38,2)").alias("gmv")
    )
    seller = Window.partitionBy("seller_id")
    total = F.sum("gmv").over(seller)
    ranked = Window.partitionBy("seller_id").orderBy(F.desc_nulls_last("gmv"), F.asc_nulls_last("category"))
    return grouped.select(
        "seller_id",
        "category",
        "lines",
        "gmv",
        rounded_decimal_ratio(F.coalesce(F.col("gmv"), F.lit(0)), total, 4).alias("share_of_seller_gmv"),
        F.row_number().over(ranked).alias("rank_in_seller"),
    )


SELLER_CATEGORY_MIX_SQL = """
WITH g AS (
  SELECT l.seller_id, p.category, count(*) AS lines, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS gmv
  FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id GROUP BY 1, 2
)
SELECT seller_id, category, lines, gmv,
       CASE WHEN sum(gmv) OVER (PARTITION BY seller_id) <> 0
            THEN sign(coalesce(gmv, 0)) * sign(sum(gmv) OVER (PARTITION BY seller_id))
                 * ((2 * 10000 * abs(CAST(coalesce(gmv, 0) * 100 AS HUGEINT))
                     + abs(CAST(sum(gmv) OVER (PARTITION BY seller_id) * 100 AS HUGEINT)))
                    // (2 * abs(CAST(sum(gmv) OVER (PARTITION BY seller_id) * 100 AS HUGEINT))))::DOUBLE / 10000
       END AS share_of_seller_gmv,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY gmv DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER)
         AS rank_in_seller
FROM g
"""
