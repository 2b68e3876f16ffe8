"""One clean fact row per order line, with the spellings of coded columns conformed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import (
    CANONICAL_CATEGORIES,
    CANONICAL_DELIVERY_STATUSES,
    CANONICAL_ORDER_STATUSES,
    flag,
    is_bucket_late,
    is_completed,
    line_fee,
    line_gmv,
    month_start,
)
from marketlens.operators.facts import UNKNOWN, UNSHIPPED, chosen_shipments
from marketlens.operators.hygiene import normalized

#: Spellings of categories that mean a canonical one but differ by more than case and white space.
OTHER_SPELLINGS = {"Home and Kitchen": "Home & Kitchen"}


def conformed(value: Column, canonical: tuple[str, ...], others: dict[str, str] | None = None) -> Column:
    """The canonical value equal to ``value`` but for case and surrounding white space; other values stay as they are."""
    by_key = F.create_map(*[F.lit(text) for name in canonical for text in (name.lower(), name)])
    found = F.element_at(by_key, normalized(value))
    if others:
        found = F.coalesce(F.element_at(F.create_map(*[F.lit(text) for pair in others.items() for text in pair]), value), found)
    return F.coalesce(found, value)


def home_cities(shoppers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each customer's home city in the spelling of the shipments' destinations, which is the canonical one."""
    canonical = shipments.where(F.col("ship_to_city").isNotNull()).groupBy(F.col("ship_to_city").alias("_exact")).agg(F.lit(True).alias("_known"))
    meant = canonical.groupBy(normalized(F.col("_exact")).alias("_key")).agg(F.min("_exact").alias("_meant"))
    # Spellings are conformed once each, not once for each customer.
    spellings = shoppers.select("city").where(F.col("city").isNotNull()).distinct()
    spellings = spellings.join(canonical, F.col("city") == F.col("_exact"), "left").withColumn("_key", normalized(F.col("city"))).join(meant, "_key", "left")
    spellings = spellings.select("city", F.when(F.col("_known"), F.col("city")).otherwise(F.coalesce("_meant", "city")).alias("buyer_city"))
    homes = shoppers.groupBy("customer_id").agg(F.min("city").alias("city"))
    return homes.join(spellings, "city", "left").select("customer_id", "buyer_city")


def line_facts(order_lines: DataFrame, shop_orders: DataFrame, shoppers: DataFrame, products: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per order line, repeats included, with its order's month, status, buyer city and delivery outcome.

    Everything known of an order is put together first, one row per order, so the
    lines, the largest table, are joined once by order and once by product.
    """
    orders = shop_orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.min("created_at").alias("created_at"), F.min("status").alias("status"))
    shipped = chosen_shipments(shipments).withColumn("delivery_status", conformed(F.col("delivery_status"), CANONICAL_DELIVERY_STATUSES))
    outcomes = shipped.select("order_id", "carrier", flag(is_completed()).alias("has_outcome"), flag(is_bucket_late()).alias("is_delayed"))
    described = orders.join(home_cities(shoppers, shipments), "customer_id", "left").select(
        "order_id", month_start("created_at").alias("month"), conformed(F.col("status"), CANONICAL_ORDER_STATUSES).alias("order_status"), "buyer_city"
    )
    described = described.join(outcomes, "order_id", "full")
    category = conformed(F.col("category"), CANONICAL_CATEGORIES, OTHER_SPELLINGS)
    joined = order_lines.join(products.select("product_id", category.alias("category")), "product_id", "left").join(described, "order_id", "left")
    return joined.select(
        "order_id",
        "product_id",
        "seller_id",
        "month",
        "order_status",
        F.coalesce("buyer_city", F.lit(UNKNOWN)).alias("buyer_city"),
        F.coalesce("category", F.lit(UNKNOWN)).alias("category"),
        F.coalesce("carrier", F.lit(UNSHIPPED)).alias("carrier"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("has_outcome", "is_delayed")],
        line_gmv().cast("decimal(38,2)").alias("gmv"),
        line_fee().cast("decimal(38,6)").alias("platform_fee"),
    )


_SPACE = "[ \\t\\n\\r\\f]+"


def _conformed_sql(column: str, canonical: tuple[str, ...]) -> str:
    values = ", ".join(f"'{value}'" for value in canonical)
    return f"coalesce(list_filter([{values}], lambda x: lower(x) = lower(regexp_replace({column}, '^{_SPACE}|{_SPACE}$', '', 'g')))[1], {column})"


LINE_FACTS_SQL = f"""
WITH sh AS (
  SELECT *, {_conformed_sql("delivery_status", CANONICAL_DELIVERY_STATUSES)} AS outcome FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY delivered_at DESC NULLS LAST, carrier, delivery_status, ship_to_city) AS rn
    FROM shipments) WHERE rn = 1
), o AS (SELECT order_id, any_value(customer_id) AS customer_id, any_value(created_at) AS created_at, any_value(status) AS status
         FROM shop_orders GROUP BY 1),
home AS (
  SELECT customer_id, city, (SELECT min(ship_to_city) FROM shipments WHERE ship_to_city = c.city) AS same,
         (SELECT min(ship_to_city) FROM shipments WHERE lower(ship_to_city) = lower(regexp_replace(c.city, '^{_SPACE}|{_SPACE}$', '', 'g'))) AS meant
  FROM (SELECT customer_id, any_value(city) AS city FROM shoppers GROUP BY 1) c
)
SELECT l.order_id, l.product_id, l.seller_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       {_conformed_sql("o.status", CANONICAL_ORDER_STATUSES)} AS order_status, coalesce(same, meant, home.city, 'Unknown') AS buyer_city,
       CASE WHEN p.category = 'Home and Kitchen' THEN 'Home & Kitchen'
            ELSE coalesce({_conformed_sql("p.category", CANONICAL_CATEGORIES)}, 'Unknown') END AS category,
       coalesce(sh.carrier, 'Unshipped') AS carrier, CASE WHEN sh.delivered_at IS NOT NULL THEN 1 ELSE 0 END AS has_outcome,
       CASE WHEN starts_with(sh.outcome, 'Late') THEN 1 ELSE 0 END AS is_delayed,
       CAST(quantity * unit_price AS DECIMAL(38,2)) AS gmv, CAST(quantity * unit_price * platform_fee_pct AS DECIMAL(38,6)) AS platform_fee
FROM order_lines l LEFT JOIN o ON o.order_id = l.order_id LEFT JOIN home ON home.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN sh ON sh.order_id = l.order_id
"""
