"""The order fact table: one flat row per order feeding every dashboard slice.

Plan shape: rows sharing an order_id are exact copies, so orders are grouped by
it; copies collapse before the shuffle, and line totals and the chosen shipment,
computed per order_id as well, join without another exchange. Customer
attributes (home city and the lifetime repeat flag) are reduced to one row per
customer. Only the row of a bulk buyer is repeated, in step with the number of
orders, so that these are joined in several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import flag, is_bucket_late, is_completed, line_gmv, month_start

FACT_COLUMNS = (
    "order_id",
    "created_at",
    "month",
    "customer_id",
    "city",
    "category",
    "carrier",
    "gmv",
    "is_delivered",
    "has_outcome",
    "is_delayed",
    "is_repeat_customer",
)

#: A customer with more order rows than this is a bulk buyer, whose attributes are copied once for every ``ORDERS_PER_COPY`` rows.
BULK_ORDERS, ORDERS_PER_COPY = 512, 64

UNKNOWN = "Unknown"
UNSHIPPED = "Unshipped"


def order_line_summary(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: total GMV and main category (largest summed line GMV, ties to the lowest name).

    Lines are shuffled by order once, which serves both the sums per category and those per order.
    """
    per_category = (
        order_lines.select("order_id", "product_id", line_gmv().alias("_gmv"))
        .join(products.select("product_id", "category"), "product_id", "left")
        .select("order_id", F.coalesce("category", F.lit(UNKNOWN)).alias("category"), "_gmv")
        .repartition("order_id")
        .groupBy("order_id", "category")
        .agg(F.coalesce(F.sum("_gmv"), F.lit(0)).alias("_gmv"))
    )
    return per_category.groupBy("order_id").agg(
        F.sum("_gmv").alias("_order_gmv"), F.min(F.struct((-F.col("_gmv")).alias("_neg"), "category")).alias("_top")
    ).select("order_id", "_order_gmv", F.col("_top.category").alias("_category"))


def chosen_shipments(shipments: DataFrame) -> DataFrame:
    """The shipment row that speaks for each order: latest delivery time, NULLs last, then lowest carrier.

    ``row_number() == 1`` is planned with a partial group limit before the shuffle,
    so an order with many shipment rows sends one row per map task.
    """
    ranked = Window.partitionBy("order_id").orderBy(
        F.col("delivered_at").desc_nulls_last(), F.col("carrier").asc(), F.col("delivery_status").asc(), F.col("ship_to_city").asc()
    )
    return (
        shipments.select("order_id", "carrier", "ship_to_city", "delivered_at", "delivery_status")
        .withColumn("_rn", F.row_number().over(ranked))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def _attribute_copies() -> F.Column:
    """How many copies of a customer's attributes serve the customer's order rows."""
    rows = F.count(F.lit(1))
    return F.when(rows > BULK_ORDERS, F.ceil(rows / ORDERS_PER_COPY)).otherwise(1).cast("int")


def bulk_buyers(shop_orders: DataFrame) -> DataFrame:
    """Customers with more than one copy of their attributes: at most one for every ``BULK_ORDERS`` order rows."""
    counted = shop_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(_attribute_copies().alias("_copies"))
    return counted.where(F.col("_copies") > 1)


def customer_attributes(shop_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per customer with orders: home city, whether they have two or more distinct Delivered orders, and ``_copies``."""
    delivered = F.when(F.col("status") == "Delivered", F.col("order_id"))
    # Two delivered orders differ in their ids, so copies of an order need not be removed first.
    repeat = (
        shop_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg((F.min(delivered) < F.max(delivered)).alias("_repeat"), _attribute_copies().alias("_copies"))
    )
    homes = shoppers.groupBy("customer_id").agg(F.min("city").alias("city"))
    return repeat.join(homes, "customer_id", "left")


def facts_from_parts(orders: DataFrame, lines: DataFrame, shipment: DataFrame, customers: DataFrame, bulk: DataFrame) -> DataFrame:
    """Assemble fact rows from de-duplicated orders, per-order and per-customer parts, and the bulk buyers among the customers."""
    copies = F.sequence(F.lit(0), F.col("_copies") - 1)
    joined = (
        orders.join(lines, "order_id", "left")
        .join(shipment.select("order_id", "carrier", "delivered_at", "delivery_status"), "order_id", "left")
        .join(F.broadcast(bulk), "customer_id", "left")
        .withColumn("_copy", F.pmod(F.xxhash64("order_id"), F.coalesce("_copies", F.lit(1))).cast("int"))
        .drop("_copies")
        .join(customers.withColumn("_copy", F.explode(copies)).drop("_copies"), ["customer_id", "_copy"], "left")
    )
    return joined.select(
        "order_id",
        "created_at",
        month_start("created_at").alias("month"),
        "customer_id",
        F.coalesce("city", F.lit(UNKNOWN)).alias("city"),
        F.coalesce("_category", F.lit(UNKNOWN)).alias("category"),
        F.coalesce("carrier", F.lit(UNSHIPPED)).alias("carrier"),
        F.coalesce("_order_gmv", F.lit(0)).cast("decimal(20,2)").alias("gmv"),
        flag(F.col("_delivered")).alias("is_delivered"),
        flag(is_completed()).alias("has_outcome"),
        flag(is_bucket_late()).alias("is_delayed"),
        flag(F.col("_repeat")).alias("is_repeat_customer"),
    )


def order_facts(
    shop_orders: DataFrame, order_lines: DataFrame, shoppers: DataFrame, products: DataFrame, shipments: DataFrame
) -> DataFrame:
    """One row per distinct order_id with buyer city, main category, carrier, GMV and 0/1 outcome flags."""
    delivered = F.col("status") == "Delivered"
    orders = shop_orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("created_at").alias("created_at"), F.max(delivered).alias("_delivered")
    )
    return facts_from_parts(
        orders,
        order_line_summary(order_lines, products),
        chosen_shipments(shipments),
        customer_attributes(shop_orders, shoppers),
        bulk_buyers(shop_orders),
    )


ORDER_FACTS_SQL = """
WITH o AS (
  SELECT order_id, any_value(customer_id) AS customer_id, any_value(created_at) AS created_at, any_value(status) AS status
  FROM shop_orders GROUP BY order_id
), pc AS (
  SELECT l.order_id, coalesce(p.category, 'Unknown') AS category, coalesce(sum(l.quantity * l.unit_price), 0) AS g
  FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id GROUP BY 1, 2
), po AS (
  SELECT order_id, sum(g) AS gmv, arg_min(category, (-g, category)) AS category FROM pc GROUP BY 1
), sh AS (
  SELECT * FROM (
    SELECT order_id, carrier, delivered_at, delivery_status,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY delivered_at DESC NULLS LAST, carrier, delivery_status, ship_to_city) AS rn
    FROM shipments) WHERE rn = 1
), rep AS (
  SELECT customer_id, count(*) FILTER (WHERE status = 'Delivered') >= 2 AS rep FROM o
  WHERE customer_id IS NOT NULL GROUP BY 1
), home AS (SELECT customer_id, any_value(city) AS city FROM shoppers GROUP BY 1)
SELECT o.order_id, o.created_at, CAST(date_trunc('month', o.created_at) AS DATE) AS month, o.customer_id,
       coalesce(home.city, 'Unknown') AS city, coalesce(po.category, 'Unknown') AS category,
       coalesce(sh.carrier, 'Unshipped') AS carrier, CAST(coalesce(po.gmv, 0) AS DECIMAL(20,2)) AS gmv,
       CASE WHEN o.status = 'Delivered' THEN 1 ELSE 0 END AS is_delivered,
       CASE WHEN sh.delivered_at IS NOT NULL THEN 1 ELSE 0 END AS has_outcome,
       CASE WHEN starts_with(sh.delivery_status, 'Late') THEN 1 ELSE 0 END AS is_delayed,
       CASE WHEN rep.rep THEN 1 ELSE 0 END AS is_repeat_customer
FROM o LEFT JOIN po ON o.order_id = po.order_id LEFT JOIN sh ON o.order_id = sh.order_id
LEFT JOIN rep ON o.customer_id = rep.customer_id LEFT JOIN home ON o.customer_id = home.customer_id
"""


def reconcile_totals(
    shop_orders: DataFrame,
    order_lines: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """GMV and order counts of the base tables against the joined report inputs and the fact table.

    Join loss (unknown keys) and fan-out (repeated rows) show up as ok = false.
    Each check is a one-row aggregate; the five are stacked with a union.
    """
    gmv = line_gmv()
    line_total = order_lines.agg(F.coalesce(F.sum(gmv), F.lit(0)).alias("v"))
    order_rows = shop_orders.agg(F.count(F.lit(1)).alias("v"))

    by_order_product = order_lines.groupBy("order_id", "product_id").agg(F.sum(gmv).alias("_gmv"))
    order_copies = shop_orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("_order_rows"))
    shopper_copies = shoppers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_shopper_rows"))
    known = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_product_rows"))
    lines_joined = (
        by_order_product.join(known, "product_id")
        .join(order_copies, "order_id")
        .join(shopper_copies, "customer_id")
        .agg(
            F.coalesce(
                F.sum(F.col("_gmv") * F.col("_product_rows") * F.col("_order_rows") * F.col("_shopper_rows")), F.lit(0)
            ).alias("v")
        )
    )
    per_order = order_lines.groupBy("order_id").agg(F.sum(gmv).alias("_gmv"))
    orders_matched = order_copies.join(shopper_copies, "customer_id").select(
        "order_id", (F.col("_order_rows") * F.col("_shopper_rows")).alias("_matches")
    )
    orders_joined = orders_matched.join(per_order, "order_id", "left").agg(
        F.coalesce(F.sum(F.col("_gmv") * F.col("_matches")), F.lit(0)).alias("gmv"),
        F.coalesce(F.sum("_matches"), F.lit(0)).alias("rows"),
    )
    fact_totals = facts.agg(F.coalesce(F.sum("gmv"), F.lit(0)).alias("gmv"), F.count(F.lit(1)).alias("rows"))

    def check(name: str, expected: DataFrame, actual: DataFrame, expected_col: str = "v", actual_col: str = "v") -> DataFrame:
        e = expected.select(F.col(expected_col).cast("decimal(38,2)").alias("expected"), F.lit(None).cast("decimal(38,2)").alias("actual"))
        a = actual.select(F.lit(None).cast("decimal(38,2)").alias("expected"), F.col(actual_col).cast("decimal(38,2)").alias("actual"))
        both = e.unionByName(a).agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
        return both.select(
            F.lit(name).alias("check_name"), "expected", "actual", (F.col("expected") == F.col("actual")).alias("ok")
        )

    checks = [
        check("gmv_lines_joined", line_total, lines_joined),
        check("gmv_orders_joined", line_total, orders_joined, actual_col="gmv"),
        check("gmv_facts", line_total, fact_totals, actual_col="gmv"),
        check("orders_joined", order_rows, orders_joined, actual_col="rows"),
        check("orders_facts", order_rows, fact_totals, actual_col="rows"),
    ]
    return reduce(DataFrame.unionByName, checks)


RECONCILE_TOTALS_SQL = """
WITH lt AS (SELECT CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS v FROM order_lines),
orows AS (SELECT CAST(count(*) AS DECIMAL(38,2)) AS v FROM shop_orders),
lj AS (
  SELECT CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(38,2)) AS v
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id JOIN shoppers c ON o.customer_id = c.customer_id
  JOIN products p ON l.product_id = p.product_id
), og AS (SELECT order_id, sum(quantity * unit_price) AS g FROM order_lines GROUP BY 1),
oj AS (
  SELECT CAST(coalesce(sum(og.g), 0) AS DECIMAL(38,2)) AS gmv, CAST(count(*) AS DECIMAL(38,2)) AS n
  FROM shop_orders o JOIN shoppers c ON o.customer_id = c.customer_id LEFT JOIN og ON o.order_id = og.order_id
), f AS (
  SELECT CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS gmv,
         CAST((SELECT count(DISTINCT order_id) FROM shop_orders) AS DECIMAL(38,2)) AS n
  FROM order_lines WHERE order_id IN (SELECT order_id FROM shop_orders)
)
SELECT 'gmv_lines_joined' AS check_name, lt.v AS expected, lj.v AS actual, lt.v = lj.v AS ok FROM lt, lj
UNION ALL SELECT 'gmv_orders_joined', lt.v, oj.gmv, lt.v = oj.gmv FROM lt, oj
UNION ALL SELECT 'gmv_facts', lt.v, f.gmv, lt.v = f.gmv FROM lt, f
UNION ALL SELECT 'orders_joined', orows.v, oj.n, orows.v = oj.n FROM orows, oj
UNION ALL SELECT 'orders_facts', orows.v, f.n, orows.v = f.n FROM orows, f
"""
