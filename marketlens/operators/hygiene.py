"""Data-hygiene reports: repeats, orphan keys, odd spellings and impossible values.

Lookups against another table are written as joins of pre-aggregated keys: the
referring side is first reduced to one row per key with its row count, so a hot
key (a bulk-buying customer, a dominant seller) is one row by the time it is
shuffled to the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import (
    CANONICAL_CARRIERS,
    CANONICAL_CATEGORIES,
    CANONICAL_DELIVERY_STATUSES,
    CANONICAL_ORDER_STATUSES,
    count_where,
    is_bucket_late,
    is_completed,
    is_late_by_date,
    promise_days,
    rounded_ratio,
)
from marketlens.sources.tables import Tables


def _repeat_profile(name: str, df: DataFrame) -> DataFrame:
    """rows, distinct rows and repeated first-column keys of one table (NULLs compare equal)."""
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(key).agg(F.sum("copies").alias("key_rows"))
    rows = per_row.agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    keys = per_key.agg(count_where(F.col("key_rows") > 1).alias("repeated_keys"))
    return (
        rows.unionByName(keys, allowMissingColumns=True)
        .agg(F.max("rows").alias("rows"), F.max("distinct_rows").alias("distinct_rows"), F.max("repeated_keys").alias("repeated_keys"))
        .select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
            (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias("repeated_rows"),
            F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
        )
    )


def duplicate_rows_report(tables: Tables) -> DataFrame:
    """Exactly repeated rows and repeated first-column keys in each table."""
    names = ("shoppers", "products", "shop_orders", "order_lines", "shipments", "shipment_updates")
    return reduce(DataFrame.unionByName, [_repeat_profile(n, getattr(tables, n)) for n in names])


DUPLICATE_ROWS_REPORT_SQL = """
WITH t AS (
  SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS distinct_rows,
         (SELECT count(*) FROM (SELECT customer_id FROM shoppers GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
  UNION ALL
  SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
         (SELECT count(*) FROM (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
         (SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
         (SELECT count(*) FROM (SELECT order_id FROM order_lines GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'shipments', (SELECT count(*) FROM shipments), (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)),
         (SELECT count(*) FROM (SELECT order_id FROM shipments GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'shipment_updates', (SELECT count(*) FROM shipment_updates),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shipment_updates)),
         (SELECT count(*) FROM (SELECT update_id FROM shipment_updates GROUP BY 1 HAVING count(*) > 1))
)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows, repeated_keys FROM t
"""


def _orphans(relationship: str, referring: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    refs = referring.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = target.select(F.col(target_column).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = refs.join(keys, "_k", "left")
    missing = F.col("_hit").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_checked"),
        F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        count_where(missing).alias("orphan_keys"),
    ).select(F.lit(relationship).alias("relationship"), "rows_checked", "orphan_rows", "orphan_keys")


def orphan_keys_report(tables: Tables) -> DataFrame:
    """References to keys that do not exist, per relationship, plus orders without any line."""
    parts = [
        _orphans("shop_orders.customer_id", tables.shop_orders, "customer_id", tables.shoppers, "customer_id"),
        _orphans("order_lines.order_id", tables.order_lines, "order_id", tables.shop_orders, "order_id"),
        _orphans("shipments.order_id", tables.shipments, "order_id", tables.shop_orders, "order_id"),
        _orphans("shipment_updates.order_id", tables.shipment_updates, "order_id", tables.shop_orders, "order_id"),
        _orphans("order_lines.product_id", tables.order_lines, "product_id", tables.products, "product_id"),
    ]
    orders = tables.shop_orders.select("order_id").distinct()
    lined = tables.order_lines.select("order_id").distinct().withColumn("_hit", F.lit(True))
    no_lines = (
        orders.join(lined, "order_id", "left")
        .agg(F.count(F.lit(1)).alias("rows_checked"), count_where(F.col("_hit").isNull()).alias("orphan_rows"))
        .select(
            F.lit("shop_orders.no_lines").alias("relationship"),
            F.col("rows_checked").cast("long"),
            F.col("orphan_rows").cast("long"),
            F.col("orphan_rows").cast("long").alias("orphan_keys"),
        )
    )
    return reduce(DataFrame.unionByName, parts + [no_lines])


ORPHAN_KEYS_REPORT_SQL = """
SELECT 'shop_orders.customer_id' AS relationship, count(*) AS rows_checked,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)) AS orphan_rows,
       count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)) AS orphan_keys
FROM shop_orders WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'order_lines.order_id', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)),
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
FROM order_lines WHERE order_id IS NOT NULL
UNION ALL
SELECT 'shipments.order_id', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)),
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
FROM shipments WHERE order_id IS NOT NULL
UNION ALL
SELECT 'shipment_updates.order_id', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)),
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
FROM shipment_updates WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_lines.product_id', count(*),
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)),
       count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products))
FROM order_lines WHERE product_id IS NOT NULL
UNION ALL
SELECT 'shop_orders.no_lines', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_lines)),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_lines))
FROM (SELECT DISTINCT order_id FROM shop_orders)
"""


# Surrounding white space: spaces, tabs, line breaks and form feeds.
SURROUNDING_SPACE = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"


def normalized(col: F.Column) -> F.Column:
    """A coded value compared ignoring case and surrounding white space."""
    return F.lower(F.regexp_replace(col, SURROUNDING_SPACE, ""))


def _fixed_domain_misspellings(column_name: str, df: DataFrame, column: str, canonical: tuple[str, ...]) -> DataFrame:
    lookup = F.create_map(*[item for value in canonical for item in (F.lit(value.lower()), F.lit(value))])
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(~F.coalesce(F.col("value").isin(*canonical), F.lit(False))).select(
        F.lit(column_name).alias("column_name"),
        "value",
        F.col("rows").cast("long"),
        F.element_at(lookup, normalized(F.col("value"))).alias("canonical"),
    )


def nonstandard_values_report(tables: Tables) -> DataFrame:
    """Stored spellings of coded columns that differ from the canonical values, with the value meant.

    Home cities have no fixed list: their canonical names are the destination
    cities of the shipment table, which carries canonical spellings.
    """
    fixed = [
        _fixed_domain_misspellings("shop_orders.status", tables.shop_orders, "status", CANONICAL_ORDER_STATUSES),
        _fixed_domain_misspellings("shipments.delivery_status", tables.shipments, "delivery_status", CANONICAL_DELIVERY_STATUSES),
        _fixed_domain_misspellings("shipments.carrier", tables.shipments, "carrier", CANONICAL_CARRIERS),
        _fixed_domain_misspellings("products.category", tables.products, "category", CANONICAL_CATEGORIES),
    ]
    canonical_cities = (
        tables.shipments.where(F.col("ship_to_city").isNotNull())
        .select(F.col("ship_to_city").alias("canonical"))
        .distinct()
        .withColumn("_key", normalized(F.col("canonical")))
    )
    city_counts = tables.shoppers.groupBy(F.col("city").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    exact = canonical_cities.select(F.col("canonical").alias("value"), F.lit(True).alias("_exact"))
    cities = (
        city_counts.join(exact, "value", "left")
        .where(F.col("_exact").isNull())
        .withColumn("_key", normalized(F.col("value")))
        .join(canonical_cities, "_key", "left")
        .select(F.lit("shoppers.city").alias("column_name"), "value", F.col("rows").cast("long"), "canonical")
    )
    return reduce(DataFrame.unionByName, fixed + [cities])


NONSTANDARD_VALUES_REPORT_SQL = """
WITH canon(column_name, canonical) AS (
  SELECT 'shop_orders.status', unnest(['Delivered', 'Cancelled', 'Shipped', 'Returned'])
  UNION ALL SELECT 'shipments.delivery_status', unnest(['OnTime', 'Late_1_2d', 'Late_3_5d', 'Late_5p', 'InTransit', 'Lost'])
  UNION ALL SELECT 'shipments.carrier', unnest(['InHouse', 'Parcelwing', 'Routelane', 'Boxhop'])
  UNION ALL SELECT 'products.category', unnest(['Electronics', 'Home & Kitchen', 'Fashion', 'Grocery', 'Books', 'Beauty', 'Toys'])
  UNION ALL SELECT DISTINCT 'shoppers.city', ship_to_city FROM shipments WHERE ship_to_city IS NOT NULL
), stored AS (
  SELECT 'shop_orders.status' AS column_name, status AS value, count(*) AS rows FROM shop_orders GROUP BY 2
  UNION ALL SELECT 'shipments.delivery_status', delivery_status, count(*) FROM shipments GROUP BY 2
  UNION ALL SELECT 'shipments.carrier', carrier, count(*) FROM shipments GROUP BY 2
  UNION ALL SELECT 'products.category', category, count(*) FROM products GROUP BY 2
  UNION ALL SELECT 'shoppers.city', city, count(*) FROM shoppers GROUP BY 2
)
SELECT s.column_name, s.value, s.rows, c.canonical
FROM stored s
LEFT JOIN canon c ON c.column_name = s.column_name AND lower(regexp_replace(c.canonical, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g')) = lower(regexp_replace(s.value, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g'))
WHERE s.value IS NULL OR s.value NOT IN (SELECT canonical FROM canon c2 WHERE c2.column_name = s.column_name)
"""


def shipment_fanout_orders(shipments: DataFrame) -> DataFrame:
    """Orders with two or more shipment rows, with their carriers and completed rows."""
    return (
        shipments.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("shipment_rows"),
            F.array_join(F.array_sort(F.collect_set("carrier")), ",").alias("carriers"),
            count_where(is_completed()).alias("completed_rows"),
        )
        .where(F.col("shipment_rows") >= 2)
    )


SHIPMENT_FANOUT_ORDERS_SQL = """
SELECT order_id, count(*) AS shipment_rows, array_to_string(list_sort(list_distinct(list(carrier))), ',') AS carriers,
       count(*) FILTER (WHERE delivered_at IS NOT NULL) AS completed_rows
FROM shipments GROUP BY order_id HAVING count(*) >= 2
"""


def delivery_time_anomalies(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Shipment rows whose delivery time contradicts their status or precedes their order."""
    latest_order_time = shop_orders.groupBy("order_id").agg(F.max("created_at").alias("_latest_created"))
    status = F.col("delivery_status")
    delivered = F.col("delivered_at")
    problems = F.concat_ws(
        ",",
        F.when(delivered.isNotNull() & status.isin("InTransit", "Lost"), F.lit("time_without_completion")),
        F.when(delivered.isNull() & ((status == "OnTime") | status.startswith("Late")), F.lit("completion_without_time")),
        F.when(delivered < F.col("_latest_created"), F.lit("before_order")),
        F.when(~status.isin(*CANONICAL_DELIVERY_STATUSES), F.lit("unlisted_status")),
    )
    return (
        shipments.join(latest_order_time, "order_id", "left")
        .select("order_id", "delivery_status", "delivered_at", problems.alias("problems"))
        .where(F.col("problems") != "")
    )


DELIVERY_TIME_ANOMALIES_SQL = """
WITH o AS (SELECT order_id, max(created_at) AS latest_created FROM shop_orders GROUP BY order_id),
p AS (
  SELECT s.order_id, s.delivery_status, s.delivered_at,
         concat_ws(',',
           CASE WHEN s.delivered_at IS NOT NULL AND s.delivery_status IN ('InTransit', 'Lost') THEN 'time_without_completion' END,
           CASE WHEN s.delivered_at IS NULL AND (s.delivery_status = 'OnTime' OR starts_with(s.delivery_status, 'Late'))
                THEN 'completion_without_time' END,
           CASE WHEN s.delivered_at < o.latest_created THEN 'before_order' END,
           CASE WHEN s.delivery_status NOT IN ('OnTime', 'Late_1_2d', 'Late_3_5d', 'Late_5p', 'InTransit', 'Lost')
                THEN 'unlisted_status' END) AS problems
  FROM shipments s LEFT JOIN o ON s.order_id = o.order_id
)
SELECT * FROM p WHERE problems <> ''
"""


def promise_rule_violations(shop_orders: DataFrame) -> DataFrame:
    """Orders whose promise breaks the rule: 2 days when fast-eligible, otherwise 3 to 5 days."""
    days = F.col("promise_days")
    fast = F.col("is_fast_delivery_eligible") == 1
    broken = F.col("promised_delivery_date").isNull() | (fast & (days != 2)) | (~fast & ~days.isin(3, 4, 5))
    return (
        shop_orders.distinct()
        .withColumn("promise_days", promise_days())
        .where(broken)
        .select("order_id", "is_fast_delivery_eligible", "promise_days")
    )


PROMISE_RULE_VIOLATIONS_SQL = """
SELECT order_id, is_fast_delivery_eligible, promise_days
FROM (SELECT DISTINCT *, CAST(promised_delivery_date - CAST(created_at AS DATE) AS INTEGER) AS promise_days FROM shop_orders)
WHERE promised_delivery_date IS NULL
   OR (is_fast_delivery_eligible = 1 AND promise_days <> 2)
   OR (is_fast_delivery_eligible <> 1 AND promise_days NOT IN (3, 4, 5))
"""


def city_mismatch_orders(shop_orders: DataFrame, shoppers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Orders shipped to a city other than the buyer's home city, counted per (home, destination) pair."""
    orders = shop_orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id").distinct()
    homes = shoppers.select("customer_id", F.col("city").alias("home_city")).distinct()
    destinations = shipments.select("order_id", "ship_to_city").distinct()
    differs = F.col("home_city").isNull() | (normalized(F.col("home_city")) != normalized(F.col("ship_to_city")))
    triples = (
        orders.join(destinations, "order_id")
        .join(homes, "customer_id")
        .where(differs)
        .select("order_id", "home_city", "ship_to_city")
        .distinct()
    )
    return triples.groupBy("home_city", "ship_to_city").agg(F.count(F.lit(1)).alias("orders"))


CITY_MISMATCH_ORDERS_SQL = """
SELECT home_city, ship_to_city, count(DISTINCT order_id) AS orders
FROM (
  SELECT DISTINCT o.order_id, c.city AS home_city, s.ship_to_city
  FROM shop_orders o JOIN shoppers c ON o.customer_id = c.customer_id JOIN shipments s ON o.order_id = s.order_id
  WHERE c.city IS NULL OR lower(regexp_replace(c.city, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g'))
     <> lower(regexp_replace(s.ship_to_city, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g'))
)
GROUP BY home_city, ship_to_city
"""


def line_value_anomalies(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with impossible or missing values, counted by problem (a line may count twice)."""
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    fee = F.col("platform_fee_pct")
    counts = order_lines.join(known, "product_id", "left").agg(
        count_where(F.col("quantity") <= 0).alias("non_positive_quantity"),
        count_where(F.col("unit_price").isNull()).alias("null_price"),
        count_where(fee.isNull()).alias("null_fee"),
        count_where((fee < 0) | (fee > 0.5)).alias("fee_out_of_range"),
        count_where(F.col("_known").isNull()).alias("unknown_product"),
    )
    problems = ["non_positive_quantity", "null_price", "null_fee", "fee_out_of_range", "unknown_product"]
    return counts.unpivot([], problems, "problem", "rows").select("problem", F.col("rows").cast("long"))


LINE_VALUE_ANOMALIES_SQL = """
WITH l AS (
  SELECT l.*, p.product_id IS NULL AS unknown
  FROM order_lines l LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON l.product_id = p.product_id
)
SELECT 'non_positive_quantity' AS problem, count(*) FILTER (WHERE quantity <= 0) AS rows FROM l
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE unit_price IS NULL) FROM l
UNION ALL SELECT 'null_fee', count(*) FILTER (WHERE platform_fee_pct IS NULL) FROM l
UNION ALL SELECT 'fee_out_of_range', count(*) FILTER (WHERE platform_fee_pct < 0 OR platform_fee_pct > 0.5) FROM l
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE unknown) FROM l
"""


def basket_size_distribution(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """How many orders carry each number of lines, and the units they hold (0 lines included)."""
    baskets = order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"))
    orders = shop_orders.select("order_id").distinct()
    per_order = orders.join(baskets, "order_id", "left").select(
        F.coalesce("_lines", F.lit(0)).cast("long").alias("line_count"), F.coalesce("_units", F.lit(0)).alias("_units")
    )
    return (
        per_order.groupBy("line_count")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_units").cast("long").alias("units"))
        .orderBy("line_count")
    )


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH b AS (SELECT order_id, count(*) AS lines, sum(quantity) AS units FROM order_lines GROUP BY order_id),
o AS (SELECT DISTINCT order_id FROM shop_orders)
SELECT coalesce(b.lines, 0) AS line_count, count(*) AS orders, CAST(sum(coalesce(b.units, 0)) AS BIGINT) AS units
FROM o LEFT JOIN b ON o.order_id = b.order_id
GROUP BY 1
"""


def promise_tier_delay_rates(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Late rates by promised days and fast flag, under the status bucket and under the date rule."""
    orders = shop_orders.select("order_id", "created_at", "promised_delivery_date", "is_fast_delivery_eligible").distinct()
    completed = shipments.where(is_completed()).select("order_id", "delivery_status", "delivered_at")
    rows = completed.join(orders, "order_id")
    grouped = rows.groupBy(promise_days().alias("promise_days"), F.col("is_fast_delivery_eligible").alias("fast")).agg(
        F.count(F.lit(1)).alias("completed"),
        count_where(is_bucket_late()).alias("late_bucket"),
        count_where(is_late_by_date()).alias("late_formula"),
    )
    return grouped.select(
        "promise_days",
        "fast",
        "completed",
        "late_bucket",
        "late_formula",
        rounded_ratio(F.col("late_bucket"), F.col("completed"), 4).alias("late_bucket_rate"),
        rounded_ratio(F.col("late_formula"), F.col("completed"), 4).alias("late_formula_rate"),
    )


PROMISE_TIER_DELAY_RATES_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at, promised_delivery_date, is_fast_delivery_eligible FROM shop_orders),
r AS (
  SELECT CAST(o.promised_delivery_date - CAST(o.created_at AS DATE) AS INTEGER) AS promise_days,
         o.is_fast_delivery_eligible AS fast, s.delivery_status, s.delivered_at, o.promised_delivery_date
  FROM shipments s JOIN o ON s.order_id = o.order_id WHERE s.delivered_at IS NOT NULL
), g AS (
  SELECT promise_days, fast, count(*) AS completed,
         count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) AS late_bucket,
         count(*) FILTER (WHERE CAST(delivered_at AS DATE) > promised_delivery_date) AS late_formula
  FROM r GROUP BY ALL
)
SELECT promise_days, fast, completed, late_bucket, late_formula,
       ((20000 * late_bucket + completed) // (2 * completed))::DOUBLE / 10000 AS late_bucket_rate,
       ((20000 * late_formula + completed) // (2 * completed))::DOUBLE / 10000 AS late_formula_rate
FROM g
"""
