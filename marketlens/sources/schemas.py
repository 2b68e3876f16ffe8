"""Declared schemas of the marketplace extracts and of the order fact table.

Every read declares its schema; nothing is inferred.
"""

from pyspark.sql import types as T

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("city", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("promised_delivery_date", T.DateType()),
    T.StructField("is_fast_delivery_eligible", T.IntegerType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("platform_fee_pct", T.DecimalType(5, 4)),
])

SHIPMENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("ship_to_city", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("delivery_status", T.StringType()),
])

SHIPMENT_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("ship_to_city", T.StringType()),
    T.StructField("delivery_status", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

ORDER_FACTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("month", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("gmv", T.DecimalType(20, 2)),
    T.StructField("is_delivered", T.IntegerType()),
    T.StructField("has_outcome", T.IntegerType()),
    T.StructField("is_delayed", T.IntegerType()),
    T.StructField("is_repeat_customer", T.IntegerType()),
])

LINE_FACTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("buyer_city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("has_outcome", T.IntegerType()),
    T.StructField("is_delayed", T.IntegerType()),
    T.StructField("gmv", T.DecimalType(38, 2)),
    T.StructField("platform_fee", T.DecimalType(38, 6)),
])

TABLE_SCHEMAS = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "shipments": SHIPMENTS,
    "shipment_updates": SHIPMENT_UPDATES,
}
