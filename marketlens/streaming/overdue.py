"""Alerts for orders that were not delivered by their promised day, from the order stream and the shipment feed.

An order's alert depends on rows that may arrive in any order and at any time:
the order itself, its deliveries, and the newest event of the whole feed, which
tells how far time has moved on. Each micro-batch is therefore folded to one
row per order and kept. Folds use only minimum, maximum and "any", so they can
be merged in any order: late, repeated and replayed rows need no special care,
and no stream state grows with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import paths
from marketlens.streaming.feeds import run_stream, table_stream

#: What is known of one order: from its own row, from its shipment events, or from both.
ORDER_FOLDS = (
    "order_id bigint, customer_id bigint, promised_delivery_date date, is_cancelled boolean, "
    "first_delivered_at timestamp_ntz, newest_event_at timestamp_ntz"
)


def order_events(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Order rows and shipment events in one shape, that of :data:`ORDER_FOLDS`."""
    cancelled = F.coalesce(F.col("status").rlike(r"(?i)^\s*cancelled\s*$"), F.lit(False))
    placed = orders.select("order_id", "customer_id", "promised_delivery_date", cancelled.alias("is_cancelled"))
    moved = updates.select("order_id", F.col("delivered_at").alias("first_delivered_at"), F.col("updated_at").alias("newest_event_at"))
    return placed.unionByName(moved, allowMissingColumns=True)


def fold_orders(events: DataFrame) -> DataFrame:
    """One row per order. Folding rows that were folded before gives the same result as folding all at once."""
    return events.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("promised_delivery_date").alias("promised_delivery_date"),
        F.max("is_cancelled").alias("is_cancelled"),
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.max("newest_event_at").alias("newest_event_at"),
    )


def overdue_orders(folds: DataFrame, shipments: DataFrame) -> DataFrame:
    """Orders promised before the day of the feed's newest event and not delivered by the promised day.

    A delivery in the snapshot ``shipments`` counts like one in the feed. An
    order delivered later keeps its alert; one without any shipment has an alert
    as well. Cancelled orders and orders without a promise have none. Without
    any event in the feed no day has passed, and there are no alerts.
    """
    today = folds.agg(F.to_date(F.max("newest_event_at"))).scalar()
    shipped = shipments.where(F.col("delivered_at").isNotNull()).select("order_id", F.col("delivered_at").alias("first_delivered_at"))
    known = fold_orders(folds.unionByName(shipped, allowMissingColumns=True))
    in_time = F.coalesce(F.to_date("first_delivered_at") <= F.col("promised_delivery_date"), F.lit(False))
    late = (F.col("promised_delivery_date") < today) & ~F.col("is_cancelled") & ~in_time
    return known.where(late).select("order_id", "customer_id", "promised_delivery_date")


def stream_overdue_parcels(
    spark: SparkSession, tables_dir: str, shipments: DataFrame, output_root: str, available_now: bool = True
) -> DataFrame:
    """Follow orders and shipment events as they arrive and return the alerts as of the last micro-batch.

    A micro-batch has its own folder. If the job stops while it writes, the
    batch runs again from the checkpoint and replaces the folder, so no alert is
    lost or doubled. An alert is withdrawn if an event that says the parcel came
    in time arrives after it.
    """
    folder = f"{output_root}/orders"

    def keep(batch: DataFrame, batch_id: int) -> None:
        fold_orders(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    events = order_events(table_stream(spark, tables_dir, "shop_orders"), table_stream(spark, tables_dir, "shipment_updates"))
    run_stream(events.writeStream.foreachBatch(keep), f"{output_root}/_checkpoint", available_now)
    if paths.exists(spark, folder):
        folds = spark.read.schema(ORDER_FOLDS).parquet(folder).drop("batch")
    else:
        folds = spark.createDataFrame([], ORDER_FOLDS)
    return overdue_orders(folds, shipments)


STREAM_OVERDUE_PARCELS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, promised_delivery_date FROM shop_orders
  WHERE status IS NULL OR NOT regexp_full_match(lower(status), '\\s*cancelled\\s*')
), d AS (
  SELECT order_id, delivered_at FROM shipments UNION ALL SELECT order_id, delivered_at FROM shipment_updates
)
SELECT order_id, customer_id, promised_delivery_date FROM o
WHERE promised_delivery_date < (SELECT CAST(max(updated_at) AS DATE) FROM shipment_updates)
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.order_id = o.order_id AND CAST(d.delivered_at AS DATE) <= o.promised_delivery_date)
"""
