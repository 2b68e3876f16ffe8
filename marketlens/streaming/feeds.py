"""Structured Streaming jobs over the shipment change feed, the order stream and the order-line stream.

Every job reads its source folder as a file stream with the table's declared
schema, keeps its progress in a checkpoint folder and writes to a sink folder
under the output root it is given. Run with ``available_now=True`` a job drains
what has arrived and stops; rerun on the same checkpoint it resumes where it
stopped, reprocessing nothing already committed.

Late events are never dropped: the deduplication and aggregation state has no
watermark, because every event counts, however late it arrives. The
state is keyed and partitioned across the shuffle partitions; on a cluster run
these jobs with the RocksDB state store so state spills to local disk and is
checkpointed incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions import OUTCOME_STATUSES, count_where, is_bucket_late, line_gmv
from marketlens.plans import paths
from marketlens.plans.shipment_merge import winning_updates
from marketlens.sources.schemas import TABLE_SCHEMAS

# Orders per partition of the shipment state table. Order ids ascend with order
# time and feed events concentrate on recent orders, so a micro-batch touches a
# few id ranges and rewrites only those partitions.
STATE_RANGE = 1_000_000

# Files of one micro-batch. Large tables have thousands, and each batch has a fixed cost.
FILES_PER_TRIGGER = 200


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A file stream of one table's Parquet files in ``tables_dir``, with its declared schema.

    Whatever is named ``<table>*.parquet`` belongs to the table, a single file as
    well as a folder of part files, so new extracts such as
    ``shipment_updates-0002.parquet`` are picked up as they land.
    """
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")
    )


def run_stream(writer, checkpoint: str, available_now: bool) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _read_sink(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The sink's rows with their declared schema; empty when no micro-batch has written yet."""
    if not paths.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def dedupe_updates(updates: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Each event of the feed once, by update_id (redeliveries are identical rows).

    Without ``max_lateness`` every update_id ever seen stays in the state, so an
    event is dropped as a repeat however late its copy arrives. With a bound such
    as ``"7 days"``, the state keeps ids only for that long past the event-time
    watermark: state stays bounded, and a copy arriving later than the bound
    behind the newest event is no longer recognised.
    """
    if max_lateness is None:
        return updates.dropDuplicates(["update_id"])
    # Watermarks need a zone-aware timestamp; the zone-free event time maps onto one monotonically.
    timed = updates.withColumn("_event_time", F.col("updated_at").cast("timestamp"))
    return timed.withWatermark("_event_time", max_lateness).dropDuplicatesWithinWatermark(["update_id"]).drop("_event_time")


def stream_dedupe_updates(
    spark: SparkSession, tables_dir: str, output_root: str, available_now: bool = True, max_lateness: str | None = None
) -> DataFrame:
    """Pass every shipment event on exactly once, into an append-only Parquet sink."""
    sink = f"{output_root}/data"
    events = dedupe_updates(table_stream(spark, tables_dir, "shipment_updates"), max_lateness)
    writer = events.writeStream.format("parquet").option("path", sink).outputMode("append")
    run_stream(writer, f"{output_root}/_checkpoint", available_now)
    return _read_sink(spark, sink, TABLE_SCHEMAS["shipment_updates"])


def _merge_state(spark: SparkSession, table: str, staging_root: str):
    """foreachBatch body: upsert the batch's latest event per order into the state table.

    The table is partitioned by order_id range; only the ranges the batch touches
    are read and rewritten (dynamic partition overwrite from a staged copy). The
    merge keeps, per order, the event with the greatest (updated_at, update_id),
    so a late event older than the stored state never overwrites it.

    A stop while the table is being overwritten may leave it without some ranges,
    but their staged copy is complete by then. The batch is run again after a
    stop, finds that copy and writes it, instead of merging into a partial table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        staging = f"{staging_root}/batch={batch_id}"
        if paths.exists(spark, f"{staging}/_SUCCESS"):
            swap(staging)
            return
        latest = winning_updates(batch).withColumn("bucket", F.floor(F.col("order_id") / F.lit(STATE_RANGE)).cast("long"))
        buckets = [row["bucket"] for row in latest.select("bucket").distinct().collect()]
        if not buckets:
            return
        columns = ["order_id", "carrier", "ship_to_city", "delivery_status", "delivered_at", "updated_at", "update_id", "bucket"]
        candidates = latest.select(*columns)
        if paths.exists(spark, table):
            stored = spark.read.parquet(table).where(F.col("bucket").isin(buckets)).select(*columns)
            candidates = candidates.unionByName(stored)
        merged = candidates.groupBy("bucket", "order_id").agg(
            F.max(F.struct("updated_at", "update_id", "carrier", "ship_to_city", "delivery_status", "delivered_at")).alias("_s")
        ).select("bucket", "order_id", "_s.*")
        merged.write.mode("overwrite").partitionBy("bucket").parquet(staging)
        swap(staging)
        paths.delete_own(spark, staging)

    def swap(staging: str) -> None:
        staged = spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        staged.partitionBy("bucket").parquet(table)

    return merge


def stream_shipment_state(spark: SparkSession, tables_dir: str, output_root: str, available_now: bool = True) -> DataFrame:
    """Keep the current state of every shipment in the feed in an upserted table."""
    table = f"{output_root}/state"
    writer = table_stream(spark, tables_dir, "shipment_updates").writeStream.foreachBatch(
        _merge_state(spark, table, f"{output_root}/_staging")
    )
    run_stream(writer, f"{output_root}/_checkpoint", available_now)
    return _read_sink(
        spark,
        table,
        "order_id bigint, carrier string, ship_to_city string, delivery_status string, delivered_at timestamp_ntz, "
        "updated_at timestamp_ntz, update_id bigint, bucket bigint",
    ).select("order_id", "carrier", "ship_to_city", "delivery_status", "delivered_at", "updated_at")


def _completions(events: DataFrame) -> DataFrame:
    return dedupe_updates(events).where(F.col("delivery_status").isin(*OUTCOME_STATUSES))


def _hour(name: str) -> Column:
    """The start of a zone-free timestamp's hour. ``date_trunc`` would shift hours that a session time zone skips."""
    into = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(name), F.extract(F.lit("SECOND"), name))
    return F.col(name) - into


def hourly_delivery_counts(events: DataFrame) -> DataFrame:
    """Completed deliveries and late ones per carrier and hour of the event time."""
    return (
        _completions(events)
        .groupBy(_hour("updated_at").alias("window_start"), "carrier")
        .agg(F.count(F.lit(1)).alias("completions"), count_where(is_bucket_late()).alias("late"))
    )


def stream_hourly_delivery_counts(spark: SparkSession, tables_dir: str, output_root: str, available_now: bool = True) -> DataFrame:
    sink = f"{output_root}/result"
    writer = hourly_delivery_counts(table_stream(spark, tables_dir, "shipment_updates")).writeStream.outputMode(
        "complete"
    ).foreachBatch(_overwrite_each_batch(sink))
    run_stream(writer, f"{output_root}/_checkpoint", available_now)
    return _read_sink(spark, sink, "window_start timestamp_ntz, carrier string, completions bigint, late bigint")


def daily_lane_alerts(events: DataFrame, min_completions: int = 20, min_late_share: float = 0.5) -> DataFrame:
    """Daily late share per carrier-city lane, with an alert for lanes late at least half the time."""
    counts = (
        _completions(events)
        .groupBy(F.to_date("updated_at").alias("day"), "carrier", "ship_to_city")
        .agg(F.count(F.lit(1)).alias("completions"), count_where(is_bucket_late()).alias("late"))
    )
    return counts.withColumn(
        "alert", (F.col("completions") >= min_completions) & (F.col("late") >= F.lit(min_late_share) * F.col("completions"))
    )


def stream_daily_lane_alerts(spark: SparkSession, tables_dir: str, output_root: str, available_now: bool = True) -> DataFrame:
    sink = f"{output_root}/result"
    writer = daily_lane_alerts(table_stream(spark, tables_dir, "shipment_updates")).writeStream.outputMode(
        "complete"
    ).foreachBatch(_overwrite_each_batch(sink))
    run_stream(writer, f"{output_root}/_checkpoint", available_now)
    return _read_sink(
        spark, sink, "day date, carrier string, ship_to_city string, completions bigint, late bigint, alert boolean"
    )


def category_gmv(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Running lines and GMV per catalogue category; unknown products fall in the NULL category."""
    return (
        lines.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_gmv()).cast("decimal(38,2)").alias("gmv"))
    )


def stream_category_gmv(
    spark: SparkSession, tables_dir: str, products: DataFrame, output_root: str, available_now: bool = True
) -> DataFrame:
    sink = f"{output_root}/result"
    writer = category_gmv(table_stream(spark, tables_dir, "order_lines"), products).writeStream.outputMode(
        "complete"
    ).foreachBatch(_overwrite_each_batch(sink))
    run_stream(writer, f"{output_root}/_checkpoint", available_now)
    return _read_sink(spark, sink, "category string, lines bigint, gmv decimal(38,2)")


def daily_orders(orders: DataFrame) -> DataFrame:
    """Orders (each order_id once) and cancellations per order day."""
    return (
        orders.dropDuplicates(["order_id"])
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), count_where(F.col("status") == "Cancelled").alias("cancelled"))
    )


def daily_buyers(orders: DataFrame) -> DataFrame:
    """Distinct buyers per order day, as a deduplication followed by a count."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .select(F.to_date("created_at").alias("day"), "customer_id")
        .dropDuplicates(["day", "customer_id"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )


def stream_order_intake(spark: SparkSession, tables_dir: str, output_root: str, available_now: bool = True) -> DataFrame:
    """Daily orders, buyers and cancellations from the order stream, repeats removed.

    A streaming query holds one aggregation, so orders and buyers run as two
    queries over the same stream and are joined once both have drained.
    """
    for name, build in (("orders", daily_orders), ("buyers", daily_buyers)):
        writer = build(table_stream(spark, tables_dir, "shop_orders")).writeStream.outputMode("complete").foreachBatch(
            _overwrite_each_batch(f"{output_root}/{name}")
        )
        run_stream(writer, f"{output_root}/_checkpoint_{name}", available_now)
    orders = _read_sink(spark, f"{output_root}/orders", "day date, orders bigint, cancelled bigint")
    buyers = _read_sink(spark, f"{output_root}/buyers", "day date, buyers bigint")
    return orders.join(buyers, "day", "left").select(
        "day", "orders", F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"), "cancelled"
    )


STREAM_DEDUPE_UPDATES_SQL = """
SELECT DISTINCT update_id, order_id, carrier, ship_to_city, delivery_status, delivered_at, updated_at FROM shipment_updates
"""

STREAM_SHIPMENT_STATE_SQL = """
SELECT order_id, carrier, ship_to_city, delivery_status, delivered_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) AS rn
  FROM shipment_updates) WHERE rn = 1
"""

STREAM_HOURLY_DELIVERY_COUNTS_SQL = """
SELECT date_trunc('hour', updated_at) AS window_start, carrier, count(*) AS completions,
       count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) AS late
FROM (SELECT DISTINCT * FROM shipment_updates)
WHERE delivery_status IN ('OnTime', 'Late_1_2d', 'Late_3_5d', 'Late_5p')
GROUP BY 1, 2
"""

STREAM_DAILY_LANE_ALERTS_SQL = """
SELECT CAST(updated_at AS DATE) AS day, carrier, ship_to_city, count(*) AS completions,
       count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) AS late,
       count(*) >= 20 AND count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) >= 0.5 * count(*) AS alert
FROM (SELECT DISTINCT * FROM shipment_updates)
WHERE delivery_status IN ('OnTime', 'Late_1_2d', 'Late_3_5d', 'Late_5p')
GROUP BY 1, 2, 3
"""

STREAM_CATEGORY_GMV_SQL = """
SELECT p.category, count(*) AS lines, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS gmv
FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY 1
"""

STREAM_ORDER_INTAKE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT CAST(created_at AS DATE) AS day, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
FROM o GROUP BY 1
"""
