"""Ingest the raw extracts: declared schemas, exact repeats dropped, invalid rows quarantined.

Each table is read with its declared schema, de-duplicated on all columns
(except order lines, where two identical lines are a genuine pair), flagged
with the reasons a row is unusable, and written twice: the loaded rows as a
typed table and the quarantined rows, with table name and reasons, as JSON
records. Outputs are overwritten, so a rerun replaces rather than appends.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import TABLE_NAMES, read_table

# Tables whose exact repeats are kept: an order may carry the same line twice.
KEEPS_REPEATS = frozenset({"order_lines"})


def invalid_reasons(name: str) -> list[tuple[str, Column]]:
    """The rules that make a kept row unusable, per table, as (reason, predicate)."""
    if name == "shop_orders":
        return [
            ("null_customer_id", F.col("customer_id").isNull()),
            ("null_status", F.col("status").isNull()),
            ("null_promised_delivery_date", F.col("promised_delivery_date").isNull()),
        ]
    if name == "order_lines":
        return [
            ("non_positive_quantity", F.col("quantity") <= 0),
            ("null_unit_price", F.col("unit_price").isNull()),
            ("null_platform_fee_pct", F.col("platform_fee_pct").isNull()),
        ]
    if name == "shipments":
        status = F.col("delivery_status")
        return [
            (
                "completion_without_time",
                F.col("delivered_at").isNull() & ((status == "OnTime") | status.startswith("Late")),
            )
        ]
    return []


def flag_rows(name: str, raw: DataFrame) -> DataFrame:
    """Kept rows of one table with ``_reasons``: comma-joined rule names, '' for a valid row."""
    kept = raw if name in KEEPS_REPEATS else raw.distinct()
    rules = invalid_reasons(name)
    reasons = F.concat_ws(",", *[F.when(rule, F.lit(reason)) for reason, rule in rules]) if rules else F.lit("")
    return kept.withColumn("_reasons", reasons)


def ingest_raw_tables(spark: SparkSession, source_dir: str, target_dir: str, source_format: str = "parquet") -> DataFrame:
    """Load, de-duplicate and validate every table; return counts per table read from the written outputs.

    ``source_format`` is ``parquet`` or ``csv`` (header CSV extracts named ``<table>.csv``).
    """
    reports = []
    for name in TABLE_NAMES:
        raw = read_table(spark, source_dir, name, source_format)
        flagged = flag_rows(name, raw).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table_path = f"{target_dir}/tables/{name}"
            quarantine_path = f"{target_dir}/quarantine/{name}"
            flagged.where(F.col("_reasons") == "").drop("_reasons").write.mode("overwrite").parquet(table_path)
            data_columns = [c for c in flagged.columns if c != "_reasons"]
            flagged.where(F.col("_reasons") != "").select(
                F.lit(name).alias("table_name"),
                F.col("_reasons").alias("reasons"),
                F.to_json(F.struct(*data_columns)).alias("row"),
            ).write.mode("overwrite").parquet(quarantine_path)
        finally:
            flagged.unpersist()
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        loaded = spark.read.parquet(table_path).agg(F.count(F.lit(1)).alias("rows_loaded"))
        quarantined = spark.read.parquet(quarantine_path).agg(F.count(F.lit(1)).alias("rows_quarantined"))
        counts = (
            read.unionByName(loaded, allowMissingColumns=True)
            .unionByName(quarantined, allowMissingColumns=True)
            .agg(*[F.max(c).alias(c) for c in ("rows_read", "rows_loaded", "rows_quarantined")])
        )
        reports.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.col("rows_read").cast("long"),
                (F.col("rows_read") - F.col("rows_loaded") - F.col("rows_quarantined")).cast("long").alias("rows_duplicate"),
                F.col("rows_quarantined").cast("long"),
                F.col("rows_loaded").cast("long"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


INGEST_RAW_TABLES_SQL = """
WITH counts AS (
  SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS rows_read,
         (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS rows_duplicate,
         0 AS rows_quarantined
  UNION ALL
  SELECT 'products', (SELECT count(*) FROM products),
         (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)), 0
  UNION ALL
  SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
         (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)
          WHERE customer_id IS NULL OR status IS NULL OR promised_delivery_date IS NULL)
  UNION ALL
  SELECT 'order_lines', (SELECT count(*) FROM order_lines), 0,
         (SELECT count(*) FROM order_lines WHERE quantity <= 0 OR unit_price IS NULL OR platform_fee_pct IS NULL)
  UNION ALL
  SELECT 'shipments', (SELECT count(*) FROM shipments),
         (SELECT count(*) FROM shipments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)
          WHERE delivered_at IS NULL AND (delivery_status = 'OnTime' OR starts_with(delivery_status, 'Late')))
  UNION ALL
  SELECT 'shipment_updates', (SELECT count(*) FROM shipment_updates),
         (SELECT count(*) FROM shipment_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipment_updates)), 0
)
SELECT table_name, rows_read, rows_duplicate, rows_quarantined, rows_read - rows_duplicate - rows_quarantined AS rows_loaded
FROM counts
"""
