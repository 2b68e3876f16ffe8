"""Refresh everything the dashboard reads in one run, from the raw extracts to the published facts.

The steps are those of the single jobs: load and quarantine the extracts, merge
the shipment feed into the loaded shipments, build the order facts from them,
reconcile these with the loaded tables, and publish them. If a check fails, the
run fails and readers keep the facts published before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.slices import METRICS_BY_MONTH_SQL
from marketlens.plans import paths, publish
from marketlens.plans.ingest import ingest_raw_tables
from marketlens.plans.shipment_merge import SHIPMENT_COLUMNS, UPSERT_SHIPMENTS_SQL, upsert_shipments
from marketlens.sources.schemas import TABLE_SCHEMAS
from marketlens.sources.tables import TABLE_NAMES, Tables, table_path

#: In a published version's folder: the state of the extracts it was built from.
SOURCE = "_source-"


def loaded_tables(spark: SparkSession, target_dir: str) -> Tables:
    """The valid rows that an ingest run wrote under ``target_dir``."""
    return Tables(**{name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{target_dir}/tables/{name}") for name in TABLE_NAMES})


def refresh_dashboard(spark: SparkSession, source_dir: str, output_root: str) -> DataFrame:
    """Run all steps over the Parquet extracts in ``source_dir``; return the published facts.

    Writes ``tables/`` and ``quarantine/`` (replaced by each run), and new
    versions of ``shipments/`` and ``facts/``. If the latest facts come from the
    same, unchanged extracts, nothing is written.
    """
    source = SOURCE + paths.contents_mark(spark, [table_path(source_dir, name) for name in TABLE_NAMES])
    latest = paths.latest_version(spark, f"{output_root}/facts")
    if latest is None or not paths.exists(spark, f"{latest}/{source}"):
        ingest_raw_tables(spark, source_dir, output_root)
        loaded = loaded_tables(spark, output_root)
        current = upsert_shipments(spark, loaded.shipments, loaded.shipment_updates, f"{output_root}/shipments")
        latest = publish.publish_order_facts(spark, loaded.replace(shipments=current.select(*SHIPMENT_COLUMNS)), output_root)
        paths.mark(spark, f"{latest}/{source}")
    return publish.read_facts(spark, latest)


def _over_loaded_tables(sql: str) -> str:
    """The SQL of a report over the facts, with the loaded tables and current shipments in place of the extracts."""
    merge = UPSERT_SHIPMENTS_SQL.replace("FROM shipments\n", "FROM loaded_shipments\n")
    loaded = f"""WITH loaded_orders AS (
  SELECT * FROM shop_orders WHERE customer_id IS NOT NULL AND status IS NOT NULL AND promised_delivery_date IS NOT NULL
), loaded_lines AS (
  SELECT * FROM order_lines WHERE quantity > 0 AND unit_price IS NOT NULL AND platform_fee_pct IS NOT NULL
), loaded_shipments AS (
  SELECT DISTINCT * FROM shipments
  WHERE delivered_at IS NOT NULL OR NOT (delivery_status = 'OnTime' OR starts_with(delivery_status, 'Late'))
), current_shipments AS ({merge}), """
    for extract, table in (("shop_orders", "loaded_orders"), ("order_lines", "loaded_lines"), ("shipments)", "current_shipments)")):
        sql = sql.replace(f"FROM {extract}", f"FROM {table}")
    return loaded + sql.removeprefix("WITH ")


REFRESH_DASHBOARD_SQL = _over_loaded_tables(METRICS_BY_MONTH_SQL)
