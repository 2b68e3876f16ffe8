"""Keep the status history of all parcels as a published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.parcels import HISTORY_COLUMNS, shipment_status_history
from marketlens.plans import paths


def _contents(table: DataFrame) -> tuple:
    """Equal for tables with the same rows in any order."""
    return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*HISTORY_COLUMNS).cast("decimal(38,0)"))).first())


def publish_status_history(spark: SparkSession, shipments: DataFrame, updates: DataFrame, table_root: str) -> DataFrame:
    """Write the history as a new version under ``table_root`` and return the current one.

    If the feed brings nothing new, the table stays as it is. Versions are staged
    and renamed, so a stop at any point leaves the latest one whole.
    """
    version = paths.new_version()
    staging = f"{table_root}/_staging/{version}"
    shipment_status_history(shipments, updates).write.parquet(staging)
    staged = spark.read.parquet(staging)
    latest = paths.latest_version(spark, table_root)
    if latest and _contents(spark.read.parquet(latest)) == _contents(staged):
        paths.delete_own(spark, staging)
        return spark.read.parquet(latest)
    paths.rename(spark, staging, f"{table_root}/{version}")
    return spark.read.parquet(f"{table_root}/{version}")
