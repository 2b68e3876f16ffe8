"""Backfill the monthly GMV by city and category report one month at a time, resumably.

Each run folds the order lines once into a staged report, partitioned by month,
and takes a fingerprint of every month's rows. A month is written to a folder
named for the month and its fingerprint, unless it stands there already. So a run
after a stop does what is left, and a month whose orders, lines or buyers changed
is written anew, while one that changed back is found again. The report is what
the last run that came to its end lists: months without orders are not in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import month_label
from marketlens.operators.revenue import city_category_gmv, customer_month_gmv
from marketlens.plans import paths
from marketlens.sources.tables import Tables

BACKFILL_SCHEMA = "city string, category string, gmv bigint, month string"


def order_months(tables: Tables) -> list[str]:
    """The months that have orders, as 'YYYY-MM-01'; one row per month reaches the driver."""
    rows = tables.shop_orders.select(month_label("created_at").alias("month")).distinct().orderBy("month").collect()
    return [row["month"] for row in rows]


def write_stage(spark: SparkSession, tables: Tables, stage_dir: str) -> None:
    """The whole report, partitioned by month: one scan of the order lines serves all months."""
    by_customer = customer_month_gmv(tables.order_lines, tables.shop_orders, tables.products)
    city_category_gmv(by_customer, tables.shoppers).write.mode("overwrite").partitionBy("month").parquet(stage_dir)


def backfill_month(spark: SparkSession, stage_dir: str, month: str) -> DataFrame:
    return spark.read.schema(BACKFILL_SCHEMA).parquet(stage_dir).where(F.col("month") == month).drop("month")


def monthly_gmv_backfill(spark: SparkSession, tables: Tables, target_dir: str, months: list[str] | None = None) -> DataFrame:
    """Write every month's rows under ``target_dir/month=YYYY-MM-01`` and return the whole report.

    With ``months`` only these are written, and the report stays as the run before left it.
    """
    version = paths.new_version()
    stage_dir = f"{target_dir}/_stage/{version}"
    write_stage(spark, tables, stage_dir)
    rows = F.sum(F.xxhash64("city", "category", "gmv").cast("decimal(38,0)")).cast("string")
    staged = spark.read.schema(BACKFILL_SCHEMA).parquet(stage_dir).groupBy("month").agg(rows.alias("mark"))
    marks = {row["month"]: row["mark"] for row in staged.collect()}  # a row for each month
    folders = {month: f"month={month}/mark={mark}" for month, mark in sorted(marks.items())}
    for month in folders if months is None else [month for month in months if month in folders]:
        if not paths.exists(spark, f"{target_dir}/{folders[month]}/_SUCCESS"):
            backfill_month(spark, stage_dir, month).write.mode("overwrite").parquet(f"{target_dir}/{folders[month]}")
    paths.delete_own(spark, stage_dir)
    if months is None:
        listing = spark.createDataFrame([(folder,) for folder in folders.values()], "folder string")
        listing.coalesce(1).write.parquet(f"{target_dir}/_listings/_staging-{version}")
        paths.rename(spark, f"{target_dir}/_listings/_staging-{version}", f"{target_dir}/_listings/{version}")
    return read_backfill(spark, target_dir)


def read_backfill(spark: SparkSession, target_dir: str) -> DataFrame:
    """The report as the last finished run left it."""
    listing = paths.latest_version(spark, f"{target_dir}/_listings")
    folders = [row["folder"] for row in spark.read.parquet(listing).collect()] if listing else []  # a row for each month
    columns = ("month", "city", "category", "gmv")
    if not folders:
        return spark.createDataFrame([], BACKFILL_SCHEMA).select(*columns)
    return spark.read.schema(BACKFILL_SCHEMA).option("basePath", target_dir).parquet(*[f"{target_dir}/{folder}" for folder in folders]).select(*columns)
