"""Scripted runs: the data-quality checks, the exploratory and analytical reports, and a dashboard slice.

A run executes its reports in a fixed order and writes each result to its own
folder under the run's output root (overwritten on rerun), then returns a
summary read back from those folders: one row per step with its row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import delivery, quality, retention, revenue, slices
from marketlens.sources.tables import Tables

Step = tuple[str, Callable[[], DataFrame]]


def run_steps(spark: SparkSession, steps: Sequence[Step], output_dir: str) -> DataFrame:
    """Write each step's result in order; return (step, name, rows, path) read back from the outputs."""
    summaries = []
    for number, (name, build) in enumerate(steps, start=1):
        path = f"{output_dir}/{number:02d}_{name}"
        build().write.mode("overwrite").parquet(path)
        summaries.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(number).alias("step"), F.lit(name).alias("name"), F.col("rows"), F.lit(path).alias("path")
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def data_checks_run(spark: SparkSession, tables: Tables, output_dir: str) -> DataFrame:
    """The seven data-quality checks, in order, as one job."""
    t = tables
    steps: list[Step] = [
        ("order_status_mix", lambda: quality.order_status_mix(t.shop_orders)),
        ("gmv_fee_totals", lambda: quality.gmv_fee_totals(t.order_lines)),
        ("shipments_per_order", lambda: quality.shipments_per_order(t.shipments)),
        ("unshipped_orders_by_status", lambda: quality.unshipped_orders_by_status(t.shop_orders, t.shipments)),
        ("delivery_status_profile", lambda: quality.delivery_status_profile(t.shipments)),
        ("delay_definition_comparison", lambda: quality.delay_definition_comparison(t.shipments, t.shop_orders)),
        ("promise_tiers", lambda: quality.promise_tiers(t.shop_orders)),
    ]
    return run_steps(spark, steps, output_dir)


@contextmanager
def kept_by_order(spark: SparkSession, tables: Tables) -> Iterator[Tables]:
    """The tables, with those that hold orders shuffled by order_id once and kept for as long as the context lasts.

    What groups or joins their rows by order then needs no further shuffle of them.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = {}
    try:
        for name in ("shop_orders", "order_lines", "shipments"):
            kept[name] = getattr(tables, name).repartition(partitions, "order_id").persist(StorageLevel.MEMORY_AND_DISK)
            kept[name].count()  # plans use how the rows are dealt out only once these are stored
        yield tables.replace(**kept)
    finally:
        for frame in kept.values():
            frame.unpersist()


def exploratory_report_run(spark: SparkSession, tables: Tables, output_dir: str) -> DataFrame:
    """The exploratory and analytical reports in order, after publishing the per-order GMV view.

    The per-order view is registered as the temporary view ``order_gmv`` and the
    city scorecard reads it from there, as a SQL user of the view would.
    """
    with kept_by_order(spark, tables) as t:
        revenue.order_gmv(t.order_lines).createOrReplaceTempView("order_gmv")
        steps: list[Step] = [
            ("monthly_gmv_city_category", lambda: revenue.monthly_gmv_city_category(t.order_lines, t.shop_orders, t.shoppers, t.products)),
            ("category_gmv_share", lambda: revenue.category_gmv_share(t.order_lines, t.products)),
            ("monthly_activity", lambda: revenue.monthly_activity(t.shop_orders)),
            ("monthly_repeat_rate", lambda: retention.monthly_repeat_rate(t.shop_orders)),
            ("delay_by_carrier", lambda: delivery.delay_by_carrier(t.shipments)),
            ("delay_by_city", lambda: delivery.delay_by_city(t.shipments)),
            ("delay_city_carrier_matrix", lambda: delivery.delay_city_carrier_matrix(t.shipments)),
            ("order_gmv", lambda: spark.table("order_gmv")),
            ("monthly_city_scorecard", lambda: retention.monthly_city_scorecard(
                t.shop_orders, t.shoppers, t.order_lines, order_totals=spark.table("order_gmv"))),
            ("first_order_delay_repeat", lambda: retention.first_order_delay_repeat(t.shop_orders, t.shipments)),
            ("seller_lane_performance", lambda: delivery.seller_lane_performance(t.order_lines, t.shop_orders, t.shipments)),
            ("not_on_time_orders", lambda: delivery.not_on_time_orders(t.shop_orders, t.shoppers, t.shipments)),
        ]
        return run_steps(spark, steps, output_dir)


def dashboard_slice_report(
    facts: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    cities: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    carriers: Sequence[str] | None = None,
    breakdown: str = "carrier",
) -> DataFrame:
    """KPI strip, monthly series, one breakdown and the insights of one filter choice, as one long table.

    Columns: section, key, metric, value, label. ``facts`` should be a stored fact
    table (published or checkpointed) since the four parts each scan it.
    """
    chosen = slices.filter_facts(facts, start, end, cities, categories, carriers)

    def long_form(df: DataFrame, section: str, key: F.Column) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            key.cast("string").alias("key"),
            F.explode(
                F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in slices.KPI_COLUMNS])
            ).alias("_m"),
        ).select("section", "key", "_m.metric", "_m.value", F.lit(None).cast("string").alias("label"))

    strip = long_form(slices.metrics_by(chosen), "kpi", F.lit(None))
    series = long_form(slices.metrics_by(chosen, "month"), "month", F.col("month"))
    split = long_form(slices.metrics_by(chosen, breakdown), breakdown, F.col(breakdown))
    notes = slices.insights(chosen).select(
        F.lit("insight").alias("section"),
        F.col("subject").alias("key"),
        F.col("insight").alias("metric"),
        "value",
        F.col("text").alias("label"),
    )
    return strip.unionByName(series).unionByName(split).unionByName(notes)
