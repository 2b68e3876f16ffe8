"""Reports stay exact when one key or one group of copies holds a large share of all rows.

The skewed tables are derived from the smallest test folder: one order row is
copied until it is about a third of the orders, one buyer receives another third
of the orders, one shopper row is copied hundreds of times, one shipment row is
repeated, and one seller takes over a third of the lines.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.operators import facts
from marketlens.plans import reports
from marketlens.sources import TABLE_NAMES, load_tables

SKEW_CASES = [
    "order_status_mix", "delay_definition_comparison", "promise_timing_split", "reconcile_totals",
    "monthly_gmv_city_category", "monthly_city_scorecard", "first_order_delay_repeat", "monthly_repeat_rate",
    "customer_lifetime_summary", "seller_lane_performance", "seller_scorecard", "seller_monthly_gmv",
    "city_mismatch_orders", "not_on_time_orders", "order_facts", "kpi_summary", "metrics_by_city",
    "facts_rollup_cube", "duplicate_rows_report", "orphan_keys_report", "unshipped_orders_by_status",
]


def _repeat(rows, times: int):
    """Each row ``times`` times."""
    return rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(times))).alias("_copy")).drop("_copy")


@pytest.fixture(scope="module")
def skewed(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = load_tables(spark, source)
    n_orders = t.shop_orders.count()
    hot_order = t.shop_orders.orderBy("order_id").limit(1)
    copies = _repeat(hot_order, n_orders // 2)
    hot_customer = t.shop_orders.select("customer_id").where(F.col("customer_id").isNotNull()).orderBy("customer_id").limit(1)
    reassigned = t.shop_orders.withColumn(
        "customer_id", F.when(F.pmod("order_id", F.lit(3)) == 0, F.lit(hot_customer.first()[0])).otherwise(F.col("customer_id"))
    )
    orders = reassigned.unionByName(copies)
    shopper = t.shoppers.orderBy("customer_id").limit(1)
    shoppers = t.shoppers.unionByName(_repeat(shopper, 300))
    shipment = t.shipments.where(F.col("delivered_at").isNotNull()).orderBy("order_id").limit(1)
    shipments = t.shipments.unionByName(_repeat(shipment, 400))
    hot_seller = t.order_lines.select("seller_id").orderBy("seller_id").limit(1).first()[0]
    lines = t.order_lines.withColumn(
        "seller_id", F.when(F.pmod(F.xxhash64("order_id", "product_id"), F.lit(3)) == 0, F.lit(hot_seller)).otherwise(F.col("seller_id"))
    )
    folder = tempfile.mkdtemp(prefix="marketlens-skew-", dir="/tmp")
    frames = {"shop_orders": orders, "shoppers": shoppers, "shipments": shipments, "order_lines": lines}
    for name in TABLE_NAMES:
        frame = frames.get(name, getattr(t, name))
        staging = f"{folder}/_{name}"
        frame.coalesce(1).write.parquet(staging)
        produced = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
        os.rename(f"{staging}/{produced}", f"{folder}/{name}.parquet")
    return folder


def test_skewed_tables_are_skewed(spark, skewed):
    t = load_tables(spark, skewed)
    top = t.shop_orders.groupBy("order_id").count().agg(F.max("count")).first()[0]
    assert top >= 0.3 * t.shop_orders.count()
    assert facts.order_facts(t.shop_orders, t.order_lines, t.shoppers, t.products, t.shipments).count() == (
        t.shop_orders.select("order_id").distinct().count()
    )


def test_orders_of_a_bulk_buyer_are_joined_in_several_tasks(spark, skewed):
    saved = {key: spark.conf.get(key) for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        placed = reports.order_facts(spark, skewed).withColumn("task", F.spark_partition_id())
        per_task = placed.groupBy("customer_id", "task").count().groupBy("customer_id").agg(F.sum("count").alias("orders"), F.max("count").alias("most"))
        hot = per_task.where("customer_id is not null").orderBy(F.desc("orders")).first()
        plan = reports.order_facts(spark, skewed)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert hot.orders > 500 and hot.most < hot.orders / 2
    assert plan.count("Exchange hashpartitioning") <= 10


def test_only_bulk_buyers_have_their_attributes_copied(spark, skewed):
    t = load_tables(spark, skewed)
    customers = facts.customer_attributes(t.shop_orders, t.shoppers)
    copied = {row.customer_id: row["_copies"] for row in customers.where("_copies > 1").collect()}
    busiest = t.shop_orders.where("customer_id is not null").groupBy("customer_id").count().where(F.col("count") > facts.BULK_ORDERS)
    assert copied.keys() == {row.customer_id for row in busiest.collect()} and copied
    assert copied == {row.customer_id: row["_copies"] for row in facts.bulk_buyers(t.shop_orders).collect()}
