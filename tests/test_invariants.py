"""Laws that tie reports to each other and to the base tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import delivery, facts, quality, retention, revenue
from marketlens.sources import load_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    import os

    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_status_mix_sums_to_the_order_rows(t):
    assert quality.order_status_mix(t.shop_orders).agg(F.sum("orders")).first()[0] == t.shop_orders.count()


def test_shipment_histogram_sums_to_the_shipment_rows(t):
    total = quality.shipments_per_order(t.shipments).agg(F.sum(F.col("shipments_per_order") * F.col("num_orders"))).first()[0]
    assert total == t.shipments.count()


def test_timing_split_sums_to_the_completed_pairs(t):
    pairs = quality.delay_definition_comparison(t.shipments, t.shop_orders).first().delivered_orders
    assert quality.promise_timing_split(t.shipments, t.shop_orders).agg(F.sum("n")).first()[0] == pairs


def test_monthly_active_customers_agree(t):
    activity = {r.month: r.unique_active_customers for r in revenue.monthly_activity(t.shop_orders).collect()}
    repeat = {r.month: r.active_customers for r in retention.monthly_repeat_rate(t.shop_orders).collect()}
    assert repeat == activity


def test_severity_rows_sum_to_the_delayed_row(t):
    coarse = {r[0]: (r.customers, r.repeated_customers) for r in retention.first_order_delay_repeat(t.shop_orders, t.shipments).collect()}
    fine = {r[0]: (r.customers, r.repeated_customers) for r in retention.repeat_by_delay_severity(t.shop_orders, t.shipments).collect()}
    late = [v for k, v in fine.items() if k != "OnTime"]
    assert coarse["Delayed"] == (sum(c for c, _ in late), sum(r for _, r in late))
    assert coarse["OnTime"] == fine["OnTime"]


def test_facts_hold_one_row_per_order_and_reconcile(t):
    fact_rows = facts.order_facts(t.shop_orders, t.order_lines, t.shoppers, t.products, t.shipments)
    assert fact_rows.count() == fact_rows.select("order_id").distinct().count() == t.shop_orders.select("order_id").distinct().count()
    checks = {r.check_name: r.ok for r in facts.reconcile_totals(t.shop_orders, t.order_lines, t.shoppers, t.products, fact_rows).collect()}
    assert set(checks) == {"gmv_lines_joined", "gmv_orders_joined", "gmv_facts", "orders_joined", "orders_facts"}
    assert checks["orders_facts"] is False or t.shop_orders.count() == t.shop_orders.distinct().count()


def test_seller_lane_support_agrees_with_the_performance_report(t):
    support = {r.threshold: r.qualifying_groups for r in delivery.seller_lane_support(t.order_lines, t.shop_orders, t.shipments).collect()}
    assert delivery.seller_lane_performance(t.order_lines, t.shop_orders, t.shipments, min_orders=10).count() == support[10]
