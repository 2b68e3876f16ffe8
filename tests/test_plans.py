"""Plan shape: no Python in the hot path, no Cartesian products, filters reach the scans, stable results."""

from __future__ import annotations

import pytest

from marketlens.operators.facts import ORDER_FACTS_SQL
from marketlens.plans import reports
from tests.oracle import assert_same

BATCH_REPORTS = [
    "order_facts", "monthly_gmv_city_category", "first_order_delay_repeat", "seller_lane_performance",
    "reconcile_totals", "kpi_summary", "facts_rollup_cube", "monthly_city_scorecard", "cohort_retention_matrix",
    "customer_lifetime_summary", "city_mismatch_orders", "orphan_keys_report", "dataset_summary", "approx_heavy_sellers",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_or_cartesian_nodes(spark, sf_small, name):
    plan = _plan(getattr(reports, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{node} in {name}"


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(reports.delay_by_carrier(spark, sf_small))
    assert "PushedFilters: [IsNotNull(delivered_at)]" in plan
    assert "ReadSchema: struct<carrier:string,delivered_at:timestamp_ntz,delivery_status:string>" in plan
    plan = _plan(reports.not_on_time_orders(spark, sf_small))
    assert "Not(EqualTo(delivery_status,OnTime))" in plan


def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf_small):
    saved = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same(reports.order_facts(spark, sf_small), sf_small, ORDER_FACTS_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved[0])
        spark.conf.set("spark.sql.session.timeZone", saved[1])


def test_backfill_months_read_only_their_stage_partition(spark, sf_small):
    import tempfile

    from marketlens.plans import backfill
    from marketlens.sources import load_tables

    t = load_tables(spark, sf_small)
    stage = tempfile.mkdtemp(prefix="marketlens-stage-", dir="/tmp") + "/_stage"
    backfill.write_stage(spark, t, stage)
    plan = _plan(backfill.backfill_month(spark, stage, "2024-02-01"))
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan and "= 2024-02-01)" in plan


def test_large_inputs_are_aggregated_before_their_joins(spark, sf_small):
    import re

    plan = _plan(reports.monthly_gmv_city_category(spark, sf_small))
    assert re.search(r"HashAggregate\(keys=\[customer_id#\d+L?, month#\d+, category#\d+\]", plan)
    assert re.search(r"HashAggregate\(keys=\[customer_id#\d+L?, city#\d+\], functions=\[partial_count", plan)
    plan = _plan(reports.seller_lane_performance(spark, sf_small))
    assert re.search(r"HashAggregate\(keys=\[order_id#\d+L?, seller_id#\d+L?\], functions=\[partial_sum", plan)
    assert re.search(r"HashAggregate\(keys=\[order_id#\d+L?, promised_delivery_date#\d+\], functions=\[partial_count", plan)
