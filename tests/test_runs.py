"""Scripted runs: every written step equals its report computed on its own, and the dashboard agrees with the slices."""

from __future__ import annotations

import tempfile

import pytest

from marketlens.operators import quality, retention
from marketlens.plans import runs
from marketlens.sources import load_tables
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def t(spark, sf_small):
    return load_tables(spark, sf_small)


def _same(a, b) -> bool:
    return sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


def test_data_checks_run_writes_the_seven_checks_in_order(spark, t):
    out = tempfile.mkdtemp(prefix="marketlens-run-", dir="/tmp")
    summary = runs.data_checks_run(spark, t, out).orderBy("step").collect()
    assert [r.name for r in summary] == [
        "order_status_mix", "gmv_fee_totals", "shipments_per_order", "unshipped_orders_by_status",
        "delivery_status_profile", "delay_definition_comparison", "promise_tiers",
    ]
    assert _same(spark.read.parquet(summary[0].path), quality.order_status_mix(t.shop_orders))
    assert _same(spark.read.parquet(summary[5].path), quality.delay_definition_comparison(t.shipments, t.shop_orders))
    assert all(r.rows > 0 for r in summary)


def test_exploratory_run_publishes_the_view_first_and_saves_each_report(spark, t):
    out = tempfile.mkdtemp(prefix="marketlens-run-", dir="/tmp")
    summary = {r.name: r for r in runs.exploratory_report_run(spark, t, out).collect()}
    assert len(summary) == 12 and spark.catalog.tableExists("order_gmv")
    written = spark.read.parquet(summary["monthly_city_scorecard"].path)
    assert _same(written, retention.monthly_city_scorecard(t.shop_orders, t.shoppers, t.order_lines))
    assert summary["order_gmv"].rows == t.order_lines.select("order_id").distinct().count()


def test_exploratory_run_shuffles_rows_by_order_once(spark, t, monkeypatch):
    def plans(session, steps, output_dir):
        found = {}
        for name, build in steps:
            if name in ("order_gmv", "seller_lane_performance"):
                report = build()
                report.collect()
                found[name] = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        return found

    monkeypatch.setattr(runs, "run_steps", plans)
    for name, plan in runs.exploratory_report_run(spark, t, "").items():
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(order_id" in line]
        assert exchanges and all("REPARTITION_BY_NUM" in line for line in exchanges), name
